"""Validate delivered batches against the full quality suite, and accept only those that pass every check.

All batches are validated together in a few aggregations grouped by batch, rather than sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from dialtally.concurrency import map_concurrently
from dialtally.deliveries.loading import load_tolerantly
from dialtally.quality.evaluation import observe
from dialtally.quality.rules import RowCount, Rule
from dialtally.quality.suites import full_suite
from dialtally.schemas import DATASETS
from dialtally.sources.tables import Tables, write_tables
from dialtally.workspace import materialize, scratch_scope

VERDICTS = "batch_verdicts"


@scratch_scope()
def admit_batches(deliveries: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write each batch's validation result to `VERDICTS`, and the accepted records to one table per dataset.

    Returns the four written tables, keyed by name.
    """
    results, accepted_tables = validate_deliveries(deliveries)
    return write_tables({**accepted_tables, VERDICTS: results}, folder)


def validate_deliveries(
    deliveries: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return per-batch validation results, and the records from accepted batches' latest files keyed by dataset."""
    manifest = materialize(get_latest_files(deliveries))

    def load_dataset(dataset: str) -> DataFrame:
        latest_files = deliveries.join(
            manifest.select(f"{dataset}.file_id").dropna(), "file_id", "left_semi"
        )
        return materialize(
            load_tolerantly(latest_files, dataset, ["batch_id", "file_id"])
        )

    tables = map_concurrently(deliveries.sparkSession, load_dataset, DATASETS)
    results = materialize(validate_batches(tables, manifest))
    accepted_ids = results.filter("accepted").select("batch_id")
    return results, {
        dataset: df.join(accepted_ids, "batch_id", "left_semi")
        for dataset, df in tables.items()
    }


def get_latest_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per batch, with a column per dataset holding its latest file's metadata, or null if missing."""
    file_metadata = struct("delivered_at", "file_id", "expected_rows")
    return deliveries.groupBy("batch_id").agg(
        *(
            F.max(when(col("dataset") == dataset, file_metadata)).alias(dataset)
            for dataset in DATASETS
        )
    )


def validate_batches(tables: Tables, manifest: DataFrame) -> DataFrame:
    """Return the failed checks for each batch in the manifest. All three datasets must include `batch_id`."""
    rules = full_suite()
    counts = map_from_entries(
        collect_list(struct("seq", "observed"))
    )  # One entry per rule.
    observations = (
        observe(tables, rules, by=["batch_id"])
        .groupBy("batch_id")
        .agg(counts.alias("counts"))
    )

    violations = [
        when(_violates_rule(rule, seq), seq) for seq, rule in enumerate(rules, start=1)
    ]
    failed_checks = col("failed")
    return (
        manifest.join(observations, "batch_id", "left")
        .withColumn("failed", array_compact(array(*violations)))
        .select(
            "batch_id",
            array_join(failed_checks.cast("array<string>"), ",").alias("failed_checks"),
            array_min(failed_checks).alias("first_failed"),
            (size(failed_checks) == 0).alias("accepted"),
        )
    )


def _violates_rule(rule: Rule, seq: int) -> Column:
    observed = coalesce(col("counts")[seq], lit(0))
    if not isinstance(rule, RowCount):
        return observed != rule.expected
    # Validate against the row count declared by the branch office, if any.
    file_metadata = col(rule.dataset)
    return file_metadata.isNull() | (observed != file_metadata["expected_rows"])
