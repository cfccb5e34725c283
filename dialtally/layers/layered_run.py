"""Incremental medallion pipeline: raw files, clean records from accepted batches, and the six reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from dialtally.concurrency import map_concurrently
from dialtally.deliveries.admission import validate_deliveries
from dialtally.layers.bronze import RawStore
from dialtally.operators.lookups import build_range_filter, filter_by_key
from dialtally.operators.ranking import top_n_per_group
from dialtally.operators.skew import salted_join
from dialtally.plans.outputs import (
    compute_control_totals,
    publish_reports,
    read_reports,
)
from dialtally.schemas import CSV_SCHEMAS, DATASETS
from dialtally.sources.versions import AppendedTable
from dialtally.workspace import materialize, scratch_scope

_LINEAGE_SCHEMA = "batch_id long, load_no int, file_id long"
_VERDICTS_SCHEMA = "batch_id long, failed_checks string, first_failed int, accepted boolean, load_no int"
_METRICS_SCHEMA = "load_no int, output string, file_count long, batch_count long, row_count long, control_total double"

# Identifies one accepted version of a batch. Its records are valid until a later load revalidates the batch.
_BATCH_LOAD_KEY = ["batch_id", "load_no"]


class MedallionPipeline:
    """Incremental pipeline whose reports match a full recompute, while each load parses only the batches it affects.

    A later file can cause a batch to be accepted, changed or withdrawn. The batch's earlier records are excluded
    from the clean tables as soon as the new verdict is committed, so an interrupted run cannot leave duplicate or
    partial batches. Superseded records are physically removed when the tables compact their small versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.output = f"{folder}/reports"
        self.raw = RawStore(spark, folder)
        self._records = {
            dataset: AppendedTable(
                spark,
                f"{folder}/clean/{dataset}",
                f"{_LINEAGE_SCHEMA}, {schema.toDDL()}",
                self._purge,
            )
            for dataset, schema in CSV_SCHEMAS.items()
        }
        self._verdicts = AppendedTable(
            spark, f"{folder}/batch_verdicts", _VERDICTS_SCHEMA
        )
        self._figures = AppendedTable(spark, f"{folder}/load_figures", _METRICS_SCHEMA)

    @scratch_scope()
    def apply(self, deliveries: DataFrame, load_no: int) -> None:
        """Process a load of delivered files through all layers and overwrite the reports under `output`.

        Loads are numbered from 1 and must arrive in order. Replaying a load only completes unfinished work.
        """
        if self._figures.is_replay(load_no):
            return
        self.raw.ingest(deliveries, load_no)
        if not self._verdicts.has_version(load_no):
            self._judge_touched_batches(load_no)

        report_files = publish_reports(self.clean_tables(), self.output)
        load_metrics = {
            "load_no": lit(load_no),
            "file_count": self.raw.files().agg(count("*")).scalar(),
            "batch_count": self.verdicts().agg(count_if("accepted")).scalar(),
        }
        self._figures.write(
            compute_control_totals(read_reports(self._spark, report_files)).withColumns(
                load_metrics
            ),
            load_no,
        )

    def verdicts(self) -> DataFrame:
        """Return the latest verdict for each batch, with its failed checks and the load that validated it."""
        return top_n_per_group(
            self._verdicts.read(), ["batch_id"], [desc("load_no")], 1
        ).drop("position")

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return the records of currently accepted batches by anti-joining the few superseded batch versions."""
        superseded = self._lapsed_admissions()
        return {
            dataset: salted_join(
                table.read(), superseded, _BATCH_LOAD_KEY, "left_anti"
            ).select(CSV_SCHEMAS[dataset].names)
            for dataset, table in self._records.items()
        }

    def figures(self) -> DataFrame:
        """Return the stored file count, accepted batch count and report control totals for each completed load."""
        return self._figures.read()

    def _lapsed_admissions(self) -> DataFrame:
        accepted = self._verdicts.read().filter("accepted")
        return materialize(
            accepted.join(self.verdicts(), _BATCH_LOAD_KEY, "left_anti").select(
                _BATCH_LOAD_KEY
            )
        )

    def _purge(self, records: DataFrame, _loads: range) -> DataFrame:
        return salted_join(
            records, self._lapsed_admissions(), _BATCH_LOAD_KEY, "left_anti"
        ).hint("rebalance")

    def _judge_touched_batches(self, load_no: int) -> None:
        stored_files = self.raw.files()
        new_files = stored_files.filter(col("load_no") == load_no)
        files_in_range = stored_files.filter(build_range_filter(new_files, "batch_id"))
        verdicts, accepted = validate_deliveries(
            filter_by_key(files_in_range, new_files, col("batch_id"), "left_semi")
        )

        def write_dataset(dataset: str) -> None:
            self._records[dataset].write(
                accepted[dataset].withColumn("load_no", lit(load_no)), load_no
            )

        map_concurrently(self._spark, write_dataset, DATASETS)
        self._verdicts.write(verdicts.withColumn("load_no", lit(load_no)), load_no)
