"""Load delivered files into typed tables in permissive or strict mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, sort_array, when
from pyspark.sql.types import NumericType

from dialtally.concurrency import map_concurrently
from dialtally.functions import csv_text
from dialtally.operators.unions import union_all
from dialtally.schemas import CSV_SCHEMAS, DATASETS
from dialtally.sources.csv_source import (
    split_records,
    cast_records,
    with_declared_fields,
)
from dialtally.sources.tables import write_tables
from dialtally.workspace import materialize, scratch_scope

QUARANTINE = "quarantine"


def load_tolerantly(
    deliveries: DataFrame, dataset: str, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse all of a dataset's records, prepending the delivery columns in `keep`. Malformed values become null."""
    schema = CSV_SCHEMAS[dataset]
    records = split_records(
        deliveries.filter(col("dataset") == dataset), "csv_text", schema.names, keep
    )
    return cast_records(records, schema, keep)


def judge_records(deliveries: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate all of a dataset's records. Invalid ones carry a rejection `reason` and the raw `line`."""
    schema = CSV_SCHEMAS[dataset]
    files = deliveries.filter(col("dataset") == dataset)
    header = csv_text.header_names(csv_text.header_line(col("csv_text")))
    matched_columns = F.filter(header, lambda name: name.isin(schema.names))
    files = files.withColumn(
        "header_ok", sort_array(matched_columns) == lit(sorted(schema.names))
    )

    lines = split_records(
        files, "csv_text", schema.names, ["file_id", "dataset", "header_ok"]
    )
    records = with_declared_fields(lines, schema)
    numeric_casts = {
        field.name: csv_text.parse(col(field.name), field.dataType)
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    non_null_count = sum(col(name).isNotNull().cast("int") for name in numeric_casts)
    typed_records = records.withColumn("filled_before", non_null_count).withColumns(
        numeric_casts
    )

    line = col("line")
    reason = (
        when(~col("header_ok"), "bad_header")
        .when(
            (size("fields") != size("header")) | csv_text.has_broken_quoting(line),
            "field_count",
        )
        .when(non_null_count < col("filled_before"), "bad_number")
    )
    rejected_line = when(col("reason").isNotNull(), line).alias("line")
    return typed_records.withColumn("reason", reason).select(
        "file_id", "line_no", "dataset", "reason", rejected_line, *schema.names
    )


@scratch_scope()
def load_strictly(deliveries: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write valid records to their dataset's table and the raw lines of invalid records to `QUARANTINE`.

    Returns the four written tables, keyed by name.
    """
    validated = map_concurrently(
        deliveries.sparkSession,
        lambda dataset: materialize(judge_records(deliveries, dataset)),
        DATASETS,
    )
    is_valid = col("reason").isNull()
    accepted = {
        dataset: records.filter(is_valid).select(
            "file_id", "line_no", *CSV_SCHEMAS[dataset].names
        )
        for dataset, records in validated.items()
    }
    rejected = union_all(
        records.filter(~is_valid).select(
            "file_id", "line_no", "dataset", "reason", "line"
        )
        for records in validated.values()
    )
    return write_tables({**accepted, QUARANTINE: rejected}, folder)
