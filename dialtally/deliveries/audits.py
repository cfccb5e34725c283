"""Profiling of delivered files: row counts, headers and inferred column types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from dialtally.functions import csv_text
from dialtally.operators.skew import salted_join
from dialtally.schemas import CSV_SCHEMAS, DATASETS
from dialtally.sources.csv_source import split_records
from dialtally.workspace import materialize

# Ordered from narrowest to widest: each type can hold all values of the preceding types.
INFERRED_TYPES = ["int", "bigint", "double", "string"]


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Compare each file's actual and declared row counts, and link duplicate files to their originals.

    File contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    text = col("csv_text")
    summaries = materialize(
        deliveries.withColumns(
            {"row_count": csv_text.record_count(text), "digest": sha2(text, 256)}
        ).drop("csv_text", "file_name")
    )
    dedup_keys = ["batch_id", "dataset", "digest"]
    originals = summaries.groupBy(*dedup_keys).agg(
        min_by("file_id", struct("delivered_at", "file_id")).alias("original")
    )
    return salted_join(summaries, originals, dedup_keys).select(
        "file_id",
        "batch_id",
        "dataset",
        "expected_rows",
        "row_count",
        (col("row_count") == col("expected_rows")).alias("count_ok"),
        nullif("original", "file_id").alias("copy_of"),
    )


def header_layouts(deliveries: DataFrame) -> DataFrame:
    """Return the distinct headers per dataset, flagging missing, unknown and reordered columns."""
    names = col("names")
    layouts = (
        deliveries.filter(col("dataset").isin(*DATASETS))
        .withColumn("names", _header_names())
        .groupBy("dataset", array_join(names, "|").alias("header"))
        .agg(
            count("*").alias("file_count"),
            F.min("delivered_at").alias("first_seen"),
            F.min(names).alias("names"),
        )
    )
    expected = coalesce(
        *(
            when(col("dataset") == name, lit(CSV_SCHEMAS[name].names))
            for name in DATASETS
        )
    )

    def filter_names(candidates: Column, reference: Column, is_present: bool) -> Column:
        return F.filter(
            candidates, lambda name: array_contains(reference, name) == is_present
        )

    return layouts.withColumns(
        {
            "missing_columns": array_join(filter_names(expected, names, False), "|"),
            "unknown_columns": array_join(filter_names(names, expected, False), "|"),
            "reordered": array_distinct(filter_names(names, expected, True))
            != filter_names(expected, names, True),
        }
    ).drop("names")


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, defaulting to string for empty columns."""
    columns = deliveries.select(
        "file_id", posexplode(_header_names()).alias("index", "column_name")
    )
    value = col("value")
    column_stats = (
        split_records(deliveries, "csv_text", names=(), keep=["file_id"])
        .select("file_id", posexplode_outer("fields").alias("index", "field"))
        .withColumn("value", csv_text.field_value(col("field")))
        .withColumn("integer", csv_text.parse(value, LongType()))
        .withColumn(
            "width",
            when(
                col("integer").between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int")
            )
            .when(col("integer").isNotNull(), INFERRED_TYPES.index("bigint"))
            .when(
                csv_text.parse(value, DoubleType()).isNotNull(),
                INFERRED_TYPES.index("double"),
            )
            .when(value.isNotNull(), INFERRED_TYPES.index("string")),
        )
        .groupBy("file_id", "index")
        .agg(count("width").alias("filled_count"), F.max("width").alias("width"))
    )
    return columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        coalesce("filled_count", lit(0)).alias("filled_count"),
        coalesce(get(lit(INFERRED_TYPES), "width"), lit("string")).alias(
            "inferred_type"
        ),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, data type, total row count and non-null count."""
    columns = [
        struct(lit(name), lit(data_type), count("*"), count(name))
        for name, data_type in df.dtypes
    ]
    stats_schema = "array<struct<column_name: string, data_type: string, row_count: long, filled_count: long>>"
    return df.agg(array(*columns).cast(stats_schema).alias("columns")).select(
        inline("columns")
    )


def _header_names() -> Column:
    return csv_text.header_names(csv_text.header_line(col("csv_text")))
