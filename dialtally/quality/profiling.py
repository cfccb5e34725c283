"""Exact column statistics derived from value counts."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    length,
    lit,
    pandas_udf,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from dialtally.concurrency import map_concurrently
from dialtally.functions.numbers import is_finite
from dialtally.operators.skew import (
    HotKeys,
    get_rows_per_task,
    partition_count_for_rows,
)
from dialtally.operators.unions import union_all

# A column can't hold mixed types, so `value_counts` outputs one value column per type category.
_VALUE_COLUMN_TYPES = {
    "integer": "long",
    "real": "double",
    "text": "string",
    "time": "timestamp_ntz",
    "other": "string",
}
_VALUE_COLUMN_BY_TYPE = {
    IntegralType: "integer",
    FractionalType: "real",
    StringType: "text",
    TimestampNTZType: "time",
}


def value_counts(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the `rows` for each distinct value of each column.

    The value is stored in `integer`, `real`, `text`, `time` or `other`, based on its type. All are null for nulls.
    Each column is scanned and aggregated separately, so a task only holds the raw values of one column. This works
    well for Parquet files; materialize the table first if it is expensive to compute.
    """
    value_columns = {
        column: _slot(table.schema[column].dataType)
        for column in columns or table.columns
    }
    cast_exprs = {
        column: col(column).cast(_VALUE_COLUMN_TYPES[value_column])
        for column, value_column in value_columns.items()
    }
    cardinalities = table.agg(
        *(
            approx_count_distinct(expr, 0.1).alias(name)
            for name, expr in cast_exprs.items()
        )
    ).first()

    def count_column_values(column: str) -> DataFrame:
        value_column = value_columns[column]
        counts = _count_values(
            table.select(cast_exprs[column].alias(value_column)), cardinalities[column]
        )
        projection = [
            (
                value_column
                if name == value_column
                else lit(None).cast(data_type).alias(name)
            )
            for name, data_type in _VALUE_COLUMN_TYPES.items()
        ]
        return counts.select(lit(column).alias("column_name"), *projection, "rows")

    return union_all(
        map_concurrently(
            table.sparkSession, count_column_values, value_columns
        ).values()
    )


def _count_values(values: DataFrame, estimated_cardinality: int) -> DataFrame:
    """Count the exact `rows` per value. `estimated_cardinality` only affects partitioning.

    If there are too many distinct values for one task, repartition by value into enough partitions before
    aggregating. Hot keys skip the repartition and are partially aggregated in their input partitions.
    """
    spark, subsets = values.sparkSession, [values]
    if estimated_cardinality > get_rows_per_task(spark):
        regular_rows, hot_rows = HotKeys(values, values.columns).split(values)
        subsets = [
            regular_rows.repartition(
                partition_count_for_rows(spark, estimated_cardinality), *values.columns
            ),
            hot_rows,
        ]
    return union_all(
        subset.groupBy(values.columns).agg(count("*").alias("rows"))
        for subset in subsets
    )


def has_value() -> Column:
    """Check whether a `value_counts` row represents a non-null value."""
    return coalesce(
        *(when(col(name).isNotNull(), True) for name in _VALUE_COLUMN_TYPES), lit(False)
    )


def finite_number() -> Column:
    """Return the value of a `value_counts` row as a double, or null if it is not a finite number."""
    return coalesce(
        col("integer").cast("double"), when(is_finite(col("real")), col("real"))
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency, numeric range and max string length."""
    row_count = col("rows")
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        explode(lit(table.columns)).alias("column_name"),
        lit(0).cast("long").alias("rows"),
    )
    return (
        value_counts(table)
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("filled", has_value())
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~col("filled"), row_count)).alias("null_count"),
            count_if("filled").alias("distinct_count"),
            F.max(when(col("filled"), row_count).otherwise(0)).alias("top_count"),
            F.min(finite_number()).alias("min_number"),
            F.max(finite_number()).alias("max_number"),
            F.max(length("text")).alias("max_length"),
        )
    )


def find_label_variants(*label_tables: DataFrame) -> DataFrame:
    """Find labels that differ from their most frequent spelling only in case, surrounding spaces or Unicode form.

    Checks every column of the given tables. Spark has no built-in Unicode normalization, so this uses a pandas
    UDF, applied to distinct values only.
    """

    @pandas_udf("string")
    def normalize_labels(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda label: unicodedata.normalize("NFC", label.strip(" ")).lower()
        )

    label_counts = (
        union_all(map(value_counts, label_tables))
        .where(col("text").isNotNull())
        .select(
            "column_name", col("text").alias("value"), col("rows").alias("row_count")
        )
    )
    frequency_window = Window.partitionBy(
        "column_name", normalize_labels("value")
    ).orderBy(desc("row_count"), "value")
    return label_counts.withColumns(
        {
            "usual_value": first("value").over(frequency_window),
            "usual_count": first("row_count").over(frequency_window),
        }
    ).where(col("value") != col("usual_value"))


def _slot(data_type: DataType) -> str:
    return next(
        (
            name
            for base_type, name in _VALUE_COLUMN_BY_TYPE.items()
            if isinstance(data_type, base_type)
        ),
        "other",
    )
