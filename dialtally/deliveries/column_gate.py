"""Reject delivered files that are missing a column required by the checks or reports.

A permissive read would fill the missing column with nulls, which value checks do not detect. Headers are
matched case-insensitively, so a difference in case alone does not make a column missing.
"""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    count_if,
    explode,
    get,
    size,
    split,
    transform,
    when,
)

from dialtally.functions import csv_text
from dialtally.functions.text import ascii_lower, concat_matching_labels
from dialtally.operators.unions import union_all
from dialtally.schemas import CSV_SCHEMAS, DATASETS, UNREPORTED_COLUMNS
from dialtally.sources.csv_source import split_records, cast_records
from dialtally.sources.tables import write_tables

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    dataset: [name for name in schema.names if name not in UNREPORTED_COLUMNS]
    for dataset, schema in CSV_SCHEMAS.items()
}


class MissingColumnError(Exception):
    """Raised when a file is missing a required column and `halt_on_missing` is set."""


class LoadResult(NamedTuple):
    """The written tables keyed by dataset, and a per-file report of missing columns and load statistics."""

    tables: Mapping[str, DataFrame]
    report: DataFrame


def load_complete_files(
    deliveries: DataFrame, folder: str, *, halt_on_missing: bool = False
) -> LoadResult:
    """Load files that have all `REQUIRED_COLUMNS` into one table per dataset, and log warnings for the rest.

    A column is present if exactly one header field matches its name, ignoring ASCII case.

    Raises:
        MissingColumnError: After the first warning and before anything is written, if `halt_on_missing` is set.
    """
    files = {dataset: _validate_headers(deliveries, dataset) for dataset in DATASETS}
    results = union_all(df.drop("csv_text", "found_at") for df in files.values())
    missing = results.select(
        "dataset",
        explode(array_remove(split("missing_columns", ","), "")).alias("name"),
    )
    for dataset, name, count in sorted(
        missing.groupBy("dataset", "name").count().collect()
    ):  # One row per column.
        message = f"[{dataset}] Column '{name}' is missing from {count} file(s)."
        log.warning(message)
        if halt_on_missing:
            raise MissingColumnError(message)

    tables = write_tables(
        {dataset: _records(df, dataset) for dataset, df in files.items()}, folder
    )
    load_stats = union_all(
        _count_rows_and_nulls(df, REQUIRED_COLUMNS[dataset])
        for dataset, df in tables.items()
    )
    return LoadResult(
        tables,
        results.join(load_stats, "file_id", "left").fillna(
            0, ["row_count", "null_count"]
        ),
    )


def _validate_headers(deliveries: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's files with each column's header position (`found_at`) and the validation result."""
    names = CSV_SCHEMAS[dataset].names
    required_cols = REQUIRED_COLUMNS[dataset]

    def find_position(name: str) -> Column:
        occurs_once = size(array_remove("lowered", name)) == size("lowered") - 1
        return when(occurs_once, array_position("lowered", name).cast("int"))

    is_present = {
        name: get("found_at", names.index(name)).isNotNull() for name in required_cols
    }
    return (
        deliveries.filter(col("dataset") == dataset)
        .withColumn(
            "header", csv_text.header_names(csv_text.header_line(col("csv_text")))
        )
        .withColumn("lowered", transform("header", ascii_lower))
        .withColumn("found_at", array(*map(find_position, names)))
        .select(
            *("file_id", "dataset", "csv_text", "found_at"),
            concat_matching_labels(
                {name: ~is_present[name] for name in required_cols}
            ).alias("missing_columns"),
            concat_matching_labels(
                {
                    name: is_present[name] & ~array_contains("header", name)
                    for name in required_cols
                }
            ).alias("recased_columns"),
        )
        .withColumn("loaded", col("missing_columns") == "")
    )


def _records(validated_files: DataFrame, dataset: str) -> DataFrame:
    schema = CSV_SCHEMAS[dataset]
    # Null out rejected files: a filter would be pushed below the header validation and re-evaluate it per column.
    masked_files = validated_files.withColumn(
        "csv_text", when(col("loaded"), col("csv_text"))
    )
    records = split_records(
        masked_files, "csv_text", schema.names, ["file_id"], col("found_at")
    )
    return cast_records(records, schema, ["file_id"])


def _count_rows_and_nulls(records: DataFrame, required_cols: list[str]) -> DataFrame:
    null_count = sum(count_if(col(name).isNull()) for name in required_cols)
    return records.groupBy("file_id").agg(
        F.count("*").alias("row_count"), null_count.alias("null_count")
    )
