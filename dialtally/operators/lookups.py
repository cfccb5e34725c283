"""Selective key lookups that avoid shuffling a wide table."""

from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, when

from dialtally.operators.sizes import fits_broadcast
from dialtally.operators.skew import get_rows_per_salt
from dialtally.sources.tables import literal_table
from dialtally.workspace import materialize

# Maximum number of range predicates that Parquet has to evaluate per page.
MAX_RANGES = 32

# Ranges are built from blocks of 2**20 integers. Block ids wrap modulo _NUM_BLOCKS to bound the block count.
_BLOCK_BITS = 20
_NUM_BLOCKS = 2**16

ROW_COUNT_COL = "_rows"


class Repeats(NamedTuple):
    """Materialized duplicate or null `keys`, their total row count (`rows`) and max rows per non-null key (`most`)."""

    keys: DataFrame
    rows: int
    most: int


def filter_by_key(
    df: DataFrame, other: DataFrame, key: Column, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi-join or anti-join `df` with `other` on `key`, which must never be null.

    If the keys of `other` are too large to broadcast, only the key columns are joined first. The resulting keys
    are materialized and are usually small enough for Spark to broadcast.
    """
    keyed_df = df.withColumn("_key", key)
    other_keys = other.select(key.alias("_key")).distinct()
    if fits_broadcast(other_keys):
        return keyed_df.join(other_keys, "_key", how).select(df.columns)
    selected_keys = materialize(
        keyed_df.select("_key").distinct().join(other_keys, "_key", how)
    )
    return keyed_df.join(selected_keys, "_key", "left_semi").select(df.columns)


def find_duplicate_keys(df: DataFrame, key: str) -> Repeats:
    """Find the values of `key` that occur more than once, plus null if present."""
    counts = df.groupBy(key).agg(count("*").alias(ROW_COUNT_COL))
    return materialize_duplicate_keys(
        counts.filter((col(ROW_COUNT_COL) > 1) | col(key).isNull()), key
    )


def materialize_duplicate_keys(counts: DataFrame, key: str) -> Repeats:
    """Materialize the keys in `counts`, collecting statistics on `ROW_COUNT_COL` in the same pass."""
    observation = Observation()
    non_null_count = when(col(key).isNotNull(), col(ROW_COUNT_COL))
    keys = materialize(
        counts.observe(
            observation,
            F.sum(ROW_COUNT_COL).alias("rows"),
            F.max(non_null_count).alias("most"),
        ).drop(ROW_COUNT_COL)
    )
    return Repeats(keys, observation.get["rows"] or 0, observation.get["most"] or 0)


def split_duplicates(
    df: DataFrame, key: str, duplicate_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is known to be unique and potential duplicates. Null keys never match.

    Duplicates are detected from the key column alone. If their keys can be broadcast, the caller only needs to shuffle
    those rows. Otherwise the split would itself require a shuffle, so all rows are returned as potential duplicates.
    Pass already materialized `duplicate_keys` to skip detection.
    """
    duplicate_keys = (
        find_duplicate_keys(df, key).keys if duplicate_keys is None else duplicate_keys
    )
    if not fits_broadcast(duplicate_keys):
        return df.limit(0), df
    return tuple(
        df.join(duplicate_keys, key, how).select(df.columns)
        for how in ("left_anti", "left_semi")
    )


def split_duplicates_and_nulls(
    df: DataFrame, key: str, duplicates: Repeats
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `df` like `split_duplicates`, returning rows with a null `key` as a third DataFrame.

    Duplicate and null-key rows are materialized in a single pass, unless they exceed one salt bucket per core. Beyond
    that, materializing costs more than rescanning and would overload the tasks that read the result.
    """
    spark = df.sparkSession
    has_key = col(key).isNotNull()
    unique_df, duplicate_df = split_duplicates(df.filter(has_key), key, duplicates.keys)
    if (
        not fits_broadcast(duplicates.keys)
        or duplicates.rows
        > get_rows_per_salt(spark) * spark.sparkContext.defaultParallelism
    ):
        return unique_df, duplicate_df, df.filter(~has_key)
    flagged_df = df.join(
        duplicates.keys.select(key, lit(True).alias("_is_repeated")), key, "left"
    )
    duplicate_or_null_df = materialize(
        flagged_df.filter(col("_is_repeated") | ~has_key).select(df.columns)
    )
    return (
        unique_df,
        duplicate_or_null_df.filter(has_key),
        duplicate_or_null_df.filter(~has_key),
    )


def compute_block_bounds(
    df: DataFrame, column: str, partition_expr: Column
) -> DataFrame:
    """Return the min and max of `column` per block and `partition_expr`, a low-cardinality expression of `column`.

    This small result covers the same partitions as `df` and yields the same ranges in `build_range_filter`.
    """
    value = col(column)
    block_bounds = (
        df.groupBy(partition_expr, _block_id(value))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    boundary_rows = [
        (bound,) for *_, low, high in block_bounds for bound in (low, high)
    ]
    return literal_table(
        df.sparkSession, boundary_rows, df.select(column).schema
    ).coalesce(1)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that covers every value of the integer `column` in `df`, including null if present.

    The predicate consists of a few ranges, which can be pushed down to skip data when scanning sorted files.
    """
    value = col(column)
    block_bounds = (
        df.groupBy(_block_id(value)).agg(F.min(value), F.max(value)).collect()
    )
    ranges = []
    for low, high in sorted(
        (low, high) for _, low, high in block_bounds if low is not None
    ):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])

    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda index: ranges[index - 1][1] - ranges[index][0]
    )
    starts = sorted([0, *indices_by_gap[: MAX_RANGES - 1]]) if ranges else []
    conditions = [
        value.between(ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, [*starts[1:], 0])
    ]
    if any(low is None for _, low, _ in block_bounds):
        conditions.append(value.isNull())
    return reduce(or_, conditions, lit(False))


def _block_id(value: Column) -> Column:
    return pmod(shiftright(value.cast("long"), _BLOCK_BITS), lit(_NUM_BLOCKS))
