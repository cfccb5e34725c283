"""Running aggregates over an ordered column, for groups of any size.

A window processes each group in one task. For hot keys, this module splits the ordering column into range buckets
of roughly equal size, applies the window within each bucket, and merges in the aggregate of the preceding buckets.
Lag and lead values, as-of lookups and exact ranks can all be expressed as running aggregates.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit
from pyspark.sql.types import TimestampNTZType

from dialtally.functions.times import epoch_seconds
from dialtally.operators.skew import NUM_SALTS_COL, HotKeys, null_safe_salted_join
from dialtally.workspace import materialize

# Caps the number of split points, and therefore the number of prefix aggregate rows per group.
MAX_RANGES = 20_000

_RANGE_COL = "_range"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregator: MergeableAggregate,
    value: Column,
    *,
    keys: Sequence[str],
    along: str,
    descending: bool = False,
    inclusive: bool = False,
    hot: HotKeys | None = None,
    merge_ties: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add `output_col`, the aggregate of `value` over the group's preceding rows, or null if there are none.

    Args:
        along: The numeric or timestamp column to order each group by. Nulls sort lowest.
        inclusive: Whether to include the current row and its ties. If false, ties must not occur.
        hot: Precomputed hot keys, if available.
        merge_ties: Combines tied rows of hot keys into one row, since ties can't be split across range buckets.
    """
    direction = desc if descending else asc

    def aggregate_over_window(*extra_keys: str) -> Column:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(direction(along))
        frame = (
            window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregator.aggregate(value).over(frame)

    hot = HotKeys(df, keys) if hot is None else hot
    if not hot:
        return df.withColumn(output_col, aggregate_over_window())

    regular_df, hot_df = hot.split(df)
    hot_df = hot_df.drop(NUM_SALTS_COL)
    hot_df = materialize(merge_ties(hot_df) if merge_ties else hot_df)
    bucketed_df = _with_range_bucket(hot_df, along, min(hot.slice_count, MAX_RANGES))

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(_RANGE_COL))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        bucketed_df.groupBy(*keys, _RANGE_COL)
        .agg(aggregator.aggregate(value).alias("_total"))
        .select(
            *keys,
            _RANGE_COL,
            aggregator.aggregate(col("_total")).over(prefix_window).alias("_carried"),
        )
    )
    hot_result = (
        null_safe_salted_join(
            bucketed_df, materialize(prefix_aggregates), [*keys, _RANGE_COL]
        )
        .withColumn(output_col, aggregate_over_window(_RANGE_COL))
        .withColumn(output_col, aggregator.merge(col("_carried"), col(output_col)))
        .drop(_RANGE_COL, "_carried")
    )
    return regular_df.withColumn(output_col, aggregate_over_window()).unionByName(
        hot_result
    )


def _with_range_bucket(df: DataFrame, along: str, num_buckets: int) -> DataFrame:
    """Assign rows to about `num_buckets` similarly sized quantile buckets of `along`, numbered in ascending order."""
    is_timestamp = isinstance(df.schema[along].dataType, TimestampNTZType)
    sort_key = epoch_seconds(col(along)) if is_timestamp else col(along).cast("double")
    keyed_df = df.withColumn("_place", coalesce(sort_key, lit(-math.inf)))
    quantiles = keyed_df.approxQuantile(
        "_place", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    split_points = sorted({0.0, *filter(math.isfinite, quantiles)})
    # NaN gets its own bucket after the last one, matching Spark's sort order.
    bucketizer = Bucketizer(
        splits=[-math.inf, *split_points, math.inf],
        inputCol="_place",
        outputCol=_RANGE_COL,
        handleInvalid="keep",
    )
    return (
        bucketizer.transform(keyed_df)
        .withColumn(_RANGE_COL, col(_RANGE_COL).cast("int"))
        .drop("_place")
    )
