"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from dialtally.functions.literals import nested_literal
from dialtally.functions.numbers import is_finite, sum_or_zero
from dialtally.operators.employees import profiles_by_department
from dialtally.operators.skew import salted_join

# Table-wide sketches are pre-aggregated in this many shards, so that no single task merges them all.
SHARDS = 32

# With 2**14 registers, a HyperLogLog sketch has a standard error of 0.8%; summing 32 shards reduces it to 0.15%.
LOG2_REGISTERS = 14

# Each quantile sketch has a rank error of at most 0.1% and is summarized by 1,000 evenly spaced quantiles.
QUANTILE_ACCURACY = 1_000

# With this many counters, the error in a frequent item's count is at most 0.05% of the row count.
TRACKED_VALUES = 6_000


def key_uniqueness(df: DataFrame, key: str = "id") -> DataFrame:
    """Return one row with exact row and null key counts, and estimated distinct key and duplicate row counts."""
    key_hash = when(col(key).isNotNull(), xxhash64(key))
    shards = (
        df.select(key_hash.alias("hash"))
        .groupBy(pmod("hash", lit(SHARDS)))
        .agg(
            count("*").alias("rows"),
            count("hash").alias("keyed"),
            _approx_distinct_count(col("hash")).alias("keys"),
        )
    )
    row_count = sum_or_zero("rows")
    non_null_count = sum_or_zero("keyed")
    distinct_count = least(sum_or_zero("keys"), non_null_count)
    return shards.agg(
        row_count.alias("row_count"),
        (row_count - non_null_count).alias("null_ids"),
        distinct_count.alias("distinct_ids"),
        (non_null_count - distinct_count).alias("surplus_rows"),
    )


def customer_reach(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Estimate the number of distinct companies and contacts sold to, per department and country."""
    has_company = col("company").isNotNull()
    # Hash the names first so that the join shuffles only the hashes.
    hashed_sales = sales.filter(col("caller_id").isNotNull()).select(
        "caller_id",
        "country",
        when(has_company, xxhash64("company")).alias("company"),
        when(
            has_company & col("recipient").isNotNull(), xxhash64("company", "recipient")
        ).alias("contact"),
    )
    departments = activity.select(col("id").alias("caller_id"), "area").distinct()
    return (
        salted_join(hashed_sales, departments, ["caller_id"])
        .groupBy("area", "country")
        .agg(
            _approx_distinct_count(col("company")).alias("companies"),
            _approx_distinct_count(col("contact")).alias("contacts"),
        )
    )


def revenue_quantiles(
    activity: DataFrame,
    profile: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate sales amount percentiles for each department.

    Each amount is weighted by its id's activity row count, but sketches do not support weights. The weight is
    therefore decomposed into powers of two (nearly always just 1), with one sketch per power, and the sketch
    summaries are combined by weight.
    """
    bit_weights = transform(
        sequence(lit(0), length(F.bin("activity_rows")) - 1),
        lambda bit: col("activity_rows").bitwiseAND(F.pow(lit(2), bit).cast("long")),
    )
    quantiles = nested_literal(
        [step / QUANTILE_ACCURACY for step in range(1, QUANTILE_ACCURACY + 1)],
        "array<double>",
    )
    summaries = (
        profiles_by_department(activity, profile.filter(is_finite(col("sales_amount"))))
        .withColumn("weight", explode(array_remove(bit_weights, 0)))
        .groupBy("area", "weight")
        .agg(
            F.sum("weight").alias("rows"),
            percentile_approx("sales_amount", quantiles, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("area", "rows", explode("amounts").alias("sales_amount"))
    )
    # A department has at most 63 summaries, which bounds the window partition size.
    area_window = Window.partitionBy("area")
    cumulative_weight = F.sum("rows").over(area_window.orderBy("sales_amount"))
    cumulative_pct = 100.0 * cumulative_weight / F.sum("rows").over(area_window)
    return (
        summaries.withColumn("reached", cumulative_pct)
        .withColumn("percentile", explode(lit(list(percentiles))))
        .groupBy("area", "percentile")
        .agg(
            call_function("div", F.sum("rows"), lit(QUANTILE_ACCURACY)).alias(
                "employee_count"
            ),
            F.min(when(col("reached") >= col("percentile"), col("sales_amount"))).alias(
                "sales_amount"
            ),
        )
    )


def key_accounts(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return companies with at least `min_share` of the sales rows. May include some just below the threshold."""
    error_bound = 3 / TRACKED_VALUES
    if min_share <= 2 * error_bound:
        raise ValueError(
            f"Shares up to {2 * error_bound} are within the error of the sketch."
        )
    num_counters = lit(TRACKED_VALUES)
    sketch = call_function("approx_top_k_accumulate", col("company"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate",
        merged_sketch,
        lit(int(1 / (min_share - error_bound)) + 1),
    )
    # The sketch can only overestimate, and the final filter leaves a margin, so there are no false negatives.
    return (
        sales.filter(col("company").isNotNull())
        .withColumn("shard", spark_partition_id() % SHARDS)
        .groupBy("shard")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(
            lit(True)
        )  # Unlike a global aggregate, this has no group to merge when the input is empty.
        .agg(top_k.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(inline("frequent").alias("company", "sale_count"), "total_rows")
        .filter(col("sale_count") / col("total_rows") >= min_share - error_bound / 2)
    )


def _approx_distinct_count(hashes: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(hashes, LOG2_REGISTERS))
