"""Dataset-level monitoring for missing sales and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lead,
    lit,
    shiftright,
    struct,
    try_subtract,
)

from dialtally.functions.times import month_of
from dialtally.operators import bitmaps
from dialtally.operators.unions import union_all
from dialtally.workspace import materialize

# Search for gaps within blocks of 2**21 ids, then across groups of 2**21 blocks, and so on up to the sign bit.
_BLOCK_BITS = (21, 42, 63)


def find_id_gaps(table: DataFrame, key: str = "id") -> DataFrame:
    """Find all ranges of missing ids between the table's minimum and maximum key.

    Each level passes only the min and max of each block to the next, so a window partition never exceeds one block.
    """
    id_ranges = materialize(bitmaps.extract_runs(bitmaps.pack_bitmaps(table, key)))
    boundary_pairs = []
    for bits in _BLOCK_BITS:
        block_id = shiftright("first", bits)
        boundary_pairs.append(
            id_ranges.select(
                "last",
                lead("first").over(Window.partitionBy(block_id).orderBy("first")),
            )
        )
        id_ranges = id_ranges.groupBy(block_id).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    boundary_pairs.append(
        id_ranges.agg(F.min("last"), F.max("first"))
    )  # Gap between negative and non-negative ids.

    previous_id = col("before")
    next_id = col("after")
    return (
        union_all(pairs.toDF("before", "after") for pairs in boundary_pairs)
        .filter(previous_id < try_subtract(next_id, lit(1)))
        .select(
            (previous_id + 1).alias("first_missing"),
            (next_id - 1).alias("last_missing"),
        )
    )


def compute_monthly_drift(
    sales: DataFrame, columns: Sequence[str] = ("country", "product_sold")
) -> DataFrame:
    """Compute each string column's month-over-month drift and the value whose share changed most (`moved_most`).

    `drift` is the total variation distance between the two months' distributions, from 0 to 1.
    Null counts as a value, so a column that stops being populated is also detected.
    """
    group_keys = ["column_name", "month"]
    counts = materialize(
        sales.filter(col("sold_at").isNotNull())
        .withColumn("month", month_of("sold_at"))
        .unpivot("month", list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("sales"))
    )
    totals = materialize(counts.groupBy(*group_keys).agg(F.sum("sales").alias("total")))
    shares = counts.join(totals, group_keys).select(
        *group_keys, "value", (col("sales") / col("total")).alias("share")
    )
    previous_shares = shares.withColumn(
        "month", add_months("month", 1)
    ).withColumnRenamed("share", "previous")

    share_change = coalesce("share", lit(0.0)) - coalesce("previous", lit(0.0))
    largest_change = F.min(
        struct(-F.abs(share_change), "value", share_change.alias("change"))
    )
    return (
        shares.unionByName(previous_shares, allowMissingColumns=True)
        .groupBy(*group_keys, "value")
        .agg(F.max("share").alias("share"), F.max("previous").alias("previous"))
        .groupBy(*group_keys)
        .agg(
            (F.sum(F.abs(share_change)) / 2).alias("drift"),
            largest_change["value"].alias("moved_most"),
            largest_change["change"].alias("share_change"),
            ((count("share") > 0) & (count("previous") > 0)).alias("is_comparable"),
        )
        .filter("is_comparable")
        .drop("is_comparable")
    )
