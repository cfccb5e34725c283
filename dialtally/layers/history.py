"""Employee department history (SCD Type 2) and point-in-time sales attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dialtally.functions.numbers import sum_or_zero
from dialtally.functions.times import month_of
from dialtally.operators.running import MAX, MIN, with_running_aggregate
from dialtally.operators.skew import HotKeys


def employment_events(activity: DataFrame, updates: DataFrame) -> DataFrame:
    """Return initial states and changes as (`id`, `at`, `state`) events. Initial states have a null timestamp.

    `state` is a struct of `at`, `change_id`, `employed` and `area`, so later states compare greater.
    """
    initial_states = (
        activity.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(lit(True).alias("employed"), F.min("area").alias("area"))
    )
    is_employed = col("change_kind") != "delete"
    changes = updates.select(
        "id",
        col("changed_at").alias("at"),
        "change_id",
        is_employed.alias("employed"),
        when(is_employed, col("area")).alias("area"),
    )
    events = changes.unionByName(initial_states, allowMissingColumns=True)
    return events.select(
        "id", "at", struct("at", "change_id", "employed", "area").alias("state")
    )


def department_periods(activity: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each employee's contiguous periods in one area as [`valid_from`, `valid_to`) intervals.

    A null bound means the interval is unbounded on that side.
    """
    hot_keys = HotKeys(updates, ["id"])
    states = (
        employment_events(activity, updates)
        .groupBy("id", "at")
        .agg(F.max("state").alias("state"))
    )
    with_previous = with_running_aggregate(
        states, "before", MAX, col("state"), keys=["id"], along="at", hot=hot_keys
    )
    is_unchanged = col("state.employed").eqNullSafe(col("before.employed")) & col(
        "state.area"
    ).eqNullSafe(col("before.area"))
    changes = with_previous.filter(~is_unchanged).select(
        "id", "at", "state.employed", "state.area"
    )
    periods = with_running_aggregate(
        changes,
        "valid_to",
        MIN,
        col("at"),
        keys=["id"],
        along="at",
        descending=True,
        hot=hot_keys,
    )
    return periods.filter("employed").select(
        "id", "area", col("at").alias("valid_from"), "valid_to"
    )


def units_at_sale_time(
    sales: DataFrame, activity: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly sale counts and quantities by the seller's status and department at the time of sale.

    Implements an as-of join by unioning sales and changes into a per-employee timeline and forward-filling
    the latest state. This avoids the fan-out of joining each sale to multiple changes.
    """
    sale_events = sales.filter(col("sold_at").isNotNull()).select(
        col("caller_id").alias("id"),
        col("sold_at").alias("at"),
        lit(1).cast("long").alias("sales"),
        col("quantity").cast("long").alias("units"),
    )

    def aggregate_by_timestamp(events: DataFrame) -> DataFrame:
        return events.groupBy("id", "at").agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            F.max("state").alias("state"),
        )

    timeline = with_running_aggregate(
        sale_events.unionByName(
            employment_events(activity, updates), allowMissingColumns=True
        ),
        "seller",
        MAX,
        col("state"),
        keys=["id"],
        along="at",
        inclusive=True,
        hot=HotKeys(sale_events.select("id").union(updates.select("id")), ["id"]),
        merge_ties=aggregate_by_timestamp,
    )
    is_employed = col("seller.employed")
    status = (
        when(is_employed, "employed")
        .when(~is_employed, "departed")
        .otherwise("unknown")
    )
    return (
        timeline.filter(col("sales").isNotNull())
        .groupBy(
            month_of("at").alias("month"),
            status.alias("status"),
            col("seller.area").alias("area"),
        )
        .agg(
            F.sum("sales").alias("sale_count"),
            sum_or_zero("units").alias("total_quantity"),
        )
    )
