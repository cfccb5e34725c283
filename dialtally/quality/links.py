"""Check referential integrity across the three datasets, and measure row loss and fan-out in report joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from dialtally.functions.numbers import sum_or_zero
from dialtally.operators.employees import totals_per_caller
from dialtally.schemas import ACTIVITY, PROFILE


def count_rows_per_employee(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Count `activity_rows` and `profile_rows` for each non-null id in either table."""
    ids = activity.select("id", lit(True).alias("is_activity")).union(
        profile.select("id", lit(False))
    )
    return (
        ids.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count_if(col("is_activity")).alias("activity_rows"),
            count_if(~col("is_activity")).alias("profile_rows"),
        )
    )


def find_unpaired_employees(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Find ids that don't have exactly one row in each employee table."""
    activity_rows = col("activity_rows")
    profile_rows = col("profile_rows")
    problem = (
        when(activity_rows == 0, "no_activity")
        .when(profile_rows == 0, "no_profile")
        .otherwise("repeated")
    )
    return (
        count_rows_per_employee(activity, profile)
        .withColumns({"joined_rows": activity_rows * profile_rows, "problem": problem})
        .filter(col("joined_rows") != 1)
    )


def find_orphan_callers(
    sales: DataFrame, activity: DataFrame, profile: DataFrame
) -> DataFrame:
    """Find callers missing from at least one employee table, with their sales totals and time range."""
    caller_totals = sales.groupBy("caller_id").agg(
        count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    return (
        _with_employee_row_counts(caller_totals, activity, profile)
        .select(
            "caller_id",
            (col("activity_rows") > 0).alias("in_activity"),
            (col("profile_rows") > 0).alias("in_profile"),
            *caller_totals.columns[1:],
        )
        .filter(~col("in_activity") | ~col("in_profile"))
    )


def measure_join_impact(
    sales: DataFrame, activity: DataFrame, profile: DataFrame
) -> DataFrame:
    """Reconcile source and reported quantities per country and employee table, showing join loss and fan-out."""
    sale_count = col("sale_count")
    quantity = col("total_quantity")

    def reconcile(lookup_name: str, match_count: Column) -> Column:
        extra_matches = greatest(match_count - 1, lit(0))
        return struct(
            lit(lookup_name).alias("lookup"),
            col("country"),
            sum_or_zero(quantity).alias("source_quantity"),
            sum_or_zero(when(match_count == 0, sale_count)).alias("lost_rows"),
            sum_or_zero(when(match_count == 0, quantity)).alias("lost_quantity"),
            sum_or_zero(sale_count * extra_matches).alias("added_rows"),
            sum_or_zero(quantity * extra_matches).alias("added_quantity"),
            sum_or_zero(quantity * match_count).alias("reported_quantity"),
        )

    lookup_metrics = array(
        reconcile(ACTIVITY, col("activity_rows")),
        reconcile(PROFILE, col("profile_rows")),
    )
    caller_totals = _with_employee_row_counts(
        totals_per_caller(sales, ["country"]), activity, profile
    )
    return (
        caller_totals.groupBy("country")
        .agg(lookup_metrics.alias("lookups"))
        .select(inline("lookups"))
    )


def _with_employee_row_counts(
    caller_totals: DataFrame, activity: DataFrame, profile: DataFrame
) -> DataFrame:
    counts = count_rows_per_employee(activity, profile).withColumnRenamed(
        "id", "caller_id"
    )
    return caller_totals.join(counts, "caller_id", "left").fillna(
        0, ["activity_rows", "profile_rows"]
    )
