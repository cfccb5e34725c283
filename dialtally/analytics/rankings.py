"""Rankings by department, country and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, nth_value, struct, try_divide

from dialtally.functions.times import month_of
from dialtally.operators.employees import (
    profiles_by_department,
    aggregate_sales_by,
    totals_per_caller,
)
from dialtally.operators.ranking import top_n_with_ties, top_n_per_group
from dialtally.plans.reports import profile_order, rank_performers, seller_order
from dialtally.workspace import materialize


def bonus_winners(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Return the employees with the highest revenue among each department's top performers."""
    candidates = (
        rank_performers(activity, profile)
        .filter(col("sales_amount").isNotNull())
        .select(
            "area",
            "id",
            "name",
            "success_rate",
            "sales_amount",
            col("rank").alias("performance_rank"),
        )
    )
    top_by_revenue = top_n_with_ties(candidates, ["area"], [desc("sales_amount")], 1)
    winners = materialize(
        top_by_revenue.drop("rank").withColumnRenamed("performance_rank", "rank")
    )
    max_sales_amount = winners.agg(F.max("sales_amount")).scalar()
    return winners.withColumn("overall_winner", col("sales_amount") == max_sales_amount)


def top_sellers_per_department(
    activity: DataFrame, profile: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` sellers in each department.

    Both tables are pruned to their top candidates before the join, so each department produces at most `top_n`
    squared rows, even with heavily duplicated ids.
    """
    join_key = struct("id", "area")  # A struct key makes the join null-safe on area.
    top_profiles = top_n_per_group(
        profiles_by_department(activity, profile), ["area"], profile_order(), top_n
    )
    candidates = materialize(
        top_profiles.select(join_key.alias("member"), *profile.drop("id").columns)
    )
    matched_activity = activity.withColumn("member", join_key).join(
        candidates, "member", "left_semi"
    )
    top_activity = top_n_per_group(
        matched_activity, ["member"], ["calls_made", "calls_successful"], top_n
    )
    top_sellers = top_n_per_group(
        top_activity.join(candidates, "member"), ["area"], seller_order(), top_n
    )
    return top_sellers.select(
        "area", "position", *activity.drop("area").columns, *profile.drop("id").columns
    )


def top_products_per_country(
    sales: DataFrame, activity: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the best-selling products per country and department, with their `share` of the group's units."""
    group_keys = ["country", "area"]
    totals = aggregate_sales_by(sales, activity, "area", ["country", "product_sold"])
    # The window runs over one aggregated row per product rather than the raw sales.
    share = try_divide(
        "total_quantity", F.sum("total_quantity").over(Window.partitionBy(*group_keys))
    )
    ranked = top_n_with_ties(
        totals.withColumn("share", share), group_keys, [desc("total_quantity")], top_n
    )
    return ranked.select(*group_keys, "product_sold", "total_quantity", "rank", "share")


def monthly_leaders(sales: DataFrame, profile: DataFrame) -> DataFrame:
    """Return the employees (by id) with the most units per country and month, and their `margin` over second place."""
    dated_sales = sales.dropna(subset=["sold_at", "quantity"]).withColumn(
        "month", month_of("sold_at")
    )
    names = profile.groupBy(col("id").alias("caller_id")).agg(
        F.min("name").alias("name")
    )
    keys = ["country", "month"]
    order_by = [desc("total_quantity")]
    top_two = top_n_with_ties(
        totals_per_caller(dated_sales, keys).join(names, "caller_id"), keys, order_by, 2
    )

    unbounded_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    margin = col("total_quantity") - nth_value("total_quantity", 2).over(
        unbounded_window
    )
    leaders = top_two.withColumn("margin", margin).filter(col("rank") == 1)
    return leaders.select(*keys, "caller_id", "name", "total_quantity", "margin")
