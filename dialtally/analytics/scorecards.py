"""Employee performance scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, struct

from dialtally.concurrency import run_concurrently
from dialtally.functions.numbers import success_rate
from dialtally.operators.employees import totals_per_caller
from dialtally.operators.running import SUM, with_running_aggregate
from dialtally.workspace import materialize


def employee_scorecards(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each employee's success rate, sales, customer count, and department and company-wide revenue ranks.

    The three lookups are materialized before joining, so Spark can broadcast the small ones and otherwise split
    join partitions that are skewed on an id or sales amount.
    """

    def build_scorecards_and_ranks() -> tuple[DataFrame, DataFrame]:
        rate = success_rate().alias("success_rate")
        scorecards = materialize(
            employees.select("id", "area", "name", "sales_amount", rate)
        )
        return scorecards, materialize(revenue_ranks(scorecards))

    (scorecards, ranks), sales_metrics = run_concurrently(
        employees.sparkSession,
        build_scorecards_and_ranks,
        lambda: materialize(sales_reach(sales)),
    )
    company_wide = col("company_wide")
    area_key = struct("area").alias(
        "department"
    )  # A struct key makes the join null-safe on area.
    company_ranks = ranks.filter(company_wide).select(
        "sales_amount", col("rank").alias("company_rank")
    )
    area_ranks = ranks.filter(~company_wide).select(
        area_key, "sales_amount", col("rank").alias("area_rank")
    )
    metric_cols = ["sale_count", "total_quantity", "company_count"]
    return (
        scorecards.select("*", area_key)
        .join(sales_metrics.withColumnRenamed("caller_id", "id"), "id", "left")
        .join(area_ranks, ["department", "sales_amount"], "left")
        .join(company_ranks, "sales_amount", "left")
        .fillna(0, metric_cols)
        .select(*scorecards.columns, *metric_cols, "area_rank", "company_rank")
    )


def sales_reach(sales: DataFrame) -> DataFrame:
    """Return the sale count, units sold and distinct company count per caller."""
    return (
        totals_per_caller(sales.filter(col("caller_id").isNotNull()), ["company"])
        .groupBy("caller_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("total_quantity").alias("total_quantity"),
            count("company").alias("company_count"),
        )
    )


def revenue_ranks(employees: DataFrame) -> DataFrame:
    """Return the `rank` of each sales amount, both within each area and `company_wide`.

    The rank is one plus the running count of employees with higher amounts. Unlike a ranking window, this
    avoids shuffling all employees into a single partition.
    """
    amount_counts = (
        employees.filter(col("sales_amount").isNotNull())
        .groupingSets(
            [["sales_amount", "area"], ["sales_amount"]], "sales_amount", "area"
        )
        .agg((grouping("area") == 1).alias("company_wide"), count("*").alias("tied"))
    )
    running_counts = with_running_aggregate(
        materialize(amount_counts),
        "ahead",
        SUM,
        col("tied"),
        keys=["company_wide", "area"],
        along="sales_amount",
        descending=True,
    )
    rank = coalesce("ahead", lit(0)) + 1
    return running_counts.select(
        "company_wide", "area", "sales_amount", rank.alias("rank")
    )
