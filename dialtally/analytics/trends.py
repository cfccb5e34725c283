"""Dashboard aggregates: a sales cube, monthly trends and product mix by age band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    grouping,
    lag,
    try_divide,
    when,
    year,
)

from dialtally.functions.times import month_of
from dialtally.operators.employees import aggregate_sales_by
from dialtally.workspace import materialize

PLAUSIBLE_AGES = (1, 120)


def dashboard_totals(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a cube of sale count, units sold and distinct sellers over country, area and product.

    `level` is a bitmask of the rolled-up columns: 4 for country, 2 for area and 1 for product.

    Both sides of the join are pre-aggregated per caller. Each caller then has exactly one row in each of their cube
    cells, so the row count equals the distinct seller count, and sales expand to four grouping sets instead of eight.
    """
    caller_totals = (
        sales.filter(col("caller_id").isNotNull())
        .groupingSets(
            [
                ["caller_id", *dims]
                for dims in (
                    ["country", "product_sold"],
                    ["country"],
                    ["product_sold"],
                    [],
                )
            ],
            "caller_id",
            "country",
            "product_sold",
        )
        .agg(
            (grouping("country") * 4 + grouping("product_sold")).alias("sales_level"),
            count("*").alias("sale_count"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    caller_areas = (
        activity.select(col("id").alias("caller_id"), "area")
        .groupingSets([["caller_id", "area"], ["caller_id"]], "caller_id", "area")
        .agg((grouping("area") * 2).alias("area_level"), count("*").alias("copies"))
    )
    level = (col("sales_level") + col("area_level")).cast("int").alias("level")
    return (
        caller_totals.join(caller_areas, "caller_id")
        .groupBy(level, "country", "area", "product_sold")
        .agg(
            F.sum(col("sale_count") * col("copies")).alias("sale_count"),
            F.sum(col("total_quantity") * col("copies")).alias("total_quantity"),
            count("*").alias("seller_count"),
        )
    )


def monthly_trend(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each department's monthly units sold, month-over-month growth and year-to-date total."""
    dated_sales = sales.filter(col("sold_at").isNotNull()).withColumn(
        "month", month_of("sold_at")
    )
    total = col("total_quantity")
    totals = (
        aggregate_sales_by(dated_sales, activity, "area", ["month"])
        .select("area", "month", total)
        .fillna(0)
    )

    area_window = Window.partitionBy("area").orderBy("month")
    prev_total = when(
        lag("month").over(area_window) == add_months("month", -1),
        lag(total).over(area_window),
    )
    ytd_window = Window.partitionBy("area", year("month")).orderBy("month")
    return totals.withColumn("previous_quantity", prev_total).withColumns(
        {
            "growth": try_divide(total - col("previous_quantity"), "previous_quantity"),
            "year_to_date": F.sum(total).over(ytd_window),
        }
    )


def product_mix_by_age(sales: DataFrame) -> DataFrame:
    """Return each product's `share` of units sold per age band, and its `lift` relative to its overall share."""
    age = col("age")
    age_band = when(age.between(*PLAUSIBLE_AGES), age - age % 10).alias("age_band")
    totals = materialize(
        sales.filter(col("product_sold").isNotNull() & (col("quantity") > 0))
        .groupBy(age_band, "product_sold")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    units = F.sum("total_quantity")
    overall_share = units.over(Window.partitionBy("product_sold")) / col("all_units")
    return (
        totals.withColumn("all_units", totals.agg(units).scalar())
        .withColumn(
            "share", col("total_quantity") / units.over(Window.partitionBy("age_band"))
        )
        .withColumn("lift", col("share") / overall_share)
        .drop("all_units")
    )
