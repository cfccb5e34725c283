"""Seller strength: order size relative to the baseline of the seller's markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from dialtally.operators.sizes import choose_partition_count
from dialtally.operators.skew import HotKeys, salted_join
from dialtally.workspace import cached, materialize

MARKET_KEYS = ["country", "product_sold"]


def fit_seller_strength(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit each caller's `strength` in the model "quantity = seller strength * market level".

    Levels and strengths are updated alternately, starting from strengths of 1. Sales are aggregated to one row
    per seller and market and stay partitioned by seller. As long as the levels are small enough for Spark to
    broadcast, each iteration therefore shuffles only partial sums per market.
    """
    if num_iterations < 1:
        raise ValueError("The model needs at least one pass.")
    seller_window = Window.partitionBy(
        "caller_id"
    )  # One row per market, regardless of the seller's sales volume.
    by_seller = _aggregate_by_seller_market(sales).repartition(
        choose_partition_count(sales), "caller_id"
    )
    expected_units = F.sum(col("sales") * col("level"))

    with cached(
        by_seller.withColumn("total_quantity", F.sum("units").over(seller_window))
    ) as seller_markets:
        hot_markets = HotKeys(seller_markets, ["market"])
        fitted = seller_markets.withColumn("strength", lit(1.0))
        for _ in range(num_iterations):
            level = F.sum("units") / F.sum(col("sales") * col("strength"))
            levels = materialize(fitted.groupBy("market").agg(level.alias("level")))
            with_level = salted_join(
                seller_markets, levels, ["market"], hot=hot_markets
            )
            fitted = with_level.withColumn(
                "strength", col("total_quantity") / expected_units.over(seller_window)
            )
        return materialize(
            with_level.groupBy("caller_id").agg(
                F.sum("sales").alias("sale_count"),
                F.sum("units").alias("total_quantity"),
                (F.sum("units") / expected_units).alias("strength"),
            )
        )


def _aggregate_by_seller_market(sales: DataFrame) -> DataFrame:
    """Aggregate `sales` and `units` per seller and `market`.

    `market` is a numeric surrogate key, which avoids carrying two string columns through every iteration.
    """
    valid_sales = sales.dropna(subset=["caller_id", *MARKET_KEYS]).filter(
        col("quantity") > 0
    )
    markets = materialize(
        valid_sales.select(MARKET_KEYS)
        .distinct()
        .withColumn("market", monotonically_increasing_id())
    )
    return (
        valid_sales.join(markets, MARKET_KEYS)
        .groupBy("caller_id", "market")
        .agg(count("*").alias("sales"), F.sum("quantity").alias("units"))
    )
