"""Per-product quantity limits, computed by iterative sigma clipping."""

import math
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pandas_udf, when

from dialtally.operators.unions import union_all
from dialtally.workspace import materialize


def compute_quantity_limits(sales: DataFrame, deviations: int = 4) -> DataFrame:
    """Return statistics of each product's positive quantities after iteratively removing outliers.

    An outlier is more than `deviations` standard deviations from the mean. Sales are scanned once to build a
    histogram. Each iteration aggregates the histogram within the current bounds, skipping converged products.
    """
    quantity = col("quantity")
    row_count = col("rows")
    histogram = materialize(
        sales.where(col("product_sold").isNotNull() & (quantity > 0))
        .groupBy("product_sold", "quantity")
        .agg(F.count("*").alias("rows"))
    )
    is_kept = col("is_kept")
    is_converged = (col("min_quantity") >= col("low")) & (
        col("max_quantity") <= col("high")
    )
    units = when(is_kept, row_count.cast("decimal(18, 0)") * quantity)

    pending = histogram.withColumn("is_kept", lit(True))
    converged_dfs = []
    for iteration in count():
        moments = pending.groupBy("product_sold").agg(
            F.sum(when(is_kept, row_count)).alias("kept_count"),
            F.sum(when(is_kept, 0).otherwise(row_count)).alias("outlier_count"),
            F.min(when(is_kept, quantity)).alias("min_quantity"),
            F.max(when(is_kept, quantity)).alias("max_quantity"),
            F.sum(units).alias("total"),
            F.sum(units * quantity).alias("squares"),
        )
        stats = materialize(
            moments.withColumn("limits", _limits(deviations)).select(
                *moments.columns, "limits.*"
            )
        )
        converged_dfs.append(
            stats.where(is_converged).withColumn("rounds", lit(iteration))
        )
        # Bounds only tighten, so a removed outlier is never included again.
        next_bounds = stats.where(~is_converged).select(
            "product_sold",
            greatest("low", "min_quantity").alias("low"),
            least("high", "max_quantity").alias("high"),
        )
        if next_bounds.isEmpty():
            break
        pending = histogram.join(next_bounds, "product_sold").withColumn(
            "is_kept", quantity.between(col("low"), col("high"))
        )

    mean = (col("total").cast("double") / col("kept_count")).alias("mean_quantity")
    return union_all(converged_dfs).select(
        "product_sold",
        "kept_count",
        "outlier_count",
        "min_quantity",
        "max_quantity",
        mean,
        "rounds",
    )


def _limits(deviations: int) -> Column:
    """Return the lowest and highest integers within `deviations` sample standard deviations of the mean.

    Uses Python's arbitrary-precision integers instead of doubles so that a quantity exactly on a bound is kept.
    """

    def compute_bounds(n: int, total: int, sum_squares: int) -> tuple[int, int]:
        # x is within bounds if (n x - total)^2 <= deviations^2 n (n sum_squares - total^2) / (n - 1).
        margin = math.isqrt(
            deviations**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
        )
        return -((margin - total) // n), (total + margin) // n

    @pandas_udf("low long, high long")
    def bounds_udf(*moments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [compute_bounds(*map(int, row)) for row in zip(*moments)],
            columns=["low", "high"],
        )

    return bounds_udf("kept_count", "total", "squares")
