"""Reconciliation of each month's final sales with those reported at month-end close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lead, struct, when

from dialtally.functions.numbers import sum_or_zero
from dialtally.functions.times import month_of
from dialtally.operators.lookups import split_duplicates


def restate_months(sales: DataFrame) -> DataFrame:
    """Return the closed, late, corrected and final quantities per `month` and `country`.

    The closed quantity uses the latest version of each sale as of month end. A sale is late if no version of it
    had arrived by then. Any other change is a correction, which may also move a sale to another month or
    country. Rows with a null `id` or `sold_at` are excluded.
    """
    month = col("month")
    quantity = col("quantity")
    is_final = col("replaced_in").isNull()
    is_current_at_close = (col("received_in") <= month) & (
        is_final | (col("replaced_in") > month)
    )
    closed_qty = sum_or_zero(when(is_current_at_close, quantity))
    late_qty = sum_or_zero(
        when(is_final & (col("first_received_in") > month), quantity)
    )
    final_qty = sum_or_zero(when(is_final, quantity))
    return (
        _month_end_versions(sales.filter(col("id").isNotNull()))
        .withColumn("month", month_of("sold_at"))
        .filter(month.isNotNull() & (is_final | is_current_at_close))
        .groupBy("month", "country")
        .agg(
            closed_qty.alias("closed_quantity"),
            late_qty.alias("late_quantity"),
            (final_qty - closed_qty - late_qty).alias("corrected_quantity"),
            final_qty.alias("final_quantity"),
        )
    )


def _month_end_versions(sales: DataFrame) -> DataFrame:
    """Return each sale's latest version per `received_in` month, with the months of its first and next versions.

    Versions are pre-aggregated, so each window partition holds only one row per month, even for a hot key.
    """
    unique, duplicates = split_duplicates(
        sales.withColumn("received_in", month_of("received_at")), "id"
    )
    version = struct("received_at", *sales.drop("id", "received_at").columns)
    history_window = Window.partitionBy("id").orderBy("received_in")
    revised = (
        duplicates.groupBy("id", "received_in")
        .agg(F.max(version).alias("version"))
        .select("id", "received_in", "version.*")
        .withColumn("first_received_in", first("received_in").over(history_window))
        .withColumn("replaced_in", lead("received_in").over(history_window))
    )
    return revised.unionByName(
        unique.withColumn("first_received_in", col("received_in")),
        allowMissingColumns=True,
    )
