"""Joins and aggregations across the employee and sales tables.

Employee ids are not guaranteed to be unique. Reports follow inner join semantics: null and unmatched ids
are dropped, and a duplicate id counts once per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dialtally.operators.sizes import fits_broadcast
from dialtally.operators.skew import many_to_many_join

_UNITS = "_units_per_caller"


def join_employees(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Join call activity to profiles on employee id, spreading heavily duplicated ids across tasks."""
    return many_to_many_join(activity, profile, "id")


def profiles_by_department(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each profile once per `area` its id appears in, with the matching row count as `activity_rows`."""
    return profile.join(
        activity.groupBy("id", "area").agg(count("*").alias("activity_rows")), "id"
    )


def distinct_caller_ids(employees: DataFrame, flag_col: str) -> DataFrame:
    """Return distinct non-null employee ids as `caller_id`, with `flag_col` set to true to mark outer join matches."""
    ids = employees.select(col("id").alias("caller_id")).dropna().distinct()
    return ids.withColumn(flag_col, lit(True))


def totals_per_caller(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate `sale_count` and `total_quantity` by caller and `keys`.

    Pre-aggregating before a join limits skew, since even the busiest caller contributes only a few rows.
    """
    return sales.groupBy("caller_id", *keys).agg(
        count("*").alias("sale_count"), F.sum("quantity").alias("total_quantity")
    )


def units_per_caller(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate units by caller and `keys` for `aggregate_sales_by`. Results for sales subsets can be unioned."""
    return totals_per_caller(sales, keys).select(
        "caller_id", *keys, col("total_quantity").alias(_UNITS)
    )


def roll_up_caller_totals(
    caller_totals: DataFrame, employees: DataFrame, attribute: str, keys: Sequence[str]
) -> DataFrame:
    """Roll up the output of `totals_per_caller` by `keys` and a caller `attribute`, such as area or name."""
    metrics = [
        metric
        for metric in ("sale_count", "total_quantity")
        if metric in caller_totals.columns
    ]
    return (
        caller_totals.join(caller_weights(employees, attribute), "caller_id")
        .groupBy(attribute, *keys)
        .agg(*(F.sum(col(metric) * col("copies")).alias(metric) for metric in metrics))
    )


def caller_weights(employees: DataFrame, attribute: str) -> DataFrame:
    """Count rows per caller and attribute as `copies`, so that duplicates weight the totals without join fan-out."""
    return employees.groupBy(col("id").alias("caller_id"), attribute).agg(
        count("*").alias("copies")
    )


def aggregate_sales_by(
    sales: DataFrame, employees: DataFrame, attribute: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate `sale_count` and `total_quantity` by the sales columns `keys` and a caller `attribute`.

    If the employee lookup can be broadcast, it is joined during the scan. Otherwise sales are pre-aggregated per
    caller. The output of `units_per_caller` can be passed as `sales` when only `total_quantity` is needed.
    """
    if _UNITS in sales.columns:
        return roll_up_caller_totals(
            sales.withColumnRenamed(_UNITS, "total_quantity"),
            employees,
            attribute,
            keys,
        )
    if fits_broadcast(caller_weights(employees, attribute)):
        totals = sales.withColumns(
            {"sale_count": lit(1), "total_quantity": col("quantity")}
        )
    else:
        totals = totals_per_caller(sales, keys)
    return roll_up_caller_totals(
        totals.select("caller_id", *keys, "sale_count", "total_quantity"),
        employees,
        attribute,
        keys,
    )
