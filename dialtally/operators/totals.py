"""Incremental aggregation of totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_totals(
    totals: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum two tables of totals by `keys`. A total stays null until it receives a non-null value."""
    sums = [
        F.sum(column).alias(column) for column in totals.columns if column not in keys
    ]
    return totals.unionByName(increment).groupBy(*keys).agg(*sums)
