"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name.

    The unions form a balanced tree rather than a chain, because Spark re-analyses the plan at every step.
    """
    tables = list(tables)
    if len(tables) <= 1:
        return tables[0]
    midpoint = len(tables) // 2
    return union_all(tables[:midpoint]).unionByName(union_all(tables[midpoint:]))


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the named tables, prepending a `label_col` column with the name of each row's source table."""
    return union_all(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )
