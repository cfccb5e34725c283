"""Rates, percentages and totals that behave the same with ANSI mode on and off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    max_by,
    try_divide,
)


def success_rate() -> Column:
    """Return the ratio of an employee's successful calls to calls made, or null if no calls were made."""
    return try_divide("calls_successful", "calls_made")


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage, such as '81.82%' or '1,250.00%', rounding half to even."""
    return concat(format_number(ratio * 100, 2), lit("%"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def hash_with_max_score(hash_column: str, score: Column) -> Column:
    """Return the 64-bit hash from the group's row with the highest `score`, which must be integer-valued.

    Ties are broken by a fraction derived from the hash. Comparing structs instead would make Spark sort all rows.
    """
    return max_by(hash_column, score + col(hash_column) / 2.0**65)
