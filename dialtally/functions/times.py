"""Date and time helpers for `timestamp_ntz` columns, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def timestamp_literal(iso_string: str) -> Column:
    """Build a `timestamp_ntz` literal from an ISO date or datetime string."""
    return lit(iso_string).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(column), "month")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal("1970-01-01"))
        .cast("decimal(20, 6)")
        .cast("double")
    )


def period_conditions(column: str, cutoffs: Sequence[str]) -> list[Column]:
    """Return a predicate per half-open interval defined by ascending `cutoffs`. The first and last are unbounded."""
    timestamp = col(column)
    lower_bounds = [
        lit(True),
        *(timestamp >= timestamp_literal(cutoff) for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(timestamp < timestamp_literal(cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
