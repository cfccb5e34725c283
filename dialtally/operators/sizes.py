"""Size estimates and query plan checks that don't trigger a Spark job."""

import re

from pyspark.sql import DataFrame

# Minimum input size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `df.explain("cost")`, which Spark derives from the input files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`, so that a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_shuffled(df: DataFrame) -> bool:
    """Return whether the plan of `df` contains a shuffle, which makes row order within a partition nondeterministic."""
    return bool(
        re.search(r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString())
    )


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced for small tables because Spark doesn't coalesce cached partitions."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, 1 + estimate_size_bytes(df) // _MIN_BYTES_PER_TASK)
