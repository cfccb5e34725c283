"""Top-N selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from dialtally.operators.skew import (
    SALT_COL,
    NUM_SALTS_COL,
    HotKeys,
    get_rows_per_salt,
    with_salt,
)

Order = Sequence[Column | str]


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the rows ranked `n` or better in each group, with their `rank`. Ties share a rank and are all kept.

    Because the rank is compared with a literal, Spark applies a window group limit in each task before the
    shuffle, so even a very large group shuffles only its candidate rows.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows per group, with their `position`. Prunes before the shuffle, like `top_n_with_ties`."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_first_flag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    flag_col: str,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` that is true for exactly one row per key: the first according to `order_by`.

    If `max_rows_per_key` is given and is low enough to rule out hot keys, the hot key detection pass is skipped.
    """

    def is_first(*extra_keys: Column | str) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order_by))
            == 1
        )

    may_be_hot = max_rows_per_key is None or max_rows_per_key > get_rows_per_salt(
        df.sparkSession
    )
    hot = HotKeys(df if may_be_hot else df.limit(0), keys)
    if not hot:
        return df.withColumn(flag_col, is_first())

    # Rank hot keys in two stages: find the first row per salt bucket, then compare only those rows in one task.
    regular_df, hot_df = hot.split(df)
    salted_df = with_salt(hot_df).withColumn(flag_col, is_first(SALT_COL))
    regrouped_df = salted_df.withColumn(
        SALT_COL, when(col(flag_col), -1).otherwise(col(SALT_COL))
    )
    flagged_df = regrouped_df.withColumn(
        flag_col, col(flag_col) & is_first(SALT_COL)
    ).drop(SALT_COL, NUM_SALTS_COL)
    return regular_df.withColumn(flag_col, is_first()).unionByName(flagged_df)
