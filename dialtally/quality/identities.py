"""Detect duplicate ids and names shared by multiple ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from dialtally.functions.text import concat_matching_labels
from dialtally.operators.employees import totals_per_caller
from dialtally.operators.skew import salted_join
from dialtally.workspace import materialize


def summarize_duplicate_keys(table: DataFrame, key: str = "id") -> DataFrame:
    """Return each duplicate key's total and distinct row counts and differing columns (none for exact duplicates).

    Duplicates are detected from the key column alone, so only their rows need a full comparison.
    """
    keyed_rows = table.filter(col(key).isNotNull())
    duplicate_keys = materialize(
        keyed_rows.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    distinct_rows = (
        salted_join(keyed_rows, duplicate_keys, [key], "left_semi")
        .groupBy(*table.columns)
        .agg(count("*").alias("_copies"))
    )
    return distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        concat_matching_labels(
            {column: _has_multiple_values(column) for column in table.drop(key).columns}
        ).alias("differing_columns"),
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value in `column`, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def find_shared_names(profile: DataFrame, sales: DataFrame) -> DataFrame:
    """Find names shared by multiple employees, with their combined and highest individual quantity sold."""
    employees = (
        profile.filter(col("id").isNotNull())
        .select(col("id").alias("caller_id"), "name")
        .distinct()
    )
    quantity = coalesce("total_quantity", lit(0))
    return (
        salted_join(employees, totals_per_caller(sales), ["caller_id"], "left")
        .groupBy("name")
        .agg(
            count("*").alias("employee_count"),
            F.sum(quantity).alias("total_quantity"),
            F.max(quantity).alias("best_single_quantity"),
        )
        .filter(col("employee_count") > 1)
    )
