"""Data quality issues in the employee tables, counted by the department responsible for fixing them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from dialtally.functions.addresses import is_standard
from dialtally.functions.numbers import sum_or_zero


def count_issues_by_department(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Count each department's activity rows by issue type, and compute the fraction with no issues."""
    calls_made = col("calls_made")
    calls_successful = col("calls_successful")
    is_negative = (calls_made < 0) | (calls_successful < 0)
    exceeds_calls_made = calls_successful > calls_made
    per_employee = activity.groupBy("id", "area").agg(
        count("*").alias("rows"),
        count_if(is_negative).alias("negative_calls"),
        count_if(exceeds_calls_made).alias("excess_successes"),
        count_if(is_negative | exceeds_calls_made).alias("bad_counters"),
    )
    has_profile_issue = (col("sales_amount") < 0) | ~is_standard(col("address"))
    profile_flags = profile.groupBy("id").agg(
        (count_if(has_profile_issue) > 0).alias("profile_is_bad")
    )

    # After aggregation, each id has at most one row per department, however many duplicates it had.
    n_rows = col("rows")
    id_is_bad = col("id_is_bad")
    profile_is_bad = col("profile_is_bad")
    n_clean_rows = when(~id_is_bad & ~profile_is_bad, n_rows - col("bad_counters"))
    return (
        per_employee.withColumn(
            "id_is_bad",
            col("id").isNull() | (F.sum(n_rows).over(Window.partitionBy("id")) > 1),
        )
        .join(profile_flags, "id", "left")
        .groupBy("area")
        .agg(
            F.sum(n_rows).alias("row_count"),
            sum_or_zero(when(id_is_bad, n_rows)).alias("bad_id"),
            F.sum("negative_calls").alias("negative_calls"),
            F.sum("excess_successes").alias("excess_successes"),
            sum_or_zero(when(profile_is_bad.isNull(), n_rows)).alias("no_profile"),
            sum_or_zero(when(profile_is_bad, n_rows)).alias("bad_profile"),
            (sum_or_zero(n_clean_rows) / F.sum(n_rows)).alias("clean_share"),
        )
    )
