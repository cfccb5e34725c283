"""Regression and clustering models of employee call activity and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    ln,
    log1p,
    regr_slope,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from dialtally.functions.numbers import is_finite, success_rate
from dialtally.workspace import materialize

# Minimum department size for a meaningful regression.
MIN_EMPLOYEES_TO_FIT = 10

# If calls explain all but this fraction of the variance of successes, the residual is treated as rounding error.
COLLINEARITY = 1e-12


def filter_valid_employees(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Return employees with exactly one row in each table, at least one call, and valid call counts and revenue."""

    def exclude_duplicate_ids(df: DataFrame, *columns: str) -> DataFrame:
        per_id = df.groupBy("id").agg(
            count("*").alias("rows"), *(F.max(name).alias(name) for name in columns)
        )
        return per_id.filter(col("rows") == 1).drop("rows")

    calls_made = col("calls_made")
    amount = col("sales_amount")
    calls = exclude_duplicate_ids(activity, "area", "calls_made", "calls_successful")
    return calls.join(exclude_duplicate_ids(profile, "sales_amount"), "id").filter(
        (calls_made > 0)
        & col("calls_successful").between(0, calls_made)
        & (amount >= 0)
        & is_finite(amount)
    )


def predict_revenue(employees: DataFrame) -> DataFrame:
    """Predict revenue for the output of `filter_valid_employees` with a least-squares fit per department.

    The predictors are calls made and successful calls. All departments are fitted in one aggregation: revenue is
    regressed on calls, then on the residual of successes given calls. A redundant predictor gets a zero
    coefficient, so constant and collinear predictors need no special handling.
    """
    employees = materialize(employees).withColumn("department", struct("area"))
    calls = "calls_made"
    successes = "calls_successful"
    amount = "sales_amount"
    moments = employees.groupBy("department").agg(
        count("*").alias("size"),
        *(avg(column).alias(f"mean_{column}") for column in (calls, successes, amount)),
        var_pop(successes).alias("wins_variance"),
        covar_pop(calls, successes).alias("calls_with_wins"),
        covar_pop(successes, amount).alias("wins_with_amount"),
        coalesce(regr_slope(successes, calls), lit(0.0)).alias("wins_per_call"),
        coalesce(regr_slope(amount, calls), lit(0.0)).alias("amount_per_call"),
    )
    residual_var = col("wins_variance") - col("wins_per_call") * col("calls_with_wins")
    residual_cov = col("wins_with_amount") - col("amount_per_call") * col(
        "calls_with_wins"
    )
    residual_slope = when(
        residual_var > COLLINEARITY * col("wins_variance"), residual_cov / residual_var
    )
    coefficients = moments.filter(col("size") >= MIN_EMPLOYEES_TO_FIT).withColumn(
        "amount_per_extra_win", residual_slope.otherwise(0.0)
    )

    def subtract_mean(column: str) -> Column:
        return col(column) - col(f"mean_{column}")

    residual_successes = subtract_mean(successes) - col(
        "wins_per_call"
    ) * subtract_mean(calls)
    expected = (
        col(f"mean_{amount}")
        + col("amount_per_call") * subtract_mean(calls)
        + col("amount_per_extra_win") * residual_successes
    )
    return employees.join(materialize(coefficients), "department", "left").select(
        "id", "area", "sales_amount", expected.alias("expected_amount")
    )


def segment_employees(
    employees: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster employees with k-means on standardised call volume, success rate and revenue.

    Expects the output of `filter_valid_employees`. Segments are numbered from 1 by ascending mean log revenue.
    """
    features = {
        "volume": ln("calls_made"),
        "success_rate": success_rate(),
        "revenue": log1p("sales_amount"),
    }
    features_df = materialize(employees.withColumns(features).select("id", *features))
    stats = features_df.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    nonconstant_stats = {name: stats[name] for name in features if stats[name][1]}
    if not nonconstant_stats:
        return features_df.withColumn("segment", lit(1))

    standardised = array(
        *(
            (col(name) - mean) / stddev
            for name, (mean, stddev) in nonconstant_stats.items()
        )
    )
    vectors = features_df.withColumn("features", array_to_vector(standardised))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        .fit(vectors)
        .transform(vectors)
    )

    means = (
        clustered.groupBy("prediction").agg(avg("revenue").alias("revenue")).collect()
    )  # One row per segment.
    ids_by_revenue = [
        cluster.prediction
        for cluster in sorted(means, key=lambda row: (row.revenue, row.prediction))
    ]
    segment = array_position(lit(ids_by_revenue), col("prediction")).cast("int")
    return clustered.select("id", *features, segment.alias("segment"))
