"""Weekly demand forecasts per product, based on short- and long-term moving averages.

A single product's history is too short and noisy to fit. Products of similar volume are therefore pooled into one
regression per forecast horizon: high-volume tiers learn to track seasonality, low-volume tiers the long-term mean.
"""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
)

from dialtally.functions.literals import nested_literal
from dialtally.functions.times import day_of, timestamp_literal
from dialtally.workspace import materialize

# Window lengths of the moving averages of weekly units that are used as predictors.
WINDOW_WEEKS = (2, 4, 8, 16, 52)
BASELINE_WEEKS = 8

# Longer gaps with no sales of any product are treated as missing data rather than zero demand.
MAX_GAP_WEEKS = 8

# Prior standard deviation of each coefficient around the baseline. Fits with few examples stay close to the baseline.
COEFFICIENT_PRIOR_STDDEV = 0.3

_PREDICTORS = [f"mean_{span}" for span in WINDOW_WEEKS]
_BASELINE = np.array([float(span == BASELINE_WEEKS) for span in WINDOW_WEEKS])


def forecast_demand(
    sales: DataFrame, first_week: date, num_weeks: int = 4
) -> DataFrame:
    """Forecast each product's units for `num_weeks` weeks from `first_week`, with its eight-week mean as a baseline.

    Uses all sales before `first_week` and no others. Weeks start on the same weekday as `first_week`.
    """
    history = _build_weekly_history(sales, first_week, num_weeks)
    coefficients = _fit(history, num_weeks)

    horizon = col("ahead")
    tier_coefficients = nested_literal(
        coefficients, "map<string, array<array<double>>>"
    )[col("tier").cast("string")]
    weights = coalesce(get(tier_coefficients, horizon), lit(_BASELINE.tolist()))
    forecast = sum(
        col("weights")[index] * col(name) for index, name in enumerate(_PREDICTORS)
    )
    return (
        history.filter(col("week") == -1)
        .withColumn("ahead", explode(lit(list(range(num_weeks)))))
        .withColumn("weights", weights)
        .select(
            "product_sold",
            date_add(lit(first_week), 7 * horizon).alias("week_start"),
            col(f"mean_{BASELINE_WEEKS}").alias("baseline_units"),
            greatest(forecast, lit(0.0)).alias("forecast_units"),
        )
    )


def _build_weekly_history(
    sales: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Build one row per product and past `week` (-1 is the latest), with its predictors and subsequent `outcomes`."""
    week = floor(datediff(day_of("sold_at"), lit(first_week)) / 7).cast("int")
    weekly_sales = materialize(
        sales.filter(col("product_sold").isNotNull() & (col("quantity") > 0))
        .filter(col("sold_at") < timestamp_literal(first_week.isoformat()))
        .groupBy("product_sold", week.alias("week"))
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    periods = _find_active_periods(weekly_sales)
    active_weeks = transform(
        nested_literal(periods, "array<array<int>>"),
        lambda period: sequence(period[0], period[1]),
    )
    series = map_from_entries(collect_list(struct("week", "units")))
    product_window = Window.partitionBy("product_sold").orderBy("week")
    grid = (
        weekly_sales.groupBy("product_sold")
        .agg(series.alias("series"), F.min("week").alias("first"))
        .withColumn("week", explode(flatten(active_weeks)))
        # Before the latest active period, skip weeks preceding a product's first sale, as it may not have existed yet.
        .filter(col("week") >= least("first", lit(periods[-1][0])))
        .select(
            "product_sold",
            "week",
            coalesce(col("series")[col("week")], lit(0.0)).alias("units"),
        )
        .withColumn("weeks_seen", row_number().over(product_window))
    )
    # For long windows, don't count weeks before the start of the history as zero-sales weeks.
    moving_averages = {
        f"mean_{span}": F.sum("units").over(product_window.rowsBetween(1 - span, 0))
        / least(lit(span), greatest("weeks_seen", lit(BASELINE_WEEKS)))
        for span in WINDOW_WEEKS
    }
    outcomes = array(
        *(
            lead("units", horizon + 1).over(product_window)
            for horizon in range(num_weeks)
        )
    )
    tier = floor(log(4.0, 1 + col(_PREDICTORS[-1])))
    return grid.withColumns({**moving_averages, "outcomes": outcomes}).withColumn(
        "tier", tier
    )


def _find_active_periods(weekly_sales: DataFrame) -> list[list[int]]:
    """Return the first and last week of each period with data, oldest first. The date range bounds the result size."""
    periods = []
    for week in sorted(
        {-1, *(row.week for row in weekly_sales.select("week").distinct().collect())}
    ):
        if periods and week - periods[-1][1] - 1 <= MAX_GAP_WEEKS:
            periods[-1][1] = week
        else:
            periods.append([week, week])
    return periods


def _fit(history: DataFrame, num_weeks: int) -> dict[int, list[list[float]]]:
    """Fit the regression coefficients for each volume tier and forecast horizon.

    Spark aggregates the normal equations. Tiers are powers of four of a 64-bit count, so there are at most 32.
    """
    terms = [*_PREDICTORS, "outcome"]
    cross_products = [
        F.sum(col(left) * col(right))
        for left, right in combinations_with_replacement(terms, 2)
    ]
    equations = (
        history.filter(col("weeks_seen") >= BASELINE_WEEKS)
        .select("tier", *_PREDICTORS, posexplode("outcomes").alias("ahead", "outcome"))
        .filter(col("outcome").isNotNull())
        .groupBy("tier", "ahead")
        .agg(count("*").alias("examples"), array(*cross_products).alias("products"))
    )
    coefficients: dict[int, list[list[float]]] = {}
    for equation in equations.collect():
        coefficients.setdefault(equation.tier, [_BASELINE.tolist()] * num_weeks)[
            equation.ahead
        ] = _solve_ridge(equation)
    return coefficients


def _solve_ridge(equation: Row) -> list[float]:
    """Solve a ridge regression that shrinks towards the baseline, with a stronger penalty for noisier tiers."""
    size = len(WINDOW_WEEKS)
    moments = np.zeros((size + 1, size + 1))
    moments[np.triu_indices(size + 1)] = equation.products
    moments += np.triu(moments, 1).T

    residual_weights = np.append(-_BASELINE, 1.0)
    baseline_mse = residual_weights @ moments @ residual_weights / equation.examples
    regularized_gram = moments[
        :size, :size
    ] + baseline_mse / COEFFICIENT_PRIOR_STDDEV**2 * np.eye(size)
    correction = np.linalg.lstsq(
        regularized_gram, moments[:size] @ residual_weights, rcond=None
    )[0]
    return (_BASELINE + correction).tolist()
