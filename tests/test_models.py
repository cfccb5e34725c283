"""Compare the models with brute-force implementations and check their accuracy on held-out data."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from operator import attrgetter
from statistics import mean, variance

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from dialtally.functions.times import timestamp_literal
from dialtally.models import queries
from dialtally.models.anomalies import score_anomalies
from dialtally.models.departments import predict_departments
from dialtally.models.forecast import forecast_demand
from dialtally.models.outliers import compute_quantity_limits
from dialtally.models.recommendations import recommend_products
from dialtally.schemas import ACTIVITY, PROFILE, SALE_COLUMNS, SALES
from dialtally.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    group_by_key,
    load_joined_employees,
    records,
    collect_sorted_rows,
    make_sale,
    create_input_df,
    write_input_tables,
)


def orders(folder: str, *required_columns: str) -> list:
    """Return sales with a positive quantity and no nulls in `required_columns`."""
    complete_rows = [
        row
        for row in records(folder, SALES)
        if all(getattr(row, name) is not None for name in required_columns)
    ]
    return [row for row in complete_rows if (row.quantity or 0) > 0]


def load_valid_employees(folder: str) -> list:
    unique_id_rows = [
        rows[0]
        for rows in group_by_key(
            load_joined_employees(folder), lambda row: row.id
        ).values()
        if len(rows) == 1
    ]
    return [
        row
        for row in unique_id_rows
        if None not in (row.calls_made, row.calls_successful, row.sales_amount)
        if 0 <= row.calls_successful <= row.calls_made > 0
        and 0 <= row.sales_amount < math.inf
    ]


@pytest.fixture(scope="module")
def workforce_folder(tmp_path_factory):
    """Write four employee clusters, in departments with independent, collinear or constant call counts."""
    rng = random.Random(0)
    employees = []
    for _ in range(40):
        step = rng.randint(1, 9)
        employees += [
            (None, 900 + step, rng.randint(700, 900), rng.uniform(8e5, 1e6)),
            ("Collinear", 900 + 9 * step, 100 + step, rng.uniform(8e3, 1e4)),
            ("Same calls", 10, rng.randint(8, 10), rng.uniform(800, 1000)),
            ("All alike", 10, 1, rng.uniform(0, 10)),
        ]
    employees += [("Small", 10, 1, 5.0)] * 9
    employees += [
        (None, *invalid_metrics)
        for invalid_metrics in [
            (0, 0, 1.0),
            (1, 2, 1.0),
            (1, None, 1.0),
            (1, 1, math.nan),
            (1, 1, -1.0),
        ]
    ]
    activity = [
        (employee_id, *employee[:3]) for employee_id, employee in enumerate(employees)
    ]
    profile = [
        (employee_id, None, None, employee[3])
        for employee_id, employee in enumerate(employees)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("workforce"),
        {ACTIVITY: activity + activity[:1], PROFILE: profile},
    )


def test_quantity_limits_match_exact_sigma_clipping(spark, any_folder):
    expected = []
    for product, rows in group_by_key(
        orders(any_folder, "product_sold"), lambda row: row.product_sold
    ).items():
        quantities, iterations = [Fraction(row.quantity) for row in rows], 0
        while len(quantities) > 1:
            mean_quantity, max_squared_deviation = mean(quantities), 16 * variance(
                quantities
            )
            inliers = [
                quantity
                for quantity in quantities
                if (quantity - mean_quantity) ** 2 <= max_squared_deviation
            ]
            if len(inliers) == len(quantities):
                break
            quantities, iterations = inliers, iterations + 1
        expected.append(
            (
                product,
                len(quantities),
                len(rows) - len(quantities),
                min(quantities),
                max(quantities),
                float(mean(quantities)),
                iterations,
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.quantity_outlier_limits(spark, any_folder)),
        expected,
    )


def test_quantity_at_threshold_is_not_an_outlier(spark):
    # Three consecutive numbers have a standard deviation of exactly 1.
    quantities = {
        "small": (1, 2, 3),
        "huge": (2**31 - 3, 2**31 - 2, 2**31 - 1),
        "beyond": (1, 1, 1, 5),
    }
    rows = [
        make_sale(product_sold=product, quantity=units)
        for product, units_sold in quantities.items()
        for units in units_sold
    ]
    limits = compute_quantity_limits(create_input_df(spark, SALES, rows), deviations=1)
    assert collect_sorted_rows(limits, "product_sold", "outlier_count") == [
        ("beyond", 1),
        ("huge", 0),
        ("small", 0),
    ]


def test_seller_strengths_match_ten_brute_force_iterations(spark, any_folder):
    rows = orders(any_folder, "caller_id", "country", "product_sold")
    market_key = attrgetter("country", "product_sold")
    sales_by_market = group_by_key(rows, market_key)
    sales_by_seller = group_by_key(rows, lambda row: row.caller_id)

    def sum_quantity(sales: list) -> int:
        return sum(row.quantity for row in sales)

    strength = dict.fromkeys(sales_by_seller, 1.0)
    for _ in range(10):
        market_baseline = {
            key: sum_quantity(sales) / sum(strength[row.caller_id] for row in sales)
            for key, sales in sales_by_market.items()
        }
        strength = {
            key: sum_quantity(sales)
            / sum(market_baseline[market_key(row)] for row in sales)
            for key, sales in sales_by_seller.items()
        }
    expected = [
        (caller_id, len(sales), sum_quantity(sales), strength[caller_id])
        for caller_id, sales in sales_by_seller.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.seller_adjusted_strength(spark, any_folder)),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample", "workforce", "empty"])
def test_expected_revenue_matches_least_squares(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    expected = {}
    for rows in group_by_key(
        load_valid_employees(folder), lambda row: row.area
    ).values():
        predictors = np.array(
            [(1, row.calls_made, row.calls_successful) for row in rows], float
        )
        fitted = (
            predictors
            @ np.linalg.lstsq(
                predictors, [row.sales_amount for row in rows], rcond=None
            )[0]
        )
        for row, value in zip(rows, fitted):
            expected[row.id] = (
                pytest.approx(value, rel=1e-8) if len(rows) >= 10 else None
            )
    result = collect_sorted_rows(
        queries.expected_sales_amount(spark, folder), "id", "expected_amount"
    )
    assert len(result) == len(expected)
    assert dict(result) == expected


@pytest.mark.parametrize("tables", ["sample", "workforce"])
def test_segments_are_compact_and_numbered_by_revenue(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    result = collect_sorted_rows(queries.seller_segments(spark, folder))
    assert_same_rows(
        (row[:4] for row in result),
        (
            (
                row.id,
                math.log(row.calls_made),
                row.calls_successful / row.calls_made,
                math.log1p(row.sales_amount),
            )
            for row in load_valid_employees(folder)
        ),
    )
    features, segments = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments - 1]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_employees_with_identical_features_share_one_segment(spark, tmp_path):
    tables = {
        ACTIVITY: [(1, "IT", 4, 3), (2, "IT", 4, 3)],
        PROFILE: [(1, None, None, 5.0), (2, None, None, 5.0)],
    }
    assert collect_sorted_rows(
        queries.seller_segments(spark, write_input_tables(tmp_path, tables)),
        "id",
        "segment",
    ) == [(1, 1), (2, 1)]


def test_department_predictions_cover_all_sellers_and_meet_accuracy_threshold(
    spark, any_folder
):
    sales = records(any_folder, SALES)
    counts = Counter(
        row.caller_id for row in sales if None not in (row.caller_id, row.product_sold)
    )
    employees_by_id = group_by_key(records(any_folder, ACTIVITY), lambda row: row.id)
    areas_by_caller = {
        caller_id: {row.area for row in employees_by_id.get(caller_id, [])} - {None}
        for caller_id in counts
    }
    labels = {
        caller_id: min(areas) if len(areas) == 1 else None
        for caller_id, areas in areas_by_caller.items()
    }

    result = collect_sorted_rows(queries.department_from_products(spark, any_folder))
    assert [row[:3] for row in result] == [
        (caller_id, counts[caller_id], labels[caller_id])
        for caller_id in sorted(counts)
    ]
    assert {row[3] for row in result} <= set(labels.values()) - {None}
    is_correct = [
        area == predicted
        for _, sale_count, area, predicted in result
        if area is not None and sale_count >= 5
    ]
    assert len(is_correct) < 100 or mean(is_correct) >= 0.8


def test_department_prediction_does_not_leak_sellers_own_label(spark):
    products = ["Lamp", "Lamp", "Lamp", "Desk", "Desk", "Sofa"]
    sales = create_input_df(
        spark,
        SALES,
        [
            make_sale(caller_id=caller_id, product_sold=product)
            for caller_id, product in enumerate(products)
        ]
        * 9,
    )

    def predict(*labels: str) -> list[str]:
        result = predict_departments(
            sales, create_input_df(spark, ACTIVITY, enumerate(labels))
        )
        return [
            area
            for _, area in collect_sorted_rows(result, "caller_id", "predicted_area")
        ]

    predicted = predict("Games", "IT", "IT", "HR", "HR", "HR")
    assert (predicted[0], predicted[3]) == ("IT", "HR")
    assert predict("Games", "IT", "IT", "HR", "HR", "IT")[5] == predicted[5]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, any_folder, awkward_folder
):
    campaign_start = datetime.fromisoformat(queries.CAMPAIGN_START)
    purchases = orders(any_folder, "company", "product_sold", "sold_at")
    train_pairs = {
        (row.company, row.product_sold)
        for row in purchases
        if row.sold_at < campaign_start
    }
    holdout_pairs = {
        (row.company, row.product_sold)
        for row in purchases
        if row.sold_at >= campaign_start
    }
    buyer_counts = Counter(product for _, product in train_pairs)
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = group_by_key(
        collect_sorted_rows(queries.product_recommendations(spark, any_folder)),
        lambda row: row[0],
    )
    product_counts = Counter(company for company, _ in train_pairs)
    assert recommendations.keys() == {
        company
        for company, count in product_counts.items()
        if count < len(buyer_counts)
    }
    hits = baseline_hits = 0
    for company, rows in recommendations.items():
        eligible = [
            product
            for product in products_by_popularity
            if (company, product) not in train_pairs
        ]
        _, ranks, products, scores = map(list, zip(*rows))
        assert ranks == list(range(1, min(5, len(eligible)) + 1))
        assert len(set(products) & set(eligible)) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += sum((company, product) in holdout_pairs for product in products)
        baseline_hits += sum(
            (company, product) in holdout_pairs for product in eligible[:5]
        )
    if any_folder != awkward_folder:  # Purchases in the edge-case dataset are random.
        assert hits >= 1.5 * baseline_hits


def test_recommendations_use_similar_companies_and_ignore_future_sales(spark):
    baskets = {f"Office {index}": ["Desk", "Desk", "Chair"] for index in range(10)}
    baskets |= {f"Cafe {index}": ["Cup", "Cup", "Plate"] for index in range(30)}
    baskets |= {"New office": ["Desk"], None: ["Sofa"]}
    rows = [
        make_sale(company=company, product_sold=product)
        for company, basket in baskets.items()
        for product in basket
    ]
    rows += [
        make_sale(company="New office", product_sold="Chair", sold_at=sold_at)
        for sold_at in (None, datetime(2025, 4, 1))
    ]
    recommendations = recommend_products(
        create_input_df(spark, SALES, rows), "2025-04-01"
    ).filter(col("company") == "New office")
    assert collect_sorted_rows(recommendations, "rank", "product_sold") == [
        (1, "Chair"),
        (2, "Cup"),
        (3, "Plate"),
    ]


def test_forecasts_beat_eight_week_mean_baseline(spark, any_folder, sample_folder):
    first_week = queries.FIRST_FORECAST_WEEK
    weekly_units = Counter()
    for row in orders(any_folder, "product_sold", "sold_at"):
        weekly_units[
            row.product_sold, (row.sold_at.date() - first_week).days // 7
        ] += row.quantity
    baselines = [
        (
            product,
            first_week + timedelta(weeks=weeks_ahead),
            sum(weekly_units[product, week] for week in range(-8, 0)) / 8,
        )
        for product in {product for product, week in weekly_units if week < 0}
        for weeks_ahead in range(4)
    ]
    result = collect_sorted_rows(queries.product_demand_forecast(spark, any_folder))
    assert_same_rows((row[:3] for row in result), baselines)
    assert all(0 <= row[3] < math.inf for row in result)

    def sum_absolute_errors(column_index: int) -> float:
        return sum(
            abs(
                row[column_index]
                - weekly_units[row[0], (row[1] - first_week).days // 7]
            )
            for row in result
        )

    if (
        any_folder == sample_folder
    ):  # The other datasets have no weekly demand pattern to learn.
        assert sum_absolute_errors(3) < sum_absolute_errors(2)


def test_forecasts_do_not_leak_future_sales(spark, awkward_folder):
    sales = read_table(spark, awkward_folder, SALES)
    first_week = datetime(2025, 8, 18).date()
    past_sales = sales.filter(
        col("sold_at") < timestamp_literal(first_week.isoformat())
    )
    assert_same_rows(
        collect_sorted_rows(forecast_demand(sales, first_week)),
        collect_sorted_rows(forecast_demand(past_sales, first_week)),
    )


def test_isolated_old_sale_affects_own_forecast_with_minimal_impact_on_others(
    spark, sample_folder
):
    sales = read_table(spark, sample_folder, SALES)
    product = min(
        row.product_sold for row in orders(sample_folder, "product_sold", "sold_at")
    )

    def forecast_with_old_sales(*quantities: int) -> tuple[np.ndarray, np.ndarray]:
        old_sales = [
            make_sale(
                product_sold=product, sold_at=datetime(2015, 3, 3), quantity=units
            )
            for units in quantities
        ]
        rows = collect_sorted_rows(
            forecast_demand(
                sales.union(create_input_df(spark, SALES, old_sales)),
                queries.FIRST_FORECAST_WEEK,
            )
        )
        return tuple(
            np.array([row[3] for row in rows if (row[0] == product) == is_target])
            for is_target in (True, False)
        )

    (_, others_baseline), (target_small, others_small), (target_large, _) = (
        forecast_with_old_sales(),
        forecast_with_old_sales(1),
        forecast_with_old_sales(50),
    )
    assert np.abs(others_small - others_baseline).sum() < 0.002 * others_baseline.sum()
    assert not np.allclose(target_small, target_large)


def test_every_sale_gets_one_finite_anomaly_score(spark, any_folder):
    scored = collect_sorted_rows(
        queries.sale_anomaly_scores(spark, any_folder), *SALE_COLUMNS, "anomaly_score"
    )
    assert Counter(row[:-1] for row in scored) == Counter(
        map(attrgetter(*SALE_COLUMNS), records(any_folder, SALES))
    )
    assert all(0 <= row[-1] < math.inf for row in scored)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(0)
    defaults_by_caller = {
        1: ("Acme", "Netherlands", "Lamp"),
        2: ("Bolt", "Belgium", "Desk"),
    }

    def make_caller_sale(sale_id: int, caller_id: int, **overrides) -> dict:
        company, country, product = defaults_by_caller[caller_id]
        values = {
            "company": company,
            "country": country,
            "product_sold": product,
            "quantity": rng.randint(8, 12),
        }
        sold_at = NOON + timedelta(hours=sale_id % 160)
        return make_sale(
            **{
                "id": sale_id,
                "caller_id": caller_id,
                "sold_at": sold_at,
                **values,
                **overrides,
            }
        )

    anomalies = {
        "quantity": make_caller_sale(-1, 1, quantity=900),
        "seller": make_caller_sale(-2, 1, country="Belgium"),
        "customer": make_caller_sale(-3, 1, company="Bolt"),
        "department": make_caller_sale(-4, 1, company="Bolt", product_sold="Desk"),
        "time": make_caller_sale(-5, 1, sold_at=NOON - timedelta(hours=2)),
    }
    sales = create_input_df(
        spark,
        SALES,
        [
            *(make_caller_sale(sale_id, 1 + sale_id % 2) for sale_id in range(4000)),
            *anomalies.values(),
        ],
    )
    scored = score_anomalies(
        sales, create_input_df(spark, ACTIVITY, [(1, "Lighting"), (2, "Furniture")])
    )
    top_anomalies = scored.orderBy(desc("anomaly_score")).limit(len(anomalies))
    assert dict(collect_sorted_rows(top_anomalies, "main_reason", "id")) == {
        reason: row["id"] for reason, row in anomalies.items()
    }
