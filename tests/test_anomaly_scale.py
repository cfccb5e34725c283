"""Test that anomaly scoring shuffles full sales rows only once and that scores are independent of partitioning."""

import math
import random
from collections import Counter
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import spark_partition_id

from dialtally.models.anomalies import PRIOR_SALES, score_anomalies
from dialtally.operators.skew import DEFAULT_ROWS_PER_SALT, ROWS_PER_SALT_CONF
from dialtally.schemas import ACTIVITY, SALES
from dialtally.workspace import materialize
from tests.support import (
    assert_same_rows,
    group_by_key,
    collect_sorted_rows,
    make_sale,
    settings,
    create_input_df,
)
from tests.test_scale import count_rows_by, count_shuffles_with_column


def compute_pair_surprisals(pairs: list[tuple]) -> list[float]:
    non_null_pairs = [pair for pair in pairs if None not in pair]
    pair_counts, (context_counts, value_counts) = Counter(non_null_pairs), map(
        Counter, zip(*non_null_pairs)
    )

    def compute_surprisal(context, value) -> float:
        scaled_pair_count = (
            (pair_counts[context, value] - 1)
            * len(non_null_pairs)
            / value_counts[value]
        )
        return max(
            0.0,
            math.log(
                (context_counts[context] - 1 + PRIOR_SALES)
                / (scaled_pair_count + PRIOR_SALES)
            ),
        )

    return [0.0 if None in pair else compute_surprisal(*pair) for pair in pairs]


def compute_quantity_surprisals(sales: list[dict]) -> list[float]:
    surprisals, z_scores = {}, {}
    non_null_sales = [
        row for row in sales if None not in (row["product_sold"], row["quantity"])
    ]
    for rows in group_by_key(non_null_sales, lambda row: row["product_sold"]).values():
        log_quantities = {
            row["id"]: math.log(row["quantity"]) for row in rows if row["quantity"] > 0
        }
        log_mean, log_stddev = mean(log_quantities.values()), stdev(
            log_quantities.values()
        )
        z_scores |= {
            sale_id: (value - log_mean) / log_stddev
            for sale_id, value in log_quantities.items()
        }
        surprisals |= {
            row["id"]: math.log(len(rows) / (len(rows) - len(log_quantities)))
            for row in rows
            if row["quantity"] <= 0
        }
    orders = [
        row for row in sales if row["id"] in z_scores and row["caller_id"] is not None
    ]
    for rows in group_by_key(orders, lambda row: row["caller_id"]).values():
        z_score_sum = sum(z_scores[row["id"]] for row in rows)
        for row in rows:
            z_score = z_scores[row["id"]]
            surprisals[row["id"]] = (
                z_score - (z_score_sum - z_score) / (len(rows) - 1 + PRIOR_SALES)
            ) ** 2 / 2
    return [surprisals.get(row["id"], 0.0) for row in sales]


def test_full_rows_are_shuffled_once_and_hot_key_is_spread_across_partitions(spark):
    uniform_sales = [
        make_sale(id=i, caller_id=i // 3, company=f"Shop {i // 4}")
        for i in range(30_000)
    ]
    uniform_sales = [
        row | {"product_sold": f"Model {row['id'] % 7}", "quantity": 1 + row["id"] % 11}
        for row in uniform_sales
    ]
    sales_df = materialize(
        create_input_df(spark, SALES, uniform_sales + [make_sale()] * 30_000)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "24k", ROWS_PER_SALT_CONF: 1000}
    ):
        scored_df = score_anomalies(
            sales_df,
            create_input_df(spark, ACTIVITY, [(i, "IT") for i in range(10_000)]),
        )
        assert count_shuffles_with_column(scored_df, "recipient") == 1
        rows_per_partition = count_rows_by(scored_df, spark_partition_id())
    assert sum(rows_per_partition) == 60_000
    assert max(rows_per_partition) < 10_000


@pytest.mark.parametrize("slice_size", [40, DEFAULT_ROWS_PER_SALT])
def test_surprisals_match_reference_for_skewed_sellers_and_customers(spark, slice_size):
    rng = random.Random(0)
    choices = {
        "caller_id": [None] * 6 + [1] * 20 + list(range(40)),
        "company": [None] * 2 + ["Acme"] * 20 + [f"Shop {i}" for i in range(60)],
        "country": [None, "Belgium", "France", "Italy", *["Netherlands"] * 4],
        "product_sold": [None, *(f"Model {i}" for i in range(9))],
        "quantity": [None, *range(-1, 12)],
    }
    sales = [
        make_sale(
            id=i, **{column: rng.choice(values) for column, values in choices.items()}
        )
        for i in range(900)
    ]
    area_by_caller = {
        caller_id: rng.choice(["HR", "IT", None]) for caller_id in range(35)
    }
    with settings(spark, {ROWS_PER_SALT_CONF: slice_size}):
        scored_df = score_anomalies(
            create_input_df(spark, SALES, sales),
            create_input_df(
                spark, ACTIVITY, [*area_by_caller.items(), (None, "IT")] * 2
            ),
        )
        actual = collect_sorted_rows(
            scored_df,
            "id",
            *(
                f"{feature}_surprise"
                for feature in ("quantity", "department", "seller", "customer")
            ),
        )
    expected = zip(
        range(len(sales)),
        compute_quantity_surprisals(sales),
        compute_pair_surprisals(
            [
                (area_by_caller.get(row["caller_id"]), row["product_sold"])
                for row in sales
            ]
        ),
        compute_pair_surprisals([(row["caller_id"], row["country"]) for row in sales]),
        compute_pair_surprisals(
            [(row["company"], row["product_sold"]) for row in sales]
        ),
    )
    assert_same_rows(actual, expected)
