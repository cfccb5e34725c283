"""Compare approximate aggregates with exact results on typical, edge-case and empty tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from dialtally.analytics import estimates, queries
from dialtally.schemas import ACTIVITY, DATASETS, SALES
from tests.support import (
    group_by_key,
    load_joined_employees,
    records,
    collect_sorted_rows,
)


def test_distinct_id_count_is_within_one_percent(spark, any_folder):
    result = {
        row.dataset: row
        for row in queries.approx_key_uniqueness(spark, any_folder).collect()
    }
    assert set(result) == set(DATASETS)
    for dataset, row in result.items():
        ids = [record.id for record in records(any_folder, dataset)]
        assert (row.row_count, row.null_ids) == (len(ids), ids.count(None))
        assert row.distinct_ids == pytest.approx(
            len(set(ids) - {None}), rel=0.01, abs=2
        )
        assert row.surplus_rows == row.row_count - row.null_ids - row.distinct_ids >= 0


def test_distinct_id_count_is_within_one_percent_beyond_sketch_capacity(spark):
    ids = spark.range(1_500_000).selectExpr("3000000000 + id % 1000000 AS id")
    assert estimates.key_uniqueness(ids).first().distinct_ids == pytest.approx(
        1_000_000, rel=0.01
    )


def test_customer_reach_is_within_five_percent(spark, any_folder):
    employees_by_id = group_by_key(
        records(any_folder, ACTIVITY), lambda employee: employee.id
    )
    employees_by_id.pop(None, None)
    contacts = {}
    for sale in records(any_folder, SALES):
        for employee in employees_by_id.get(sale.caller_id, []):
            contacts.setdefault((employee.area, sale.country), set()).add(
                (sale.company, sale.recipient)
            )

    result = queries.approx_customer_reach(spark, any_folder).collect()
    assert Counter((row.area, row.country) for row in result) == Counter(
        contacts.keys()
    )
    for row in result:
        pairs = contacts[row.area, row.country]
        assert row.companies == pytest.approx(
            len({company for company, _ in pairs} - {None}), rel=0.05
        )
        assert row.contacts == pytest.approx(
            sum(None not in pair for pair in pairs), rel=0.05
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, any_folder):
    non_null_rows = [
        row for row in load_joined_employees(any_folder) if row.sales_amount is not None
    ]
    departments = group_by_key(
        (row for row in non_null_rows if math.isfinite(row.sales_amount)),
        lambda row: row.area,
    )
    result = group_by_key(
        collect_sorted_rows(queries.approx_sales_amount_quantiles(spark, any_folder)),
        lambda row: row[0],
    )
    assert result.keys() == departments.keys()
    for area, rows in result.items():
        amounts = sorted(row.sales_amount for row in departments[area])
        size = len(amounts)
        assert [row[1:3] for row in rows] == [
            (percentile, size) for percentile in (25, 50, 75, 90, 99)
        ]
        assert [row[3] for row in rows] == sorted(row[3] for row in rows)
        for _, percentile, _, amount in rows:
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= size * percentile / 100
                <= max_rank + tolerance
            )


def test_top_companies_include_all_heavy_hitters_and_exclude_small_accounts(
    spark, any_folder
):
    counts = Counter(
        sale.company for sale in records(any_folder, SALES) if sale.company is not None
    )
    total = counts.total()
    result = queries.approx_top_companies(spark, any_folder).collect()
    assert {row.company for row in result} >= {
        company for company, count in counts.items() if count >= 0.005 * total
    }
    for row in result:
        assert row.total_rows == total and counts[row.company] >= 0.004 * total
        assert row.sale_count == pytest.approx(counts[row.company], abs=0.001 * total)


def test_finds_key_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "CASE WHEN id % 1000 < 5 THEN 'On the mark' WHEN id % 1000 < 8 THEN 'Short' ELSE string(id) END"
    (account,) = estimates.key_accounts(
        spark.range(300_000).selectExpr(f"{company_expr} AS company")
    ).collect()
    assert (account.company, account.sale_count) == (
        "On the mark",
        pytest.approx(1500, abs=300),
    )
