"""Tests for the management reports: hand-calculated results and physical plan checks."""

import pytest
from pyspark.sql.functions import col, lit

from dialtally.analytics.rankings import top_sellers_per_department
from dialtally.plans import reports
from dialtally.plans.outputs import OUTPUTS
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.tables import read_tables
from tests.small_team import EXPECTED_REPORTS, TEAM_TABLES
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_sale,
    settings,
    create_input_df,
)

# Fictional addresses, each with its expected street address and zip code.
ADDRESS_SPLIT_CASES = [
    ("Molenweg, 8, 2011 KL", "Molenweg, 8,", "2011 KL"),
    ("Molenweg,8,2011 KL", "Molenweg,8", "2011 KL"),
    ("Molenweg, 8, 2011 KL, Haarlem", "Molenweg, 8, Haarlem", "2011 KL"),
    ("Molenweg, 8, 2011 KL, 3022 MN", "Molenweg, 8,", "2011 KL"),
    ("Molenweg 8, 2011 KL, Haarlem", "Molenweg 8, Haarlem", "2011 KL"),
    ("Molenweg, 8, 12011 KLM", "Molenweg, 8, 1M", "2011 KL"),
    ("2011 KL, Haarlem", "Haarlem", "2011 KL"),
    ("2011 KL", "", "2011 KL"),
    ("Molenweg, 8, 2011KL", "Molenweg, 8, 2011KL", ""),
    ("Molenweg, 8, 2011 kl", "Molenweg, 8, 2011 kl", ""),
    (None, None, None),
]


@pytest.mark.parametrize("name", OUTPUTS)
def test_reports_match_expected_rows_for_small_team(spark, name):
    tables = {
        dataset: create_input_df(spark, dataset, rows)
        for dataset, rows in TEAM_TABLES.items()
    }
    assert collect_sorted_rows(OUTPUTS[name].build(tables)) == sort_rows(
        EXPECTED_REPORTS[name]
    )


def test_addresses_are_split(spark):
    profile_df = create_input_df(
        spark, PROFILE, [{"address": address} for address, _, _ in ADDRESS_SPLIT_CASES]
    )
    assert collect_sorted_rows(
        reports.split_addresses(profile_df.select("address"))
    ) == sort_rows(ADDRESS_SPLIT_CASES)


@pytest.mark.parametrize("ansi", [True, False])
def test_department_breakdown_uses_ratio_of_sums_and_handles_zero_calls(spark, ansi):
    activity_rows = [
        (1, "Idle", 0, 0),
        (2, "Mixed", 1, 1),
        (3, "Mixed", 9, 0),
        (4, "Halves", 32, 1),
        (5, None, 2, 25),
    ]
    profile_df = create_input_df(
        spark,
        PROFILE,
        [{"id": employee_id, "sales_amount": 3.125} for employee_id in range(1, 6)],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_sorted_rows(
            reports.department_breakdown(
                create_input_df(spark, ACTIVITY, activity_rows), profile_df
            )
        ) == [
            (None, 3.13, "1,250.00%"),
            ("Halves", 3.13, "3.12%"),
            ("Idle", 3.13, None),
            ("Mixed", 6.25, "10.00%"),
        ]


def test_top_performers_must_exceed_threshold_and_have_profile(spark):
    activity_rows = [
        (1, "IT", 4, 3),
        (2, "IT", 0, 0),
        (3, "IT", 5, 4),
        *((employee_id, "IT", 1, 1) for employee_id in (7, 8, 9)),
    ]
    profile_df = create_input_df(
        spark,
        PROFILE,
        [
            (employee_id, f"Seller {employee_id}", None, 1.0)
            for employee_id in (1, 2, 3)
        ],
    )
    assert collect_sorted_rows(
        reports.top_performers(
            create_input_df(spark, ACTIVITY, activity_rows), profile_df
        )
    ) == [("IT", "Seller 3", "80.00%", 1.0, 1)]


def test_top_sellers_limits_to_100_rows_and_breaks_ties_by_lowest_id(spark):
    activity_df = create_input_df(
        spark, ACTIVITY, [(employee_id, "IT") for employee_id in reversed(range(101))]
    )
    profile_df = create_input_df(
        spark,
        PROFILE,
        [{"id": employee_id, "sales_amount": 5.0} for employee_id in range(101)],
    )
    assert collect_sorted_rows(reports.top_sellers(activity_df, profile_df), "id") == [
        (employee_id,) for employee_id in range(100)
    ]


def test_top_products_includes_ties(spark):
    totals = {"a": 9, "b": 9, "c": 7, "d": 7, "e": 5}
    sales_df = create_input_df(
        spark,
        SALES,
        [
            make_sale(product_sold=name, quantity=units)
            for name, units in totals.items()
        ],
    )
    ranked_df = reports.top_products(
        sales_df, create_input_df(spark, ACTIVITY, [(1, "IT")])
    )
    assert collect_sorted_rows(ranked_df, "product_sold", "rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 3),
    ]


def test_best_salespeople_groups_by_name_unless_keyed_by_id(spark):
    profile_df = create_input_df(spark, PROFILE, [(1, "Ann"), (2, "Ann"), (3, "Bo")])
    sales_df = create_input_df(
        spark,
        SALES,
        [
            make_sale(caller_id=caller_id, quantity=units)
            for caller_id, units in ((1, 6), (2, 6), (3, 10))
        ],
    )
    assert collect_sorted_rows(reports.best_salespeople(sales_df, profile_df)) == [
        ("Netherlands", "Ann", 12)
    ]
    assert collect_sorted_rows(
        reports.best_salespeople(sales_df, profile_df, "id")
    ) == [("Netherlands", 3, 10)]


def test_reports_avoid_join_explosion_on_duplicate_ids(spark):
    """Reports must avoid the many-to-many join: its ten billion rows are too many to process in this test."""
    row_count = 100_000
    base_df = spark.range(row_count).select(
        lit(7).cast("long").alias("id"), col("id").cast("int").alias("number")
    )
    activity_df = base_df.selectExpr(
        "id", "'IT' AS area", "1 AS calls_made", "number AS calls_successful"
    )
    profile_df = base_df.selectExpr(
        "id", "'Ann' AS name", "'' AS address", "double(number) AS sales_amount"
    )
    max_amount = row_count - 1.0

    assert collect_sorted_rows(
        reports.department_breakdown(activity_df, profile_df), "total_sales_amount"
    ) == [(row_count * sum(range(row_count)),)]
    assert collect_sorted_rows(
        reports.top_performers(activity_df, profile_df), "rank", "sales_amount"
    ) == [
        (1, max_amount),
        (2, max_amount - 1),
        (3, max_amount - 2),
    ]
    for report_df in (
        reports.top_sellers(activity_df, profile_df),
        top_sellers_per_department(activity_df, profile_df),
    ):
        assert collect_sorted_rows(report_df, "calls_successful", "sales_amount") == [
            (calls_successful, max_amount) for calls_successful in range(100)
        ]


def test_top_products_pushes_down_filter_and_limits_before_shuffle(
    spark, sample_folder
):
    tables = read_tables(spark, sample_folder)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(reports.top_products(tables[SALES], tables[ACTIVITY]))
    assert "EqualTo(country,Netherlands)" in plan
    assert (
        "struct<caller_id:bigint,country:string,product_sold:string,quantity:int>"
        in plan
    )
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("name", OUTPUTS)
def test_reports_avoid_python_udfs_and_forced_broadcasts(spark, sample_folder, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(OUTPUTS[name].build(read_tables(spark, sample_folder)))
    for forbidden in ("Python", "Broadcast", "Cartesian", "SinglePartition"):
        assert forbidden not in plan
