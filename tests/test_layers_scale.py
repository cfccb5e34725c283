"""Test the medallion layers' input scan counts and edge-case handling across small- and large-data plans."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, pmod

from dialtally.layers import gold
from dialtally.layers.current import CurrentSales
from dialtally.layers.silver import screen_employees, screen_sales
from dialtally.operators.lookups import (
    compute_block_bounds,
    find_duplicate_keys,
    build_range_filter,
    split_duplicates_and_nulls,
)
from dialtally.operators.skew import ROWS_PER_SALT_CONF
from dialtally.plans.outputs import build_reports
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.tables import read_tables
from dialtally.sources.versions import collect_partition_ids
from tests.support import (
    NOON,
    collect_sorted_rows,
    make_sale,
    settings,
    create_input_df,
    with_read_counter,
)

LATER = NOON + timedelta(days=1)


@pytest.fixture(params=["small", "large"])
def any_plans(request):
    """Run the test with both the small-data and large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_incremental_merge_scans_input_at_most_four_times(spark, tmp_path):
    ledger = CurrentSales(spark, str(tmp_path)).ledger
    ledger.merge(create_input_df(spark, SALES, [make_sale(id=1), make_sale(id=2)]))
    sales = [make_sale(id=sale_id, received_at=LATER) for sale_id in (2, 3, 3, 4)]
    load, rows_read = with_read_counter(create_input_df(spark, SALES, sales))
    ledger.merge(load)
    assert rows_read.value <= 4 * len(sales)
    assert collect_sorted_rows(ledger.changes(2), "id", "sign") == [
        (2, -1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize(
    "values", [[], [None], [None, -(2**63), -1, 5, 7, 9, 2**20, 2**36 + 6, 2**63 - 1]]
)
def test_block_bounds_preserve_partition_ids_and_range_filter(spark, values):
    df = create_input_df(spark, ACTIVITY, [(value,) for value in values])
    partition_expr = pmod("id", lit(3))
    bounds = compute_block_bounds(df, "id", partition_expr)
    assert collect_partition_ids(bounds, partition_expr) == collect_partition_ids(
        df, partition_expr
    )
    assert str(build_range_filter(bounds, "id")) == str(build_range_filter(df, "id"))


def test_totals_handle_empty_loads_duplicate_ids_and_null_ids(
    spark, any_plans, tmp_path
):
    loads = [
        [
            make_sale(id=-1),
            make_sale(id=2),
            make_sale(id=2, quantity=2),
            make_sale(id=2**40, country=None),
        ],
        [],
        [make_sale(id=None), make_sale(id=None)],
        [
            make_sale(id=2, quantity=3, received_at=LATER),
            make_sale(id=2**40, quantity=None, received_at=LATER),
            make_sale(id=None),
        ],
        [
            make_sale(id=1),
            make_sale(id=3),
            make_sale(id=3),
            make_sale(id=-1),
            make_sale(id=-1, country=None, received_at=LATER),
        ],
    ]
    totals = gold.SalesTotals(
        create_input_df(spark, ACTIVITY, [(1, "IT"), (None, "HR")]), str(tmp_path)
    )
    for load_no, load in enumerate(loads, start=1):
        totals.apply(create_input_df(spark, SALES, load), load_no)
    assert collect_sorted_rows(totals.sales.ledger.changes(5), "id", "sign") == [
        (-1, -1),
        (-1, 1),
        (1, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(totals.sales.rows(), "id", "quantity") == [
        (-1, 1),
        (1, 1),
        (2, 3),
        (3, 1),
        (2**40, None),
    ]
    assert collect_sorted_rows(totals.sales.quarantine()) == collect_sorted_rows(
        create_input_df(spark, SALES, 3 * [make_sale(id=None)])
    )
    assert collect_sorted_rows(totals.rows()) == [
        (None, "IT", "Lamp", 1, 1),
        ("Netherlands", "IT", "Lamp", 4, 5),
    ]


@pytest.mark.parametrize(("broadcast_bytes", "passes"), [("10m", 4), (-1, 5)])
def test_sales_validation_rules_out_hot_keys_without_extra_scan(
    spark, tmp_path, broadcast_bytes, passes
):
    rows = [
        make_sale(id=1),
        make_sale(id=2),
        make_sale(id=2),
        make_sale(id=None),
        make_sale(id=None),
        make_sale(id=None, caller_id=None),
    ]
    sales, rows_read = with_read_counter(create_input_df(spark, SALES, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        clean, quarantine = screen_sales(
            sales, create_input_df(spark, ACTIVITY, [(1,)]), str(tmp_path)
        )
    assert rows_read.value <= passes * len(rows)
    assert collect_sorted_rows(clean, "id") == [(1,), (2,)]
    expected_reasons = [
        (None, "null_id"),
        (None, "null_id"),
        (None, "null_id,unknown_caller"),
        (2, "surplus_id"),
    ]
    assert collect_sorted_rows(quarantine, "id", "reasons") == expected_reasons


def test_quarantined_employees_are_selected_in_one_scan(spark, tmp_path):
    rows = [(1, "Ann"), (2, None), (None, "Bo"), (None, "Bo")]
    profile, rows_read = with_read_counter(create_input_df(spark, PROFILE, rows))
    _, quarantine = screen_employees(
        create_input_df(spark, ACTIVITY, [(1,)]), profile, str(tmp_path)
    )
    assert rows_read.value <= 2 * len(rows)
    assert collect_sorted_rows(quarantine, "id", "reasons") == [
        (None, "null_id"),
        (None, "null_id"),
        (2, "no_activity"),
    ]


def test_shared_aggregates_produce_same_reports_without_scanning_raw_sales(
    spark, awkward_folder, as_if_large, tmp_path
):
    raw = read_tables(spark, awkward_folder)
    clean, rejected_sales = gold.validate_to_silver(raw, str(tmp_path))
    for base_tables, aggregated_tables in zip(
        (clean, raw), gold.with_sales_aggregates(clean, raw, rejected_sales)
    ):
        expected = build_reports(base_tables)
        actual = build_reports(aggregated_tables)
        for name in ("top_3_most_sold_per_department_netherlands", "best_salesperson"):
            assert set(actual[name].inputFiles()).isdisjoint(raw[SALES].inputFiles())
            assert actual[name].dtypes == expected[name].dtypes
            assert (
                collect_sorted_rows(actual[name])
                == collect_sorted_rows(expected[name])
                != []
            )


def test_merge_quarantines_rows_without_extra_scan(spark, tmp_path):
    current = CurrentSales(spark, str(tmp_path))
    for load_no, max_scans in ((1, 3), (2, 4)):
        sales = [
            make_sale(id=sale_id, quantity=load_no) for sale_id in (None, 0, 0, load_no)
        ]
        load, rows_read = with_read_counter(create_input_df(spark, SALES, sales))
        current.merge(load, load_no)
        assert rows_read.value <= max_scans * len(sales)
    assert collect_sorted_rows(current.rows(), "id", "quantity") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(current.quarantine(), "id", "quantity") == [
        (None, 1),
        (None, 2),
    ]


@pytest.mark.parametrize("unfinished", ["sales_without_id", "current_sales"])
def test_replay_completes_partially_committed_merge(spark, tmp_path, unfinished):
    load = create_input_df(
        spark, SALES, [make_sale(id=sale_id) for sale_id in (None, None, 1, 1, 2)]
    )
    CurrentSales(spark, str(tmp_path)).merge(load, 1)
    (tmp_path / unfinished / "version=1/_SUCCESS").unlink()
    current = CurrentSales(spark, str(tmp_path))
    current.merge(load, 1)
    assert collect_sorted_rows(current.rows(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(current.quarantine(), "id") == [(None,), (None,)]


@pytest.mark.parametrize("crowded_id", [7, None])
def test_hot_key_rows_are_split_without_materialization(spark, crowded_id):
    ids = [1, 2, 2, None, *(2 * spark.sparkContext.defaultParallelism * [crowded_id])]
    sales = create_input_df(spark, SALES, [make_sale(id=sale_id) for sale_id in ids])
    duplicates = find_duplicate_keys(sales, "id")
    with settings(spark, {ROWS_PER_SALT_CONF: 2}):
        splits = split_duplicates_and_nulls(sales, "id", duplicates)
    assert [df.count() for df in splits] == [1, 2 + ids.count(7), ids.count(None)]
    assert {file for df in splits for file in df.inputFiles()} == set(
        duplicates.keys.inputFiles()
    )
