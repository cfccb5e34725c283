"""Test the medallion tables with replayed, out-of-order and interrupted loads."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from dialtally.layers import duckdb_sql
from dialtally.layers.bronze import RawStore
from dialtally.layers.current import CurrentEmployees, CurrentSales
from dialtally.layers.gold import SalesTotals
from dialtally.layers.layered_run import MedallionPipeline
from dialtally.layers.release import ValidatedSales
from dialtally.layers.silver import screen_employees, screen_sales
from dialtally.operators.employees import join_employees
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES, UPDATES
from dialtally.sources.tables import read_table
from dialtally.sources.versions import RETAINED_SNAPSHOTS, SnapshotTable
from tests.support import (
    NOON,
    assert_matches_sql,
    change,
    make_delivery,
    collect_sorted_rows,
    make_sale,
    create_input_df,
)

LATER = NOON + timedelta(days=1)


def test_raw_store_ingests_each_file_once_after_interrupted_write(spark, tmp_path):
    files = [
        make_delivery(1, SALES, "id\r\n1\n"),
        make_delivery(2, SALES, ""),
        make_delivery(3, SALES, "id\r\n1\n"),
    ]
    RawStore(spark, str(tmp_path)).ingest(create_input_df(spark, DELIVERIES, files[:1]))
    RawStore(spark, str(tmp_path)).ingest(create_input_df(spark, DELIVERIES, files))
    (tmp_path / "raw_files/version=2/_SUCCESS").unlink()

    store = RawStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.files(), "file_id") == [(1,)]
    for _ in range(2):
        store.ingest(create_input_df(spark, DELIVERIES, files))
    assert collect_sorted_rows(store.files(), "file_id", "load_no", "csv_text") == [
        (1, 1, "id\r\n1\n"),
        (2, 2, ""),
        (3, 2, "id\r\n1\n"),
    ]


def test_sales_and_totals_handle_out_of_order_replayed_and_interrupted_loads(
    spark, awkward_folder, tmp_path
):
    sales, activity = (
        read_table(spark, awkward_folder, name) for name in (SALES, ACTIVITY)
    )
    loads = {
        load_no: sales.filter(pmod(F.hash("company"), lit(3)) == load_no)
        for load_no in range(3)
    }

    SalesTotals(activity, str(tmp_path)).apply(loads[2], 2)
    CurrentSales(spark, str(tmp_path)).merge(
        loads[0], 0
    )  # Simulate a run interrupted before updating the totals.
    totals = SalesTotals(activity, str(tmp_path))
    totals.apply(loads[0], 0)
    totals.apply(loads[1], 1)

    assert_matches_sql(totals.sales.rows(), duckdb_sql.CURRENT_SALES, awkward_folder)
    assert_matches_sql(totals.rows(), duckdb_sql.CURRENT_SALES_TOTALS, awkward_folder)
    assert collect_sorted_rows(totals.sales.quarantine()) == collect_sorted_rows(
        sales.filter(col("id").isNull())
    )


def test_sales_merge_writes_only_changed_rows(spark, tmp_path):
    large_id = 2**33
    current = CurrentSales(spark, str(tmp_path))
    current.merge(
        create_input_df(
            spark,
            SALES,
            [
                make_sale(id=1),
                make_sale(id=2),
                make_sale(id=large_id, received_at=LATER),
            ],
        ),
        1,
    )
    corrected = make_sale(id=1, quantity=5, received_at=LATER)
    duplicate = make_sale(id=2)
    stale = make_sale(id=large_id, quantity=9)
    for _ in range(2):
        current.merge(create_input_df(spark, SALES, [corrected, duplicate, stale]), 2)
    assert collect_sorted_rows(current.ledger.changes(2), "id", "quantity", "sign") == [
        (1, 1, -1),
        (1, 5, 1),
    ]
    assert collect_sorted_rows(current.ledger.changes(3)) == []
    assert collect_sorted_rows(current.rows(), "id", "quantity") == [
        (1, 5),
        (2, 1),
        (large_id, 1),
    ]


def test_upsert_replaces_all_initial_rows_for_id_and_reinitialization_is_noop(
    spark, tmp_path
):
    ids = [(1,), (1,), (2**33,)]
    employees = join_employees(
        create_input_df(spark, ACTIVITY, ids), create_input_df(spark, PROFILE, ids)
    )
    current = CurrentEmployees(spark, str(tmp_path))
    current.start_from(employees)
    current.merge(create_input_df(spark, UPDATES, [change(1, area="HR")]))
    current.start_from(employees)
    assert collect_sorted_rows(current.rows(), "id", "area") == [
        (1, "HR"),
        (2**33, None),
    ]


def test_late_change_does_not_overwrite_newer_update_or_restore_deleted_row(
    spark, tmp_path
):
    activity = create_input_df(
        spark, ACTIVITY, [(1, "IT"), (2, "IT"), (3, "IT"), (3, "IT")]
    )
    current = CurrentEmployees(spark, str(tmp_path))
    current.start_from(
        join_employees(activity, create_input_df(spark, PROFILE, [(1,), (2,), (3,)]))
    )
    newer = [
        change(1, id=1, change_kind="delete", changed_at=LATER),
        change(2, id=2, area="HR", changed_at=LATER),
    ]
    older = [
        change(employee_id + 2, id=employee_id, area="Games")
        for employee_id in (1, 2, 4)
    ]
    for load in (newer, older, older):
        current.merge(create_input_df(spark, UPDATES, load))
    assert collect_sorted_rows(current.rows(), "id", "area") == [
        (2, "HR"),
        (3, "IT"),
        (3, "IT"),
        (4, "Games"),
    ]


def test_union_of_clean_and_quarantined_sales_equals_input(
    spark, awkward_folder, tmp_path
):
    sales, activity = (
        read_table(spark, awkward_folder, name) for name in (SALES, ACTIVITY)
    )
    clean, quarantine = screen_sales(sales, activity, str(tmp_path))
    assert collect_sorted_rows(
        clean.union(quarantine.drop("reasons"))
    ) == collect_sorted_rows(sales)


def test_invalid_employee_rows_are_quarantined_with_all_reasons(spark, tmp_path):
    calls = [
        (1, "IT", 4, 3),
        (1, "IT", 4, 3),
        (2, "IT", -1, 0),
        (3, "IT", 1, 1),
        (None, "IT", 1, 1),
    ]
    profiles = [(1, "Ann"), (3, "Bo"), (3, None)]
    clean, quarantine = screen_employees(
        create_input_df(spark, ACTIVITY, calls),
        create_input_df(spark, PROFILE, profiles),
        str(tmp_path),
    )
    assert collect_sorted_rows(clean) == [(1, "IT", 4, 3, "Ann", None, None, None)]
    assert collect_sorted_rows(quarantine, "id", "dataset", "reasons") == [
        (None, ACTIVITY, "null_id"),
        (2, ACTIVITY, "no_profile,negative_calls,excess_successes"),
        (3, ACTIVITY, "conflicting_profile"),
        (3, PROFILE, "conflicting_profile"),
        (3, PROFILE, "conflicting_profile"),
    ]


def test_snapshot_retention_expires_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id long").write(
        spark.range(1, numPartitions=1), 1
    )
    snapshots = SnapshotTable(spark, str(tmp_path), "id long")
    latest_version = RETAINED_SNAPSHOTS + 2
    for version in range(2, latest_version + 1):
        snapshots.write(spark.range(version, numPartitions=1), version)
    assert snapshots.versions() == [1, *range(3, latest_version + 1)]
    assert (snapshots.read().count(), snapshots.read(as_of=5).count()) == (
        latest_version,
        5,
    )


def test_interrupted_or_replayed_release_does_not_lose_or_duplicate_sales(
    spark, tmp_path
):
    sales = [
        make_sale(id=1),
        make_sale(id=2, caller_id=2),
        make_sale(id=3, caller_id=2, age=-1),
        make_sale(id=4, caller_id=3),
    ]
    sales, activity = create_input_df(
        spark, SALES, [*sales, make_sale(id=5, caller_id=None)]
    ), create_input_df(spark, ACTIVITY, [(1,)])
    hires = create_input_df(
        spark,
        UPDATES,
        [change(1, id=2), change(1, id=2), change(2, id=3, change_kind="delete")],
    )
    validated = ValidatedSales(spark, str(tmp_path))

    def assert_clean(*expected_ids: int) -> None:
        assert collect_sorted_rows(validated.clean(), "id") == [
            (sale_id,) for sale_id in expected_ids
        ]
        assert collect_sorted_rows(
            validated.clean().union(validated.quarantine().drop("reasons"))
        ) == collect_sorted_rows(sales)

    validated.start_from(sales, activity)
    validated.release(hires, 1)
    (tmp_path / "waiting_sales/version=1/_SUCCESS").unlink()
    assert_clean(1)
    with pytest.raises(ValueError):
        validated.release(hires, 2)

    validated.start_from(sales, activity)
    for load_no, load in (
        (1, hires),
        (2, create_input_df(spark, UPDATES, [change(3, id=3), change(4, id=2)])),
        (1, hires),
    ):
        validated.release(load, load_no)
    assert_clean(1, 2, 4)
    assert collect_sorted_rows(validated.released(), "id", "released_in") == [
        (2, 1),
        (4, 2),
    ]


def test_later_files_accept_update_and_retract_batches_after_interrupted_load(
    spark, tmp_path
):
    def make_sales_file(file_id: int, batch_id: int, quantity: int) -> dict:
        return make_delivery(
            file_id,
            SALES,
            f"id,caller_id,country,quantity\n1,{batch_id},Peru,{quantity}",
            batch_id=batch_id,
        )

    employee_files = [
        make_delivery(
            10 * batch_id + offset,
            dataset,
            f"id,name\n{batch_id},Seller {batch_id}",
            batch_id=batch_id,
        )
        for batch_id in (1, 2, 3, 4)
        for offset, dataset in enumerate((ACTIVITY, PROFILE))
    ]
    first_load = create_input_df(
        spark,
        DELIVERIES,
        [
            *employee_files,
            make_sales_file(51, 1, 1),
            make_sales_file(52, 2, 2),
            make_sales_file(53, 4, 4),
        ],
    )
    second_load = create_input_df(
        spark,
        DELIVERIES,
        [
            make_sales_file(61, 1, 10),
            make_sales_file(62, 2, -1),
            make_sales_file(63, 3, 3),
        ],
    )
    pipeline = MedallionPipeline(spark, str(tmp_path))
    pipeline.apply(first_load, 1)
    pipeline.raw.ingest(
        second_load, 2
    )  # Simulate a load interrupted after raw ingestion.

    pipeline = MedallionPipeline(spark, str(tmp_path))
    for load_no, load in ((2, second_load), (2, second_load), (1, first_load)):
        pipeline.apply(load, load_no)
    assert collect_sorted_rows(
        pipeline.clean_tables()[SALES], "caller_id", "quantity"
    ) == [(1, 10), (3, 3), (4, 4)]
    validation_results = collect_sorted_rows(
        pipeline.verdicts(), "batch_id", "failed_checks", "load_no"
    )
    assert validation_results == [(1, "", 2), (2, "14", 2), (3, "", 2), (4, "", 1)]
    metrics = (
        pipeline.figures().filter(col("output") == "best_salesperson").drop("output")
    )
    assert collect_sorted_rows(metrics) == [(1, 11, 3, 1, 4.0), (2, 14, 3, 1, 10.0)]
    assert (
        (tmp_path / "reports/best_salesperson/best_salesperson.csv")
        .read_text()
        .endswith("\nPeru,Seller 1,10\n")
    )
