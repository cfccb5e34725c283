"""The streaming jobs when rows come in several micro-batches, and when a job is stopped in between."""

import logging
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dialtally.operators.employees import join_employees
from dialtally.plans import duckdb_sql as plans_sql
from dialtally.plans.queries import employee_join
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES, UPDATES
from dialtally.sources.tables import read_table, stream_table
from dialtally.streaming import duckdb_sql
from dialtally.streaming.daily import DailyCountrySales, QualityMonitor
from dialtally.streaming.ingest import DeliveryIngest, SalesDeduplication
from dialtally.streaming.reports import (
    LiveBestSalespeople,
    LiveDepartmentBreakdown,
    LiveTopProducts,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NOON,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    change,
    collect_sorted_rows,
    make_sale,
    create_input_df,
    write_input_tables,
)


def session(spark, folder):
    return spark


def activity(spark, folder):
    return read_table(spark, folder, ACTIVITY)


def profile(spark, folder):
    return read_table(spark, folder, PROFILE)


# For each job: what it is made from, the table that it streams, and its final result.
JOBS = {
    DeliveryIngest: (session, DELIVERIES, duckdb_sql.RECORDS_PER_DELIVERY_DAY),
    SalesDeduplication: (session, SALES, duckdb_sql.DISTINCT_SALES),
    DailyCountrySales: (session, SALES, duckdb_sql.DAILY_COUNTRY_SALES),
    QualityMonitor: (activity, SALES, duckdb_sql.DAILY_QUALITY_COUNTS),
    LiveTopProducts: (activity, SALES, plans_sql.TOP_PRODUCTS),
    LiveBestSalespeople: (profile, SALES, plans_sql.BEST_SALESPEOPLE),
    LiveDepartmentBreakdown: (
        employee_join,
        UPDATES,
        duckdb_sql.CURRENT_DEPARTMENT_TOTALS,
    ),
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_restarted_job_replays_its_last_batch_without_losing_or_repeating_rows(
    spark, awkward_folder, tmp_path, job
):
    made_from, streamed, statement = JOBS[job]
    rows = generate_edge_case_tables()[streamed]
    random.Random(0).shuffle(rows)
    source = tmp_path / f"{streamed}.parquet"
    source.mkdir()

    def arrive_and_run(name: str, arrivals: list):
        pq.write_table(
            create_arrow_table(streamed, arrivals), source / f"{name}.parquet"
        )
        restarted = job(made_from(spark, awkward_folder), f"{tmp_path}/job")
        return restarted.catch_up(stream_table(spark, str(tmp_path), streamed))

    arrive_and_run("first", rows[::2])
    # As if the job had been killed after writing its output, but before Spark noted that.
    commits = list(tmp_path.glob("job/checkpoints/*/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert_matches_sql(arrive_and_run("second", rows[1::2]), statement, awkward_folder)


def test_rows_are_late_only_after_a_full_week(spark, tmp_path):
    week = timedelta(weeks=1)
    sales = [
        make_sale(id=1, quantity=2, received_at=NOON + week),
        make_sale(
            id=2, quantity=30, received_at=NOON + week + timedelta(microseconds=1)
        ),
        make_sale(id=3, sold_at=None),
    ]
    job = DailyCountrySales(spark, f"{tmp_path}/job")
    totals = job.catch_up(
        stream_table(spark, write_input_tables(tmp_path, {SALES: sales}), SALES)
    )
    assert collect_sorted_rows(totals) == [(NOON.date(), "Netherlands", 1, 2, 1, 30)]
    assert collect_sorted_rows(job.set_aside(), "id", "reason") == [
        (2, "late"),
        (3, "undated"),
    ]


def test_the_monitor_warns_about_days_with_over_a_tenth_of_flawed_rows(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.WARNING)
    next_day = NOON + timedelta(days=1)
    monitor = QualityMonitor(create_input_df(spark, ACTIVITY, [(1,)]), str(tmp_path))
    a_tenth = [make_sale(id=None, age=-1), *[make_sale()] * 9]
    monitor.process(
        create_input_df(
            spark, SALES, [*a_tenth, make_sale(caller_id=9, received_at=next_day)]
        ),
        0,
    )
    monitor.process(create_input_df(spark, SALES, [make_sale(quantity=-1)]), 1)
    assert caplog.messages == [
        "1 of the 1 sales received on 2025-03-04 are flawed.",
        "2 of the 11 sales received on 2025-03-03 are flawed.",
    ]


def test_a_returned_order_hands_the_lead_to_a_seller_from_an_earlier_batch(
    spark, tmp_path
):
    job = LiveBestSalespeople(
        create_input_df(spark, PROFILE, [(1, "Ann"), (2, "Bo"), (3, None)]),
        str(tmp_path),
    )
    elsewhere = ("Peru", "Bo", None)
    batches = [
        (
            [(1, None, 9), (2, None, 7), (3, None, 7), (2, "Peru", None)],
            [(None, "Ann", 9), elsewhere],
        ),
        ([(1, None, -5)], [(None, None, 7), (None, "Bo", 7), elsewhere]),
        ([(2, None, -1)], [(None, None, 7), elsewhere]),
        (
            [(1, None, 3), (1, "Peru", -2)],
            [(None, None, 7), (None, "Ann", 7), ("Peru", "Ann", -2)],
        ),
    ]
    for batch_id, (orders, leaders) in enumerate(batches):
        sales = [
            make_sale(caller_id=caller, country=country, quantity=quantity)
            for caller, country, quantity in orders
        ]
        job.process(create_input_df(spark, SALES, sales), batch_id)
        assert collect_sorted_rows(job.result()) == leaders
    assert spark.read.parquet(f"{tmp_path}/seller_units/version=2").count() == 1


def test_amounts_that_are_taken_back_leave_no_trace_in_the_breakdown(spark, tmp_path):
    amounts = [(1, 0.1), (2, 1e300), (2, math.nan), (3, 5.0)]
    profiles = create_input_df(
        spark,
        PROFILE,
        [{"id": number, "sales_amount": amount} for number, amount in amounts],
    )
    calls = create_input_df(
        spark, ACTIVITY, [(1, "IT", 4, 1), (2, "IT", 6, 6), (3, "HR", 1, 1)]
    )
    job = LiveDepartmentBreakdown(join_employees(calls, profiles), str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(job.result()),
        [("HR", 1, 5.0, "100.00%"), ("IT", 3, math.nan, "81.25%")],
    )
    job.process(
        create_input_df(
            spark,
            UPDATES,
            [change(1, id=2, change_kind="delete"), change(2, id=3, area="HR")],
        ),
        0,
    )
    assert collect_sorted_rows(job.result()) == [
        ("HR", 1, None, None),
        ("IT", 1, 0.1, "25.00%"),
    ]
