"""Test queries against hand-computed results on small synthetic inputs, covering ties, nulls, gaps and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from dialtally.analytics import queries as analytics
from dialtally.deliveries import queries as deliveries
from dialtally.layers import queries as layers
from dialtally.plans import queries as plans
from dialtally.quality import queries as quality
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES, UPDATES
from tests.support import (
    NOON,
    assert_same_rows,
    change,
    make_delivery,
    collect_sorted_rows,
    make_sale,
    write_input_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def start_of(day: date) -> datetime:
    return datetime.combine(day, datetime.min.time())


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects sorted rows, optionally selecting columns."""
    return lambda query, tables, *columns: collect_sorted_rows(
        query(spark, write_input_tables(tmp_path, tables)), *columns
    )


def test_standardizes_common_address_formats(run):
    addresses = [
        "Olkpad 8a, 7302kt, Selveen",
        " Dijk,\xa012,\t1234  AB ",
        "1234AB,, Oss, flat 2",
    ]
    addresses += ["Dijk, 1234 AB", "", None]
    profiles = [
        {"id": employee_id, "address": address}
        for employee_id, address in enumerate(addresses)
    ]
    columns = "id", "street", "house_number", "postcode", "town", "status"
    assert run(analytics.address_standardize, {PROFILE: profiles}, *columns) == [
        (0, "Olkpad", "8a", "7302 KT", "Selveen", "full"),
        (1, "Dijk", "12", "1234 AB", None, "full"),
        (2, None, None, "1234 AB", "Oss", "no_street"),
        (3, None, None, None, None, "unparsed"),
        (4, None, None, None, None, "unparsed"),
        (5, None, None, None, None, "missing"),
    ]


def test_bonus_goes_to_highest_sales_amount_in_top_three_including_ties(run):
    employees = [
        (1, "IT", 100, None),
        (2, "IT", 90, 50.0),
        (3, "IT", 80, 50.0),
        (4, "IT", 76, 900.0),
    ]
    employees += [(5, None, 80, 60.0), (6, "HR", 75, 999.0)]
    tables = {
        ACTIVITY: [
            (employee_id, area, 100, calls_successful)
            for employee_id, area, calls_successful, _ in employees
        ],
        PROFILE: [
            {"id": employee_id, "sales_amount": amount}
            for employee_id, _, _, amount in employees
        ],
    }
    winners = run(
        analytics.bonus_winner_per_department,
        tables,
        "area",
        "id",
        "rank",
        "overall_winner",
    )
    assert winners == [(None, 5, 1, True), ("IT", 2, 2, False), ("IT", 3, 3, False)]


def test_monthly_leaders_with_tie_clear_winner_and_no_runner_up(run):
    orders = [
        (1, JANUARY, 5),
        (2, JANUARY, 5),
        (9, JANUARY, 99),
        (1, FEBRUARY, 9),
        (1, FEBRUARY, -2),
        (2, FEBRUARY, 3),
    ]
    orders += [(2, MARCH, -1), (1, MARCH, None)]
    tables = {
        SALES: [
            make_sale(caller_id=caller_id, sold_at=start_of(month), quantity=units)
            for caller_id, month, units in orders
        ],
        PROFILE: [(1, "ann"), (1, "Zoe"), (2, None)],
    }
    columns = "month", "caller_id", "name", "total_quantity", "margin"
    assert run(analytics.best_salesperson_per_month, tables, *columns) == [
        (JANUARY, 1, "Zoe", 5, 0),
        (JANUARY, 2, None, 5, 0),
        (FEBRUARY, 1, "Zoe", 7, 4),
        (MARCH, 2, None, -1, None),
    ]


def test_duplicate_profile_does_not_double_count_units(run):
    tables = {
        SALES: [
            make_sale(caller_id=1, quantity=6),
            make_sale(caller_id=2, quantity=10),
        ],
        PROFILE: [(1,), (1,), (2,)],
    }
    assert run(plans.best_salesperson_by_id, tables) == [("Netherlands", 2, 10)]


def test_scorecards_rank_ties_equally_and_default_missing_totals_to_zero(run):
    tables = {
        ACTIVITY: [
            (1, "IT", 4, 1),
            (2, "IT", 0, 0),
            (3, None, 2, None),
            (4, "IT", 1, 1),
            (5, "IT", 1, 1),
        ],
        PROFILE: [
            (employee_id, None, None, amount)
            for employee_id, amount in enumerate([9.0, 9.0, 7.0, 1.0, None], 1)
        ],
        SALES: [
            make_sale(quantity=5),
            make_sale(quantity=-1, company="acme"),
            make_sale(quantity=None, company=None),
        ],
    }
    columns = (
        "id",
        "success_rate",
        "sale_count",
        "total_quantity",
        "company_count",
        "area_rank",
        "company_rank",
    )
    assert run(analytics.employee_scorecard, tables, *columns) == [
        (1, 0.25, 3, 4, 2, 1, 1),
        (2, None, 0, 0, 0, 1, 1),
        (3, None, 0, 0, 0, 1, 3),
        (4, 1.0, 0, 0, 0, 3, 4),
        (5, 1.0, 0, 0, 0, None, None),
    ]


def test_dashboard_grouping_levels_distinguish_null_keys_from_subtotals(run):
    sales = [
        make_sale(country=None, quantity=None),
        make_sale(caller_id=2, quantity=3),
        make_sale(caller_id=9),
    ]
    totals = run(
        analytics.sales_dashboard_totals,
        {SALES: sales, ACTIVITY: [(1, "IT"), (2, "IT"), (2, "IT")]},
    )
    assert len(totals) == 12
    assert [row for row in totals if row[0] in (0, 4, 7)] == [
        (0, None, "IT", "Lamp", 1, None, 1),
        (0, "Netherlands", "IT", "Lamp", 2, 6, 1),
        (4, None, "IT", "Lamp", 3, 6, 2),
        (7, None, None, None, 3, 6, 2),
    ]


def test_monthly_trend_handles_year_boundary_zero_total_and_missing_month(run):
    december = date(2024, 12, 1)
    may = date(2025, 5, 1)
    units_by_month = {december: 4, JANUARY: 6, FEBRUARY: None, MARCH: 2, may: 1}
    sales = [
        make_sale(sold_at=start_of(month), quantity=quantity)
        for month, quantity in units_by_month.items()
    ]
    assert run(
        analytics.department_monthly_trend,
        {SALES: [*sales, make_sale(sold_at=None)], ACTIVITY: [(1,)]},
    ) == [
        (None, december, 4, None, None, 4),
        (None, JANUARY, 6, 4, 0.5, 6),
        (None, FEBRUARY, 0, 6, -1.0, 6),
        (None, MARCH, 2, 0, None, 8),
        (None, may, 1, None, None, 9),
    ]


def test_history_periods_close_only_on_department_change_or_delete(run):
    jan_start, feb_start, mar_start, apr_start = map(
        start_of, (JANUARY, FEBRUARY, MARCH, APRIL)
    )
    changes = [
        change(1, area="HR", changed_at=jan_start),
        change(2, area="Lost", changed_at=feb_start),
        change(3, area=None, changed_at=feb_start),
        change(4, change_kind="delete", changed_at=mar_start),
        change(5, area=None, changed_at=apr_start),
        change(6, id=2, change_kind="delete"),
    ]
    assert run(
        layers.department_history,
        {UPDATES: changes, ACTIVITY: [(1, "IT"), (1, "HR"), (1, None)]},
    ) == [
        (1, None, feb_start, mar_start),
        (1, None, apr_start, None),
        (1, "HR", None, feb_start),
    ]


def test_as_of_join_includes_change_at_exact_sale_timestamp(run):
    timestamps = [NOON - ONE_MICROSECOND, NOON, NOON + ONE_MICROSECOND]
    sales = [
        make_sale(sold_at=timestamp, quantity=10**power)
        for power, timestamp in enumerate(timestamps)
    ]
    tables = {
        SALES: [
            *sales,
            make_sale(caller_id=None, quantity=None),
            make_sale(sold_at=None),
        ],
        UPDATES: [
            change(2, area="HR"),
            change(1, area="Lost"),
            change(3, change_kind="delete", changed_at=timestamps[2]),
        ],
        ACTIVITY: [(1, "IT")],
    }
    assert run(layers.department_units_at_sale_time, tables) == [
        (MARCH, "departed", None, 1, 100),
        (MARCH, "employed", "HR", 1, 10),
        (MARCH, "employed", "IT", 1, 1),
        (MARCH, "unknown", None, 1, 0),
    ]


def test_restatement_distinguishes_late_arriving_sales_from_corrections(run):
    cutoff = start_of(APRIL)
    sales = [
        *[make_sale(id=1, quantity=1, received_at=cutoff - ONE_MICROSECOND)] * 2,
        make_sale(id=2, quantity=10, received_at=cutoff),
        make_sale(id=3, quantity=100),
        make_sale(id=3, quantity=200),
        make_sale(id=3, quantity=300, country=None, received_at=cutoff),
        make_sale(id=4, quantity=1000),
        make_sale(id=4, sold_at=None, received_at=cutoff),
        make_sale(id=None, quantity=10_000),
    ]
    assert run(layers.month_end_restatement, {SALES: sales}) == [
        (MARCH, None, 0, 0, 300, 300),
        (MARCH, "Netherlands", 1201, 10, -1200, 11),
    ]


def test_header_layouts(run):
    files = [
        make_delivery(1, ACTIVITY, ' \r\n"area",id,Calls_made,id\r\n'),
        make_delivery(
            2, ACTIVITY, "area,id,Calls_made,id", delivered_at=NOON - ONE_MICROSECOND
        ),
        make_delivery(3, PROFILE, ""),
        make_delivery(4, "other", "id"),
    ]
    assert run(deliveries.csv_header_drift, {DELIVERIES: files}) == [
        (
            ACTIVITY,
            "area|id|Calls_made|id",
            2,
            NOON - ONE_MICROSECOND,
            "calls_made|calls_successful",
            "Calls_made",
            True,
        ),
        (PROFILE, "", 1, NOON, "id|name|address|sales_amount", "", False),
    ]


def test_audit_counts_records_and_links_duplicates_to_earliest_file(run):
    text = "id\r\n1\n  \n\n1"
    files = [
        make_delivery(1, SALES, text, expected_rows=2),
        make_delivery(
            2, SALES, text, expected_rows=3, delivered_at=NOON - ONE_MICROSECOND
        ),
        make_delivery(3, SALES, text, batch_id=2),
        make_delivery(4, SALES, "", expected_rows=0),
    ]
    audit = run(
        deliveries.csv_delivery_audit,
        {DELIVERIES: files},
        "file_id",
        "row_count",
        "count_ok",
        "copy_of",
    )
    assert audit == [
        (1, 2, True, 2),
        (2, 2, False, None),
        (3, 2, None, None),
        (4, 0, True, None),
    ]


def test_join_impact_weights_sales_by_match_count(run):
    sales = [
        make_sale(quantity=2),
        make_sale(quantity=None),
        make_sale(caller_id=2, quantity=10),
        make_sale(caller_id=None, quantity=-1),
    ]
    assert run(
        quality.dq_join_impact,
        {SALES: sales, ACTIVITY: [(1,)] * 3 + [(None,)], PROFILE: [(2,)]},
    ) == [
        (ACTIVITY, "Netherlands", 11, 2, 9, 4, 4, 6),
        (PROFILE, "Netherlands", 11, 3, 1, 0, 0, 10),
    ]


def test_label_variants_differ_in_case_surrounding_spaces_or_unicode_form(run):
    areas = [
        "IT",
        "IT",
        " it",
        "I T",
        None,
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Cafe",
    ]
    assert run(
        quality.dq_label_variants,
        {ACTIVITY: [(1, area) for area in areas], SALES: [make_sale(country="it")]},
    ) == [
        ("area", " it", 1, "IT", 2),
        ("area", "Café", 1, "Cafe\N{COMBINING ACUTE ACCENT}", 1),
    ]


def test_drift_compares_only_consecutive_months(run):
    countries = {
        JANUARY: ["A", "A", "A", "B"],
        FEBRUARY: ["A", None, None, None],
        APRIL: ["C"],
    }
    sales = [
        make_sale(sold_at=start_of(month), country=country)
        for month in countries
        for country in countries[month]
    ]
    drift = run(quality.dq_sales_drift, {SALES: sales})
    assert_same_rows(
        drift,
        [
            ("country", FEBRUARY, 0.75, None, 0.75),
            ("product_sold", FEBRUARY, 0.0, "Lamp", 0.0),
        ],
    )


def test_strict_run_completes_on_valid_tables(run):
    tables = {
        ACTIVITY: [(employee_id, "IT", 4, 4) for employee_id in range(1000)],
        PROFILE: [
            (employee_id, "Ann", "Dijk, 1, 1234 AB", 1.0 * employee_id)
            for employee_id in range(1000)
        ],
        SALES: [make_sale(id=sale_id) for sale_id in range(10_000)],
    }
    assert run(plans.report_run_halt_on_failure, tables) == [
        ("completed", *[None] * 6, 6)
    ]
