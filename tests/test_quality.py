"""Tests for data quality rules, the quality gate, table-driven rules and rule suggestions."""

import logging
import random

import pytest
from pyspark.sql.functions import col

from dialtally.quality import queries, suites
from dialtally.quality.configured import ALL_KINDS, run_configured_rules
from dialtally.quality.evaluation import evaluate
from dialtally.quality.gate import QualityCheckFailed, enforce_rules
from dialtally.quality.monitoring import find_id_gaps
from dialtally.quality.rules import (
    AtMost,
    NonNegative,
    NotNull,
    RowCount,
    Unique,
    WithinRange,
)
from dialtally.quality.suggestions import suggest_rules
from dialtally.schemas import ACTIVITY, PROFILE, RULES, SALES
from dialtally.sources.tables import read_tables
from tests.small_team import TEAM_TABLES, TEAM_ROW_COUNTS
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    make_sale,
    create_input_df,
)


def observed(tables, *rules) -> list[int]:
    return [
        count
        for _, count in collect_sorted_rows(evaluate(tables, rules), "seq", "observed")
    ]


def test_unique_rule_counts_repeated_nulls_as_duplicates(spark):
    tables = {
        ACTIVITY: create_input_df(spark, ACTIVITY, [(1,), (None,), (None,)]),
        PROFILE: create_input_df(spark, PROFILE, [(1,)] * 3),
    }
    assert observed(
        tables, NotNull(ACTIVITY, "id"), Unique(ACTIVITY, "id"), Unique(PROFILE, "id")
    ) == [2, 1, 2]


def test_duplicate_and_gap_detection_handle_bitmap_word_and_int64_boundaries(spark):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        66,
        2**24 - 1,
        2**24,
        2**48 + 1,
        2**63 - 2,
        2**63 - 1,
    ]
    activity_df = create_input_df(
        spark, ACTIVITY, [(employee_id,) for employee_id in [*ids, *ids[::2], None]]
    )
    assert observed({ACTIVITY: activity_df}, Unique(ACTIVITY, "id")) == [len(ids[::2])]
    assert collect_sorted_rows(find_id_gaps(activity_df)) == [
        (low + 1, high - 1) for low, high in zip(ids, ids[1:]) if high - low > 1
    ]


def test_known_caller_rule_counts_each_row_with_unknown_or_null_caller(spark):
    tables = {
        ACTIVITY: create_input_df(spark, ACTIVITY, [(1,), (1,), (None,)]),
        SALES: create_input_df(
            spark,
            SALES,
            [make_sale(caller_id=caller_id) for caller_id in (1, 9, 9, None)],
        ),
    }
    assert observed(tables, suites.KNOWN_CALLER) == [3]


def test_zero_nan_and_null_are_not_negative(spark):
    amounts = [0.0, -0.0, float("nan"), None, -0.01, float("-inf")]
    tables = {
        PROFILE: create_input_df(
            spark, PROFILE, [{"sales_amount": amount} for amount in amounts]
        )
    }
    assert observed(
        tables,
        NonNegative(PROFILE, "sales_amount"),
        WithinRange(PROFILE, "sales_amount", -1, 0),
    ) == [2, 2]


def test_numeric_strings_are_compared_as_numbers(spark):
    tables = {
        "calls": spark.createDataFrame(
            [("-1.5", "1"), ("n/a", "1"), ("10", "9"), ("9", "10")], ["won", "made"]
        )
    }
    assert observed(
        tables, NonNegative("calls", "won"), AtMost("calls", "won", "made")
    ) == [1, 1]


def test_address_prefix_must_match_standard_format(spark):
    # All addresses are fictional.
    valid = [
        "Molenweg, 8, 2011 KL",
        "Molenweg,8,2011 KL",
        "Molenweg, 8, 2011 KL, Haarlem",
        None,
    ]
    invalid = [
        "Molenweg 8, 2011 KL",
        "Molenweg, 8a, 2011 KL",
        "Dijk, 8, 2011 kl",
        "Sint-Jan, 8, 2011 KL",
        "2011 KL",
        "",
    ]
    for addresses, violations in ((valid, 0), (invalid, len(invalid))):
        tables = {
            PROFILE: create_input_df(
                spark, PROFILE, [{"address": address} for address in addresses]
            )
        }
        assert observed(tables, suites.ADDRESS_FORMAT) == [violations]


def test_row_rules_share_one_scan_per_table(spark, sample_folder):
    rules = [
        *suites.NON_NEGATIVE_RULES,
        *suites.row_count_rules(),
        suites.SUCCESSES_WITHIN_CALLS,
        suites.ADDRESS_FORMAT,
    ]
    assert (
        get_physical_plan(evaluate(read_tables(spark, sample_folder), rules)).count(
            "FileScan"
        )
        == 3
    )


def test_valid_tables_pass_all_checks(spark, caplog):
    tables = {
        dataset: create_input_df(spark, dataset, rows)
        for dataset, rows in TEAM_TABLES.items()
    }
    results_df = enforce_rules(
        tables, suites.full_suite(TEAM_ROW_COUNTS), halt_on_failure=True
    )
    assert collect_sorted_rows(results_df, "seq", "passed") == [
        (seq, True) for seq in range(1, 18)
    ]
    assert not caplog.messages


def test_quality_gate_logs_all_failures_or_halts_on_first(spark, caplog):
    tables = {ACTIVITY: create_input_df(spark, ACTIVITY, [(1,), (1,)])}
    rules = [
        NotNull(ACTIVITY, "id"),
        Unique(ACTIVITY, "id"),
        RowCount(ACTIVITY, expected=5),
    ]
    duplicate_warning = "[employee_activity] Column 'id' has 1 duplicate value(s)."
    caplog.set_level(logging.WARNING)

    enforce_rules(tables, rules)
    assert caplog.messages == [
        duplicate_warning,
        "[employee_activity] Expected 5 rows, found 2.",
    ]

    caplog.clear()
    with pytest.raises(QualityCheckFailed) as exc_info:
        enforce_rules(tables, rules, halt_on_failure=True)
    assert caplog.messages == [duplicate_warning] == [str(exc_info.value)]
    assert exc_info.value.failure.seq == 2


def test_invalid_rule_configs_do_not_block_other_rules(spark):
    rule_configs = [
        (1, ACTIVITY, "within_range", "calls_made", "0 to 9.5", 1),
        (2, ACTIVITY, "within_range", "calls_made", "zero to ten", 0),
        (3, ACTIVITY, "matches", "area", "(", 0),
        (4, ACTIVITY, "matches", "area", "^[a-z]", None),
    ]
    tables = {ACTIVITY: create_input_df(spark, ACTIVITY, [(1, "IT", 10), (2, "hr", 9)])}
    assert collect_sorted_rows(
        run_configured_rules(create_input_df(spark, RULES, rule_configs[:1]), tables),
        "status",
    ) == [("invalid",)]
    results_df = run_configured_rules(
        create_input_df(spark, RULES, rule_configs), tables, ALL_KINDS
    )
    assert collect_sorted_rows(results_df, "rule_id", "observed", "status") == [
        (1, 1, "passed"),
        (2, None, "invalid"),
        (3, None, "invalid"),
        (4, 1, "failed"),
    ]


def test_large_rule_sets_are_evaluated_in_batches(spark):
    rule_configs = [
        (rule_id, ACTIVITY, "matches", "area", f"^.{{{rule_id % 7}}}", 0)
        for rule_id in range(10_001)
    ]
    tables = {
        ACTIVITY: create_input_df(
            spark, ACTIVITY, [(1, "x" * length) for length in range(7)]
        )
    }
    results_df = run_configured_rules(
        create_input_df(spark, RULES, rule_configs), tables, rules_per_plan=3
    )
    assert collect_sorted_rows(results_df, "rule_id", "observed") == [
        (rule_id, rule_id % 7) for rule_id in range(10_001)
    ]


def test_suggestions_cover_large_value_sets_and_exclude_spurious_rules(
    spark, sample_folder
):
    suggestions = collect_sorted_rows(
        queries.dq_rule_suggestions(spark, sample_folder),
        "column_name",
        "basis",
        "argument",
    )
    assert {row[0] for row in suggestions if row[1] == "allowed values"} == {
        "area",
        "country",
        "product_sold",
    }
    # All real key and ordering rules are already configured. Address uniqueness and quantity < age hold only by chance.
    assert [row for row in suggestions if row[1] in ("ordering", "key")] == []


def test_suggestions_detect_seeded_constraints_and_report_accurate_violation_counts(
    spark,
):
    rng = random.Random(1)
    activity_rows = [
        (employee_id, rng.choice(["IT", "R&D (new)"]), 50 + employee_id % 7)
        for employee_id in range(1000, 1300)
    ]
    activity_rows = [(*row, row[2] - rng.randrange(3)) for row in activity_rows]
    activity_rows += [
        (None, None, None, None),
        (1000, "it ", -1, 3),
        (1001, "IT", 90_000, 0),
    ]
    sales = [
        make_sale(
            id=sale_id, caller_id=rng.randrange(1000, 1302), company=f"Shop {sale_id}"
        )
        for sale_id in range(900)
    ]
    tables = {
        ACTIVITY: create_input_df(spark, ACTIVITY, activity_rows),
        SALES: create_input_df(spark, SALES, [*sales, make_sale(company="???")]).select(
            "id", "caller_id", "company"
        ),
    }
    suggestions = suggest_rules(
        tables,
        create_input_df(spark, RULES, [(1, ACTIVITY, "unique", "id", "ignored", 0)]),
    ).collect()

    violations_by_rule = {
        (row.dataset, row.column_name, row.basis, row.argument): row.violations
        for row in suggestions
    }
    assert (
        violations_by_rule[
            ACTIVITY, "area", "allowed values", r"\A(?:IT|R&D \(new\))\z"
        ]
        == 1
    )
    assert violations_by_rule[ACTIVITY, "calls_made", "range", "50.0 to 56.0"] == 2
    assert (
        violations_by_rule[ACTIVITY, "calls_successful", "ordering", "calls_made"] == 1
    )
    assert violations_by_rule[SALES, "id", "key", None] == 1
    assert (SALES, "caller_id", "link", f"{ACTIVITY}.id") in violations_by_rule
    assert (SALES, "company", "shape") in {key[:3] for key in violations_by_rule}
    assert (ACTIVITY, "id", "key", None) not in violations_by_rule

    rule_configs = [
        (
            rule_id,
            row.dataset,
            row.check_kind,
            row.column_name,
            row.argument,
            row.violations,
        )
        for rule_id, row in enumerate(suggestions)
    ]
    results_df = run_configured_rules(
        create_input_df(spark, RULES, rule_configs), tables, ALL_KINDS
    )
    assert not collect_sorted_rows(results_df.filter(col("status") != "passed"))
