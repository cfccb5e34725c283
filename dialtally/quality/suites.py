"""Standard data quality checks for the three report input datasets."""

from collections.abc import Mapping

from dialtally.functions.addresses import STANDARD_ADDRESS_PATTERN
from dialtally.quality.rules import (
    AtMost,
    Matches,
    NonNegative,
    NotNull,
    References,
    RowCount,
    Rule,
    Unique,
)
from dialtally.schemas import ACTIVITY, DATASETS, PROFILE, SALES

# Row counts of a standard delivery.
EXPECTED_ROWS = {ACTIVITY: 1_000, PROFILE: 1_000, SALES: 10_000}

NON_NEGATIVE_RULES = (
    NonNegative(ACTIVITY, "calls_made"),
    NonNegative(ACTIVITY, "calls_successful"),
    NonNegative(PROFILE, "sales_amount"),
    NonNegative(SALES, "age"),
    NonNegative(SALES, "quantity"),
)
KNOWN_CALLER = References(SALES, "caller_id", ACTIVITY, "id")
SUCCESSES_WITHIN_CALLS = AtMost(ACTIVITY, "calls_successful", "calls_made")
ADDRESS_FORMAT = Matches(PROFILE, "address", STANDARD_ADDRESS_PATTERN, "address(es)")

INTERMEDIATE_SUITE = (KNOWN_CALLER, SUCCESSES_WITHIN_CALLS, ADDRESS_FORMAT)


def row_count_rules(expected_rows: Mapping[str, int] = EXPECTED_ROWS) -> list[Rule]:
    """Return an exact row count rule for each dataset."""
    return [RowCount(dataset, expected=expected_rows[dataset]) for dataset in DATASETS]


def basic_suite(expected_rows: Mapping[str, int] = EXPECTED_ROWS) -> list[Rule]:
    """Return the 14 checks applied on every run: primary key, row count and non-negativity checks, in that order."""
    key_rules = [
        rule_cls(dataset, "id")
        for dataset in DATASETS
        for rule_cls in (NotNull, Unique)
    ]
    return [*key_rules, *row_count_rules(expected_rows), *NON_NEGATIVE_RULES]


def full_suite(expected_rows: Mapping[str, int] = EXPECTED_ROWS) -> list[Rule]:
    """Return the basic checks followed by the three intermediate checks."""
    return [*basic_suite(expected_rows), *INTERMEDIATE_SUITE]
