"""Data quality rules that data stewards configure in a table, so that adding a check needs no code change."""

import re
from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    struct,
    try_reflect,
    when,
)
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from dialtally.functions.literals import nested_literal
from dialtally.operators.unions import union_all
from dialtally.quality.evaluation import observe
from dialtally.quality.rules import (
    AtMost,
    Matches,
    NonNegative,
    NotNull,
    References,
    RowCount,
    Rule,
    Unique,
    WithinRange,
)
from dialtally.sources.tables import Tables, empty_table
from dialtally.workspace import materialize

# The rule kinds allowed in a rule table by default.
STANDARD_KINDS = frozenset(
    rule.kind
    for rule in (NotNull, Unique, RowCount, NonNegative, AtMost, Matches, References)
)
ALL_KINDS = STANDARD_KINDS | {WithinRange.kind}

# Maximum number of distinct rules batched into one query plan, where they share table scans.
RULES_PER_PLAN = 200

# The columns that make up a rule spec.
_RULE_COLUMNS = ("dataset", "check_kind", "column_name", "argument")

# The argument of a `within_range` rule, such as "18 to 85".
_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)"
_RANGE = re.compile(f"{_NUMBER} to {_NUMBER}")


def run_configured_rules(
    rules_df: DataFrame,
    tables: Tables,
    kinds: Collection[str] = STANDARD_KINDS,
    rules_per_plan: int = RULES_PER_PLAN,
) -> DataFrame:
    """Evaluate a rule table of any size, returning one row per entry with its observed value and status.

    The status is 'passed', 'failed', or 'invalid' if the entry's kind is not in `kinds` or it can't be run.
    Invalid entries don't block the others. Duplicate rule specs are evaluated only once.
    """
    # Validate patterns with the Java regex engine, since that is what will run them.
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("argument")
    )
    specs_df = (
        rules_df.filter(col("check_kind").isin(*kinds))
        .select(*_RULE_COLUMNS)
        .distinct()
    )
    spec_rows = specs_df.withColumn(
        "is_pattern", compiled.isNotNull()
    ).toLocalIterator()
    valid_rules = (
        (entry, rule) for entry in spec_rows if (rule := parse_rule(entry, tables))
    )

    spec_type = specs_df.schema.simpleString()
    observations = [
        empty_table(rules_df.sparkSession, f"wording {spec_type}, observed long")
    ]
    while batch := list(islice(valid_rules, rules_per_plan)):
        batch_specs = [
            {name: entry[name] for name in _RULE_COLUMNS} for entry, _ in batch
        ]
        spec_col = element_at(
            nested_literal(batch_specs, f"array<{spec_type}>"), col("seq")
        ).alias("wording")
        observations.append(
            materialize(
                observe(tables, [rule for _, rule in batch]).select(
                    spec_col, "observed"
                )
            )
        )

    status = (
        when(col("observed").isNull(), "invalid")
        .when(col("observed") == coalesce("expected", lit(0)), "passed")
        .otherwise("failed")
    )
    results = rules_df.withColumn("wording", struct(*_RULE_COLUMNS)).join(
        union_all(observations), "wording", "left"
    )
    return results.select(
        "rule_id",
        "dataset",
        "check_kind",
        "column_name",
        "observed",
        status.alias("status"),
    )


def parse_rule(entry: Row, tables: Tables) -> Rule | None:
    """Parse an entry into a `Rule`. Return None for unknown names, incompatible types or an invalid argument."""
    dataset = entry.dataset
    column = entry.column_name
    argument = entry.argument
    category = _get_type_category(tables, dataset, column)
    parent, _, parent_column = (argument or "").partition(".")
    match entry.check_kind:
        case RowCount.kind if dataset in tables:
            return RowCount(dataset)
        case NotNull.kind if category:
            return NotNull(dataset, column)
        case Unique.kind if category:
            return Unique(dataset, column)
        case NonNegative.kind if category == "numbers":
            return NonNegative(dataset, column)
        case AtMost.kind if category in (
            "numbers",
            "times",
        ) and category == _get_type_category(tables, dataset, argument):
            return AtMost(dataset, column, argument)
        case WithinRange.kind if category == "numbers" and (
            bounds := _RANGE.fullmatch(argument or "")
        ):
            return WithinRange(dataset, column, *map(float, bounds.groups()))
        case Matches.kind if category == "texts" and entry.is_pattern:
            return Matches(dataset, column, argument)
        case References.kind if category and category == _get_type_category(
            tables, parent, parent_column
        ):
            return References(dataset, column, parent, parent_column)
    return None


def _get_type_category(tables: Tables, dataset: str, column: str | None) -> str | None:
    """Return a column's type category, or None if the column is missing. Columns in one category are comparable."""
    if dataset not in tables or column not in tables[dataset].columns:
        return None
    data_type = tables[dataset].schema[column].dataType
    categories = {
        "numbers": NumericType,
        "times": (TimestampType, TimestampNTZType),
        "texts": StringType,
    }
    return next(
        (name for name, types in categories.items() if isinstance(data_type, types)),
        data_type.simpleString(),
    )
