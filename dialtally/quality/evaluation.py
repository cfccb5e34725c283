"""Evaluate a list of data quality rules in a single lazy query plan."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    inline,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from dialtally.functions.literals import nested_literal
from dialtally.operators.unions import union_all
from dialtally.quality.rules import OBSERVED_PLACEHOLDER, RowRule, Rule
from dialtally.sources.tables import Tables

_RULE_METADATA_SCHEMA = "array<struct<dataset: string, rule: string, column_name: string, expected: long, warning: string>>"


def observe(tables: Tables, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Compute the `observed` count for each rule, keyed by `seq`, its 1-based position in `rules`.

    If `by` is given, the rules are evaluated independently for each group of those columns. A rule may
    then produce no row for a group in which it has nothing to count.
    """
    aggs_by_dataset = defaultdict(list)
    observations = []
    for seq, rule in enumerate(rules, start=1):
        seq_col = lit(seq).alias("seq")
        if isinstance(rule, RowRule):
            count = count_if(rule.counts(tables[rule.dataset]))
            aggs_by_dataset[rule.dataset].append(
                struct(seq_col, count.alias("observed"))
            )
        else:
            observations.append(
                rule.observe(tables, by).select(*by, seq_col, "observed")
            )
    for dataset, aggs in aggs_by_dataset.items():
        totals = tables[dataset].groupBy(*by).agg(array(*aggs).alias("counts"))
        observations.append(totals.select(*by, inline("counts")))
    return union_all(observations)


def evaluate(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, even for empty tables, with its count, pass flag and any failure `message`."""
    passed = col("observed") == col("about.expected")
    message = replace(
        "about.warning", lit(OBSERVED_PLACEHOLDER), col("observed").cast("string")
    )
    return (
        observe(tables, rules)
        .withColumn("about", _lookup_rule_metadata(rules))
        .select(
            "seq",
            "about.dataset",
            "about.rule",
            "about.column_name",
            "observed",
            "about.expected",
            passed.alias("passed"),
            when(~passed, message).alias("message"),
        )
    )


def find_violations(
    tables: Tables, rules: Sequence[Rule], key: str = "id"
) -> DataFrame:
    """Return one row per rule and violating record, with the record's `key` and the invalid value.

    The value is stored in `number` or `text`, depending on its type. Only row-level rules on a column are
    evaluated, so each table is scanned once and no shuffle is needed.
    """
    rules_by_dataset = defaultdict(list)
    for seq, rule in enumerate(rules, start=1):
        if isinstance(rule, RowRule) and rule.column is not None:
            rules_by_dataset[rule.dataset].append((seq, rule))
    violations = union_all(
        _find_table_violations(tables[dataset], indexed_rules, key)
        for dataset, indexed_rules in rules_by_dataset.items()
    )
    return violations.withColumn("about", _lookup_rule_metadata(rules)).select(
        "seq", "about.dataset", "about.rule", "about.column_name", key, "number", "text"
    )


def _find_table_violations(
    table: DataFrame, rules: Sequence[tuple[int, RowRule]], key: str
) -> DataFrame:
    def build_violation(seq: int, rule: RowRule) -> Column:
        value, null = col(rule.column), lit(None)
        is_numeric = isinstance(table.schema[rule.column].dataType, NumericType)
        number, text = (value, null) if is_numeric else (null, value)
        violation = struct(lit(seq), number, text).cast(
            "struct<seq: int, number: double, text: string>"
        )
        return when(rule.counts(table), violation)

    return table.select(
        key, inline(array(*(build_violation(*indexed_rule) for indexed_rule in rules)))
    ).dropna(subset="seq")


def _lookup_rule_metadata(rules: Sequence[Rule]) -> Column:
    """Look up the metadata struct of the rule at position `seq`."""
    return element_at(
        nested_literal([_describe_rule(rule) for rule in rules], _RULE_METADATA_SCHEMA),
        col("seq"),
    )


def _describe_rule(rule: Rule) -> dict[str, str | int | None]:
    metadata = {"dataset": rule.dataset, "rule": rule.kind, "column_name": rule.column}
    return {**metadata, "expected": rule.expected, "warning": rule.warning()}
