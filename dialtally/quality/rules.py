"""Declarative data quality rules. A rule passes when its observed count equals the expected count."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, lit
from pyspark.sql.types import IntegralType, StringType

from dialtally.functions.numbers import sum_or_zero
from dialtally.operators import bitmaps
from dialtally.sources.tables import Tables

# Replaced with the observed count in warning messages.
OBSERVED_PLACEHOLDER = "<observed>"

# Warning message template for each rule kind. Names in braces are fields of the rule.
WARNING_TEMPLATES = {
    "not_null": "Column '{column}' has <observed> NULL value(s).",
    "unique": "Column '{column}' has <observed> duplicate value(s).",
    "row_count": "Expected {expected} rows, found <observed>.",
    "non_negative": "Column '{column}' has <observed> negative value(s).",
    "references": "<observed> {column} value(s) have no matching {parent_column} in {parent}.",
    "at_most": "<observed> row(s) where {column} > {limit}.",
    "within_range": "Column '{column}' has <observed> value(s) outside {lowest} to {highest}.",
    "matches": "<observed> {noun} do not match the expected format.",
}


@dataclass(frozen=True)
class Rule(ABC):
    """An assertion about a `column` of the table named `dataset`."""

    kind: ClassVar[str]

    dataset: str
    column: str | None
    expected: int = field(default=0, kw_only=True)

    def warning(self) -> str:
        """Return the failure message, with `OBSERVED_PLACEHOLDER` in place of the count."""
        return f"[{self.dataset}] {WARNING_TEMPLATES[self.kind].format(**vars(self))}"


class RowRule(Rule):
    """A rule evaluated on each row independently. All row rules on a table share a single scan."""

    @abstractmethod
    def counts(self, table: DataFrame) -> Column:
        """Return a predicate that is true for the rows this rule counts."""


class KeyRule(Rule):
    """A rule that compares values across rows, which requires a shuffle on its column."""

    @abstractmethod
    def observe(self, tables: Tables, by: Sequence[str]) -> DataFrame:
        """Return the grouping columns `by` and the `observed` count for each group."""

    def _rows_per_value(self, tables: Tables, by: Sequence[str]) -> DataFrame:
        grouped = tables[self.dataset].groupBy(*by, col(self.column).alias("_value"))
        return grouped.agg(count("*").alias("_rows"))


@dataclass(frozen=True)
class NotNull(RowRule):
    """Counts nulls."""

    kind = "not_null"

    def counts(self, table: DataFrame) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class RowCount(RowRule):
    """Counts all rows."""

    kind = "row_count"
    column: None = field(default=None, init=False)

    def counts(self, table: DataFrame) -> Column:
        return lit(True)


@dataclass(frozen=True)
class NonNegative(RowRule):
    """Counts negative values. Nulls pass."""

    kind = "non_negative"

    def counts(self, table: DataFrame) -> Column:
        return _comparable_column(table, self.column) < 0


@dataclass(frozen=True)
class AtMost(RowRule):
    """Counts rows where `column` exceeds the column named by `limit`. A null on either side passes."""

    kind = "at_most"
    limit: str

    def counts(self, table: DataFrame) -> Column:
        return _comparable_column(table, self.column) > _comparable_column(
            table, self.limit
        )


@dataclass(frozen=True)
class WithinRange(RowRule):
    """Counts values outside the inclusive range from `lowest` to `highest`. Nulls pass."""

    kind = "within_range"
    lowest: float
    highest: float

    def counts(self, table: DataFrame) -> Column:
        return ~_comparable_column(table, self.column).between(
            self.lowest, self.highest
        )


@dataclass(frozen=True)
class Matches(RowRule):
    """Counts strings with no match for the regex `pattern`. `noun` labels them in the warning. Nulls pass."""

    kind = "matches"
    pattern: str
    noun: str = "value(s)"

    def counts(self, table: DataFrame) -> Column:
        return ~col(self.column).rlike(self.pattern)


@dataclass(frozen=True)
class Unique(KeyRule):
    """Counts duplicates beyond the first occurrence of each value, treating null as a value."""

    kind = "unique"

    def observe(self, tables: Tables, by: Sequence[str]) -> DataFrame:
        table = tables[self.dataset]
        if isinstance(table.schema[self.column].dataType, IntegralType):
            groups = bitmaps.pack_bitmaps(table, self.column, by)
            duplicate_count = col("rows") - bit_count("bits")
        else:
            groups = self._rows_per_value(tables, by)
            duplicate_count = col("_rows") - 1
        return groups.groupBy(*by).agg(sum_or_zero(duplicate_count).alias("observed"))


@dataclass(frozen=True)
class References(KeyRule):
    """Counts rows whose foreign key is null or has no match in `parent_column` of the `parent` table."""

    kind = "references"
    parent: str
    parent_column: str

    def observe(self, tables: Tables, by: Sequence[str]) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(*by, col(self.parent_column).alias("_value"))
            .distinct()
        )
        orphans = self._rows_per_value(tables, by).join(
            parent_keys, [*by, "_value"], "left_anti"
        )
        return orphans.groupBy(*by).agg(sum_or_zero("_rows").alias("observed"))


def _comparable_column(table: DataFrame, name: str) -> Column:
    """Cast string columns to double for comparison, since one malformed value makes schema inference pick string."""
    is_string = isinstance(table.schema[name].dataType, StringType)
    return col(name).try_cast("double") if is_string else col(name)
