"""Data quality gate: log a warning for each failed rule, or fail fast on the first."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dialtally.quality.evaluation import evaluate
from dialtally.quality.rules import Rule
from dialtally.sources.tables import Tables, literal_table

log = logging.getLogger(__name__)


class QualityCheckFailed(Exception):
    """Raised when a rule fails with `halt_on_failure` set. `failure` is that rule's row in the full `results`."""

    def __init__(self, failure: Row, results: DataFrame):
        super().__init__(failure.message)
        self.failure = failure
        self.results = results


def enforce_rules(
    tables: Tables, rules: Sequence[Rule], *, halt_on_failure: bool = False
) -> DataFrame:
    """Evaluate the rules once, log a warning for each failure in rule order, and return all results.

    Raises:
        QualityCheckFailed: After the first warning, if `halt_on_failure` is set.
    """
    evaluated = evaluate(tables, rules)
    rows = sorted(
        evaluated.collect(), key=lambda row: row.seq
    )  # Safe to collect: one row per rule.
    results = literal_table(evaluated.sparkSession, rows, evaluated.schema)
    for failure in (row for row in rows if not row.passed):
        log.warning(failure.message)
        if halt_on_failure:
            raise QualityCheckFailed(failure, results)
    return results


def failed_checks(results: DataFrame) -> DataFrame:
    """Return the failed checks in `results`. `halts` flags the first, where a fail-fast run would stop."""
    failures = results.filter(~col("passed"))
    is_first_failure = col("seq") == failures.agg(F.min("seq")).scalar()
    return failures.select(
        "seq",
        "dataset",
        "rule",
        "column_name",
        "observed",
        "expected",
        is_first_failure.alias("halts"),
        "message",
    )
