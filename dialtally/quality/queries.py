"""Data quality checks and diagnostics over a directory of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialtally.concurrency import map_concurrently
from dialtally.operators.unions import union_labelled
from dialtally.quality import identities, links, monitoring, profiling, suites
from dialtally.quality.configured import run_configured_rules
from dialtally.quality.departments import count_issues_by_department
from dialtally.quality.evaluation import evaluate, find_violations
from dialtally.quality.gate import enforce_rules, failed_checks
from dialtally.quality.rules import NotNull, Rule, Unique
from dialtally.quality.suggestions import suggest_rules
from dialtally.schemas import ACTIVITY, DATASETS, PROFILE, RULES, SALES
from dialtally.sources.tables import read_table, read_tables


def dq_key_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each dataset for null ids."""
    return _run_checks(spark, sf_dir, [NotNull(dataset, "id") for dataset in DATASETS])


def dq_key_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each dataset for duplicate ids."""
    return _run_checks(spark, sf_dir, [Unique(dataset, "id") for dataset in DATASETS])


def dq_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each dataset has the expected row count for a standard delivery."""
    return _run_checks(spark, sf_dir, suites.row_count_rules())


def dq_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check call counts, revenue, ages and quantities for negative values."""
    return _run_checks(spark, sf_dir, suites.NON_NEGATIVE_RULES)


def dq_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for sales whose caller isn't a known employee."""
    return _run_checks(spark, sf_dir, [suites.KNOWN_CALLER], [SALES, ACTIVITY])


def dq_successful_le_made(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for employees with more successful calls than calls made."""
    return _run_checks(spark, sf_dir, [suites.SUCCESSES_WITHIN_CALLS], [ACTIVITY])


def dq_address_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check for addresses that don't start with street, house number and postcode."""
    return _run_checks(spark, sf_dir, [suites.ADDRESS_FORMAT], [PROFILE])


def dq_basic_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the id, row count and non-negative checks, logging a warning for each failure."""
    return enforce_rules(read_tables(spark, sf_dir), suites.basic_suite()).drop(
        "message"
    )


def dq_intermediate_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the caller foreign key, call count and address checks, logging a warning for each failure."""
    return enforce_rules(read_tables(spark, sf_dir), suites.INTERMEDIATE_SUITE).drop(
        "message"
    )


def dq_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full suite and return the failed checks with their warning messages."""
    return failed_checks(enforce_rules(read_tables(spark, sf_dir), suites.full_suite()))


def dq_offending_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids and values that fail the null id, non-negative, call count and address checks."""
    return find_violations(read_tables(spark, sf_dir), suites.full_suite())


def dq_configured_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the rules configured by data stewards in the rules table."""
    return run_configured_rules(
        read_table(spark, sf_dir, RULES), read_tables(spark, sf_dir)
    )


def dq_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each dataset's duplicate ids and whether their rows are identical or conflicting."""
    tables = read_tables(spark, sf_dir)
    duplicates = map_concurrently(
        spark,
        lambda dataset: identities.summarize_duplicate_keys(tables[dataset]),
        tables,
    )
    return union_labelled(duplicates, "dataset")


def dq_namesakes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find shared employee names that the best-salesperson report aggregates as one person."""
    return identities.find_shared_names(
        read_table(spark, sf_dir, PROFILE), read_table(spark, sf_dir, SALES)
    )


def dq_one_to_one(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find employees who don't have exactly one activity row and one profile row."""
    return links.find_unpaired_employees(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def dq_orphan_callers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched callers whose sales are dropped by the report joins."""
    tables = read_tables(spark, sf_dir)
    return links.find_orphan_callers(tables[SALES], tables[ACTIVITY], tables[PROFILE])


def dq_join_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile source and reported sales quantities per country."""
    tables = read_tables(spark, sf_dir)
    return links.measure_join_impact(tables[SALES], tables[ACTIVITY], tables[PROFILE])


def dq_department_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count data quality issues in each department's employee records."""
    return count_issues_by_department(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def dq_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the three datasets."""
    tables = read_tables(spark, sf_dir)
    return union_labelled(
        map_concurrently(
            spark, lambda name: profiling.profile_columns(tables[name]), tables
        ),
        "dataset",
    )


def dq_label_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants of departments, countries and products that exact-match filters and groupings miss."""
    return profiling.find_label_variants(
        read_table(spark, sf_dir, ACTIVITY).select("area"),
        read_table(spark, sf_dir, SALES).select("country", "product_sold"),
    )


def dq_id_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the sale id sequence, which indicate missing records or null ids."""
    return monitoring.find_id_gaps(read_table(spark, sf_dir, SALES))


def dq_sales_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure month-over-month drift in the country and product distributions."""
    return monitoring.compute_monthly_drift(read_table(spark, sf_dir, SALES))


def dq_rule_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest rules that nearly all rows satisfy and that are not yet in the rules table."""
    return suggest_rules(read_tables(spark, sf_dir), read_table(spark, sf_dir, RULES))


def _run_checks(
    spark: SparkSession,
    sf_dir: str,
    rules: Sequence[Rule],
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    return evaluate(read_tables(spark, sf_dir, datasets), rules).drop("message")
