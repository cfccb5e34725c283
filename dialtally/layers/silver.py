"""Silver layer: sales enriched with seller details, and validated tables with invalid rows quarantined."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, nullif, struct, when

from dialtally.concurrency import run_concurrently
from dialtally.functions.addresses import is_standard
from dialtally.functions.text import concat_matching_labels
from dialtally.operators.employees import join_employees, distinct_caller_ids
from dialtally.operators.lookups import find_duplicate_keys, split_duplicates
from dialtally.operators.ranking import with_first_flag
from dialtally.operators.sizes import fits_broadcast
from dialtally.operators.skew import HotKeys, salted_join
from dialtally.quality.gate import enforce_rules
from dialtally.quality.suites import EXPECTED_ROWS, full_suite
from dialtally.schemas import ACTIVITY, EMPLOYEE_VALUES, PROFILE, SALES
from dialtally.sources.tables import Tables, write_table, write_tables
from dialtally.workspace import materialize, scratch_scope

UNKNOWN_CALLER = "unknown_caller"


class ValidatedRows(NamedTuple):
    """Stored validation result: the valid rows, and the quarantined rows with their rejection `reasons`."""

    clean: DataFrame
    quarantine: DataFrame


def enrich_sales(
    sales: DataFrame, activity: DataFrame, profile: DataFrame
) -> DataFrame:
    """Join each sale to its seller's activity and profile, dropping sales without a known employee."""
    sellers = materialize(
        join_employees(activity, profile).withColumnRenamed("id", "caller_id")
    )
    sales_with_caller = sales.filter(col("caller_id").isNotNull())
    return salted_join(sales_with_caller, sellers, ["caller_id"]).select(
        *sales.columns, *EMPLOYEE_VALUES
    )


@scratch_scope()
def store_enriched_sales(
    tables: Tables, folder: str, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Run warning-only quality checks on the three datasets, then write and return the `enrich_sales` result."""
    enforce_rules(tables, full_suite(expected_rows))
    return write_table(
        enrich_sales(tables[SALES], tables[ACTIVITY], tables[PROFILE]),
        folder,
        "sales_enriched",
    )


def validate_sales(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Return every sale with its rejection `reasons`, which is null for valid rows.

    Among rows sharing an id, all but the latest received are flagged as duplicates. Only duplicate ids are ranked
    and only unknown callers are joined, so the other sales avoid a shuffle as long as invalid rows are rare.
    """
    newest_first = [
        desc("received_at"),
        *map(desc, sales.drop("id", "received_at").columns),
    ]
    has_id = col("id").isNotNull()
    callers = sales.select("caller_id").dropna().distinct()
    duplicate_ids, unknown_callers = run_concurrently(
        sales.sparkSession,
        lambda: find_duplicate_keys(sales, "id"),
        lambda: materialize(
            callers.join(
                distinct_caller_ids(activity, "is_known"), "caller_id", "left_anti"
            )
        ),
    )
    unique, duplicates = split_duplicates(sales, "id", duplicate_ids.keys)
    # When the unique rows are split off (the broadcast path), they already include the sales with a null id.
    unranked = unique if fits_broadcast(duplicate_ids.keys) else sales.filter(~has_id)
    ranked = with_first_flag(
        duplicates.filter(has_id),
        ["id"],
        newest_first,
        "is_current",
        duplicate_ids.most,
    )
    flagged = unranked.withColumn("is_current", lit(True)).unionByName(ranked)
    unknown_callers = unknown_callers.withColumn("is_stranger", lit(True))
    joined = salted_join(
        flagged, unknown_callers, ["caller_id"], "left", HotKeys(sales, ["caller_id"])
    )
    reasons = concat_matching_labels(
        {
            "null_id": ~has_id,
            "surplus_id": ~col("is_current"),
            "negative_age": col("age") < 0,
            "negative_quantity": col("quantity") < 0,
            UNKNOWN_CALLER: col("caller_id").isNull() | col("is_stranger"),
        }
    )
    return joined.select(*sales.columns, nullif(reasons, lit("")).alias("reasons"))


@scratch_scope()
def screen_sales(sales: DataFrame, activity: DataFrame, folder: str) -> ValidatedRows:
    """Store the clean and quarantined sales in a single write, so every input row ends up in exactly one of them."""
    verdict = when(col("reasons").isNull(), "clean").otherwise("quarantine")
    stored = write_table(
        validate_sales(sales, activity).withColumn("verdict", verdict),
        folder,
        "sales",
        ["verdict"],
    )
    return ValidatedRows(
        stored.filter(col("verdict") == "clean").select(sales.columns),
        stored.filter(col("verdict") == "quarantine").drop("verdict"),
    )


def validate_employees(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Return one row per id with its rejection `reasons`; '' means that its values are valid and unambiguous."""
    calls_made = col("calls_made")
    calls_successful = col("calls_successful")
    activity_by_id = _summarize_by_id(
        activity,
        "activity",
        {
            "negative_calls": (calls_made < 0) | (calls_successful < 0),
            "excess_successes": calls_successful > calls_made,
        },
    )
    profile_by_id = _summarize_by_id(
        profile, "profile", {"negative_sales_amount": col("sales_amount") < 0}
    )
    violation_cols = [
        *activity_by_id.drop("id", "activity").columns,
        *profile_by_id.drop("id", "profile").columns,
    ]
    reasons = concat_matching_labels(
        {
            "no_activity": col("activity").isNull(),
            "no_profile": col("profile").isNull(),
            **{violation: col(violation) for violation in violation_cols},
        }
    )
    return activity_by_id.join(profile_by_id, "id", "full").select(
        "id", "activity.*", "profile.*", reasons.alias("reasons")
    )


@scratch_scope()
def screen_employees(
    activity: DataFrame, profile: DataFrame, folder: str
) -> ValidatedRows:
    """Write one row per valid employee and quarantine the input rows of all others.

    A non-standard address is flagged rather than rejected, since no metric depends on it.
    """
    validated = materialize(validate_employees(activity, profile))
    is_clean = col("reasons") == ""
    clean = (
        validated.filter(is_clean)
        .drop("reasons")
        .withColumn("address_ok", is_standard(col("address")))
    )
    invalid_ids = materialize(validated.filter(~is_clean).select("id", "reasons"))

    rows = activity.withColumn("dataset", lit(ACTIVITY)).unionByName(
        profile.withColumn("dataset", lit(PROFILE)), allowMissingColumns=True
    )
    has_null_id = col("id").isNull()
    if fits_broadcast(invalid_ids):
        rejected = rows.join(invalid_ids, "id", "left").filter(
            has_null_id | col("reasons").isNotNull()
        )
    else:
        # A shuffled outer join would send all rows with a null id to one task, causing skew.
        rejected = rows.join(invalid_ids, "id").unionByName(
            rows.filter(has_null_id), allowMissingColumns=True
        )
    quarantine = rejected.fillna({"reasons": "null_id"}).select(
        "dataset", "id", *EMPLOYEE_VALUES, "reasons"
    )
    return ValidatedRows(
        *write_tables(
            {"employees_clean": clean, "employees_quarantine": quarantine}, folder
        ).values()
    )


def _summarize_by_id(
    df: DataFrame, name: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per id: one row as the struct `name`, a conflict flag, and whether any row has each violation."""
    values = struct(*df.drop("id").columns)
    return (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(values).alias(name),
            (F.min(values) != F.max(values)).alias(f"conflicting_{name}"),
            *(
                bool_or(condition).alias(violation)
                for violation, condition in violations.items()
            ),
        )
    )
