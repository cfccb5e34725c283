"""Queries that build the storage layers from a directory of Parquet tables.

Each run writes to a new directory under `spark.checkpoint.dir`. Incremental tables are populated by replaying
the year's data as the loads in which it arrived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialtally.concurrency import run_concurrently
from dialtally.functions.times import timestamp_literal, period_conditions
from dialtally.layers import gold, history, silver
from dialtally.layers.bronze import RawStore
from dialtally.layers.current import CurrentEmployees, CurrentSales
from dialtally.layers.layered_run import MedallionPipeline
from dialtally.layers.release import ValidatedSales
from dialtally.layers.restatement import restate_months
from dialtally.plans.outputs import build_reports, compute_control_totals, read_reports
from dialtally.plans.queries import employee_join
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES, UPDATES
from dialtally.sources.tables import read_table, read_tables, write_table
from dialtally.workspace import materialize, new_scratch_path

# The date of the initial bronze load, and the start dates of the second and third loads of sales and changes.
FIRST_RAW_LOAD = "2025-07-01"
LOAD_CUTOFFS = ("2025-05-01", "2025-09-01")


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the first half-year's files and then all files into the bronze layer, and return its inventory."""
    deliveries = read_table(spark, sf_dir, DELIVERIES)
    store = RawStore(spark, new_scratch_path(spark, "bronze"))
    store.ingest(
        deliveries.filter(col("delivered_at") < timestamp_literal(FIRST_RAW_LOAD))
    )
    store.ingest(deliveries)
    return store.inventory()


def silver_sales_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run data quality checks, then write and return the sales enriched with seller details."""
    return silver.store_enriched_sales(
        read_tables(spark, sf_dir), new_scratch_path(spark, "silver")
    )


def silver_employees_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the employee tables and return the valid employees."""
    activity = read_table(spark, sf_dir, ACTIVITY)
    profile = read_table(spark, sf_dir, PROFILE)
    return silver.screen_employees(
        activity, profile, new_scratch_path(spark, "silver")
    ).clean


def silver_sales_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the sales and return the quarantined rows with their rejection reasons."""
    sales = read_table(spark, sf_dir, SALES)
    activity = read_table(spark, sf_dir, ACTIVITY)
    return silver.screen_sales(
        sales, activity, new_scratch_path(spark, "silver")
    ).quarantine


def gold_reports_from_clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the reports from clean rows and return their control totals alongside those of the raw rows."""
    tables = read_tables(spark, sf_dir)
    folder = new_scratch_path(spark, "layers")
    clean_tables, rejected_sales = gold.validate_to_silver(tables, folder)
    clean_tables, raw_tables = gold.with_sales_aggregates(
        clean_tables, tables, rejected_sales
    )
    report_files, raw_totals = run_concurrently(
        spark,
        lambda: gold.publish_clean_reports(tables, folder, clean_tables),
        lambda: materialize(compute_control_totals(build_reports(raw_tables))),
    )
    raw_totals = raw_totals.withColumnsRenamed(
        {"row_count": "raw_row_count", "control_total": "raw_control_total"}
    )
    return compute_control_totals(read_reports(spark, report_files)).join(
        raw_totals, "output"
    )


def sales_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each load of sales and return the current version of each sale."""
    current = CurrentSales(spark, new_scratch_path(spark, "current"))
    for load_no, load in enumerate(
        _split_into_loads(read_table(spark, sf_dir, SALES), "received_at"), start=1
    ):
        current.merge(load, load_no)
    return current.rows()


def gold_totals_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the sales totals after each load and return the final totals."""
    totals = gold.SalesTotals(
        read_table(spark, sf_dir, ACTIVITY), new_scratch_path(spark, "totals")
    )
    for load_no, load in enumerate(
        _split_into_loads(read_table(spark, sf_dir, SALES), "received_at"), start=1
    ):
        totals.apply(load, load_no)
    return totals.rows()


def employee_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each load of personnel changes into the joined employee table and return the result."""
    current = CurrentEmployees(spark, new_scratch_path(spark, "current"))
    current.start_from(employee_join(spark, sf_dir))
    for load in _split_into_loads(read_table(spark, sf_dir, UPDATES), "logged_at"):
        current.merge(load)
    return current.rows()


def layered_run_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the medallion pipeline on each load of delivered files and return per-load metrics for the six reports."""
    pipeline = MedallionPipeline(spark, new_scratch_path(spark, "layered-run"))
    for load_no, load in enumerate(
        _split_into_loads(read_table(spark, sf_dir, DELIVERIES), "delivered_at"),
        start=1,
    ):
        pipeline.apply(load, load_no)
    return pipeline.figures()


def quarantine_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every sale that was quarantined, with the load of personnel changes that released it, if any."""
    validated = ValidatedSales(spark, new_scratch_path(spark, "screened-sales"))
    validated.start_from(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )
    for load_no, load in enumerate(
        _split_into_loads(read_table(spark, sf_dir, UPDATES), "logged_at"), start=1
    ):
        validated.release(load, load_no)
    return validated.released().unionByName(
        validated.quarantine(), allowMissingColumns=True
    )


def month_end_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile closed and final units per month and country, splitting the gap into late sales and corrections."""
    return restate_months(read_table(spark, sf_dir, SALES))


def department_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the periods that each employee spent in each department."""
    periods = history.department_periods(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, UPDATES)
    )
    return write_table(
        periods, new_scratch_path(spark, "history"), "department_history"
    )


def department_units_at_sale_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly units by the seller's department as of the time of sale."""
    tables = read_tables(spark, sf_dir, [SALES, ACTIVITY, UPDATES])
    return history.units_at_sale_time(tables[SALES], tables[ACTIVITY], tables[UPDATES])


def _split_into_loads(df: DataFrame, arrival_col: str) -> list[DataFrame]:
    return [
        df.filter(in_period)
        for in_period in period_conditions(arrival_col, LOAD_CUTOFFS)
    ]
