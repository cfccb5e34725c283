"""Entry points that run each streaming job over all data in a directory of Parquet tables and return its result.

Tables and checkpoints are written to a new directory under `spark.checkpoint.dir`. To run a job continuously
or resume it later, instantiate it directly with your own directory.
"""

from pyspark.sql import DataFrame, SparkSession

from dialtally.plans.queries import employee_join
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES, UPDATES
from dialtally.sources.tables import read_table, stream_table
from dialtally.streaming.daily import DailyCountrySales, QualityMonitor
from dialtally.streaming.ingest import DeliveryIngest, SalesDeduplication
from dialtally.streaming.reports import (
    LiveBestSalespeople,
    LiveDepartmentBreakdown,
    LiveTopProducts,
)
from dialtally.workspace import new_scratch_path


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the stream of delivered files and return counts per dataset and delivery date."""
    job = DeliveryIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, sf_dir, DELIVERIES))


def stream_sales_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact duplicates and redelivered rows from the sales stream. Corrections are kept."""
    job = SalesDeduplication(spark, new_scratch_path(spark, "distinct-sales"))
    return job.catch_up(stream_table(spark, sf_dir, SALES))


def stream_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the sales stream and return each department's top three products in the Netherlands."""
    job = LiveTopProducts(
        read_table(spark, sf_dir, ACTIVITY), new_scratch_path(spark, "top-products")
    )
    return job.catch_up(stream_table(spark, sf_dir, SALES))


def stream_best_salesperson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the sales stream and return each country's top salesperson."""
    job = LiveBestSalespeople(
        read_table(spark, sf_dir, PROFILE), new_scratch_path(spark, "best-salespeople")
    )
    return job.catch_up(stream_table(spark, sf_dir, SALES))


def stream_department_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the employee change stream and return metrics per department."""
    job = LiveDepartmentBreakdown(
        employee_join(spark, sf_dir), new_scratch_path(spark, "department-breakdown")
    )
    return job.catch_up(stream_table(spark, sf_dir, UPDATES))


def stream_daily_country_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales by date and country, counting those that arrived over a week late separately."""
    job = DailyCountrySales(spark, new_scratch_path(spark, "daily-sales"))
    return job.catch_up(stream_table(spark, sf_dir, SALES))


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid sales by arrival date and flag the days above the alert threshold."""
    job = QualityMonitor(
        read_table(spark, sf_dir, ACTIVITY), new_scratch_path(spark, "quality-monitor")
    )
    return job.catch_up(stream_table(spark, sf_dir, SALES))
