"""Analytics queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from dialtally.analytics import estimates, rankings, trends
from dialtally.analytics.addresses import standardize_addresses
from dialtally.analytics.scorecards import employee_scorecards
from dialtally.operators.unions import union_labelled
from dialtally.plans.queries import employee_join
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.tables import read_table, read_tables, write_table
from dialtally.workspace import new_scratch_path


def address_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each profile's address into street, house number, postcode and town."""
    return standardize_addresses(
        read_table(spark, sf_dir, PROFILE).select("id", "address")
    )


def bonus_winner_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bonus winners in each department."""
    return rankings.bonus_winners(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def top_sellers_all_departments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 employees by revenue in each department."""
    return rankings.top_sellers_per_department(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def top_products_all_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three products per department and country."""
    return rankings.top_products_per_country(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )


def best_salesperson_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top salesperson per country and month."""
    return rankings.monthly_leaders(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, PROFILE)
    )


def employee_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's metrics and ranks."""
    return employee_scorecards(
        employee_join(spark, sf_dir), read_table(spark, sf_dir, SALES)
    )


def sales_dashboard_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dashboard's totals and subtotals under `spark.checkpoint.dir`, and return the stored table."""
    totals = trends.dashboard_totals(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )
    return write_table(totals, new_scratch_path(spark, "dashboard"), "dashboard_totals")


def department_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly units sold per department."""
    return trends.monthly_trend(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )


def product_mix_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product mix for each age band."""
    return trends.product_mix_by_age(read_table(spark, sf_dir, SALES))


def approx_key_uniqueness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a cheap, approximate check for duplicate ids in the three datasets."""
    tables = read_tables(spark, sf_dir)
    return union_labelled(
        {name: estimates.key_uniqueness(df) for name, df in tables.items()}, "dataset"
    )


def approx_customer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per department and country."""
    return estimates.customer_reach(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )


def approx_sales_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate revenue quantiles within each department."""
    return estimates.revenue_quantiles(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def approx_top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which companies account for at least 0.5% of the sales rows."""
    return estimates.key_accounts(read_table(spark, sf_dir, SALES))
