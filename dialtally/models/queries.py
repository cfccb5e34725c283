"""Entry points that fit and apply each model on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dialtally.models.anomalies import score_anomalies
from dialtally.models.departments import predict_departments
from dialtally.models.forecast import forecast_demand
from dialtally.models.outliers import compute_quantity_limits
from dialtally.models.performance import (
    predict_revenue,
    filter_valid_employees,
    segment_employees,
)
from dialtally.models.recommendations import recommend_products
from dialtally.models.strength import fit_seller_strength
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.tables import read_table

# Recommendations target the last quarter of the year, and demand is forecast for December.
CAMPAIGN_START = "2025-10-01"
FIRST_FORECAST_WEEK = date(2025, 12, 1)


def quantity_outlier_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's quantity range after outlier removal."""
    return compute_quantity_limits(read_table(spark, sf_dir, SALES))


def seller_adjusted_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each seller's relative order size, adjusted for country and product mix."""
    return fit_seller_strength(read_table(spark, sf_dir, SALES))


def expected_sales_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's actual revenue and the revenue their department's model predicts from their calls."""
    return predict_revenue(_read_valid_employees(spark, sf_dir))


def seller_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster employees into four performance segments."""
    return segment_employees(_read_valid_employees(spark, sf_dir))


def department_from_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each seller's recorded department and the department predicted from the products they sold."""
    return predict_departments(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five new products to each company for the last quarter."""
    return recommend_products(read_table(spark, sf_dir, SALES), CAMPAIGN_START)


def product_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast units sold per product for the first four weeks of December."""
    return forecast_demand(read_table(spark, sf_dir, SALES), FIRST_FORECAST_WEEK)


def sale_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each sale."""
    return score_anomalies(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, ACTIVITY)
    )


def _read_valid_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_valid_employees(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )
