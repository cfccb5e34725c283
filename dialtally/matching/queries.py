"""Entity resolution queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from dialtally.matching.companies import cluster_company_names
from dialtally.matching.people import find_duplicate_people
from dialtally.schemas import PROFILE, SALES, UPDATES
from dialtally.sources.tables import read_table


def duplicate_employee_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find people with multiple employee ids, using their profiles and all subsequent updates."""
    return find_duplicate_people(
        read_table(spark, sf_dir, PROFILE), read_table(spark, sf_dir, UPDATES)
    )


def company_name_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the spelling variants of each customer's name so that its sales can be aggregated."""
    return cluster_company_names(read_table(spark, sf_dir, SALES))
