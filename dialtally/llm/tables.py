"""Read training corpus tables stored in a common directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, which may be a file or a directory, without enforcing a schema."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
