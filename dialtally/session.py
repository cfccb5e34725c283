"""Spark session and logging setup for the CLI commands. All other code uses the caller's session."""

import logging
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "dialtally",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from `spark-submit`."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def log_to_console() -> None:
    """Enable timestamped console logging at INFO level for this package."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dialtally").setLevel(logging.INFO)
