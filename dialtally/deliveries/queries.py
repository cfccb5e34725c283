"""CSV ingestion and export queries over a directory of Parquet tables.

Any output is written to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dialtally.concurrency import map_concurrently
from dialtally.deliveries import admission, audits, loading
from dialtally.deliveries.column_gate import load_complete_files
from dialtally.deliveries.consolidation import consolidate
from dialtally.operators.unions import union_labelled
from dialtally.schemas import DELIVERIES, PROFILE, SALES
from dialtally.sources.csv_sink import SingleFileSink, export_partitioned
from dialtally.sources.csv_source import read_csv
from dialtally.sources.tables import read_table, ensure_parallelism
from dialtally.workspace import new_scratch_path


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the delivered sales files into typed rows, mapping columns by each file's header."""
    files = read_table(spark, sf_dir, DELIVERIES).filter(col("dataset") == SALES)
    return loading.load_tolerantly(ensure_parallelism(files), SALES)


def csv_consolidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the deliveries into standard CSV files and describe their columns as read with schema inference."""
    paths = consolidate(
        read_table(spark, sf_dir, DELIVERIES), new_scratch_path(spark, "consolidated")
    )
    summaries = map_concurrently(
        spark,
        lambda dataset: audits.describe_columns(read_csv(spark, paths[dataset])),
        paths,
    )
    return union_labelled(summaries, "dataset")


def csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of each column in each delivered file from its values."""
    return audits.infer_column_types(
        ensure_parallelism(read_table(spark, sf_dir, DELIVERIES))
    )


def csv_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the delivered files for row count mismatches and duplicate deliveries."""
    return audits.audit_files(read_table(spark, sf_dir, DELIVERIES))


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the distinct delivered headers and how each differs from the expected schema."""
    return audits.header_layouts(read_table(spark, sf_dir, DELIVERIES))


def csv_strict_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivered files with schema enforcement and return the quarantined lines."""
    deliveries = read_table(spark, sf_dir, DELIVERIES)
    return loading.load_strictly(deliveries, new_scratch_path(spark, "strict-load"))[
        loading.QUARANTINE
    ]


def csv_column_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only the files that have all required columns (case-insensitive) and return a report on every file."""
    return load_complete_files(
        read_table(spark, sf_dir, DELIVERIES), new_scratch_path(spark, "column-gate")
    ).report


def dq_gate_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the batches that pass all data quality checks and return the validation result for every batch."""
    deliveries = read_table(spark, sf_dir, DELIVERIES)
    return admission.admit_batches(deliveries, new_scratch_path(spark, "admitted"))[
        admission.VERDICTS
    ]


def csv_single_file_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the profiles to `profiles/profiles.csv` and read the file back."""
    output_dir = f"{new_scratch_path(spark, 'published')}/profiles"
    return (
        SingleFileSink()
        .write(read_table(spark, sf_dir, PROFILE), output_dir)
        .read(spark)
    )


def csv_export_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all sales partitioned by country and return each partition's row count and total quantity."""
    export = export_partitioned(
        read_table(spark, sf_dir, SALES), "country", new_scratch_path(spark, "export")
    )
    return (
        export.read(spark)
        .groupBy("folder", "country")
        .agg(count("*").alias("row_count"), F.sum("quantity").alias("total_quantity"))
        .drop("folder")
    )
