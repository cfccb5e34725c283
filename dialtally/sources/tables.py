"""Read and write Parquet tables under a common base directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialtally.concurrency import map_concurrently
from dialtally.schemas import DATASETS, TABLE_SCHEMAS

Tables = Mapping[str, DataFrame]

# Maximum input per micro-batch when processing a backlog, which limits how much is reprocessed after a failure.
BYTES_PER_MICRO_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the input table `<base_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Read several input tables, keyed by name. Defaults to the three report input datasets."""
    return {name: read_table(spark, base_dir, name) for name in names}


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{base_dir}/{name}[.]parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(pattern)


def write_table(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table `<base_dir>/<name>` with `df` and return a DataFrame that reads it back."""
    path = f"{base_dir}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Tables, base_dir: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_table` and return them keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], base_dir, name), tables
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs neither files nor Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cluster busy, ahead of expensive per-row work.

    Inputs that already have enough partitions are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's file splits so they are identical on every evaluation, without persisting any data.

    Spark otherwise sizes splits by the cores available at the time, which changes row positions within partitions.
    """
    spark, jdf = df.sparkSession, df._jdf
    jrdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(jrdd, jdf.schema(), False), spark
    )
