"""Bronze layer: append-only storage of every delivered file, exactly as received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2
from pyspark.sql.types import IntegerType, StructField, StructType

from dialtally.functions.times import day_of
from dialtally.operators.lookups import build_range_filter, filter_by_key
from dialtally.schemas import DELIVERIES, TABLE_SCHEMAS
from dialtally.sources.versions import AppendedTable


class RawStore:
    """Raw files with their delivery metadata and the `load_no` of the run that ingested them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = StructType(
            [*TABLE_SCHEMAS[DELIVERIES], StructField("load_no", IntegerType())]
        )
        self._table = AppendedTable(spark, f"{base_dir}/raw_files", schema)

    def ingest(self, deliveries: DataFrame, load_no: int | None = None) -> None:
        """Append new files as load `load_no` (default: the next load). Nothing is written if that load exists.

        Deduplication reads only the existing file ids in the range of the incoming ones.
        """
        load_no = self._table.next_version() if load_no is None else load_no
        existing_files = self.files().filter(build_range_filter(deliveries, "file_id"))
        new_files = filter_by_key(
            deliveries, existing_files, col("file_id"), "left_anti"
        )
        self._table.write(new_files.withColumn("load_no", lit(load_no)), load_no)

    def files(self) -> DataFrame:
        """Return all ingested files."""
        return self._table.read()

    def inventory(self) -> DataFrame:
        """List the ingested files with their size and SHA-256 checksum so that senders can verify them."""
        return self.files().select(
            "file_id",
            "dataset",
            "file_name",
            day_of("delivered_at").alias("delivered_on"),
            "load_no",
            octet_length("csv_text").cast("long").alias("byte_count"),
            sha2("csv_text", 256).alias("sha256"),
        )
