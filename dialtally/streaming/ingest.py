"""Streaming ingestion jobs that load delivered files into typed tables and deduplicate sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dialtally.deliveries.loading import load_tolerantly
from dialtally.functions.times import day_of
from dialtally.operators.lookups import build_range_filter, filter_by_key
from dialtally.operators.unions import union_labelled
from dialtally.schemas import CSV_SCHEMAS, DATASETS, DELIVERIES, SALES, TABLE_SCHEMAS
from dialtally.sources.versions import (
    PARTITION_COL,
    AppendedTable,
    repartition_for_write,
    collect_partition_ids,
)
from dialtally.streaming.jobs import StreamingJob, append_to_parquet
from dialtally.workspace import scratch_scope

# Month partitions wrap around after twenty years, so outlier dates can't create unbounded partitions.
MONTH_PARTITIONS = 240


class DeliveryIngest(StreamingJob):
    """Appends the records of each delivered file to its dataset's typed table exactly once."""

    DETAILS = ("file_id", "delivered_at")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            dataset: append_to_parquet(
                load_tolerantly(stream, dataset, self.DETAILS),
                f"{self.folder}/{dataset}",
            )
            for dataset in DATASETS
        }

    def records(self, dataset: str) -> DataFrame:
        """Read a dataset's ingested records, including the source file id and delivery time."""
        metadata = [TABLE_SCHEMAS[DELIVERIES][name] for name in self.DETAILS]
        return self.spark.read.schema(
            StructType([*metadata, *CSV_SCHEMAS[dataset]])
        ).parquet(f"{self.folder}/{dataset}")

    def result(self) -> DataFrame:
        """Return file, record and id counts per dataset and delivery date."""
        ids_by_dataset = {
            dataset: self.records(dataset).select(*self.DETAILS, "id")
            for dataset in DATASETS
        }
        return (
            union_labelled(ids_by_dataset, "dataset")
            .groupBy("dataset", day_of("delivered_at").alias("delivered_on"))
            .agg(
                count_distinct("file_id").alias("file_count"),
                count("*").alias("row_count"),
                count_if(col("id").isNull()).alias("null_ids"),
                count_distinct("id").alias("distinct_ids"),
            )
        )


class SalesDeduplication(StreamingJob):
    """Deduplicates sales on every column except the arrival time.

    Duplicates can arrive arbitrarily late, so a state store could never evict entries and would become a second
    copy of all sales. Each micro-batch is anti-joined against the output table instead. That table is partitioned
    by sale month and sorted by id, so a micro-batch reads only the Parquet pages covering its months and id ranges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._schema = StructType(
            [field for field in TABLE_SCHEMAS[SALES] if field.name != "received_at"]
        )
        self._table = AppendedTable(
            spark, f"{folder}/distinct_sales", self._schema, lambda df, _: _filed(df)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "distinct_sales": stream.select(
                self._schema.names
            ).writeStream.foreachBatch(self.process)
        }

    @scratch_scope()
    def process(self, sales: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append the records that aren't already in the table."""
        new_sales = sales.distinct()
        if self._table.latest_version() is not None:
            pruned_df = self._table.read(
                collect_partition_ids(sales, _month_partition())
            ).filter(build_range_filter(sales, "id"))
            candidates = filter_by_key(
                pruned_df, sales, xxhash64("id", "sold_at"), "left_semi"
            )
            join_cond = [
                col(f"fresh.{column}").eqNullSafe(col(f"stored.{column}"))
                for column in new_sales.columns
            ]
            new_sales = new_sales.alias("fresh").join(
                candidates.alias("stored"), join_cond, "left_anti"
            )
        self._table.write(_filed(new_sales), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


def _filed(df: DataFrame) -> DataFrame:
    return repartition_for_write(df.withColumn(PARTITION_COL, _month_partition()), "id")


def _month_partition() -> Column:
    month_index = year(day_of("sold_at")) * 12 + month(day_of("sold_at"))
    return coalesce(pmod(month_index, lit(MONTH_PARTITIONS)), lit(-1))
