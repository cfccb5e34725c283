"""Base classes and helpers for streaming jobs.

A job stores its tables and checkpoints in one directory and resumes from them when restarted with the same
directory. Spark replays an uncommitted micro-batch with the same batch id, and every write is idempotent.

No job uses a watermark, because results must not depend on when a row reaches the stream.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialtally.operators.totals import merge_totals
from dialtally.sources.versions import SnapshotTable


class StreamingJob(ABC):
    """One or more streaming queries that consume the same stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint location or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has committed so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job in the background, with a trigger such as `processingTime="1 minute"`."""
        return [
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


class RunningTotals(SnapshotTable):
    """Running totals that include each micro-batch exactly once.

    Aggregates that need an employee lookup are stored here rather than in Spark's state store, so each micro-batch
    can be pre-aggregated by caller before the join. A streaming join would send all rows of a hot key to one task.
    """

    def add(
        self, batch_totals: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Merge a micro-batch unless it is already committed, and return the totals as of that batch."""
        self.write(
            merge_totals(self.read(as_of=batch_id - 1), batch_totals, keys), batch_id
        )
        return self.read(as_of=batch_id)


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's Parquet sink, whose metadata log provides exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)
