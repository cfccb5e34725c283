"""Versioned Parquet tables with atomic writes.

Each write goes to its own `version=<n>` directory and is committed only once Spark writes the `_SUCCESS`
marker. Committed versions are immutable, so a job that fails partway cannot corrupt the table and is safe
to retry. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Collection
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialtally.sources.filesystem import FileSystem
from dialtally.sources.tables import empty_table

# Optional integer partition column within a version. It isn't part of the table's schema.
PARTITION_COL = "part"

# Superseded snapshots are retained for this many writes, since a reader may still be using one.
RETAINED_SNAPSHOTS = 10

# Compaction merges this many adjacent directories of an append-only table, if their total size is within the limit.
# Larger directories already have large files.
COMPACTION_FAN_IN = 4
MAX_COMPACTION_BYTES = 8 * 1024**3


class VersionedTable:
    """Base class for tables stored as numbered versions under `root`. Subclasses define how versions are read."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._files = FileSystem(spark, root)

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = self._files.glob(f"{self.root}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def latest_version(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version, optionally up to `as_of`. Only the newest directories are checked."""
        versions = [
            span.start
            for span in self._spans()
            if len(span) == 1 and (as_of is None or span.start <= as_of)
        ]
        return next(filter(self.has_version, sorted(versions, reverse=True)), None)

    def next_version(self) -> int:
        """Return the version number for the next write, starting from 1."""
        return (self.latest_version() or 0) + 1

    def is_replay(self, version: int) -> bool:
        """Return whether `version` was already processed. Versions must be sequential, so a gap raises ValueError."""
        if version > (expected := self.next_version()):
            raise ValueError(f"Load {expected} must be finished before load {version}.")
        return version < expected

    def has_version(self, version: int) -> bool:
        """Return whether `version` is committed."""
        return self._files.exists(f"{self._folder(version)}/_SUCCESS")

    def write(self, df: DataFrame, version: int) -> bool:
        """Write `df` as `version` unless that version is already committed. Return whether it was written."""
        if self.has_version(version):
            return False
        self._write(df, self._folder(version))
        return True

    def _spans(self) -> list[range]:
        """Return the version range of each directory, including uncommitted ones."""
        matches = (
            re.search(r"=(\d+)(?:-(\d+))?$", folder)
            for folder in self._files.glob(f"{self.root}/version*=*")
        )
        return [
            range(int(match[1]), int(match[2] or match[1]) + 1)
            for match in matches
            if match
        ]

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = (
            df.write.partitionBy(PARTITION_COL)
            if PARTITION_COL in df.columns
            else df.write
        )
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer.mode("overwrite").options(**options).parquet(folder)

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


class AppendedTable(VersionedTable):
    """An append-only table in which each version adds rows.

    Small versions are compacted in groups of four into `versions=<first>-<last>` directories, which are in turn
    compacted the same way, so the number of files per read grows logarithmically with the number of writes.
    A compaction takes effect once committed and leaves its source directories in place.

    Args:
        compact_fn: Transforms the rows of a version range into equivalent rows, partitioned and sorted for writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        compact_fn: Callable[[DataFrame, range], DataFrame] = lambda df, _: df.hint(
            "rebalance"
        ),
    ):
        super().__init__(spark, root, schema)
        self._fold = compact_fn

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in `parts`."""
        folders = [self._span_folder(span) for span in self._cover()]
        if parts is not None:
            partition_names = {f"{PARTITION_COL}={part}" for part in parts}
            partition_paths = (
                path
                for folder in folders
                for path in self._files.glob(f"{folder}/{PARTITION_COL}=*")
            )
            folders = [
                path
                for path in partition_paths
                if path.rpartition("/")[2] in partition_names
            ]
        return self._read(folders)

    def write(self, df: DataFrame, version: int) -> bool:
        written = super().write(df, version)
        span_size = COMPACTION_FAN_IN
        while end := (version + 1) // span_size * span_size:
            # The earliest versions usually hold most of the table, so they are excluded from compaction.
            self._fold_span(range(max(end - span_size, COMPACTION_FAN_IN), end))
            span_size *= COMPACTION_FAN_IN
        return written

    def added_in(self, version: int) -> DataFrame:
        """Read the rows appended by one committed version."""
        return self._read([self._folder(version)])

    def _span_folder(self, span: range) -> str:
        return (
            self._folder(span.start)
            if len(span) == 1
            else f"{self.root}/versions={span[0]}-{span[-1]}"
        )

    def _is_finished(self, span: range) -> bool:
        return self._files.exists(f"{self._span_folder(span)}/_SUCCESS")

    def _cover(self) -> list[range]:
        """Return the fewest committed version ranges that cover each committed version exactly once."""
        selected = []
        for span in sorted(self._spans(), key=lambda span: (span.start, -len(span))):
            if not (selected and span.start in selected[-1]) and self._is_finished(
                span
            ):
                selected.append(span)
        return selected

    def _fold_span(self, span: range) -> None:
        """Compact a version range if it is fully committed and small enough. An interrupted compaction is retried."""
        if not span or self._is_finished(span):
            return
        source_spans = [source for source in self._cover() if source.start in span]
        folders = [self._span_folder(source) for source in source_spans]
        within_size_limit = all(
            size <= MAX_COMPACTION_BYTES
            for size in accumulate(map(self._files.size, folders))
        )
        if within_size_limit and sum(map(len, source_spans)) == len(span):
            self._write(self._fold(self._read(folders), span), self._span_folder(span))


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot.

    To bound storage use in a long-running stream, an instance deletes its own snapshots once they exceed the
    retention limit. It never deletes snapshots from an earlier run.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        super().__init__(spark, root, schema)
        self._own_editions: list[str] = []

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally at or before version `as_of`."""
        latest = self.latest_version(as_of)
        return self._read([] if latest is None else [self._folder(latest)])

    def write(self, df: DataFrame, version: int) -> bool:
        written = super().write(df, version)
        if written:
            self._own_editions.append(self._folder(version))
        if len(self._own_editions) > RETAINED_SNAPSHOTS:
            self._files.remove(self._own_editions.pop(0))
        return written


def repartition_for_write(df: DataFrame, sort_col: str) -> DataFrame:
    """Rebalance `df` so that each partition gets few files, while large partitions are still written in parallel.

    Files are sorted by `sort_col`, so range filters on that column can skip most Parquet pages.
    """
    return df.hint("rebalance", PARTITION_COL).sortWithinPartitions(
        PARTITION_COL, sort_col
    )


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition ids of `df`. `partition_expr` must have low cardinality."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}
