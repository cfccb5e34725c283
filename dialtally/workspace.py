"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dialtally.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on a single machine may do without one. It gets a temporary folder and stays unchanged.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="dialtally-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss and truncates the lineage. Its actual size is also known, so Spark broadcasts
    it in a join exactly when it is small enough. It is deleted when the enclosing `scratch_scope` exits, or at
    application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    if scope := _scope.get():
        scope.callback(FileSystem(spark, path).remove, path)
    else:
        FileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so they don't accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` with its current partitioning for a multi-pass computation, and unpersist it on exit.

    The lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
