"""CSV sinks that write a DataFrame as a single named file, as part files, or partitioned by a column."""

import csv
import io
import logging
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.types import StringType, StructType

from dialtally.operators.sizes import fits_broadcast
from dialtally.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Spark readers skip names that start with an underscore, so incomplete output is never read as data.
STAGING_FOLDER = "_dialtally_staging"
_COMPLETE_FILE = "complete.csv"

# Spark's default timestamp formats truncate to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvOutput:
    """CSV output at `path`, with the metadata needed to read it back."""

    path: str
    schema: StructType
    has_line_breaks: bool

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output as a DataFrame. Files are splittable unless a value contains a line break."""
        reader = spark.read.schema(self.schema).options(**_TIME_FORMATS)
        return reader.csv(
            self.path, header=True, multiLine=self.has_line_breaks, lineSep="\n"
        )


@dataclass(frozen=True)
class StagedCsv:
    """CSV data fully written to the `staging` directory, which becomes `output` on commit."""

    files: FileSystem
    staging: str
    output: CsvOutput


class CsvSink(ABC):
    """Base class for sinks that write a DataFrame to a directory without touching its other files."""

    @abstractmethod
    def stage(
        self, df: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ()
    ) -> StagedCsv:
        """Compute and write the DataFrame, ready to be committed."""

    @abstractmethod
    def commit(self, staged: StagedCsv) -> CsvOutput:
        """Publish the staged output."""

    def write(
        self, df: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ()
    ) -> CsvOutput:
        """Stage and commit the DataFrame."""
        return self.commit(self.stage(df, output_dir, order_by))


class SingleFileSink(CsvSink):
    """Writes a DataFrame to `<output_dir>/<directory name>.csv`.

    If the file system supports concat, tasks sort, format and write the rows in parallel. Otherwise the rows are
    computed in parallel and written by a single task. No row data passes through the driver. Readers see the
    previous file until `commit` replaces it with the complete new one.
    """

    def stage(
        self, df: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ()
    ) -> StagedCsv:
        """Stage the file. The staging path is fixed, so a rerun overwrites the output of an interrupted run."""
        output_dir = output_dir.rstrip("/")
        staging_dir = f"{output_dir}/{STAGING_FOLDER}"
        fs = FileSystem(df.sparkSession, output_dir)
        staged_path = f"{staging_dir}/{_COMPLETE_FILE}"
        if fs.can_concatenate(output_dir):
            has_line_breaks = _write_parts(
                df.orderBy(*order_by) if order_by else df, staging_dir
            )
            fs.write_text(f"{staging_dir}/header.csv", _header_line(df.columns))
            fs.concatenate(
                [f"{staging_dir}/header.csv", *_list_part_files(fs, staging_dir)],
                staged_path,
            )
        else:
            # Unlike `coalesce`, `repartition` keeps upstream parallelism, worth the shuffle for all but tiny tables.
            single_partition_df = (
                df.coalesce(1) if fits_broadcast(df) else df.repartition(1)
            )
            sorted_df = (
                single_partition_df.sortWithinPartitions(*order_by)
                if order_by
                else single_partition_df
            )
            has_line_breaks = _write_parts(
                sorted_df, staging_dir, header=True, maxRecordsPerFile=0
            )
            fs.publish(*_list_part_files(fs, staging_dir), staged_path)

        path = f"{output_dir}/{posixpath.basename(output_dir)}.csv"
        return StagedCsv(fs, staging_dir, CsvOutput(path, df.schema, has_line_breaks))

    def commit(self, staged: StagedCsv) -> CsvOutput:
        """Move the staged file to its final path and delete the staging directory."""
        staged.files.publish(f"{staged.staging}/{_COMPLETE_FILE}", staged.output.path)
        staged.files.remove(staged.staging)
        log.info("Wrote %s", staged.output.path)
        return staged.output


class PartFilesSink(CsvSink):
    """Writes a DataFrame to `<output_dir>/parts`. Each part file has a header, and file name order gives row order.

    Use this for tables too large for a single file, or for a single task on file systems without concat support.
    Existing parts are overwritten in place, and the output is complete once the `_SUCCESS` marker exists.
    """

    def stage(
        self, df: DataFrame, output_dir: str, order_by: Sequence[Column | str] = ()
    ) -> StagedCsv:
        path = f"{output_dir.rstrip('/')}/parts"
        has_line_breaks = _write_parts(
            df.orderBy(*order_by) if order_by else df, path, header=True
        )
        return StagedCsv(
            FileSystem(df.sparkSession, path),
            path,
            CsvOutput(path, df.schema, has_line_breaks),
        )

    def commit(self, staged: StagedCsv) -> CsvOutput:
        log.info("Wrote %s", staged.output.path)
        return staged.output


def export_partitioned(df: DataFrame, column: str, output_dir: str) -> CsvOutput:
    """Export `df` to `<output_dir>/by_<column>`, partitioned by that string column.

    Any previous export is fully overwritten. There is no shuffle: each task writes its own files, so even a
    heavily skewed value is written by the whole cluster. Values are not trimmed.
    When read back, each record has its partition name in the `folder` column.
    """
    path = f"{output_dir.rstrip('/')}/by_{column}"
    output_df = df.withColumn("folder", _folder_name(col(column)))
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    has_line_breaks = _write_parts(
        output_df, path, partition_by=["folder"], header=True, **no_trim_options
    )
    return CsvOutput(path, output_df.schema, has_line_breaks)


def _folder_name(value: Column) -> Column:
    """Build a short ASCII name. The hash avoids collisions on storage that ignores case or Unicode normal form."""
    text = coalesce(value, lit(""))
    slug = substring(regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("-", slug, substring(sha2(text, 256), 1, 32))


def _write_parts(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), **options: bool | int
) -> bool:
    """Write CSV part files and return whether any value contains a line break."""
    string_cols = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, StringType)
    ]
    observation = Observation()
    observed_df = df.observe(
        observation,
        count_if(concat_ws("", *string_cols).contains("\n")).alias("line_breaks"),
    )
    writer = (
        observed_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    writer.options(lineSep="\n", compression="none", **_TIME_FORMATS, **options).csv(
        path
    )
    return observation.get["line_breaks"] > 0


def _header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def _list_part_files(fs: FileSystem, path: str) -> list[str]:
    """List the non-empty part files, sorted by task number and then by the task's file counter."""
    parts = [
        name
        for name, size in fs.file_sizes(path).items()
        if size and name.startswith("part-")
    ]
    return [
        f"{path}/{name}"
        for name in sorted(
            parts, key=lambda name: (int(name.split("-")[1]), len(name), name)
        )
    ]
