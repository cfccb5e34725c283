"""Compact many small deliveries into a few large CSV files for jobs and tools that read from paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    monotonically_increasing_id,
    when,
)

from dialtally.concurrency import map_concurrently
from dialtally.schemas import CSV_SCHEMAS, DATASETS
from dialtally.sources.csv_source import split_records, select_requested_fields

# Use CRLF: with plain LF, a trailing CR in a value would be read as part of the line terminator.
_LINE_END = "\r\n"

# `monotonically_increasing_id` starts each partition's ids at a multiple of this number.
_IDS_PER_TASK = 2**33


def consolidate(deliveries: DataFrame, output_dir: str) -> dict[str, str]:
    """Write all records with the standard header to new `<output_dir>/<dataset>` directories and return the paths.

    Fields are reordered to match the schema but otherwise copied verbatim, even if malformed. There is no shuffle
    and each task writes one file, so the file count scales with data volume rather than the number of deliveries.
    """

    def write_dataset(dataset: str) -> str:
        columns = CSV_SCHEMAS[dataset].names
        is_first_row = monotonically_increasing_id() % _IDS_PER_TASK == 0
        header = when(is_first_row, ",".join(columns) + _LINE_END).otherwise("")
        record = array_join(
            array(*select_requested_fields(columns).values()), ",", null_replacement=""
        )

        records = split_records(
            deliveries.filter(col("dataset") == dataset), "csv_text", columns
        )
        writer = records.select(concat(header, record)).write.option(
            "maxRecordsPerFile", 0
        )
        writer.text(f"{output_dir}/{dataset}", lineSep=_LINE_END)
        return f"{output_dir}/{dataset}"

    return map_concurrently(deliveries.sparkSession, write_dataset, DATASETS)
