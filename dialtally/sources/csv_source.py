"""Read CSV files with headers, using an inferred or declared schema.

Spark's CSV reader applies one file's header to all files and maps fields by position. Upstream producers reorder,
rename and add columns, so with a declared schema each record is parsed using its own file's header.
"""

import logging
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    left,
    length,
    lit,
    mode,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    posexplode,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from dialtally.functions import csv_text
from dialtally.sources.tables import with_fixed_splits
from dialtally.workspace import materialize

log = logging.getLogger(__name__)

# File extensions that Hadoop recognises as compressed.
_COMPRESSED = r"\.(?:gz|bz2|deflate|lz4|snappy|zstd?)\z"
_BYTE_ORDER_MARK_SIZE = 3


def read_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read CSV files that share a layout, taking column names from the header and inferring types in an extra pass."""
    return spark.read.options(**{"header": True, "inferSchema": True, **options}).csv(
        path
    )


def read_inferring_types(
    spark: SparkSession, path: str, layout: StructType
) -> DataFrame:
    """Read the `layout` columns with inferred types, so that a value such as a quantity of 1.5 is preserved.

    One malformed value makes Spark infer a numeric column as string. It is cast back, with malformed values as null.
    """
    df = read_csv(spark, path)

    def coerce_column(field: StructField) -> Column:
        if (
            isinstance(field.dataType, NumericType)
            and df.schema[field.name].dataType == StringType()
        ):
            # A double can't represent every 64-bit id exactly.
            return col(field.name).try_cast(
                "long" if field.dataType == LongType() else "double"
            )
        return col(field.name)

    return df.select([coerce_column(field).alias(field.name) for field in layout])


def read_by_header(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    """Read a CSV file, or all files under a directory, mapping columns to the `layout` schema by header name.

    No record is dropped: missing, empty and malformed values become null, and missing columns are logged. Files of
    any size are split across tasks. A lightweight first pass finds the headers, and a second parses the lines.
    """
    raw_lines = _scan_lines(spark, path)
    observation = Observation()
    file_info = materialize(
        _describe_files(raw_lines, layout).observe(
            observation, *_file_summary_aggregates(layout)
        )
    )
    summary = observation.get
    for index, name in enumerate(layout.names):
        if file_count := summary[f"lacking_{index}"]:
            log.warning(
                "Column '%s' is absent from %d file(s) of %s, and is read as null.",
                name,
                file_count,
                path,
            )

    enriched = _with_file_metadata(
        raw_lines, file_info, layout, summary["usual_header"], summary["any_departs"]
    )
    line, line_id = col("line"), col("place")
    is_record = when(col("departs"), line_id != col("header_place")).otherwise(
        line != col("header_line")
    )
    lines = enriched.withColumn(
        "line", when(line_id == col("lone_cr_place"), col("value")).otherwise(line)
    )
    records = lines.filter(is_record & ~csv_text.is_blank(line))
    return cast_records(
        records.select("positions", csv_text.fields(line).alias("fields")), layout
    )


def split_records(
    files: DataFrame,
    text_column: str,
    names: Sequence[str],
    keep: Sequence[str] = (),
    positions: Column | None = None,
) -> DataFrame:
    """Explode a DataFrame with one whole CSV file per row into one row per record.

    The result has the `keep` columns plus `line_no`, `line`, the raw `fields`, the file's `header` names and
    `positions`. Unless supplied by the caller, `positions` holds the 1-based index at which each of `names`
    first appears in the header.
    """
    text, line = col(text_column), col("line")
    file_cols = [*keep, "header", "positions"]
    positions = _header_positions(names) if positions is None else positions
    return (
        files.withColumn("header", csv_text.header_names(csv_text.header_line(text)))
        .withColumns(
            {
                "positions": positions,
                "header_index": csv_text.count_leading_blank_lines(text),
            }
        )
        .select(
            *file_cols,
            "header_index",
            posexplode(csv_text.lines(text)).alias("index", "line"),
        )
        .filter((col("index") > col("header_index")) & ~csv_text.is_blank(line))
        .select(
            *file_cols,
            (col("index") + 1).alias("line_no"),
            line,
            csv_text.fields(line).alias("fields"),
        )
    )


def select_requested_fields(names: Sequence[str]) -> dict[str, Column]:
    """Map each name to its raw field, or null if missing. `names` must match those used to split the records."""
    # Spark would inline a plain index lookup at each use, making the generated code too large for the JVM to compile.
    return {
        name: try_element_at("fields", get("positions", index))
        for index, name in enumerate(names)
    }


def with_declared_fields(records: DataFrame, layout: StructType) -> DataFrame:
    """Add each `layout` field as a string column."""
    raw_df = records.withColumns(select_requested_fields(layout.names))
    return raw_df.withColumns(
        {name: csv_text.field_value(col(name)) for name in layout.names}
    )


def cast_records(
    records: DataFrame, layout: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by the `layout` columns cast to their declared types."""
    typed_cols = [
        csv_text.parse(col(field.name), field.dataType).alias(field.name)
        for field in layout
    ]
    return with_declared_fields(records, layout).select(*keep, *typed_cols)


def _header_positions(names: Sequence[str]) -> Column:
    return array(
        *(nullifzero(array_position("header", name).cast("int")) for name in names)
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines as `value` (raw), `line` (no trailing CR) and `place` (an id increasing per split)."""
    text_df = (
        spark.read.options(recursiveFileLookup=True, lineSep="\n")
        .format("text")
        .load(path)
    )
    raw_lines = text_df.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    )
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return with_fixed_splits(
        raw_lines.withColumn("place", monotonically_increasing_id())
    ).withColumn("line", line)


def _describe_files(lines: DataFrame, layout: StructType) -> DataFrame:
    """Return each file's header text, header line id and column `positions`, plus any special handling it needs.

    Only lines containing a declared column name are grouped by content, so each task emits only a few rows. A
    header with no declared column is null, as are all values read from that file.
    """
    line, line_id = col("line"), col("place")
    # Prefilter with a substring search so that most lines skip the much slower regex.
    contains_name = reduce(or_, map(line.contains, layout.names))
    is_header_like = contains_name & line.rlike(
        rf'(?:\A|[,"])(?:{"|".join(map(re.escape, layout.names))})(?:[,"]|\z)'
    )
    grouped = lines.groupBy(
        "file_path",
        "file_size",
        "file_block_start",
        when(is_header_like, line).alias("line"),
    )
    split_stats = grouped.agg(
        F.min(when(~csv_text.is_blank(line), line_id)).alias("first"),
        F.max(line_id).alias("last"),
        F.max(when(col("value").endswith("\r"), line_id)).alias("last_with_cr"),
        count("*").alias("lines"),
        F.sum(octet_length("value") + 1).alias("bytes"),
    )
    file_stats = split_stats.groupBy("file_path", "file_size").agg(
        F.min(
            when(col("first").isNotNull(), struct("file_block_start", "first", "line"))
        ).alias("top"),
        F.max(struct("file_block_start", "last", "last_with_cr")).alias("bottom"),
        F.sum(when(line.isNotNull(), col("lines"))).alias("lines_with_names"),
        F.sum("bytes").alias("bytes"),
    )
    # A final line without an LF is overcounted by one byte, and its trailing CR is part of the last field.
    size_diff = col("file_size") - col("bytes")
    lacks_final_lf = size_diff.isin(-1, _BYTE_ORDER_MARK_SIZE - 1) & ~col(
        "file_path"
    ).rlike(_COMPRESSED)
    lone_cr_id = when(
        lacks_final_lf & (col("bottom.last") == col("bottom.last_with_cr")),
        col("bottom.last"),
    )
    return file_stats.withColumn(
        "header", csv_text.header_names(col("top.line"))
    ).select(
        "file_path",
        col("top.line").alias("header_line"),
        col("top.first").alias("header_place"),
        _header_positions(layout.names).alias("positions"),
        lone_cr_id.alias("lone_cr_place"),
        (
            col("top.line").isNotNull()
            & (col("lines_with_names") == 1)
            & lone_cr_id.isNull()
        ).alias("is_plain"),
    )


def _file_summary_aggregates(layout: StructType) -> list[Column]:
    """Build aggregates: the most common `is_plain` header, whether any file deviates, and files missing each column."""
    is_plain = col("is_plain")
    header_line = col("header_line")
    return [
        mode(when(is_plain, header_line)).alias("usual_header"),
        (~bool_and(is_plain) | (F.min(header_line) != F.max(header_line))).alias(
            "any_departs"
        ),
        *(
            count_if(get("positions", index).isNull()).alias(f"lacking_{index}")
            for index in range(len(layout))
        ),
    ]


def _with_file_metadata(
    lines: DataFrame,
    file_info: DataFrame,
    layout: StructType,
    common_header: str | None,
    has_irregular: bool,
) -> DataFrame:
    """Add the file metadata from `_describe_files` to each line.

    `is_plain` files with the most common header only need that header as a literal. Only the remaining files
    (flagged `departs`) are looked up in the join, which avoids a shuffle even with a million files.
    """
    header_line = lit(common_header).cast("string")
    irregular_files = file_info.filter(
        ~(col("is_plain") & col("header_line").eqNullSafe(header_line))
    ).select(
        "file_path",
        "header_place",
        "positions",
        "lone_cr_place",
        lit(True).alias("departs"),
    )
    joined = lines.join(
        materialize(irregular_files) if has_irregular else irregular_files.limit(0),
        "file_path",
        "left",
    )
    header_df = lines.sparkSession.sql("VALUES (0)").select(
        csv_text.header_names(header_line).alias("header")
    )
    default_positions = lit(
        header_df.select(_header_positions(layout.names)).first()[0]
    ).cast("array<int>")
    return joined.withColumns(
        {
            "header_line": header_line,
            "positions": coalesce("positions", default_positions),
        }
    )
