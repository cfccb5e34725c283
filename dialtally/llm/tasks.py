"""Helpers for running NumPy code over DataFrame rows in bounded-size chunks and materializing the results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextvars import copy_context
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialtally.llm.arrays import find_equal_runs
from dialtally.workspace import materialize, scratch_scope

# Byte-level processing needs tens of bytes of memory per input byte. This chunk size keeps usage near 100 MB.
CHUNK_BYTES = 2 * 1024**2

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Results = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a string, binary or list array of about `size` bytes or items each, never splitting a value."""
    length_fn = (
        pc.list_value_length if isinstance(values, pa.ListArray) else pc.binary_length
    )
    ends = np.cumsum(pc.fill_null(length_fn(values), 0).to_numpy(), dtype=np.int64)
    for begin, length in zip(*find_equal_runs(ends // size)):
        yield slice(int(begin), int(begin + length))


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Results],
    schema: str,
    *inputs: Column,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, replacing any existing columns of the same name.

    `compute` receives `inputs` as Arrow arrays, chunked by applying `chunk_slices` to the first input, and returns
    the new columns keyed by name.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                dict(compute(*(column[chunk] for column in columns))), arrow_schema
            ).to_struct_array()
            for chunk in chunk_slices(columns[0], size)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(arrow_schema))])

    temp_column = f"results_{uuid.uuid4().hex}"
    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for each filter on its output.
    computed = rows.withColumn(temp_column, compute_udf.asNondeterministic()(*inputs))
    return computed.withColumns(
        {name: col(temp_column)[name] for name in struct.names}
    ).drop(temp_column)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and clean up its shuffle files immediately, since they can be as large as the corpus."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stores_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result with `store`, then delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(store, compute(*args, **kwargs))

    return wrapper


def count_cells(
    texts: DataFrame,
    extract_cells: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    num_cells: int,
) -> np.ndarray:
    """Count occurrences of each of `num_cells` cell indices across all rows. The first column must be the text.

    Counts are pre-aggregated per partition and summed in Spark, so the driver collects at most `num_cells` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch.column(0)):
                for cells in extract_cells(batch[chunk]):
                    np.add.at(counts, cells, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "times": counts[nonzero_cells]})

    partial_counts = texts.mapInArrow(count_partition, "cell long, times long")
    totals = partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(num_cells, np.int64)
    counts[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    return counts
