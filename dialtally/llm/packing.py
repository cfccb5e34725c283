"""Pack documents into training sequences that each follow a given source mixture.

Each source is a token queue of concatenated documents, ordered by a hash of their IDs. A prefix sum gives each
document's position in its queue, which is all that deficit round-robin needs to assign its tokens to sequences.
Texts are encoded once and their tokens shuffled once. The result is independent of the input partitioning.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from dialtally.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from dialtally.llm.bpe import ENCODING_CHUNK_BYTES, Vocabulary
from dialtally.llm.round_robin import DeficitRoundRobin
from dialtally.llm.tasks import (
    Results,
    chunk_slices,
    store,
    sanitize_text,
    with_computed_columns,
)

WINDOW = 2048
END_ID = 1

# Without a mixture, this many of the largest sources get dedicated queues. More queues would produce tiny pieces.
MAX_SOURCE_QUEUES = 63

# Target bucket size for a queue's prefix sum. Buckets grow beyond this once the bucket count reaches its limit.
TOKENS_PER_BUCKET = 64 * 1024
_MAX_BUCKET_BITS = 20

_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    mixture: Mapping[str, float] | None = None,
    *,
    window: int = WINDOW,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    tokens_per_stretch: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into pieces that fill sequences of `window` tokens.

    `mixture` maps sources to their fraction of each sequence. Unlisted and null sources share one queue that gets the
    remaining fraction. The default is the corpus's own proportions. No token is dropped or duplicated: when a source
    is exhausted the others take over its share, so only the last sequence can be short.

    Returns one row per piece: `doc_id`, `source`, its `start` within the document's `doc_tokens` tokens, its `length`,
    its target `sequence_id` and `offset`, and its token `ids` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just `end_id`, and long texts span multiple sequences. Duplicate rows and rows with
    a null ID are packed like any other. Extra input columns are ignored. Empty input produces empty output.
    """
    if mixture and (min(mixture.values()) < 0 or sum(mixture.values()) > 1 + 1e-9):
        raise ValueError("Shares must not be negative, nor add up to more than 1.")
    id_dtype = np.dtype(
        "<u2" if max(len(vocabulary.tokens) - 1, end_id) < 2**16 else "<u4"
    )

    def encode(texts: pa.Array) -> Results:
        ids, offsets = vocabulary.encode(*flatten_bytes(texts))
        ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return {"doc_tokens": np.diff(offsets), "ids": binary_array(ids, offsets)}

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(source_column).cast("string").alias("source"),
        sanitize_text(text_column).alias("text"),
    )
    encoded = with_computed_columns(
        texts,
        encode,
        "doc_tokens long, ids binary",
        col("text"),
        size=ENCODING_CHUNK_BYTES,
    )
    encoded = store(encoded.drop("text"))

    sources = sorted(mixture or _largest_sources(encoded))
    queued = encoded.withColumn("queue", _queue_number(sources))
    tokens_by_queue = dict(queued.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    if mixture:
        weights = [1 - sum(mixture.values()), *(mixture[source] for source in sources)]
    else:
        weights = [size / max(sum(queue_sizes), 1) for size in queue_sizes]
    positioned = _with_positions(queued, queue_sizes, tokens_per_stretch)
    return _split_documents(
        positioned, DeficitRoundRobin(queue_sizes, weights, window), id_dtype
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Combine `pack_documents` pieces into one row per sequence with its `length`, padded `ids` and `piece_offsets`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        padded.alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
    )


def _largest_sources(encoded: DataFrame) -> list[str]:
    token_counts = (
        encoded.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return [
        row.source
        for row in token_counts.orderBy(desc("tokens"), "source").take(
            MAX_SOURCE_QUEUES
        )
    ]


def _queue_number(sources: list[str]) -> Column:
    """Return the 1-based index of the row's source in `sources`, or 0 if it is null or unlisted."""
    return coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    ).cast("int")


def _with_positions(
    queued: DataFrame, queue_sizes: list[int], tokens_per_stretch: int
) -> DataFrame:
    """Add the `position` of each document's first token in its queue, using a two-level prefix sum.

    Each queue is bucketed (column `stretch`) by the leading bits of its sort hash, with more buckets for longer
    queues. Token counts are accumulated within each bucket, so the queue-wide window only processes bucket totals.
    """
    bits = lit(
        [
            min(max(size // tokens_per_stretch, 1).bit_length(), _MAX_BUCKET_BITS)
            for size in queue_sizes
        ]
    )
    bucketed = queued.withColumns(
        {"lot": xxhash64("doc_id"), "bits": get(bits, "queue")}
    )
    bucketed = bucketed.withColumn("stretch", expr("shiftright(lot, 64 - bits)"))

    def sum_preceding_tokens(window: Window) -> Column:
        return F.sum("doc_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("doc_tokens")

    bucket_totals = bucketed.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    queue_window = Window.partitionBy("queue").orderBy("stretch")
    bucket_starts = store(
        bucket_totals.select(
            "queue", "stretch", sum_preceding_tokens(queue_window).alias("carried")
        )
    )
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "lot", "doc_id", "source", "ids"
    )
    position = col("carried") + sum_preceding_tokens(bucket_window)
    positioned = bucketed.join(bucket_starts, ["queue", "stretch"]).withColumn(
        "position", position
    )
    return positioned.select(*queued.columns, "position")


def _split_documents(
    positioned: DataFrame, schedule: DeficitRoundRobin, id_dtype: np.dtype
) -> DataFrame:
    """Split each document at the boundaries of its queue's round-robin slot in each sequence."""

    def build_pieces(docs: pa.RecordBatch) -> pa.RecordBatch:
        queues, positions, sizes = (
            docs[name].to_numpy() for name in ("queue", "position", "doc_tokens")
        )
        first = schedule.window_of(queues, positions)
        last = schedule.window_of(queues, positions + sizes - 1)
        rows = np.arange(len(docs)).repeat(last - first + 1)
        sequence_ids = concat_ranges(first, last - first + 1)
        slot_begins, slot_ends, slot_offsets = schedule.turns(
            queues[rows], sequence_ids
        )
        begins = np.maximum(slot_begins, positions[rows])
        lengths = np.minimum(slot_ends, (positions + sizes)[rows]) - begins
        pieces = {
            "doc_id": docs["doc_id"].take(rows),
            "source": docs["source"].take(rows),
            "start": begins - positions[rows],
            "length": lengths,
            "doc_tokens": sizes[rows],
            "sequence_id": sequence_ids,
            "offset": slot_offsets + begins - slot_begins,
            "ids": binary_array(
                flatten_bytes(docs["ids"])[0].view(id_dtype).astype("<u4"),
                lengths_to_offsets(lengths),
            ),
        }
        return pa.record_batch(pieces).filter(lengths > 0)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["ids"]):
                yield build_pieces(batch[chunk])

    return positioned.mapInArrow(split_batches, f"{_PIECES_SCHEMA}, ids binary")
