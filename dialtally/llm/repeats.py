"""Exact substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so the corpus is sharded such that identical
*windows* (substrings of the minimum match length) always land in the same shard:

1. A window's *anchor* (minimizer) is its substring with the lowest hash, so identical windows have identical
   anchors. Consecutive windows with the same anchor form a *piece*.
2. The first pass shuffles only anchors. A piece whose anchor appears in no other document can't be a duplicate, so
   only the *passages* covering the remaining pieces are extracted from the texts.
3. The passages' pieces are sharded by anchor. A suffix array over a shard's distinct pieces groups identical
   windows and identifies those that also occur in an earlier document.

Hashes are used only for partitioning. Window equality is always checked on the raw bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, struct

from dialtally.llm.anchors import split_by_anchor, fingerprints, gather_substrings
from dialtally.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_equal_runs,
    find_true_runs,
)
from dialtally.llm.blocks import (
    BLOCK_SCHEMA,
    pack_by_doc,
    pack_by_key,
    filter_shared_records,
    unpack,
)
from dialtally.llm.suffix_array import sort_suffixes
from dialtally.llm.tasks import (
    Results,
    chunk_slices,
    store,
    stores_result,
    with_computed_columns,
)

MIN_LENGTH = 50

# Target bytes of source text per anchor or document bucket, and of pieces per shard.
BUCKET_BYTES = 4 * 1024**2
SHARD_BYTES = 4 * 1024**2

# An anchor with more distinct pieces than this is treated as skewed, and its windows are sharded individually.
PIECES_PER_ANCHOR = 4096

# Caps the list of skewed anchors (8 bytes each). Any anchor left out accounts for under 0.0001% of the pieces.
MAX_SKEWED_ANCHORS = 1_000_000

# Expected sample size when estimating the distinct piece count of an anchor at the skew threshold.
_PROBES_PER_ANCHOR = 64

# `count` consecutive windows starting at `begin`. `version` distinguishes different texts with the same id.
_WINDOWS_DTYPE = np.dtype(
    [("doc", "<i8"), ("version", "<i4"), ("begin", "<i4"), ("count", "i1")]
)
_ANCHORED_DTYPE = np.dtype([*_WINDOWS_DTYPE.descr, ("shared", "?"), ("key", "<u8")])

_TEXTS_SCHEMA = "doc long, version int, begin int, data binary"
_PIECES_SCHEMA = "key long, doc long, version int, begin int, count byte, piece binary"
_SPANS_TYPE = "array<struct<begin: int, end: int>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    shard_bytes: int = SHARD_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns all input rows with these columns added, replacing any existing columns of the same name:

    - `removed_spans`: the maximal removed ranges, as `begin` and `end` byte offsets
    - `kept_bytes`: the remaining bytes, concatenated
    - `kept_text`: the remaining bytes decoded as text, dropping partial characters at span boundaries

    Null text is treated as empty, but its `kept_text` stays null. Texts may have any length. Duplicates within a
    document are kept, as are duplicates between rows with the same id, since neither is earlier. Rows with a null id
    are excluded from matching. Empty input gives empty output. The last three arguments only tune performance and
    never affect results.
    """
    if min_length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    data = col(text_column).cast("binary")
    join_keys = col(id_column).cast("long").alias("doc"), F.hash(data).alias("version")
    texts = docs.select(*join_keys, lit(0).alias("begin"), data.alias("data"))
    texts = texts.filter(col("doc").isNotNull() & (F.length("data") >= min_length))
    spans = _find_repeated_spans(
        texts, min_length, bucket_bytes, shard_bytes, pieces_per_anchor
    )

    joined = docs.select(*join_keys, struct("*").alias("row")).join(
        spans, ["doc", "version"], "left"
    )
    row = col("row").withField(
        "removed_spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    with_spans = joined.select(row.alias("row")).select("row.*")
    inputs = data, col("removed_spans.begin"), col("removed_spans.end")
    return with_computed_columns(
        with_spans, _remove_spans, "kept_bytes binary, kept_text string", *inputs
    )


def flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag the start position of each window in a shard that also occurs in a piece with a smaller document id."""
    repeated = np.zeros(len(data), bool)
    if not len(data):
        return repeated
    sizes = np.diff(offsets)
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], sizes - length + 1)] = True
    suffixes = sort_suffixes(data, offsets)
    windows = suffixes[is_window[suffixes]]

    window_bytes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    begins, run_lengths = find_equal_runs(window_bytes[windows])
    window_doc_ids = doc_ids.repeat(sizes)[windows]
    repeated[windows] = window_doc_ids > np.minimum.reduceat(
        window_doc_ids, begins
    ).repeat(run_lengths)
    return repeated


@stores_result
def _find_repeated_spans(
    texts: DataFrame, length: int, bucket_bytes: int, shard_bytes: int, per_anchor: int
) -> DataFrame:
    num_buckets = (
        1 + (texts.agg(F.sum(F.length("data"))).first()[0] or 0) // bucket_bytes
    )
    candidates = filter_shared_records(
        _pack_anchor_records(texts, length, num_buckets),
        _ANCHORED_DTYPE,
        "doc",
        num_buckets,
    )
    passages = store(
        _extract_spans(
            texts, store(_covered_spans(candidates, _ANCHORED_DTYPE, length))
        )
    )
    pieces = _keyed_pieces(
        passages, length, _find_skewed_anchors(passages, length, per_anchor)
    )
    return _covered_spans(
        _find_repeats(pieces, length, shard_bytes, num_buckets), _WINDOWS_DTYPE, length
    )


def _pack_anchor_records(texts: DataFrame, length: int, num_buckets: int) -> DataFrame:
    """Build one record per piece of each text and pack the records into blocks bucketed by anchor."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["data"], BUCKET_BYTES):
                yield pack_by_key(
                    _build_piece_records(batch[chunk], length)[0], "doc", num_buckets
                )

    return texts.mapInArrow(pack_partition, BLOCK_SCHEMA)


def _build_piece_records(
    texts: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a `_TEXTS_SCHEMA` batch's piece records, its concatenated bytes, and each piece's offset in them."""
    data, offsets = flatten_bytes(texts["data"])
    positions, counts, anchors, pieces_per_text = split_by_anchor(data, offsets, length)
    records = np.zeros(len(positions), _ANCHORED_DTYPE)
    records["key"], records["count"] = anchors, counts
    records["begin"] = positions + (texts["begin"].to_numpy() - offsets[:-1]).repeat(
        pieces_per_text
    )
    for name in ("doc", "version"):
        records[name] = texts[name].to_numpy().repeat(pieces_per_text)
    return records, data, positions


def _covered_spans(blocks: DataFrame, dtype: np.dtype, length: int) -> DataFrame:
    """Merge the windows in `blocks` into maximal byte `spans` for each text."""

    def merge_intervals(bucket: pa.Table) -> pa.Table:
        records = unpack(bucket, dtype)
        doc = records["doc"].copy()
        version = records["version"].copy()
        text_codes = _number((_number(doc) << 32) | version.astype(np.uint32))
        # Offset each text into its own range so that intervals from different texts never merge.
        begins = (text_codes << 32) + records["begin"]
        order = np.argsort(begins)
        begins = begins[order]
        ends = np.maximum.accumulate(begins + records["count"][order] + length - 1)
        is_span_start = begins > np.append(-1, ends[:-1])
        begins = begins[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        first_spans, counts = find_equal_runs(begins >> 32)
        rows = order[is_span_start][first_spans]
        spans = pa.StructArray.from_arrays(
            [begins.astype(np.int32), ends.astype(np.int32)], ["begin", "end"]
        )
        return pa.table(
            {
                "doc": doc[rows],
                "version": version[rows],
                "spans": list_array(spans, lengths_to_offsets(counts)),
            }
        )

    return blocks.groupBy("bucket").applyInArrow(
        merge_intervals, f"doc long, version int, spans {_SPANS_TYPE}"
    )


def _number(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _extract_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract the bytes of each span in `spans` as a separate text row."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["data"]):
                passages = [
                    {
                        **text,
                        "begin": span["begin"],
                        "data": text["data"][span["begin"] : span["end"]],
                    }
                    for text in batch[chunk].to_pylist()
                    for span in text["spans"]
                ]
                yield pa.RecordBatch.from_pylist(
                    passages, batch.drop_columns("spans").schema
                )

    return texts.join(spans, ["doc", "version"]).mapInArrow(
        extract_passages, _TEXTS_SCHEMA
    )


def _find_skewed_anchors(
    passages: DataFrame, length: int, max_pieces: int
) -> np.ndarray:
    """Return anchors estimated to have over `max_pieces` distinct pieces, e.g. at the edge of a common passage."""
    stride = max(max_pieces // _PROBES_PER_ANCHOR, 1)

    def sample_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["data"]):
                data, offsets = flatten_bytes(batch["data"][chunk])
                positions, counts, anchors, _ = split_by_anchor(data, offsets, length)
                hashes = fingerprints(data, positions, 8) + fingerprints(
                    data, positions + counts + length - 9, 8
                )
                sampled = hashes % stride == 0
                yield pa.record_batch(
                    {
                        "key": anchors[sampled].view(np.int64),
                        "look": hashes[sampled].view(np.int64),
                    }
                )

    key_counts = (
        passages.select("data")
        .mapInArrow(sample_pieces, "key long, look long")
        .distinct()
        .groupBy("key")
        .count()
    )
    skewed = (
        key_counts.filter(col("count") * stride > max_pieces)
        .orderBy(desc("count"))
        .limit(MAX_SKEWED_ANCHORS)
    )
    return np.sort(skewed.toArrow()["key"].to_numpy().view(np.uint64))


def _keyed_pieces(
    passages: DataFrame, length: int, skewed_keys: np.ndarray
) -> DataFrame:
    """Split passages into `_PIECES_SCHEMA` rows, with `key` as the shard key.

    A piece that also occurs in an earlier document in the same chunk is a known duplicate. It is emitted with null
    bytes and a salted key, so heavily duplicated pieces don't skew a single shard.
    """

    def split_into_pieces(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        records, data, positions = _build_piece_records(texts, length)
        is_skewed = np.searchsorted(skewed_keys, records["key"]) != np.searchsorted(
            skewed_keys, records["key"], "right"
        )
        yield build_batch(records[~is_skewed], data, positions[~is_skewed])

        counts = records["count"][is_skewed].astype(np.int64)
        windows = records[is_skewed].repeat(counts)
        positions = concat_ranges(positions[is_skewed], counts)
        windows["begin"], windows["count"] = (
            concat_ranges(records["begin"][is_skewed], counts),
            1,
        )
        windows["key"] = fingerprints(data, positions, length)
        batch_size = BUCKET_BYTES // length
        for begin in range(0, len(windows), batch_size):
            yield build_batch(
                windows[begin : begin + batch_size],
                data,
                positions[begin : begin + batch_size],
            )

    def build_batch(
        records: np.ndarray, data: np.ndarray, positions: np.ndarray
    ) -> pa.RecordBatch:
        columns = {name: records[name].copy() for name in _WINDOWS_DTYPE.names}
        pieces = gather_substrings(
            data, positions, columns["count"].astype(np.int64) + length - 1
        )
        is_duplicate = _flag_duplicate_pieces(pieces, columns["doc"])
        keys = records["key"].astype(np.int64) + is_duplicate * (
            columns["doc"] + columns["begin"]
        )
        masked_pieces = pieces.take(pa.array(np.arange(len(pieces)), mask=is_duplicate))
        return pa.record_batch({"key": keys, **columns, "piece": masked_pieces})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["data"]):
                yield from split_into_pieces(batch[chunk])

    return passages.mapInArrow(process_partition, _PIECES_SCHEMA)


def _flag_duplicate_pieces(pieces: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Flag rows whose piece is null (a known duplicate) or also occurs in a row with a smaller document id."""
    codes = pieces.dictionary_encode(null_encoding="encode").indices.to_numpy()
    min_doc_ids = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return (doc_ids > min_doc_ids[codes]) | pieces.is_null().to_numpy(
        zero_copy_only=False
    )


def _find_repeats(
    pieces: DataFrame, length: int, shard_bytes: int, num_buckets: int
) -> DataFrame:
    """Find runs of repeated windows and pack them into blocks bucketed by document."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, duplicates, size = [], [], 0
        for batch in batches:
            for chunk in chunk_slices(batch["piece"], shard_bytes):
                # Add each distinct piece to the shard for its earliest document only.
                is_duplicate = _flag_duplicate_pieces(
                    batch["piece"][chunk], batch["doc"][chunk].to_numpy()
                )
                duplicates.append(_as_records(batch[chunk].filter(is_duplicate)))
                shard.append(batch[chunk].filter(~is_duplicate))
                size += shard[-1]["piece"].nbytes + duplicates[-1].nbytes
                if size >= shard_bytes:
                    rows = pa.Table.from_batches(shard)
                    last_key_begin = int(
                        find_equal_runs(rows["key"].to_numpy())[0].max(initial=0)
                    )
                    yield pack_by_doc(
                        np.concatenate(
                            [*duplicates, _search_shard(rows[:last_key_begin], length)]
                        ),
                        num_buckets,
                    )
                    shard = rows[last_key_begin:].to_batches()
                    duplicates = []
                    size = 0
        if shard:
            yield pack_by_doc(
                np.concatenate(
                    [*duplicates, _search_shard(pa.Table.from_batches(shard), length)]
                ),
                num_buckets,
            )

    return (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(search_shards, BLOCK_SCHEMA)
    )


def _search_shard(shard: pa.Table, length: int) -> np.ndarray:
    """Find runs of repeated windows in `_PIECES_SCHEMA` rows sorted by key. Single-piece keys can't have any."""
    _, key_counts = find_equal_runs(shard["key"].to_numpy())
    shard = shard.filter((key_counts > 1).repeat(key_counts))
    records = _as_records(shard)
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flatten_bytes(
        encoded.dictionary
    )
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, records["doc"].copy())

    begins, ends = find_true_runs(
        flag_repeated_windows(data, offsets, min_doc_ids, length)
    )
    run_offsets = np.searchsorted(begins, offsets)
    run_counts = np.diff(run_offsets)[codes]
    run_indices = concat_ranges(run_offsets[codes], run_counts)
    run_records = records.repeat(run_counts)
    run_records["begin"] += begins[run_indices] - offsets[codes].repeat(run_counts)
    run_records["count"] = ends[run_indices] - begins[run_indices]
    return np.concatenate([run_records, records[records["doc"] > min_doc_ids[codes]]])


def _as_records(pieces: pa.Table | pa.RecordBatch) -> np.ndarray:
    records = np.zeros(len(pieces), _WINDOWS_DTYPE)
    for name in _WINDOWS_DTYPE.names:
        records[name] = pieces[name].to_numpy()
    return records


def _remove_spans(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> Results:
    (span_begins, offsets), (span_ends, _) = flatten_lists(begins), flatten_lists(ends)
    span_begins = span_begins.tolist()
    span_ends = span_ends.tolist()
    offsets = offsets.tolist()
    kept_bytes, kept_text = [], []
    for data, first, last in zip(texts.to_pylist(), offsets, offsets[1:]):
        bounds = zip([0, *span_ends[first:last]], [*span_begins[first:last], None])
        parts = [(data or b"")[begin:end] for begin, end in bounds]
        kept_bytes.append(b"".join(parts))
        kept_text.append(
            None
            if data is None
            else "".join(part.decode(errors="ignore") for part in parts)
        )
    return {"kept_bytes": kept_bytes, "kept_text": kept_text}
