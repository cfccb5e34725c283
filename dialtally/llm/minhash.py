"""Cluster near-duplicate documents using MinHash LSH and star-shaped candidate graphs.

Documents whose signatures match in a band share a bucket. Each member is compared with a single `centre` document
rather than with every other member, so `n` near-duplicates need `n` comparisons. Every candidate edge is verified
against the full shingle sets.

Two members may be similar to each other but not to the centre, so buckets that still span multiple components get an
exact second pass. It prunes members that provably cannot match another component and compares the remaining
candidates in tiles of bounded size. No match within a bucket is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
)

from dialtally.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    sha256_of,
)
from dialtally.llm.blocks import (
    BLOCK_SCHEMA,
    pack_by_key,
    filter_shared_records,
    unpack,
)
from dialtally.llm.shingles import band_buckets, shingle_sets, minhash_signatures
from dialtally.llm.tasks import (
    Results,
    chunk_slices,
    store,
    stores_result,
    sanitize_text,
    with_computed_columns,
)
from dialtally.llm.tiles import lay_out, component_representatives, overlap_counts
from dialtally.operators.components import connected_components
from dialtally.operators.ranking import top_n_per_group
from dialtally.operators.skew import HotKeys, salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# The false negative rate for a pair with a similarity of exactly 0.8 is (1 - 0.8**6)**40, or 5 in a million.
BANDS = 40
ROWS_PER_BAND = 6

# Approximate shingle and document limits per slice. Each tile compares two slices.
SHINGLES_PER_SLICE = 128 * 1024
_DOCUMENTS_PER_SLICE = 256

_SHINGLES_PER_BUCKET = 100_000
_POSTING_DTYPE = np.dtype(
    [("key", "<u8"), ("doc", "<i8"), ("component", "<i8"), ("shared", "?")]
)


@stores_result
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingles_per_slice: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles` (the set size), `component_id` (the smallest ID in the
    connected component) and `kept` (whether the document has that ID). A lower threshold needs fewer rows per band.

    Texts are never truncated. Rows with null or blank text or a null ID match nothing and are kept. Rows with the
    same ID are treated as one document, which can match on any of their texts. Extra input columns are ignored, and
    empty input produces empty output.
    """
    least = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col(id_column).cast("long").alias("doc"),
        sanitize_text(text_column).alias("text"),
    )
    sketches = store(_compute_sketches(texts, shingle_words, bands, rows_per_band))

    # Deduplicate identical shingle sets so that only the document with the smallest ID is bucketed.
    valid_sketches = sketches.filter(col("doc").isNotNull() & (col("size") > 0))
    representatives = store(top_n_per_group(valid_sketches, ["digest"], ["doc"], 1))
    representative_ids = representatives.select("digest", col("doc").alias("centre"))
    duplicate_edges = salted_join(
        valid_sketches.select("digest", "doc"), representative_ids, ["digest"]
    ).drop("digest")

    members = _shared_buckets(
        representatives.select(explode("buckets").alias("bucket"), "doc", "size"), "doc"
    )
    sets = store(
        _compute_shingle_sets(
            texts.join(members.select("doc").distinct(), "doc", "left_semi"),
            shingle_words,
        )
    )
    non_centres = members.filter(col("doc") != col("lowest"))
    verified_edges = _confirm(
        non_centres.select("doc", col("lowest").alias("centre")), sets, least
    )
    components = connected_components(verified_edges.union(duplicate_edges))

    unresolved = _shared_buckets(
        store(_with_components(non_centres.drop("lowest"), components)), "component"
    )
    if not unresolved.isEmpty():
        extra_edges = store(
            _compare_in_tiles(
                _filter_candidates(unresolved, sets, least),
                sets,
                least,
                shingles_per_slice,
            )
        )
        if not extra_edges.isEmpty():
            components = connected_components(components.union(extra_edges))

    labelled = _with_components(sketches.select("doc", "size"), components)
    return labelled.select(
        col("doc").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("doc").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all input columns and one row per non-null ID."""
    duplicate_ids = store(
        near_duplicates(docs, id_column=id_column, **options)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    retained = rows.filter(col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = top_n_per_group(
        retained, ["doc_id"], [col("row")[options.get("text_column", "text")].desc()], 1
    )
    return deduplicated.select("row.*").union(
        rows.filter(col("doc_id").isNull()).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute the `size`, `digest` and LSH `buckets` of each document's shingle set."""

    def sketch_batch(batch: pa.Array) -> Results:
        hashes, offsets = shingle_sets(batch, shingle_words)
        buckets = band_buckets(
            minhash_signatures(hashes, offsets, bands * rows_per_band), bands
        )
        return {
            "size": np.diff(offsets),
            "digest": sha256_of(binary_array(hashes, offsets)),
            "buckets": list_array(
                buckets.view(np.int64).ravel(), lengths_to_offsets([bands] * len(batch))
            ),
        }

    return with_computed_columns(
        texts,
        sketch_batch,
        "size long, digest binary, buckets array<long>",
        col("text"),
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> Results:
        hashes, offsets = shingle_sets(batch, shingle_words)
        return {"shingles": list_array(hashes.view(np.int64), offsets)}

    return with_computed_columns(
        texts.distinct(), shingle_batch, "shingles array<long>", col("text")
    ).drop("text")


def _shared_buckets(members: DataFrame, id_column: str) -> DataFrame:
    """Return the members of buckets with multiple distinct `id_column` values, adding the minimum as `lowest`."""
    id_ranges = members.groupBy("bucket").agg(
        F.min(id_column).alias("lowest"), F.max(id_column).alias("highest")
    )
    shared = store(id_ranges.filter(col("lowest") < col("highest")).drop("highest"))
    return store(salted_join(members, shared, ["bucket"]))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.withColumn("component", coalesce("component", "doc"))


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, least: Fraction
) -> Column:
    """Check whether the Jaccard similarity meets the threshold `least`, using integer arithmetic."""
    overlap = overlap.cast("long")
    return (
        overlap * least.denominator >= (size - overlap + other_size) * least.numerator
    )


def _confirm(edges: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the (`doc`, `centre`) edges whose full shingle sets meet the threshold. Hot `centre` keys are salted."""
    edges = store(edges.distinct())
    centre_sets = sets.select(
        col("doc").alias("centre"), col("shingles").alias("others")
    )
    pairs = salted_join(
        edges.join(sets, "doc"), centre_sets, ["centre"], hot=HotKeys(edges, ["centre"])
    )
    overlap = F.size(array_intersect("shingles", "others"))
    return pairs.filter(
        _meets_threshold(overlap, F.size("shingles"), F.size("others"), least)
    ).select("doc", "centre")


def _filter_candidates(
    members: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Return the members that could match another component, with one row per member and `neighbourhood`.

    Candidates must share enough shingles with other components, which prunes nearly all that only quote the same
    passage. Buckets from different bands overlap heavily, so those with the same minimum component ID are merged.
    """
    shared_count = col("common")
    members = members.drop("lowest").join(
        store(_count_shared_shingles(members, sets)), "doc"
    )
    candidates = _shared_buckets(
        store(
            members.filter(
                _meets_threshold(shared_count, col("size"), shared_count, least)
            )
        ),
        "component",
    )
    return store(
        candidates.select(
            col("lowest").alias("neighbourhood"), "doc", "component", "size"
        ).distinct()
    )


def _compare_in_tiles(
    members: DataFrame, sets: DataFrame, least: Fraction, shingles_per_slice: int
) -> DataFrame:
    """Compare full shingle sets within each neighbourhood and return star edges between the matching components."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles, offsets = flatten_lists(tile["shingles"])
        overlaps = overlap_counts(shingles, offsets)
        sizes = np.diff(offsets)
        adjacency = (
            overlaps * least.denominator
            >= (sizes[:, None] + sizes - overlaps) * least.numerator
        )
        components = tile["component"].to_numpy()
        edges = np.unique(
            np.stack([components, components[component_representatives(adjacency)]]),
            axis=1,
        )
        return pa.table(list(edges[:, edges[0] != edges[1]]), ["component", "centre"])

    weight = greatest(col("size") / shingles_per_slice, lit(1 / _DOCUMENTS_PER_SLICE))
    tiles = lay_out(
        members,
        sets,
        bucket=["neighbourhood"],
        member="doc",
        cluster="component",
        weight=weight,
    )
    return tiles.groupBy("neighbourhood", "left", "right").applyInArrow(
        compare_tile, "component long, centre long"
    )


def _count_shared_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count the shingles each `doc` shares with other components as `common`, an upper bound on pairwise overlap."""
    docs = store(members.select("doc", "component", "size").distinct())
    num_buckets = 1 + docs.agg(F.sum("size")).first()[0] // _SHINGLES_PER_BUCKET

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["shingles"], 4 * _SHINGLES_PER_BUCKET):
                shingles, offsets = flatten_lists(batch["shingles"][chunk])
                postings = np.zeros(len(shingles), _POSTING_DTYPE)
                postings["key"] = shingles.view(np.uint64)
                for name in ("doc", "component"):
                    postings[name] = (
                        batch[name][chunk].to_numpy().repeat(np.diff(offsets))
                    )
                yield pack_by_key(postings, "component", num_buckets)

    def count_by_doc(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(unpack(bucket, _POSTING_DTYPE)["doc"], return_counts=True)),
            ["doc", "common"],
        )

    shared = filter_shared_records(
        sets.join(docs, "doc").mapInArrow(emit_postings, BLOCK_SCHEMA),
        _POSTING_DTYPE,
        "component",
        num_buckets,
    )
    return shared.groupBy("bucket").applyInArrow(count_by_doc, "doc long, common long")
