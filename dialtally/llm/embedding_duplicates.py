"""Cluster near-duplicate embeddings using spherical-cap filters.

Each vector is list-decoded to the filters it passes (see `product_codes`), and vectors that share a filter are
verified by exact cosine similarity. The number of filters scales with the data, so false positives per vector stay
roughly constant. These are pruned with 32-byte sketches, so a full vector is shuffled only to the filters where it
may have a match.

Duplicates would skew their filters, so identical vectors are counted and collapsed into one *point*. Points within
half the threshold angle of a common centre form a *core*, whose members are all linked without comparison. The
remaining pairs in a filter are verified in tiles of bounded size, which emit one row per point, never per pair.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    mode,
    posexplode,
    size,
    xxhash64,
)

from dialtally.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    padded_matrix,
    find_equal_runs,
)
from dialtally.llm.blocks import (
    BLOCK_SCHEMA,
    pack_by_key,
    filter_shared_records,
    unpack,
)
from dialtally.llm.product_codes import ProductCodes
from dialtally.llm.sign_sketches import SignSketches, as_signs
from dialtally.llm.tasks import (
    Results,
    chunk_slices,
    store,
    stores_result,
    with_computed_columns,
)
from dialtally.llm.tiles import lay_out, component_representatives, overlap_counts
from dialtally.operators.components import connected_components
from dialtally.operators.ranking import top_n_per_group
from dialtally.operators.skew import HotKeys, salted_join

THRESHOLD = 0.93

# Probability of missing a pair exactly at the threshold. It drops sharply for more similar pairs.
MISS_RATE = 1e-4

# Approximate number of points on each side of a comparison tile.
TILE_SIDE = 512

_FILTERS_PER_POINT = 128
_ROUNDING_MARGIN = 1e-12
_DECODE_BATCH_SIZE = 128 * 1024

# Sketch prefiltering increases the miss rate by at most this fraction.
_SKETCH_MISS_RATE = 1e-3

# A posting pairs a filter (`key`) with a point that passes it. A bucket holds about this many points' worth of them.
_POSTING_DTYPE = np.dtype([("key", "<u8"), ("doc", "<i8"), ("shared", "?")])
_POINTS_PER_BUCKET = 2048

# Only vectors with the same group and length are compared.
_FILTER_KEY = ["group", "length", "filter"]

# A filter's smallest point id serves as a surrogate key for its group and length.
_BUCKET_KEY = ["first", "filter"]
_TILE_KEY = [*_BUCKET_KEY, "left", "right"]


@stores_result
def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    miss_rate: float = MISS_RATE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`, within `group_column` if given.

    Returns one row per input row with `vec_id`, `n_links` (the number of direct links), `component_id` (the smallest
    id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    A row has no links if its id or group is null, or if its vector is null, zero, empty or contains a null or
    non-finite value. Vectors of different lengths aren't compared. Rows with the same id count once, using the
    first when ordered by group and vector. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    input_rows = vectors.select(
        col(id_column).cast("long").alias("vec_id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
        col(vector_column).alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_rows = input_rows.dropna().filter(
        is_finite & exists("vector", lambda x: x != 0)
    )
    valid_rows = store(
        top_n_per_group(valid_rows, ["vec_id"], ["group", "vector"], 1).drop("position")
    )

    codes = _build_product_codes(valid_rows, threshold, miss_rate)
    sketches = SignSketches(codes.width, threshold, miss_rate * _SKETCH_MISS_RATE)
    points = store(
        valid_rows.groupBy("group", "vector").agg(
            F.min("vec_id").alias("point"), count("*").alias("copies")
        )
    )
    filters = store(_shared_filters(points, codes))
    members = store(_get_filter_members(points.join(filters, "point")))
    cores = store(_assign_cores(members, points, threshold))
    candidates = _prefilter_by_sketch(
        store(members.join(cores.drop("copies"), "point")), points, sketches, tile_side
    )
    verified_links = store(
        _verify_candidates(
            store(candidates), points.join(filters, "point"), threshold, tile_side
        )
    )
    link_summary = points.select("point", "group", "vector").join(
        _summarize_links(cores, verified_links), "point"
    )

    linked_rows = salted_join(valid_rows, store(link_summary), ["group", "vector"])
    component_id = coalesce("component_id", "vec_id")
    return (
        input_rows.select("vec_id")
        .join(linked_rows.drop("group", "vector"), "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _build_product_codes(
    valid_rows: DataFrame, threshold: float, miss_rate: float
) -> ProductCodes:
    group_stats = valid_rows.groupBy("group").agg(
        count("*").alias("rows"), F.max(size("vector")).alias("length")
    )
    max_group_size, dimensions = group_stats.agg(F.max("rows"), F.max("length")).first()
    return ProductCodes(
        dimensions or 1,
        _FILTERS_PER_POINT * (max_group_size or 1),
        threshold,
        miss_rate,
    )


def _shared_filters(points: DataFrame, codes: ProductCodes) -> DataFrame:
    """Return the `filters` that each `point` shares with another point (about one in ten), in ascending order.

    Filter ids are offset by a pseudorandom origin for each group and vector length.
    """
    num_buckets = 1 + points.count() // _POINTS_PER_BUCKET

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["vector"], _DECODE_BATCH_SIZE):
                filters, offsets = codes.passed_filters(
                    _to_scaled_doubles(batch["vector"][chunk], codes.width)
                )
                postings = np.zeros(len(filters), _POSTING_DTYPE)
                counts = np.diff(offsets)
                postings["doc"] = batch["point"][chunk].to_numpy().repeat(counts)
                postings["key"] = (
                    batch["origin"][chunk].to_numpy().repeat(counts) + filters
                ).view(np.uint64)
                yield pack_by_key(postings, "doc", num_buckets)

    def collect_filters(bucket: pa.Table) -> pa.Table:
        postings = unpack(bucket, _POSTING_DTYPE)
        point_ids = postings["doc"].copy()
        filters = postings["key"].astype(np.int64)
        order = np.lexsort((filters, point_ids))
        starts, counts = find_equal_runs(point_ids[order])
        return pa.table(
            {
                "point": point_ids[order[starts]],
                "filters": list_array(filters[order], lengths_to_offsets(counts)),
            }
        )

    vectors = points.select(
        "point", "vector", xxhash64("group", size("vector")).alias("origin")
    )
    shared_postings = filter_shared_records(
        vectors.mapInArrow(build_postings, BLOCK_SCHEMA),
        _POSTING_DTYPE,
        "doc",
        num_buckets,
    )
    return shared_postings.groupBy("bucket").applyInArrow(
        collect_filters, "point long, filters array<long>"
    )


def _to_scaled_doubles(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale vectors by powers of two, which preserves cosine similarity and prevents overflow when squaring."""
    matrix = padded_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _get_filter_members(points: DataFrame) -> DataFrame:
    """Return a row per `point` of each multi-point `filter`, with its smallest point as `first`. Shuffles only ids."""
    postings = points.select(
        "point",
        "group",
        size("vector").alias("length"),
        posexplode("filters").alias("place", "filter"),
    )
    filter_stats = postings.groupBy(*_FILTER_KEY).agg(
        count("*").alias("points"), F.min("point").alias("first")
    )
    shared_postings = salted_join(
        postings, store(filter_stats.filter(col("points") > 1)), _FILTER_KEY
    )
    return shared_postings.select(*_BUCKET_KEY, "point", "place")


def _assign_cores(members: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Assign each point a `core`: the most frequent `first` point of its filters if similar enough, otherwise itself."""

    def compute_cosines(vectors: pa.Array, centres: pa.Array) -> Results:
        width = pc.max(pc.list_value_length(vectors)).as_py()
        left = _to_scaled_doubles(vectors, width)
        right = _to_scaled_doubles(centres, width)
        return {
            "cosine": (left * right).sum(axis=1)
            / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1))
        }

    candidate_centres = store(
        members.groupBy("point").agg(mode("first", deterministic=True).alias("centre"))
    )
    centres = points.select(
        col("point").alias("centre"), col("vector").alias("centre_vector")
    )
    pairs = salted_join(
        candidate_centres.join(points, "point"),
        centres,
        ["centre"],
        hot=HotKeys(candidate_centres, ["centre"]),
    )
    scored_pairs = with_computed_columns(
        pairs, compute_cosines, "cosine double", col("vector"), col("centre_vector")
    )
    close_pairs = scored_pairs.filter(
        col("cosine") >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    all_points = points.join(close_pairs.select("point", "centre"), "point", "left")
    return all_points.select(
        "point", "copies", coalesce("centre", "point").alias("core")
    )


def _summarize_links(cores: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id` for the vectors represented by each `point` with at least one link."""
    core_sizes = store(cores.groupBy("core").agg(F.sum("copies").alias("core_size")))
    cross_core_links = verified_links.groupBy("point").agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        verified_links.select("point", "leader").union(cores.select("point", "core"))
    )
    return (
        salted_join(cores, core_sizes, ["core"])
        .join(cross_core_links, "point", "left")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .select(
            "point",
            (coalesce("links", lit(0)) + col("core_size") - 1).alias("n_links"),
            coalesce("component", "point").alias("component_id"),
        )
        .filter(col("n_links") > 0)
    )


def _prefilter_by_sketch(
    members: DataFrame, points: DataFrame, sketches: SignSketches, tile_side: int
) -> DataFrame:
    """Keep the members whose sketch is similar to that of a point from another core in the same filter."""
    output_columns = members.columns

    def compute_sketches(vectors: pa.Array) -> Results:
        return {"sketch": sketches.of(_to_scaled_doubles(vectors, sketches.width))}

    def select_candidates(tiles: pa.Table) -> pa.RecordBatch:
        signs = as_signs(tiles["sketch"])
        cores = tiles["core"].to_numpy()
        is_candidate = np.zeros(len(tiles), bool)
        for tile in _tile_slices(tiles):
            is_similar = signs[tile] @ signs[tile].T >= sketches.least_agreement
            if np.count_nonzero(is_similar) > len(is_similar):
                is_candidate[tile] = (
                    is_similar & (cores[tile, None] != cores[tile])
                ).any(axis=1)
        return pa.record_batch(
            {name: tiles[name].to_numpy()[is_candidate] for name in output_columns}
        )

    point_sketches = store(
        with_computed_columns(
            points, compute_sketches, "sketch binary", col("vector")
        ).select("point", "sketch")
    )
    return _map_tiles(
        _build_tiles(members, point_sketches, tile_side),
        select_candidates,
        members.schema.toDDL(),
    ).distinct()


def _verify_candidates(
    members: DataFrame, points: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return, per tile, each linked point's cross-core link count (`links`) and component representative (`leader`)."""
    payloads = points.select(
        "point", "copies", size("vector").alias("length"), "vector", "filters"
    )
    tiles = _build_tiles(members, payloads, tile_side).withColumn(
        "earlier", F.slice("filters", 1, col("place"))
    )
    verify = partial(_find_tile_links, threshold=threshold)
    return _map_tiles(
        tiles.drop("filters", "place"), verify, "point long, links long, leader long"
    )


def _build_tiles(members: DataFrame, payloads: DataFrame, tile_side: int) -> DataFrame:
    return lay_out(
        members,
        payloads,
        bucket=_BUCKET_KEY,
        member="point",
        cluster="core",
        weight=lit(1 / tile_side),
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to complete tiles, in batches because most tiles have only a few rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            last_tile_start = max(
                (tile.start for tile in _tile_slices(rows)), default=0
            )
            yield func(rows[:last_tile_start])
            pending_batches = rows[last_tile_start:].to_batches()
        if pending_batches:
            yield func(pa.Table.from_batches(pending_batches))

    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(process_partition, schema)
    )


def _tile_slices(tiles: pa.Table) -> Iterator[slice]:
    starts, sizes = find_equal_runs(*(tiles[name].to_numpy() for name in _TILE_KEY))
    return map(slice, starts.tolist(), (starts + sizes).tolist())


def _find_tile_links(tiles: pa.Table, threshold: float) -> pa.RecordBatch:
    columns = {
        name: tiles[name].to_numpy()
        for name in ("left", "right", "own", "point", "core", "copies", "length")
    }
    vectors = _to_scaled_doubles(tiles["vector"], columns["length"].max(initial=1))
    norms = np.linalg.norm(vectors, axis=1)
    earlier_filters, earlier_offsets = flatten_lists(tiles["earlier"])
    on_diagonal = columns["left"] == columns["right"]

    results = [np.empty((3, 0), np.int64)]
    for tile in _tile_slices(tiles):
        start = tile.start
        adjacency = (
            vectors[tile] @ vectors[tile].T / (norms[tile, None] * norms[tile])
            >= threshold
        )
        if np.count_nonzero(adjacency) <= len(adjacency):
            continue
        for must_differ in ["core"] if on_diagonal[start] else ["core", "own"]:
            adjacency &= columns[must_differ][tile, None] != columns[must_differ][tile]
        # Count a pair that shares multiple filters only in the first one.
        adjacency &= (
            overlap_counts(earlier_filters, earlier_offsets[start : tile.stop + 1]) == 0
        )
        linked_indices = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
        points = columns["point"][start + linked_indices]
        results.append(
            np.stack(
                [
                    points,
                    adjacency @ columns["copies"][start + linked_indices],
                    points[component_representatives(adjacency)],
                ]
            )
        )
    return pa.record_batch(list(np.hstack(results)), names=["point", "links", "leader"])
