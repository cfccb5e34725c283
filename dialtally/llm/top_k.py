"""Exact top-k maximum inner product search using the threshold algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates are partitioned
into shards and queries into blocks. Each task sorts a shard by every dimension, answers a block's queries from
the sorted lists, and emits only its local top `k` per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from dialtally.llm.arrays import changes, padded_matrix
from dialtally.operators.ranking import top_n_per_group

# Target number of vector components per candidate shard or query block.
COMPONENTS_PER_PART = 1024**2

# Vectors whose squared norm is below this can't overflow a 64-bit score.
_MAX_SQUARED_LENGTH = 9.2e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it is null, non-finite or overflows 64 bits."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    return transform(
        scaled, lambda component: when(F.abs(component) < 2.0**63, floor(component))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    components_per_part: int = COMPONENTS_PER_PART,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors must contain integers (see `quantize`), so scores are exact. Ties go to the smaller id. Shorter vectors
    are zero-padded. A row is dropped if its id, its vector or any component is null, or if its squared norm would
    overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector. Extra columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    num_blocks = _part_count(queries, components_per_part)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _part_count(candidates, components_per_part),
        math.ceil(parallelism / num_blocks),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            width = max(
                1,
                *(
                    pc.max(pc.list_value_length(table["vector"])).as_py()
                    for table in (block, shard)
                ),
            )
            index = SortedLists(*_deduplicate_by_id(shard, width))
            for query_id, query in zip(*_deduplicate_by_id(block, width)):
                ids, scores, _ = index.search(
                    query, k, query_id if skip_own_id else None
                )
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def partition_and_replicate(
        df: DataFrame,
        part_column: str,
        num_parts: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        partitioned = df.withColumn(
            part_column, pmod(xxhash64("id"), lit(num_parts)).cast("int")
        )
        return partitioned.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """An index over vectors with unique ids, storing row indices in ascending and descending order per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(np.ascontiguousarray(vectors.T))
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids, their scores, and the number of vectors scored.

        Each list is scanned from the end that maximizes the score, and every vector seen is scored in full. The score
        of the last values read is an upper bound for unseen vectors, so the search stops once the `k`th best exceeds it.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        size, weights = len(self._ids), query[dimensions]
        directions = (weights > 0).astype(np.int64)
        unseen = self._ids != exclude_id
        ids = self._ids[:0]
        scores = self._ids[:0]
        num_scored = 0
        depth = 0
        while unseen.any():
            # Doubling the scan depth costs at most twice the reads and avoids most threshold checks.
            rows = self._lists[directions, dimensions, depth : 2 * depth + k]
            depth += rows.shape[1]
            in_batch = np.zeros(size, bool)
            in_batch[rows] = True
            new_rows = np.flatnonzero(in_batch & unseen)
            unseen[new_rows], num_scored = False, num_scored + len(new_rows)

            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), query
            )
            eligible = new_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self._ids[new_rows[eligible]])
            scores = np.append(scores, new_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            last_read = self._vectors[rows[:, -1], dimensions]
            if len(ids) == k and int(scores[-1]) > last_read.astype(
                object
            ) @ weights.astype(object):
                break
        return ids, scores, num_scored


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    if vectors.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("Vectors must hold whole numbers. Quantize them first.")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_vectors.withColumn("vector", col("vector").cast("array<long>"))


def _part_count(df: DataFrame, components_per_part: int) -> int:
    num_rows, width = df.agg(count("*"), F.max(F.size("vector"))).first()
    return 1 + num_rows * (width or 1) // components_per_part


def _deduplicate_by_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    vectors = padded_matrix(table["vector"], width)
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort([*vectors.T[::-1], ids])
    first_indices = order[changes(ids[order])]
    return ids[first_indices], vectors[first_indices]
