"""Test the top-k threshold algorithm against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from dialtally.llm import duckdb_sql, queries
from dialtally.llm.top_k import SortedLists, quantize, top_k
from tests.llm.helpers import assert_equals_sql, create_df
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [1, 1000])
def test_search_terminates_early_and_preserves_ties(spread):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-spread, spread + 1, (5000, 3))
    ids = rng.permutation(5000)
    index = SortedLists(ids, vectors)
    scored_counts = []
    for query in [*rng.integers(-5, 6, (20, 3)), np.zeros(3, int)]:
        neighbor_ids, scores, num_scored = index.search(query, 10)
        top_indices = np.lexsort((ids, -(vectors @ query)))[:10]
        assert (neighbor_ids.tolist(), scores.tolist()) == (
            ids[top_indices].tolist(),
            (vectors[top_indices] @ query).tolist(),
        )
        scored_counts.append(num_scored)
    assert spread == 1 or np.median(scored_counts) < 2500


def test_partitioned_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(vec_id, rng.integers(-3, 4, 4).tolist()) for vec_id in range(200)]
    valid_rows += [
        (200, [0, 0, 0, 0]),
        (201, [9]),
        (202, []),
        (203, [1, 1, 1, 1, 1, 1]),
        (204, [2**31, 1]),
    ]
    invalid_rows = [
        (300, None),
        (301, [1, None, 1, 1]),
        (None, [9, 9, 9, 9]),
        (302, [2**40]),
        valid_rows[0],
        (7, [8, 8, 8, 8]),
    ]
    candidates_df = create_df(
        spark,
        [(*row, 1, 2) for row in valid_rows + invalid_rows],
        f"{VECTORS_SCHEMA}, score int, shard int",
    )
    queries_df = candidates_df.filter((col("vec_id") % 7 == 0) | (col("vec_id") >= 200))
    expected = brute_force_top_k(
        [row for row in valid_rows if row[0] % 7 == 0 or row[0] >= 200], valid_rows, 5
    )
    assert collect_sorted_rows(
        top_k(queries_df, candidates_df, 5, components_per_part=100)
    ) == sorted(expected)


def test_handles_few_candidates_and_empty_input(spark):
    vectors_df = create_df(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 1, skip_own_id=False)) == [
        (1, 1, 1, 4),
        (2, 1, 2, 9),
    ]
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    vectors_df = create_df(
        spark,
        [([0.5, -0.0001, math.nan, -math.inf, None, 1e30],)],
        "embedding array<float>",
    )
    assert vectors_df.select(quantize(col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_duckdb_on_sample_data(spark, sample_folder):
    assert_equals_sql(
        queries.nearest_embeddings(spark, sample_folder),
        duckdb_sql.NEAREST_EMBEDDINGS,
        sample_folder,
    )
