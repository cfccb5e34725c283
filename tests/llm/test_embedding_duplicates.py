"""Test spherical-cap filters against exhaustive search, and embedding deduplication against all-pairs comparison."""

import math
from itertools import product

import numpy as np
import pytest

from dialtally.llm import duckdb_sql, queries
from dialtally.llm.embedding_duplicates import embedding_duplicates
from dialtally.llm.product_codes import ProductCodes
from dialtally.llm.sign_sketches import SignSketches, as_signs
from dialtally.llm.tiles import lay_out
from tests.llm.helpers import assert_equals_sql, create_df, find_connected_components
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_list_decoding_matches_exhaustive_filter_search():
    codes = ProductCodes(48, 20_000, 0.93, 1e-4)
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((200, codes.width)))
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*codes.words)]
    )
    matches = set(zip(*codes.list_decode(vectors)))
    assert matches and matches == set(
        zip(*np.nonzero(vectors @ directions.T >= codes.cap))
    )


@pytest.mark.parametrize("filters", [128, 10**5, 10**8])
def test_pairs_at_similarity_threshold_share_a_filter(filters):
    codes = ProductCodes(64, filters, 0.93, 1e-4)
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((2000, codes.width, 2)))[
        0
    ].transpose(2, 0, 1)
    filter_lists = []
    for vectors in (base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal):
        filter_ids, offsets = codes.passed_filters(vectors)
        filter_lists.append(np.split(filter_ids, offsets[1:-1]))
    assert sum(not set(left) & set(right) for left, right in zip(*filter_lists)) <= 2


@pytest.mark.parametrize("cosine, share", [(0.93, 1), (0.2, 0)])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(cosine, share):
    sketches = SignSketches(64, 0.93, 1e-7)
    rng = np.random.default_rng(5)
    base, orthogonal = np.linalg.qr(rng.standard_normal((20_000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
    agreement = (as_signs(sketches.of(base)) * as_signs(sketches.of(rotated))).sum(
        axis=1
    )
    assert np.mean(agreement >= sketches.least_agreement) == share


@pytest.mark.parametrize("tile_side", [512, 16])
def test_edge_counts_and_components_match_brute_force(spark, as_if_large, tile_side):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.standard_normal((60, 24)))
    cluster_ids = np.concatenate([np.zeros(70, int), rng.integers(1, 60, 200)])
    vectors = centroids[cluster_ids] + rng.standard_normal((270, 24)) * rng.uniform(
        0, 0.07, (270, 1)
    )
    vectors = np.vstack([vectors, vectors[:30], vectors[:5], 3 * vectors[100:105]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(0, 2, len(vectors))

    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids, [(ids[src], ids[dst]) for src, dst in zip(*np.nonzero(adjacency))]
    )
    expected = [
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    vectors_df = create_df(
        spark, zip(ids, vectors.tolist(), labels.tolist()), LABELLED_SCHEMA
    )
    assert collect_sorted_rows(
        embedding_duplicates(vectors_df, group_column="label", tile_side=tile_side)
    ) == sorted(expected)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of tiled rows, keyed by payload column (`sketch` or `vector`)."""
    counts = {}

    def lay_out_spy(*args, **kwargs):
        tiles_df = lay_out(*args, **kwargs)
        counts["vector" if "vector" in tiles_df.columns else "sketch"] = (
            tiles_df.count()
        )
        return tiles_df

    monkeypatch.setattr("dialtally.llm.embedding_duplicates.lay_out", lay_out_spy)
    return counts


def test_dense_near_duplicate_cluster_needs_no_tiles(spark, tile_rows):
    vectors = 1 + 0.001 * np.random.default_rng(4).standard_normal((3000, 16))
    result_df = embedding_duplicates(
        create_df(
            spark, [(*row, 0) for row in enumerate(vectors.tolist())], LABELLED_SCHEMA
        )
    )
    assert collect_sorted_rows(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(2999, 0, 3000)]
    assert tile_rows == {"sketch": 0, "vector": 0}


def test_sketches_prune_dissimilar_candidates_before_vector_comparison(
    spark, tile_rows
):
    vectors = np.random.default_rng(6).standard_normal((3000, 64))
    result_df = embedding_duplicates(
        create_df(
            spark, [(*row, 0) for row in enumerate(vectors.tolist())], LABELLED_SCHEMA
        )
    )
    assert collect_sorted_rows(result_df.groupBy("n_links", "kept").count()) == [
        (0, True, 3000)
    ]
    assert (
        tile_rows["sketch"] > 3000 and tile_rows["vector"] < tile_rows["sketch"] / 100
    )


def test_handles_edge_case_rows(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(unmatched_vectors, 10)]
    rows += [
        (8, [1.0, 1.0], None),
        (9, [1.0, 1.0], None),
        (7, [1.0, 1.0], 2),
        (None, [1.0, 1.0], 1),
    ]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1.1e-300], 1),
    ]
    vectors_df = create_df(
        spark, [(*row, 0, 0) for row in rows], f"{LABELLED_SCHEMA}, point int, kept int"
    )
    assert collect_sorted_rows(
        embedding_duplicates(vectors_df, group_column="label")
    ) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(7, 18)),
    ]


def test_handles_empty_input(spark):
    assert embedding_duplicates(create_df(spark, [], LABELLED_SCHEMA)).collect() == []


def test_query_matches_duckdb_on_sample_data(spark, sample_folder):
    result_df = queries.near_duplicate_embeddings(spark, sample_folder)
    assert_equals_sql(result_df, duckdb_sql.NEAR_DUPLICATE_EMBEDDINGS, sample_folder)
