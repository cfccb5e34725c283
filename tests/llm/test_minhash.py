"""Test MinHash near-duplicate detection against all-pairs comparison. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import duckdb_sql, minhash, queries
from dialtally.llm.minhash import drop_near_duplicates, near_duplicates
from dialtally.llm.shingles import shingle_sets, minhash_signatures
from tests.llm.helpers import (
    assert_equals_sql,
    create_df,
    generate_text,
    find_connected_components,
)
from tests.support import sort_rows, collect_sorted_rows


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_deduplicate(rows, width):
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = find_connected_components(
        {doc_id for doc_id, _ in rows} - {None}, edges
    )
    return sort_rows(
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id),
            doc_id == component_ids.get(doc_id),
        )
        for doc_id, shingles in doc_shingles
    )


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    actual = [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    expected = [get_shingles(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity(size):
    texts = [
        make_numbered_words(shift, shift + size, f"p{pair}w")
        for pair in range(60)
        for shift in (0, size // 3)
    ]
    signatures = minhash_signatures(*shingle_sets(pa.array(texts), 1), 240)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "two words",
        generate_text(1, 30_000),
        generate_text(1, 29_000),
    ]
    # Cover transitive matches, pairs at and just below the threshold, many duplicates, and texts sharing a passage.
    texts += [make_numbered_words(9 * step, 9 * step + 100) for step in range(12)]
    texts += [
        make_numbered_words(0, size + width - 1, prefix)
        for prefix, size in (("a", 100), ("a", 80), ("b", 100), ("b", 79))
    ]
    texts += [generate_text(2, 80)] * 40 + [
        f"{generate_text(3, 200)} {number}" for number in range(40)
    ]
    texts += [
        f"{make_numbered_words(0, 60, 'q')} {make_numbered_words(0, rng.randrange(4, 25), f'own{i}x')}"
        for i in range(60)
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    rows = [*zip(ids, texts), (None, generate_text(2, 80)), (ids[4], "One")]
    assert collect_sorted_rows(
        near_duplicates(create_df(spark, rows), width)
    ) == brute_force_deduplicate(rows, width)


def test_finds_isolated_duplicate_pairs_in_shared_bucket(spark):
    # With one band of one row, the shared passage puts all these in one bucket, but only paired texts are near-duplicates.
    texts = [
        f"{make_numbered_words(0, 300, 'q')} {make_numbered_words(0, 60, f'own{i // 2}x')} end{i}"
        for i in range(1, 200)
    ]
    rows = list(enumerate(texts))
    min_hashes = minhash_signatures(*shingle_sets(pa.array(texts), 1), 1)[:, 0]
    rows = [
        row for row, min_hash in zip(rows, min_hashes) if min_hash == min_hashes.max()
    ]
    assert len(rows) > 100
    result_df = near_duplicates(
        create_df(spark, rows), 1, bands=1, rows_per_band=1, shingles_per_slice=9000
    )
    assert collect_sorted_rows(result_df) == brute_force_deduplicate(rows, 1)


def test_near_duplicates_need_few_comparisons_per_document(spark, monkeypatch):
    original_confirm = minhash._confirm
    comparison_counts = []

    def confirm_spy(edges_df, *args):
        comparison_counts.append(edges_df.distinct().count())
        return original_confirm(edges_df, *args)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    result_df = near_duplicates(
        create_df(
            spark,
            [(doc_id, f"{generate_text(1, 100)} {doc_id}") for doc_id in range(2000)],
        )
    )
    assert collect_sorted_rows(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(comparison_counts) < 4 * 2000


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, generate_text(1, 99)),
        (1, generate_text(1, 100)),
        (1, generate_text(1, 100)),
        (3, None),
        (4, None),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = create_df(
        spark,
        [(*row, 7, 8) for row in rows],
        "doc_id long, text string, kept int, row int",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept", "row") == [
        (doc_id, 7, 8) for doc_id in (None, None, 1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(create_df(spark, [])).collect() == []


def test_query_matches_duckdb_on_sample_data(spark, sample_folder):
    result_df = queries.near_duplicate_documents(spark, sample_folder)
    assert_equals_sql(result_df, duckdb_sql.NEAR_DUPLICATE_DOCUMENTS, sample_folder)
