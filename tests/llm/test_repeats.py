"""Test suffix sorting and exact substring deduplication against brute force. All texts are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import queries, repeats
from dialtally.llm.anchors import anchor_hashes
from dialtally.llm.arrays import flatten_bytes
from dialtally.llm.repeats import remove_repeats
from dialtally.llm.suffix_array import lyndon_groups, sort_suffixes, suffix_array
from tests.llm.helpers import create_df, generate_text
from tests.support import sort_rows, records, collect_sorted_rows

SYMBOLS = st.lists(st.integers(1, 3), max_size=12)
TEXTS = st.tuples(
    SYMBOLS, SYMBOLS, st.integers(0, 30), st.lists(st.integers(1, 9), max_size=150)
).map(lambda parts: [*parts[0], *parts[1] * parts[2], *parts[3], 0])


def brute_force_remove_repeats(rows, length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        spans = []
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        kept_spans = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
        )
        yield doc_id, spans, b"".join(data[start:end] for start, end in kept_spans)


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result = remove_repeats(create_df(spark, rows), length, **kwargs).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, length))


@settings(deadline=None)
@given(TEXTS)
def test_suffix_array_matches_naive_sort(text):
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(TEXTS)
def test_groups_equal_lyndon_prefixes_in_lexicographic_order(text):
    size = len(text)
    expected_ends = [
        next((end for end in range(start + 1, size) if text[end:] < text[start:]), size)
        for start in range(size)
    ]
    prefixes = [text[start:end] for start, end in enumerate(expected_ends)]
    group_ids, actual_ends = lyndon_groups(np.array(text))
    assert actual_ends.tolist() == expected_ends
    assert group_ids.tolist() == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def test_suffixes_stop_at_string_boundaries():
    strings = [b"banana", b"", b"ana\x00", b"nab\xff", b"banana"]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    assert [
        suffixes[position]
        for position in sort_suffixes(*flatten_bytes(pa.array(strings)))
    ] == sorted(suffixes)


@pytest.mark.parametrize("length", [8, 31, 50])
def test_anchor_hash_depends_only_on_its_window(length):
    data = np.frombuffer(generate_text(1, 8000).encode(), np.uint8)
    anchors = anchor_hashes(data, length)
    for start in (*range(16_380, 16_390), 0, len(data) - length):
        assert anchor_hashes(data[start : start + length], length).tolist() == [
            anchors[start]
        ]


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"bucket_bytes": 9000, "shard_bytes": 3000, "pieces_per_anchor": 3}),
        (17, {}),
    ],
)
def test_remove_repeats_matches_brute_force(spark, length, sizes):
    rng = random.Random(5)
    passage = generate_text(0, 40) + " größer 漢字 " + generate_text(1, 10)
    texts = [
        None,
        "",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        "ab" * 700,
        "ba" * 40,
        "\x00" * 60,
        "\x00" * 55 + "a",
    ]
    texts += [passage] * 5 + [
        passage + " " + passage,
        generate_text(2, 30_000),
        generate_text(2, 9000) + "!",
    ]
    for seed in range(10, 90):
        start = rng.randrange(len(passage))
        texts.append(
            generate_text(seed, 12)
            + passage[start : start + rng.randrange(40, 200)]
            + generate_text(-seed * 7, 12)
        )
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    rows = [
        *zip(ids, texts),
        (None, passage),
        (ids[10], passage),
        (ids[10], generate_text(2, 50)),
    ]
    assert_matches_brute_force(spark, rows, length, **sizes)


def test_matches_use_original_text_and_never_span_document_boundaries(spark):
    left = generate_text(1, 30)[:60]
    right = generate_text(2, 30)[:60]
    rows = [
        (1, left),
        (2, right),
        (3, left + right),
        (4, (left + right)[35:85]),
        (5, right[:49]),
        (0, "y" * 200),
    ]
    actual = collect_sorted_rows(
        remove_repeats(create_df(spark, rows)), "doc_id", "kept_text"
    )
    assert actual == [
        (0, "y" * 200),
        (1, left),
        (2, right),
        (3, ""),
        (4, ""),
        (5, right[:49]),
    ]


def test_handles_split_utf8_characters_nulls_and_column_name_collisions(spark):
    shared_text = generate_text(3, 20)
    rows = [
        (1, "é" + shared_text, 1, 2, 3, 4),
        (2, "a©" + shared_text + "b", 1, 2, 3, 4),
        (3, None, None, None, None, None),
    ]
    docs_df = create_df(
        spark,
        rows,
        "doc_id int, text string, doc int, row int, spans int, removed_spans int",
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "kept_bytes", "kept_text"]
    assert collect_sorted_rows(
        result_df, "doc_id", "doc", "row", "spans", "kept_bytes", "kept_text"
    )[1:] == [
        (2, 1, 2, 3, b"a\xc2b", "ab"),
        (3, None, None, None, b"", None),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 9)} {generate_text(0, 12)} {doc_id} {generate_text(doc_id + 9000, 9)}"
        for doc_id in range(1, 3000)
    }
    rows = [(doc_id, 0, 0, text.encode()) for doc_id, text in texts.items()]
    passages_df = create_df(
        spark, rows, "doc long, version int, begin int, data binary"
    )
    segments_df = repeats._keyed_pieces(
        passages_df, 50, repeats._find_skewed_anchors(passages_df, 50, 64)
    )
    assert segments_df.groupBy("key").count().groupBy().max("count").first()[0] < 400


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = [(row.doc_id, row.text) for row in records(sample_folder, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 50)
        )
    ]
    assert collect_sorted_rows(queries.repeated_text(spark, sample_folder)) == sorted(
        expected
    )
