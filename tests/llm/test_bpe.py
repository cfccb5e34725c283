"""Test BPE encoding against the reference tokenizer library and through round trips. All texts are synthetic."""

import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import bpe, queries
from dialtally.llm.arrays import flatten_bytes
from tests.llm.helpers import DOCS_SCHEMA, create_df, generate_text
from tests.support import sort_rows, records, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "'ll",
    "re",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "é",
    "漢",
    "😀",
    "1",
    "½",
    "the",
    "!",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|", "\x00", "-" * 60, "ab" * 40]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
).map("".join)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference_tokenizer(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(*flatten_bytes(pa.array(texts, pa.string())))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))
    assert [
        text.decode() for text in vocabulary.decode(ids, offsets).to_pylist()
    ] == texts


def test_splits_words_at_byte_pairs_absent_from_vocabulary(vocabulary):
    tokens = vocabulary.tokens.to_pylist()
    byte_pairs = {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}
    assert {
        bytes(divmod(pair, 256))
        for pair in range(2**16)
        if not vocabulary.forced_cuts[pair]
    } == byte_pairs
    assert b"qz" not in byte_pairs
    assert vocabulary.fragment_offsets(*flatten_bytes(pa.array(["aqza"]))).tolist() == [
        0,
        2,
        4,
    ]


def test_round_trips_edge_case_rows(spark, vocabulary, library_ids):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 100_000,
        generate_text(1, 200_000),
        "x<|endoftext|> y",
    ]
    docs_df = create_df(
        spark,
        [(None, text, "old", "old") for text in texts],
        f"{DOCS_SCHEMA}, ids string, decoded string",
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    expected = [(text, library_ids(text), text or "") for text in texts]
    assert collect_sorted_rows(result_df, "text", "ids", "decoded") == sort_rows(
        expected
    )
    expected_packed = [
        (text, struct.pack(f"<{len(ids)}I", *ids), decoded)
        for text, ids, decoded in expected
    ]
    assert collect_sorted_rows(
        bpe.round_trip(docs_df, vocabulary), "text", "packed_ids", "decoded"
    ) == sort_rows(expected_packed)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, library_ids
):
    id_lists = [None, [], [*library_ids("a"), None, -1, 10**6], library_ids("😀")[:1]]
    decoded_df = bpe.decode(
        create_df(spark, enumerate(id_lists), "doc_id long, ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a"),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(create_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert bpe.round_trip(create_df(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_type(tmp_path):
    path = tmp_path / "words.json"
    path.write_text(json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []}))
    with pytest.raises(ValueError):
        bpe.Vocabulary.from_file(str(path))


def test_query_matches_reference_on_sample_data(spark, sample_folder, library_ids):
    expected = []
    for row in records(sample_folder, "documents"):
        ids = library_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, sample_folder)) == sorted(
        expected
    )
