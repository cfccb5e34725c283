"""Test deficit round-robin against a simulation, and check that sequence packing is lossless. All texts are synthetic."""

import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import queries
from dialtally.llm.packing import assemble_sequences, pack_documents
from dialtally.llm.round_robin import FRACTION_BITS, DeficitRoundRobin
from tests.llm.helpers import create_df, generate_text
from tests.support import group_by_key, records, collect_sorted_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def simulate_round_robin(sizes, quanta):
    """Simulate deficit round-robin and return the queue index of each token in the output stream."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= 2**FRACTION_BITS:
                deficits[queue] -= 2**FRACTION_BITS
                remaining[queue] -= 1
                stream.append(queue)
    return stream


def unpack_tokens(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


def assert_full_and_gapless(segments, window_size):
    sequences = group_by_key(segments, lambda segment: segment.sequence_id)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence_segments in sequences.items():
        num_tokens = 0
        for segment in sorted(sequence_segments, key=lambda segment: segment.offset):
            assert segment.offset == num_tokens and segment.length > 0
            num_tokens += segment.length
        assert num_tokens == window_size or (
            sequence_id == len(sequences) - 1 and num_tokens < window_size
        )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.floats(0, 1)), min_size=1, max_size=6),
    st.integers(1, 40),
)
def test_closed_form_schedule_matches_simulation(queues, window_size):
    sizes, weights = zip(*queues)
    schedule = DeficitRoundRobin(
        sizes, [weight / max(sum(weights), 1) for weight in weights], window_size
    )
    stream = simulate_round_robin(sizes, schedule.quanta.tolist())
    positions = [stream[:i].count(queue) for i, queue in enumerate(stream)]
    window_ids = schedule.window_of(np.array(stream, int), np.array(positions, int))
    assert window_ids.tolist() == [i // window_size for i in range(len(stream))]
    for queue, window_id, turn in zip(
        stream, window_ids, schedule.turns(np.array(stream, int), window_ids).T.tolist()
    ):
        prior_count, window = (
            stream[: window_id * window_size].count(queue),
            stream[window_id * window_size : (window_id + 1) * window_size],
        )
        assert turn == [
            prior_count,
            prior_count + window.count(queue),
            sum(other < queue for other in window),
        ]


def test_packs_every_token_exactly_once(spark, vocabulary, library_ids):
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 50),
            f"source {doc_id % 90}" if doc_id % 3 else "hot",
        )
        for doc_id in range(300)
    ]
    rows += [
        (300, None, None),
        (301, "", "hot"),
        (302, generate_text(1, 20_000), None),
        (None, "no id", "hot"),
        rows[7],
    ]
    docs_df = create_df(
        spark,
        [(*row, 1, 2, 3) for row in rows],
        f"{DOCS_WITH_SOURCE_SCHEMA}, queue int, ids int, position int",
    )
    packed_df = pack_documents(docs_df, vocabulary, window=128, tokens_per_stretch=100)
    segments = packed_df.collect()
    assert_full_and_gapless(segments, 128)

    actual = Counter(
        (segment.doc_id, segment.source, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(unpack_tokens(segment.ids), segment.start)
    )
    tokenized_docs = [
        (doc_id, source, [*library_ids(text), 1]) for doc_id, text, source in rows
    ]
    assert actual == Counter(
        (doc_id, source, len(ids), *token)
        for doc_id, source, ids in tokenized_docs
        for token in enumerate(ids)
    )

    sequences = {
        row.sequence_id: unpack_tokens(row.ids)
        for row in assemble_sequences(packed_df, 128, pad_id=7).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {128} and sequences[
        max(sequences)
    ][-1] == 7
    for segment in segments:
        assert sequences[segment.sequence_id][
            segment.offset : segment.offset + segment.length
        ] == unpack_tokens(segment.ids)


def test_windows_follow_source_mixture_regardless_of_partitioning(
    spark, vocabulary, as_if_large
):
    mixture = {"code": 0.205, "books": 0.5, "web": 0.295}
    docs_df = create_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 60), list(mixture)[doc_id % 3])
            for doc_id in range(150)
        ],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    packed_df = pack_documents(
        docs_df, vocabulary, mixture, window=100, tokens_per_stretch=200
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_documents(docs_df.coalesce(1), vocabulary, mixture, window=100)
    )

    sequences = group_by_key(packed_df.collect(), lambda segment: segment.sequence_id)
    token_counts = Counter()
    for sequence_id in range(60):
        for segment in sequences[sequence_id]:
            token_counts[segment.source] += segment.length
        # Fractional deficits carry over, so rounding error does not accumulate across windows.
        assert all(
            abs(token_counts[source] - weight * 100 * (sequence_id + 1)) <= 2
            for source, weight in mixture.items()
        )


def test_handles_empty_input_and_rejects_invalid_mixture(spark, vocabulary):
    assert (
        pack_documents(
            create_df(spark, [], DOCS_WITH_SOURCE_SCHEMA), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_documents(
            create_df(spark, [], DOCS_WITH_SOURCE_SCHEMA),
            vocabulary,
            {"web": 0.7, "code": 0.7},
        )


def test_query_matches_reference_on_sample_data(spark, sample_folder, library_ids):
    ids_by_doc = {
        row.doc_id: [*library_ids(row.text), 1]
        for row in records(sample_folder, "documents")
    }
    segments = queries.packed_pieces(spark, sample_folder).collect()
    assert_full_and_gapless(segments, 2048)
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    for segment in sorted(segments, key=lambda segment: segment.start):
        expected_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *expected_ids)
        )
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
