"""Tests for deobfuscation and toxicity scoring. All texts, insults and obfuscations are synthetic."""

import random

import numpy as np
import pytest

from dialtally.llm import queries, toxicity
from dialtally.llm.deobfuscation import (
    NGRAM_ORDER,
    NUM_SYMBOLS,
    lattice_arcs,
    deobfuscate_texts,
    symbol_of,
    viterbi,
)
from tests.llm.helpers import create_df, generate_text
from tests.support import records, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        insult = random.Random(doc_id).choice(INSULTS) if doc_id % 3 == 0 else ""
        return f"{generate_text(doc_id, 15)} {insult} {generate_text(doc_id + 1000, 15)} in {1900 + doc_id % 100}."

    docs = [
        *((doc_id, make_text(doc_id)) for doc_id in range(600)),
        (600, None),
        (None, "idiot"),
        (3, make_text(3)),
    ]
    labels = [
        *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(590)),
        (595, None),
        (None, 1),
        (999, 1),
        (3, 0),
        (600, 0),
    ]
    return toxicity.train(
        create_df(spark, docs),
        create_df(spark, labels, LABELS_SCHEMA),
        examples_per_label=300,
    )


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("a 1d10t", "a idiot"),
        ("l0$er!", "loser!"),
        ("the s t u p i d river", "the stupid river"),
        ("i.d.i.o.t", "idiot"),
        ("l. o. s. e. r", "loser"),
        ("f - o - o - l", "fool"),
        ("stu-pid", "stupid"),
        ("stuupid iddiot", "stupid idiot"),
        ("stuuuuupid", "stupid"),
        ("foooooool", "fool"),
        ("s 7 u p 1 d", "stupid"),
        ("f()()l", "fool"),
        ("l\N{ZERO WIDTH SPACE}o\N{ZERO WIDTH SPACE}ser", "loser"),
        ("The little Table, in 1984.\n", "The little Table, in 1984.\n"),
        ("", ""),
    ],
)
def test_deobfuscation_restores_plain_text(model, disguised, plain):
    assert deobfuscate_texts(["x", disguised, "y"], model.characters) == [
        "x",
        plain,
        "y",
    ]


@pytest.mark.parametrize("span", ["1d!!0t", "a b c", "|-|3ll0", "x-y_z.", "fooo1"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def enumerate_paths(position):
        if position == len(span):
            yield "", 0.0
            return
        for length, replacement, cost in lattice_arcs(span, position):
            yield from (
                (replacement + suffix, cost + suffix_cost)
                for suffix, suffix_cost in enumerate_paths(position + length)
            )

    def compute_ngram_cost(text):
        symbols = [0] * (NGRAM_ORDER - 1) + [*map(symbol_of, text), 0]
        ngram_costs = model.characters.reshape((NUM_SYMBOLS,) * NGRAM_ORDER)
        return sum(
            float(ngram_costs[tuple(symbols[i : i + NGRAM_ORDER])])
            for i in range(len(text) + 1)
        )

    path_costs = [
        (cost + compute_ngram_cost(text), text) for text, cost in enumerate_paths(0)
    ]
    decoded = viterbi(span, memoryview(model.characters))
    assert min(cost for cost, text in path_costs if text == decoded) == pytest.approx(
        min(path_costs)[0]
    )


def test_scores_are_unaffected_by_obfuscation_and_document_length(spark, model):
    toxic_texts = [
        "what an idiot",
        "what an 1d10t",
        "what an i d i o t",
        "IDIOOOOT",
        f"{generate_text(1, 300_000)} idiot",
    ]
    clean_texts = [
        None,
        "",
        "quiet river",
        "quiet river",
        generate_text(1, 300_000),
        "x9" * 5000,
    ]
    rows = [(*row, "old") for row in enumerate(toxic_texts + clean_texts)]
    scored_df = toxicity.score(
        create_df(spark, rows, "doc_id long, text string, score string"), model
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert len(set(scores[: len(toxic_texts)])) == 1 and scores[0] > 0.9
    assert len(set(scores[len(toxic_texts) :])) == 1 and 0 < scores[-1] < 0.1


def test_empty_tables(spark, model):
    empty_model = toxicity.train(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        toxicity.score(create_df(spark, [(1, "1d10t")]), empty_model), "score"
    ) == [(0.0,)]
    assert toxicity.score(create_df(spark, []), model).collect() == []


def test_query_precision_and_recall_on_held_out_documents(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    labels = {row.doc_id: row.toxic for row in records(folder, "labels")}
    result = queries.toxicity_scores(spark, folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    eval_pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in result
            if row.held_out and row.doc_id in labels
        ]
    )
    true_positives = eval_pairs.all(axis=1).sum()
    assert (
        true_positives / eval_pairs[:, 0].sum() > 0.9
        and true_positives / eval_pairs[:, 1].sum() > 0.95
    )
