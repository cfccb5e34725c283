"""Test language identification against reference naive Bayes and on held-out documents. The short texts are synthetic."""

import numpy as np
import pytest

from dialtally.llm import language, queries
from tests.llm.helpers import create_df
from tests.support import records, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The weather is fine, and the children play in the garden.", "en"),
    ("They thought that this was the way.", "en"),
    ("Das Wetter ist schön, und die Kinder spielen im Garten.", "de"),
    ("Погода хорошая, и дети играют в саду.", "ru"),
    ("nobody labelled this", None),
    (None, "de"),
]


def count_features(text):
    chunks = language.hashed_ngrams(
        [text or ""], language.MAX_NGRAM_LENGTH, language.FEATURE_BITS
    )
    features = [feature for _, chunk in chunks for feature in chunk.ravel()]
    return np.bincount(np.array(features, int), minlength=2**language.FEATURE_BITS)


@pytest.fixture(scope="module")
def model(spark):
    return language.train(create_df(spark, EXAMPLES, LABELLED_SCHEMA))


def test_scores_match_naive_bayes_posteriors(spark, model):
    assert model.languages == ("de", "en", "ru")
    counts = np.array(
        [
            sum(count_features(text) for text, label in EXAMPLES if label == lang)
            for lang in model.languages
        ]
    )
    log_likelihoods = np.log(
        (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    for row in language.identify_language(
        create_df(spark, enumerate(["in", "gar", "Kinder", "дети", "ist is"])), model
    ).collect():
        joint = np.exp(log_likelihoods @ count_features(row.text)) * [2, 2, 1]
        assert row.lang_pred == model.languages[joint.argmax()]
        assert row.score == pytest.approx(joint.max() / joint.sum(), rel=1e-4)


def test_handles_edge_case_rows(spark, model):
    long_text = "the children play " * 10_000 + "die Kinder spielen " * 30_000
    texts = [None, "", "123 ... ½ 😀", long_text, "THE WAY", "THE WAY"]
    docs_df = create_df(
        spark,
        [(*row, "old") for row in enumerate(texts)],
        "doc_id long, text string, score string",
    )
    predictions = collect_sorted_rows(
        language.identify_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "de", "en", "en"]
    assert [row[2] for row in predictions] == pytest.approx([0, 0, 0, 1, 1, 1])


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        create_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        language.identify_language(create_df(spark, [(1, "same")]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = language.train(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        language.identify_language(create_df(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert language.identify_language(create_df(spark, []), model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, sample_folder):
    labels = {row.doc_id: row.lang for row in records(sample_folder, "documents")}
    predictions = queries.document_languages(spark, sample_folder).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.25 < len(is_correct) / len(labels) < 0.4
    )
    assert np.mean(is_correct) > 0.98
