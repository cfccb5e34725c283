"""Test the corpus pipeline on injected examples and edge-case rows. All documents are synthetic."""

import pytest

import corpus_pipeline
from dialtally.llm.tasks import store
from tests.llm.helpers import create_df, generate_text
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row int, kept_text int"
PASSAGE = generate_text(5000, 60)
INJECTED_TEXTS = {
    100: f"{generate_text(100, 30)} you 1d10t {generate_text(1100, 30)}",
    101: None,
    102: "",
    103: "12345 !!!",
    104: generate_text(104, 200),
    105: generate_text(104, 200) + " again",
    106: generate_text(104, 200),
    107: f"{generate_text(107, 80)}\n{PASSAGE}",
    108: f"{PASSAGE}\t{generate_text(108, 80)}",
    109: PASSAGE[20:150],
    110: " ".join(f"word{number}" for number in range(30_000)),
}


def documents(spark, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 7 else "en",
            None if doc_id == 8 else "web",
            len(text or ""),
            1,
            2,
            3,
        )
        for doc_id, text in texts
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    base_rows = [
        (
            doc_id,
            generate_text(doc_id, 30) + (" you idiot" if doc_id % 3 == 0 else " you"),
        )
        for doc_id in range(90)
    ]
    documents(spark, [*base_rows, *INJECTED_TEXTS.items(), base_rows[1]]).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(80)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_affects_only_expected_documents(spark, folder, library_ids):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert dropped_ids == {
        "toxicity": [*range(0, 90, 3), 100],
        "language_id": [101, 102, 103],
        "minhash_near_dedup": [1, 105, 106],
        "suffix_array_dedup": [109],
    }
    remaining_text = f"\t{generate_text(108, 80)}"
    changed_df = docs_df.exceptAll(spark.read.parquet(f"{folder}/documents.parquet"))
    assert collect_sorted_rows(changed_df) == [
        (108, remaining_text, "en", "web", len(remaining_text), 1, 2, 3)
    ]

    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert collect_sorted_rows(token_counts_df) == [
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    edge_case_rows = [
        (None,) * 8,
        (1, None, *[None] * 6),
        (2, "", *[None] * 6),
        *[(4, "twice", *[None] * 6)] * 2,
    ]
    expected_counts = {
        "toxicity": 5,
        "language_id": 2,
        "minhash_near_dedup": 4,
        "suffix_array_dedup": 5,
        "packing": 5,
    }
    assert (
        stage(spark, create_df(spark, edge_case_rows, DOCUMENTS_SCHEMA), folder).count()
        == expected_counts[name]
    )
    assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
