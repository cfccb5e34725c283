"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, and packing.

Each stage takes the session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of column names, and every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from dialtally.llm import language, toxicity
from dialtally.llm.bpe import Vocabulary, vocabulary_path
from dialtally.llm.minhash import drop_near_duplicates
from dialtally.llm.packing import pack_documents
from dialtally.llm.repeats import remove_repeats
from dialtally.llm.tables import read_table
from dialtally.llm.tasks import store

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose full text is classified as toxic by a model trained on the `labels` table.

    Null or empty text is non-toxic. Duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_wrap_rows(docs), model)
        .filter(col("score") < toxicity.REJECTION_THRESHOLD)
        .select("row.*")
    )


def drop_unknown_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose top language score, computed on the full text, is below `MIN_LANGUAGE_SCORE`.

    The model is trained on the nullable `lang` column, which is left unchanged. Text that is null or has no letters
    is dropped. Duplicate rows are kept or dropped together. If no document has a language label, all documents
    containing a letter are kept.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        language.identify_language(_wrap_rows(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping each cluster's smallest id.

    Rows with null or blank text or a null id are not clustered and are kept. One row is kept per duplicate id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte spans that also occur in an earlier document, update `n_chars`, and drop documents left empty.

    Null or empty text, rows with a null id, and spans duplicated between rows with the same id are left unchanged.
    """
    deduped = remove_repeats(_wrap_rows(docs), 50)
    is_unchanged = size("removed_spans") == 0
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return (
        deduped.filter(is_unchanged | (col("kept_text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each preserve the source mixture, and return their segments.

    Every row is packed in full, including duplicates. Null or empty text yields only the end-of-document token.
    """
    segments = pack_documents(docs, Vocabulary.from_file(vocabulary_path()))
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_language),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a `row` struct of all input columns, so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
