"""Queries that run the corpus operators on a directory with the `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from dialtally.llm import bpe, language, toxicity
from dialtally.llm.embedding_duplicates import embedding_duplicates
from dialtally.llm.licenses import scan_licenses
from dialtally.llm.minhash import near_duplicates
from dialtally.llm.packing import pack_documents
from dialtally.llm.repeats import remove_repeats
from dialtally.llm.tables import read_table
from dialtally.llm.top_k import quantize, top_k


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    predicted = (col("score") >= toxicity.REJECTION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license (null if none) and all detected notices."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    best_match = get("licenses", 0)
    coverage = coalesce(best_match.coverage, lit(0.0))
    return scanned.select(
        "doc_id",
        best_match.license.alias("license"),
        coverage.alias("coverage"),
        "licenses",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences that each follow the corpus's source mixture."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"),
        bpe.Vocabulary.from_file(bpe.vocabulary_path()),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 vectors by inner product for every vector whose ID is a multiple of 100."""
    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 1024)
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token IDs and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, sf_dir, "documents"),
        bpe.Vocabulary.from_file(bpe.vocabulary_path()),
    )
    return round_tripped.select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=2, threshold=0.8
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document, and report removals per document."""
    deduplicated = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), 50
    )
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors within each label that have a cosine similarity of at least 0.93."""
    return embedding_duplicates(
        read_table(spark, sf_dir, "embeddings"), 0.93, group_column="label"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold(3) == 1
    predictions = language.identify_language(
        docs.select("doc_id", "text"), language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
