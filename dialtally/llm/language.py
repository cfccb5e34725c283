"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from dialtally.llm.arrays import code_points, map_characters, find_equal_runs
from dialtally.llm.tasks import (
    Results,
    count_cells,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17

# Caps the model size, at 4 bytes per language and feature. More languages require fewer feature bits.
MAX_MODEL_CELLS = 2**25

_SMOOTHING = 0.1
_CHARACTERS_PER_BATCH = 64 * 1024

# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BLANK = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of feature log-likelihoods for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    feature_bits: int


def train(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    longest_ngram: int = MAX_NGRAM_LENGTH,
    feature_bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Train on the n-gram counts of all full texts with a non-null language. Rows are not deduplicated."""
    examples = docs.select(
        sanitize_text(text_column).alias("text"),
        col(language_column).cast("string").alias("lang"),
    )
    examples = examples.dropna(subset="lang")
    max_languages = MAX_MODEL_CELLS >> feature_bits
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{feature_bits} feature bits allow for {max_languages} languages. Use fewer bits."
        )

    def compute_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        language_offsets = batch["language"].to_numpy() << feature_bits
        for rows, features in hashed_ngrams(
            batch["text"].to_pylist(), longest_ngram, feature_bits
        ):
            yield (language_offsets[rows] + features).ravel()

    language_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    counts = count_cells(
        examples.select("text", language_index.alias("language")),
        compute_cell_indices,
        len(doc_counts) << feature_bits,
    )
    counts = counts.reshape(len(doc_counts), 1 << feature_bits)
    smoothed = counts + _SMOOTHING
    priors = np.array(list(doc_counts.values()), float)
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore features unseen in training, which would otherwise favour the language with the least text.
    log_likelihoods[:, ~counts.any(axis=0)] = 0
    return LanguageModel(
        tuple(doc_counts),
        np.log(priors / priors.sum()),
        log_likelihoods,
        longest_ngram,
        feature_bits,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior probability.

    Existing columns with those names are replaced. Text that is null or has no letters gets `und` and 0, as does
    all text if the model has no languages. Ties go to the language that sorts first. Rows are scored independently,
    so duplicate rows get the same result and empty input gives empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest_ngram = model.longest_ngram
    feature_bits = model.feature_bits

    def predict(texts: pa.Array) -> Results:
        log_joint = np.tile(log_priors, (len(texts), 1))
        has_letters = np.zeros(len(texts), bool)
        for rows, features in hashed_ngrams(
            texts.to_pylist(), longest_ngram, feature_bits
        ):
            scored_rows, log_likelihoods = _sparse_product(
                rows, features, feature_bits, broadcast_weights.value
            )
            log_joint[scored_rows] += log_likelihoods
            has_letters[scored_rows] = True
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(log_priors):
            log_joint = log_joint[has_letters]
            predictions[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": labels[predictions], "score": scores}

    return with_computed_columns(
        docs, predict, "lang_pred string, score double", sanitize_text(text_column)
    )


def hashed_ngrams(
    texts: Sequence[str], longest_ngram: int, feature_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per batch of characters, each position's text index and one row of hashed features per n-gram length.

    Texts are lowercased and non-letters are replaced with spaces. N-grams end at a letter or at the space
    following a word.
    """
    char_codes, offsets = code_points(
        [f"{' ' * longest_ngram}{text.lower()} " for text in texts]
    )
    letters = map_characters(
        char_codes,
        lambda character: ord(character) if character.isalpha() else _BLANK,
        np.uint32,
    )
    for start in range(longest_ngram, len(letters), _CHARACTERS_PER_BATCH):
        end = min(start + _CHARACTERS_PER_BATCH, len(letters))
        features = np.empty((longest_ngram, end - start), np.uint32)
        hashes = np.uint32(0)
        for lag in range(longest_ngram):
            hashes = (
                (hashes ^ (hashes >> 15)) + letters[start - lag : end - lag]
            ) * _HASH_FACTOR
            features[lag] = hashes >> (32 - feature_bits)
        rows = np.arange(len(texts)).repeat(np.diff(offsets.clip(start, end)))
        in_word = (letters[start:end] != _BLANK) | (
            letters[start - 1 : end - 1] != _BLANK
        )
        if in_word.any():
            yield rows[in_word], features.compress(in_word, axis=1)


def _sparse_product(
    rows: np.ndarray, features: np.ndarray, feature_bits: int, matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build sparse (CSR) feature counts and multiply them by `matrix.T`. Return the row indices and products."""
    cell_dtype = np.promote_types(
        np.min_scalar_type((rows[-1] + 1) << feature_bits), np.uint32
    )
    cells = np.sort((rows << feature_bits).astype(cell_dtype) | features, axis=None)
    starts, counts = find_equal_runs(cells)
    cells, counts = cells.take(starts).astype(np.int64), counts.astype(np.float64)
    row_starts, _ = find_equal_runs(cells >> feature_bits)
    columns = cells & ((1 << feature_bits) - 1)
    products = [
        np.add.reduceat(weights.take(columns) * counts, row_starts)
        for weights in matrix
    ]
    return (
        cells[row_starts] >> feature_bits,
        np.reshape(products, (len(matrix), len(row_starts))).T,
    )
