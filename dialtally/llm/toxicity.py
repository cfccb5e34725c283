"""Toxicity scoring for deobfuscated text.

Texts are deobfuscated first, see `deobfuscation`. The score is a noisy-OR over binary features (the model's `cues`):
words and word prefixes that are far more common in toxic examples than in clean ones. Each feature has an independent
probability of making a text toxic, so one strong feature is enough. Most features match on a single occurrence, so
harmless padding cannot dilute them. A stem that also has benign uses may match only when it is *frequent* in the text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, when, xxhash64

from dialtally.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    flatten_bytes,
    map_characters,
    find_equal_runs,
    find_true_runs,
)
from dialtally.llm.deobfuscation import deobfuscate_texts, train_character_model
from dialtally.llm.tasks import (
    Results,
    chunk_slices,
    store,
    sanitize_text,
    with_computed_columns,
)
from dialtally.workspace import scratch_scope

REJECTION_THRESHOLD = 0.5

# Maximum number of training documents per label, sampled by id hash. Examples are weighted to represent all
# labelled documents, so scores stay calibrated whether or not the limit is reached.
EXAMPLES_PER_LABEL = 10_000
MAX_FEATURES = 2048

# Feature selection thresholds: the minimum ratio of a stem's toxic rate to its clean rate, and the minimum G statistic
# as a multiple of log(example count). The latter scales because larger samples yield more spurious high-lift stems.
_MIN_LIFT = 4
_G_PER_LOG_EXAMPLES = 3

# A stem is frequent in a text if it occurs at least twice, and at least once per this many words.
_WORDS_PER_FREQUENT_STEM = 200

# Pseudo-count of clean examples added to each feature, which shrinks weakly supported weights towards zero.
_PRIOR_CLEAN_EXAMPLES = 1
_EM_ITERATIONS = 300
_NEGLIGIBLE_WEIGHT = 1e-4

# Lengths of the word prefixes (stems) used as candidate features. The end-of-word marker counts as one character.
_STEM_LENGTHS = range(3, 17)


@dataclass(frozen=True)
class ToxicityModel:
    """Character model and classifier parameters. `cues` maps each feature's hash to whether it must be frequent.

    P(clean) is `exp(-total)`, where the total is `base_weight` plus the `weights` of the matched features.
    """

    characters: np.ndarray
    cues: pd.Series
    weights: np.ndarray
    base_weight: float


@scratch_scope()
def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    examples_per_label: int = EXAMPLES_PER_LABEL,
    max_cues: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train the character model on all `docs`, and the classifier on those labelled 0 or 1 in `labels`.

    Fitting collects one bit per example and feature to the driver. Null labels and labels without a document are
    ignored. Conflicting labels resolve to toxic, and duplicate ids are deduplicated by taking the maximum text.
    With no toxic examples (e.g. empty inputs), the model scores every text 0.
    """
    texts = docs.select(
        col(id_column).alias("doc"), sanitize_text(text_column).alias("text")
    )
    char_model = train_character_model(texts)
    char_model_broadcast = docs.sparkSession.sparkContext.broadcast(char_model)

    def deobfuscate_chunk(chunk: pa.Array) -> Results:
        return {
            "text": deobfuscate_texts(chunk.to_pylist(), char_model_broadcast.value)
        }

    doc_labels = labels.select(
        col(id_column).alias("doc"), col(label_column).cast("boolean").alias("toxic")
    )
    doc_labels = doc_labels.dropna().groupBy("doc").agg(F.max("toxic").alias("toxic"))
    doc_labels = store(doc_labels.join(texts, "doc", "left_semi"))
    label_counts = doc_labels.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    toxic_count, clean_count = (
        min(count, examples_per_label) for count in label_counts
    )
    if not toxic_count:
        return ToxicityModel(char_model, _deduplicate_features([]), np.empty(0), 0.0)

    examples = _sample_examples(texts, doc_labels, examples_per_label)
    examples = store(
        with_computed_columns(examples, deobfuscate_chunk, "text string", col("text"))
    )
    features = _select_features(examples, toxic_count, clean_count, max_cues)
    class_weights = label_counts[0] / toxic_count, label_counts[1] / max(clean_count, 1)
    weights, base_weight = _fit(
        *_collect_feature_matrix(examples, features), *class_weights
    )
    is_informative = weights > _NEGLIGIBLE_WEIGHT
    return ToxicityModel(
        char_model, features[is_informative], weights[is_informative], base_weight
    )


def score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `restored_text` (deobfuscated text) and `score` (toxicity probability) columns.

    The score depends only on the text, which is never truncated. Null text is treated as empty and gets the minimum
    score, like any text with no matching features. Duplicate rows get the same result; empty input gives empty output.
    """
    char_model_broadcast = docs.sparkSession.sparkContext.broadcast(model.characters)
    features = model.cues
    weights = model.weights
    base_weight = model.base_weight

    def score_chunk(chunk: pa.Array) -> Results:
        texts = deobfuscate_texts(chunk.to_pylist(), char_model_broadcast.value)
        rows, feature_ids = _match_features(texts, features)
        totals = base_weight + np.bincount(rows, weights[feature_ids], len(texts))
        return {"restored_text": texts, "score": 1 - np.exp(-totals)}

    return with_computed_columns(
        docs,
        score_chunk,
        "restored_text string, score double",
        sanitize_text(text_column),
    )


def _sample_examples(texts: DataFrame, doc_labels: DataFrame, limit: int) -> DataFrame:
    """Sample the `text` of at most `limit` documents for each value of `toxic`."""
    toxic, clean = (
        doc_labels.where(label).orderBy(xxhash64("doc"), "doc").limit(limit)
        for label in ("toxic", "NOT toxic")
    )
    sampled = texts.join(broadcast(toxic.union(clean)), "doc")
    return sampled.groupBy("doc", "toxic").agg(F.max("text").alias("text")).drop("doc")


def _hash_stems(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each stem length, yield the stems' row indices, their hashes, and the frequency threshold of each text."""
    points, offsets = code_points([f"{text.lower()} " for text in texts])
    letters = map_characters(
        points, lambda character: ord(character) * character.isalpha(), np.uint32
    )
    positions, _ = find_true_runs(letters > 0)
    word_counts = np.diff(np.searchsorted(positions, offsets))
    thresholds = np.maximum(word_counts / _WORDS_PER_FREQUENT_STEM, 2)
    rows = np.arange(len(texts), dtype=np.int32).repeat(word_counts)
    hashes = np.zeros(len(positions), np.uint64)
    for length in range(1, _STEM_LENGTHS.stop):
        letter = letters.take(positions)
        hashes = ((hashes ^ (hashes >> 32)) + letter) * GOLDEN_GAMMA
        if length in _STEM_LENGTHS:
            yield rows, hashes.view(np.int64), thresholds
        active = np.flatnonzero(letter > 0)
        rows = rows.take(active)
        hashes = hashes.take(active)
        positions = positions.take(active) + 1


def _match_features(
    texts: Sequence[str], features: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) matches as two parallel arrays."""
    matches = []
    must_be_frequent = features.to_numpy()
    for rows, stems, thresholds in _hash_stems(texts):
        indices = features.index.get_indexer(stems)
        pairs, counts = np.unique(
            rows[indices >= 0].astype(np.int64) << 32 | indices[indices >= 0],
            return_counts=True,
        )
        matches.append(
            pairs[
                ~must_be_frequent[pairs % 2**32] | (counts >= thresholds[pairs >> 32])
            ]
        )
    return np.divmod(np.concatenate(matches), 2**32)


def _select_features(
    examples: DataFrame, toxic_count: int, clean_count: int, max_features: int
) -> pd.Series:
    """Select the stems whose presence or frequency best predicts toxicity, ranked by G statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch["text"]):
                is_toxic = (
                    batch["toxic"][chunk_slice]
                    .to_numpy(zero_copy_only=False)
                    .astype(np.int64)
                )
                for rows, stems, thresholds in _hash_stems(
                    batch["text"][chunk_slice].to_pylist()
                ):
                    order = np.argsort(stems, kind="stable")
                    starts, counts = find_equal_runs(stems[order], rows[order])
                    stems = stems[order[starts]]
                    rows = rows[order[starts]]
                    is_frequent = counts >= thresholds[rows]
                    yield count_by_label(stems, is_toxic[rows], False)
                    yield count_by_label(
                        stems[is_frequent], is_toxic[rows[is_frequent]], True
                    )

    def count_by_label(
        stems: np.ndarray, is_toxic: np.ndarray, frequent: bool
    ) -> pa.RecordBatch:
        starts, counts = find_equal_runs(stems)
        toxic = np.add.reduceat(is_toxic, starts)
        frequent = np.full(len(starts), frequent)
        return pa.record_batch(
            {
                "stem": stems[starts],
                "frequent": frequent,
                "toxic": toxic,
                "clean": counts - toxic,
            }
        )

    def loglik(hits: Column, total: int) -> Column:
        """Return the Bernoulli log-likelihood of `hits` out of `total` at the maximum-likelihood rate."""
        return sum(
            when(n > 0, n * log(n / max(total, 1))).otherwise(0)
            for n in (hits, total - hits)
        )

    counts = examples.mapInArrow(
        count_doc_frequencies, "stem long, frequent boolean, toxic long, clean long"
    )
    counts = counts.groupBy("stem", "frequent").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    g = 2 * (
        loglik(toxic, toxic_count)
        + loglik(clean, clean_count)
        - loglik(toxic + clean, toxic_count + clean_count)
    )
    min_g = _G_PER_LOG_EXAMPLES * math.log(toxic_count + clean_count + 1)
    candidates = counts.where(
        (toxic * clean_count >= _MIN_LIFT * clean * toxic_count) & (g >= min_g)
    )
    return _deduplicate_features(
        candidates.orderBy(g.desc(), "stem", "frequent").take(max_features)
    )


def _deduplicate_features(ranked_rows: Sequence[Row]) -> pd.Series:
    """Keep the higher-ranked variant (presence or frequency) of each stem. Rows must be sorted best first."""
    stems = pd.Index([row.stem for row in ranked_rows], dtype=np.int64)
    return pd.Series([row.frequent for row in ranked_rows], stems, dtype=bool)[
        ~stems.duplicated()
    ]


def _collect_feature_matrix(
    examples: DataFrame, features: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the binary feature matrix (one row per example) and the labels, in a deterministic order."""
    bytes_per_row = len(features) // 8 + 1

    def pack_features(chunk: pa.Array) -> Results:
        bits = np.zeros((len(chunk), bytes_per_row), np.uint8)
        rows, feature_ids = _match_features(chunk.to_pylist(), features)
        np.bitwise_or.at(
            bits, (rows, feature_ids // 8), (1 << feature_ids % 8).astype(np.uint8)
        )
        return {"bits": [row.tobytes() for row in bits]}

    table = (
        with_computed_columns(examples, pack_features, "bits binary", col("text"))
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([("toxic", "ascending"), ("bits", "ascending")])
    bits = flatten_bytes(table["bits"])[0].reshape(-1, bytes_per_row)
    return (
        np.unpackbits(bits, axis=1, count=len(features), bitorder="little"),
        table["toxic"].to_numpy(),
    )


def _fit(
    matrix: np.ndarray, toxic: np.ndarray, toxic_weight: float, clean_weight: float
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR weights. Each class weight is the number of documents that one example represents.

    Uses expectation-maximisation (EM), splitting the responsibility for each toxic example among its features.
    """
    x_toxic, x_clean = matrix[toxic], matrix[~toxic]
    doc_freqs = toxic_weight * x_toxic.sum(axis=0) + clean_weight * (
        x_clean.sum(axis=0) + _PRIOR_CLEAN_EXAMPLES
    )
    doc_count = toxic_weight * len(x_toxic) + clean_weight * len(x_clean)
    rows, feature_ids = np.nonzero(x_toxic)
    weights = np.full(len(doc_freqs), 0.1)
    base_weight = 0.1
    for _ in range(_EM_ITERATIONS):
        update_factors = -toxic_weight / np.expm1(
            -base_weight - np.bincount(rows, weights[feature_ids], len(x_toxic))
        )
        weights = (
            weights
            * np.bincount(feature_ids, update_factors[rows], len(doc_freqs))
            / doc_freqs
        )
        # A pseudo-count of 0.5 keeps the base weight positive, so no text gets a toxicity probability of exactly 0.
        base_weight = (base_weight * update_factors.sum() + 0.5) / (doc_count + 1)
    return weights, float(base_weight)
