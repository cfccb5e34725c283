"""Detect license notices in text using patience alignment against templates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialtally.llm.arrays import (
    binary_array,
    code_points,
    map_characters,
    lengths_to_offsets,
    find_true_runs,
)
from dialtally.llm.license_templates import TEMPLATES, Template
from dialtally.llm.patience import align
from dialtally.llm.tasks import Results, sanitize_text, with_computed_columns

MIN_COVERAGE = 0.8

# This many consecutive non-template words end a match. Otherwise, words scattered across a long text could match.
MAX_GAP = 12

_LICENSES_SCHEMA = "licenses array<struct<license: string, coverage: double, matched_words: int, begin: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = MIN_COVERAGE,
    max_gap: int = MAX_GAP,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a `licenses` column listing the license notices found anywhere in the text.

    Each match has its `license`, the count (`matched_words`) and fraction (`coverage`) of template words matched, and
    the character offsets `begin` and `end`. Matching ignores case and punctuation. Matches are ranked by matched words
    minus missing and extra words, highest first, with ties broken by position and then template order. A match that
    overlaps a higher-ranked one is dropped.

    Null or empty text yields an empty list. Rows are scanned independently without a shuffle, so duplicate rows get
    the same result and empty input produces empty output.
    """
    scanner = _Scanner(templates, min_coverage, max_gap)

    def scan_batch(texts: pa.Array) -> Results:
        return {"licenses": scanner.scan(texts.to_pylist())}

    return with_computed_columns(
        docs, scan_batch, _LICENSES_SCHEMA, sanitize_text(text_column)
    )


class _Scanner:
    """Match texts against templates encoded as word IDs. Out-of-vocabulary words map to -1."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_gap: int
    ):
        self._min_coverage = min_coverage
        self._max_gap = max_gap
        self._vocabulary = _tokenize_words(
            [f"{template.text} {template.key_words}" for template in templates]
        )[0].unique()

        def encode(text: str) -> list[int]:
            return self._number(_tokenize_words([text])[0]).tolist()

        self._templates = [
            (name, set(encode(keywords)), encode(text))
            for name, keywords, text in templates
        ]

    def scan(self, texts: Sequence[str]) -> list[list[dict]]:
        """Return the ranked, non-overlapping license matches for each text."""
        words, begins, ends, char_offsets = _tokenize_words(texts)
        word_ids = self._number(words)
        word_offsets = np.searchsorted(begins, char_offsets)
        in_vocab = np.flatnonzero(word_ids >= 0)
        has_word = np.zeros((len(self._vocabulary), len(texts)), bool)
        has_word[
            word_ids[in_vocab], np.searchsorted(word_offsets, in_vocab, "right") - 1
        ] = True

        matches = [[] for _ in texts]
        for name, keywords, template in filter(lambda entry: entry[2], self._templates):
            # Prefilter on word presence, since alignment can only match words that occur in the text.
            candidates = np.flatnonzero(has_word[list(keywords)].all(axis=0))
            for row in candidates[
                has_word[np.ix_(template, candidates)].mean(axis=0)
                >= self._min_coverage
            ].tolist():
                for first, last, count in self._match(
                    word_ids[word_offsets[row] : word_offsets[row + 1]],
                    keywords,
                    template,
                ):
                    match = {
                        "license": name,
                        "coverage": count / len(template),
                        "matched_words": count,
                    }
                    match["begin"] = int(
                        begins[word_offsets[row] + first] - char_offsets[row]
                    )
                    match["end"] = int(
                        ends[word_offsets[row] + last] - char_offsets[row]
                    )
                    mismatches = (len(template) - count) + (last - first + 1 - count)
                    matches[row].append((mismatches - count, match))
        return [_remove_overlaps(row_matches) for row_matches in matches]

    def _number(self, words: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(words, self._vocabulary), -1).to_numpy()

    def _match(
        self, word_ids: np.ndarray, keywords: set[int], template: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (first word index, last word index, matched word count) for each occurrence of a template."""
        hits = np.flatnonzero(np.isin(word_ids, template))
        regions = np.split(hits, np.flatnonzero(np.diff(hits) > self._max_gap) + 1)
        while regions:
            region = regions.pop()
            if not len(region) or len(region) / len(template) < self._min_coverage:
                continue
            # Split into halves that overlap by more than one notice to keep runtime linear on heavily repeated notices.
            if len(region) > 8 * len(template):
                middle = len(region) // 2
                regions += (
                    region[: middle + len(template)],
                    region[middle - len(template) :],
                )
                continue
            region_words = word_ids[region[0] : region[-1] + 1].tolist()
            pairs = (
                align(region_words, template) if keywords.issubset(region_words) else []
            )
            matched_ids = {template[pos] for _, pos in pairs}
            if (
                pairs
                and len(pairs) / len(template) >= self._min_coverage
                and keywords <= matched_ids
            ):
                first = region[0] + pairs[0][0]
                last = region[0] + pairs[-1][0]
                yield first, last, len(pairs)
                regions += region[region < first], region[region > last]


def _tokenize_words(
    texts: Sequence[str],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercase alphanumeric tokens, their begin and end offsets, and the offsets of the texts."""
    codepoints, offsets = code_points([f"{text} " for text in texts])
    normalized = map_characters(
        codepoints, lambda char: ord(char.lower()[0]) * char.isalnum(), np.uint32
    )
    begins, ends = find_true_runs(normalized > 0)
    return (
        binary_array(normalized[normalized > 0], lengths_to_offsets(ends - begins)),
        begins,
        ends,
        offsets,
    )


def _remove_overlaps(scored_matches: list[tuple[int, dict]]) -> list[dict]:
    selected = []
    covered = bytearray(max((match["end"] for _, match in scored_matches), default=0))
    for _, match in sorted(
        scored_matches, key=lambda entry: (entry[0], entry[1]["begin"])
    ):
        if not any(covered[match["begin"] : match["end"]]):
            covered[match["begin"] : match["end"]] = b"\x01" * (
                match["end"] - match["begin"]
            )
            selected.append(match)
    return selected
