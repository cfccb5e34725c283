"""Restore words obfuscated with homoglyphs, inserted separators or repeated letters.

An obfuscated word is modelled as plain text passed through a noisy channel. Each candidate decoding is a path
through a lattice, and the Viterbi algorithm finds the most likely path under the channel model combined with a
character language model of the corpus. All costs are negative natural log probabilities.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialtally.llm.arrays import code_points, map_characters, find_true_runs
from dialtally.llm.tasks import count_cells, sanitize_text

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "()": "o",
    "|-|": "h",
    "|<": "k",
    "|)": "d",
}

# Characters inserted between the letters of a word: punctuation, a space, a soft hyphen or a zero-width space.
SEPARATORS = ".-_*~ \N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

HOMOGLYPH_COST = 2.0
SEPARATOR_COST = 1.0
DOUBLING_COST = 2.5
FURTHER_REPEAT_COST = 0.3

# Ordinary words have double letters too, so a doubling only suggests obfuscation at this model cost or higher.
_UNLIKELY_DOUBLING_COST = 7.0

# The model predicts a symbol from the previous three. The symbols are a word boundary, a to z with their accented
# forms, one class for all digits, and twelve buckets shared by all other letters.
NGRAM_ORDER = 4
NUM_SYMBOLS = 40
_BORDER, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Emission costs of a specific digit, punctuation mark or rarer special character.
_DIGIT_COST = math.log(10)
_MARK_COST = 2.0
_SIGN_COST = 5.0

_LETTER, _LOOK_ALIKE, _SPACER, _WHITE = 1, 2, 4, 8
_PADDING = "\n" * NGRAM_ORDER
_CHARACTERS_PER_BATCH = 128 * 1024


def train_character_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Train an n-gram model with Witten-Bell smoothing, returning the cost of each symbol in each context."""

    def extract_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        char_codes, _ = code_points(
            [f"{_PADDING[1:]}{text} " for text in batch["text"].to_pylist()]
        )
        symbols = map_characters(char_codes, symbol_of, np.uint8)
        for start in range(0, len(symbols) - NGRAM_ORDER + 1, _CHARACTERS_PER_BATCH):
            chunk = symbols[start : start + _CHARACTERS_PER_BATCH + NGRAM_ORDER - 1]
            ngram_ids = chunk.astype(np.int32)
            for step in range(1, NGRAM_ORDER):
                ngram_ids = ngram_ids[:-1] * NUM_SYMBOLS + chunk[step:]
            # Consecutive boundaries carry no information and would make the counts depend on row order.
            yield ngram_ids[ngram_ids % NUM_SYMBOLS**2 > 0]

    count_tables = [
        count_cells(
            docs.select(sanitize_text(text_column).alias("text")),
            extract_ngrams,
            NUM_SYMBOLS**NGRAM_ORDER,
        )
    ]
    count_tables[0] = (
        count_tables[0].astype(np.float32).reshape((NUM_SYMBOLS,) * NGRAM_ORDER)
    )
    while count_tables[-1].ndim > 1:
        count_tables.append(count_tables[-1].sum(axis=0))
    probabilities = np.float32(1 / NUM_SYMBOLS)
    for counts in reversed(count_tables):
        num_distinct = np.maximum(
            (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
        )
        probabilities = (counts + num_distinct * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    probabilities[..., _BORDER, _BORDER] = 1
    return -np.log(probabilities).ravel()


def deobfuscate_texts(texts: Sequence[str], model: np.ndarray) -> list[str]:
    """Return the most likely plain form of each text. Words with no sign of obfuscation are left unchanged."""
    padded = [f"{_PADDING}{text}{_PADDING}" for text in texts]
    char_codes, offsets = code_points(padded)
    starts, ends = _find_suspect_spans(char_codes, model)
    joined_text = "".join(padded)
    costs = memoryview(model)
    decode_cache = {}
    spans = list(zip(starts.tolist(), ends.tolist()))
    span_offsets = np.searchsorted(starts, offsets).tolist()

    restored = []
    for row, offset in enumerate(offsets[:-1].tolist()):
        parts, cursor = [], offset + len(_PADDING)
        for start, end in spans[span_offsets[row] : span_offsets[row + 1]]:
            if (span := joined_text[start:end]) not in decode_cache:
                decode_cache[span] = viterbi(span, costs)
            parts += joined_text[cursor:start], decode_cache[span]
            cursor = end
        restored.append(
            "".join(parts)
            + joined_text[cursor : offset + len(_PADDING) + len(texts[row])]
        )
    return restored


def viterbi(span: str, costs: Sequence[float]) -> str:
    """Return the lowest-cost decoding of a span between two word boundaries."""
    # Maps each upcoming position and context to the best path's cost and the path itself as a linked list.
    trellis: dict[int, dict[int, tuple]] = {0: {_BORDER: (0.0, None)}}
    for position in range(len(span)):
        paths = trellis.pop(position)
        for length, output_char, channel_cost in lattice_arcs(span, position):
            next_paths = trellis.setdefault(position + length, {})
            symbol = symbol_of(output_char) if output_char else None
            for context, (cost, path) in paths.items():
                cost += channel_cost
                if output_char:
                    ngram = context * NUM_SYMBOLS + symbol
                    context, cost = ngram % _NUM_CONTEXTS, cost + costs[ngram]
                if context not in next_paths or cost < next_paths[context][0]:
                    next_paths[context] = cost, (output_char, path)

    paths = trellis[len(span)]
    _, path = paths[
        min(
            paths,
            key=lambda context: paths[context][0]
            + costs[context * NUM_SYMBOLS + _BORDER],
        )
    ]
    reversed_chars = []
    while path:
        output_char, path = path
        reversed_chars.append(output_char)
    return "".join(reversed(reversed_chars))


def lattice_arcs(span: str, position: int) -> Iterator[tuple[int, str, float]]:
    """Yield the lattice arcs leaving a position as (characters consumed, output character or "", cost)."""
    character = span[position]
    if character.isalpha() or character == " ":
        yield 1, character, 0.0
    else:
        yield 1, character, _literal_cost(span, position)
        for length in range(1, min(3, len(span) - position) + 1):
            for letter in HOMOGLYPHS.get(span[position : position + length], ""):
                yield length, letter, HOMOGLYPH_COST

    if character in SEPARATORS:
        if 0 < position < len(span) - 1:
            yield 1, "", SEPARATOR_COST
    elif (
        position
        and character.lower() == span[position - 1].lower()
        and _character_flags(character) & (_LETTER | _LOOK_ALIKE)
    ):
        already_repeated = (
            position > 1 and character.lower() == span[position - 2].lower()
        )
        yield 1, "", FURTHER_REPEAT_COST if already_repeated else DOUBLING_COST


def symbol_of(character: str) -> int:
    """Map a character to its language model symbol."""
    if not character.isalpha():
        return _DIGIT if character.isdigit() else _BORDER
    base_letter = unicodedata.normalize("NFKD", character)[0].lower()[0]
    if "a" <= base_letter <= "z":
        return ord(base_letter) - ord("a") + 1
    return _OTHER_LETTERS + ord(base_letter) % (NUM_SYMBOLS - _OTHER_LETTERS)


def _literal_cost(span: str, position: int) -> float:
    """Return the cost of keeping a digit or special character as is. Repeated punctuation is usually decorative."""
    character = span[position]
    if character.isdigit():
        return _DIGIT_COST
    if span.endswith(character, 0, position):
        return 0.0
    return (
        _MARK_COST
        if character in ".,!?-" or span.startswith(character, position + 1)
        else _SIGN_COST
    )


def _character_flags(character: str) -> int:
    checks = (
        character.isalpha(),
        character in HOMOGLYPHS,
        character in SEPARATORS,
        character.isspace(),
    )
    return sum(
        flag
        for flag, is_set in zip((_LETTER, _LOOK_ALIKE, _SPACER, _WHITE), checks)
        if is_set
    )


def _find_suspect_spans(
    char_codes: np.ndarray, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words, or runs of spaced-out letters, that may be obfuscated."""
    flags = map_characters(char_codes, _character_flags, np.uint8)
    is_letter, is_homoglyph, is_separator, is_space = (
        flags & flag > 0 for flag in (_LETTER, _LOOK_ALIKE, _SPACER, _WHITE)
    )
    for homoglyph in (homoglyph for homoglyph in HOMOGLYPHS if len(homoglyph) > 1):
        positions = np.flatnonzero(char_codes == ord(homoglyph[0]))[
            :, None
        ] + np.arange(len(homoglyph))
        is_homoglyph[
            positions[(char_codes[positions] == list(map(ord, homoglyph))).all(axis=1)]
        ] = True
    after_letter = np.roll(is_letter, 1)
    before_letter = np.roll(is_letter, -1)
    # Treat an exclamation mark at the end of a word as punctuation, not a homoglyph.
    is_homoglyph &= (
        (char_codes != ord("!")) | before_letter | ~np.roll(is_letter | is_homoglyph, 1)
    )

    is_gap = _flag_letter_separators(is_letter | is_homoglyph, is_separator)
    is_suspect = (
        is_gap
        | (is_homoglyph & (after_letter | before_letter))
        | (is_separator & ~is_space & after_letter & before_letter)
    )
    is_suspect[_find_unlikely_repeats(char_codes, is_letter, model)] = True

    starts, ends = find_true_runs(~is_space | is_gap)
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
    )
    return starts[span_indices], ends[span_indices]


def _flag_letter_separators(
    is_glyph: np.ndarray, is_separator: np.ndarray
) -> np.ndarray:
    """Flag the separators within runs of three or more evenly spaced single letters or homoglyphs."""
    isolated = np.flatnonzero(is_glyph & ~np.roll(is_glyph, 1) & ~np.roll(is_glyph, -1))
    distances = np.diff(isolated)
    is_gap = np.zeros(len(is_glyph), bool)
    for width in range(1, 4):
        midpoints = isolated[1:-1][
            (distances[:-1] == width + 1) & (distances[1:] == width + 1)
        ]
        gap_positions = midpoints[:, None] + [*range(-width, 0), *range(1, width + 1)]
        is_gap[gap_positions[is_separator[gap_positions].all(axis=1)]] = True
    return is_gap


def _find_unlikely_repeats(
    char_codes: np.ndarray, is_letter: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the positions of repeated letters: the third or later in a run, or the second if the model finds it unlikely."""
    case_folded = char_codes | 0x20
    repeats = np.flatnonzero(is_letter & (case_folded == np.roll(case_folded, 1)))
    ngrams = char_codes[repeats[:, None] + np.arange(1 - NGRAM_ORDER, 1)]
    ngram_ids = (
        map_characters(ngrams.ravel(), symbol_of, np.uint8).reshape(-1, NGRAM_ORDER)
        @ NUM_SYMBOLS ** np.arange(NGRAM_ORDER)[::-1]
    )
    return repeats[
        (case_folded[repeats] == case_folded[repeats - 2])
        | (model[ngram_ids] >= _UNLIKELY_DOUBLING_COST)
    ]
