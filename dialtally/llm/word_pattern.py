r"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Finds the boundaries between matches of this pattern for a batch of texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from dialtally.llm.arrays import code_points, map_characters

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Suffixes that may follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries before each byte of valid UTF-8 and at its end. No match crosses `offsets`."""
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    classes = _classify_chars(data)
    boundaries = is_text_boundary.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, attach it to that word.
    before_word = (classes[:-1] == _SPACE) & boundaries[1:-1] & ~is_text_boundary[1:-1]
    boundaries[1:-1] &= ~(before_word & (data[:-1] == ord(" ")))
    boundaries[:-2] |= before_word & (data[:-1] < 0x80)
    multibyte = np.flatnonzero(before_word & (data[:-1] >= 0x80))
    while (is_continuation := data[multibyte] < 0xC0).any():
        multibyte -= is_continuation
    boundaries[multibyte] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
    return boundaries


def _classify_chars(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        # Probe the pre-tokenizer itself, since its Unicode version may differ from Python's.
        for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("#", _OTHER)):
            if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
                return char_class
        return _SPACE

    ascii_classes = bytes(classify(chr(byte)) for byte in range(0x80)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    multibyte = np.flatnonzero(data >= 0x80)
    points, _ = code_points([data[multibyte].tobytes().decode()])
    classes[multibyte] = map_characters(points, classify, np.uint8).repeat(
        2 + (points > 0x7FF) + (points > 0xFFFF)
    )
    return classes
