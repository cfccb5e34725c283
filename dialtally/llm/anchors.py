"""Splitting texts into overlapping chunks so that identical substrings of a given length get the same key.

The key is a minimizer, as in Roberts et al., "Reducing storage requirements for biological sequence
comparison" (2004).
"""

import numpy as np
import pyarrow as pa

from dialtally.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WINDOWS_PER_PIECE = 64

# Small enough for the hashes to stay in the CPU cache.
_HASH_BATCH_SIZE = 16 * 1024


def anchor_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each sliding window's minimizer: the lowest hash among its substrings of about `window_size / 2` bytes."""
    num_words = max(window_size // 16, 1)
    num_candidates = window_size - 8 * num_words + 1
    minimizers = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for start in range(0, len(minimizers), _HASH_BATCH_SIZE):
        hashes = word_hashes = mix64(
            _sliding_uint64_view(
                data[start : start + _HASH_BATCH_SIZE + window_size - 1]
            ).copy()
        )
        for word_idx in range(1, num_words):
            hashes = hashes[:-8] * GOLDEN_GAMMA + word_hashes[8 * word_idx :]
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Split texts of at least `window_size` bytes into chunks of consecutive windows that share an anchor (minimizer).

    Returns each chunk's position in `data`, window count and anchor, and the number of chunks per text.
    """
    anchors = anchor_hashes(data, window_size)
    stops = offsets[1:] - window_size + 1
    is_boundary = np.append(changes(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    extra_splits = (np.diff(boundaries) - 1) // WINDOWS_PER_PIECE
    is_boundary[
        boundaries[:-1].repeat(extra_splits)
        + WINDOWS_PER_PIECE * concat_ranges(np.ones_like(extra_splits), extra_splits)
    ] = True
    boundaries = np.flatnonzero(is_boundary)

    first_chunk_idx = np.searchsorted(boundaries, offsets[:-1])
    chunks_per_text = np.searchsorted(boundaries, stops) - first_chunk_idx
    chunk_idx = concat_ranges(first_chunk_idx, chunks_per_text)
    return (
        boundaries[chunk_idx],
        np.diff(boundaries)[chunk_idx],
        anchors[boundaries[chunk_idx]],
        chunks_per_text,
    )


def fingerprints(
    data: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the `window_size` bytes at each position. `window_size` must be at least 8."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, window_size - 8, 8), window_size - 8):
        hashes = mix64(hashes + words[positions + offset])
    return hashes


def gather_substrings(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Gather short, possibly overlapping substrings of `data` into an Arrow binary array."""
    max_length = int(lengths.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )
    mask = np.tri(max_length + 1, max_length, -1, bool).take(lengths, axis=0)
    return binary_array(windows[positions][mask], lengths_to_offsets(lengths))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
