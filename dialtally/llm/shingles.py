"""Word shingling and one-permutation MinHash signatures.

Empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dialtally.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words yields
    one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad short texts to one full shingle with a sentinel hash.
    lengths = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = padded_hashes
    for step in range(1, shingle_size):
        hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + padded_hashes[step:])

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for begin, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[begin:end].sort()
    is_distinct = changes(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute one MinHash signature row for each set from `shingle_sets`.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets. The hash range is
    split into bins, and each bin keeps its minimum. An empty bin copies the first non-empty bin in its own random
    probe sequence, which is the same for all sets. An empty set has an all-zero signature.
    """
    sizes = np.diff(offsets)
    cells = (np.arange(len(sizes)) * num_bins).repeat(sizes) + _bin_of(hashes, num_bins)
    is_min = changes(cells)
    values = np.zeros(len(sizes) * num_bins, np.uint64)
    occupied = np.zeros(len(sizes) * num_bins, bool)
    values[cells[is_min]], occupied[cells[is_min]] = hashes[is_min], True

    empty_cells = np.flatnonzero(~occupied & (sizes > 0).repeat(num_bins))
    empty_bins = empty_cells % num_bins
    for attempt in count(1):
        if not len(empty_cells):
            return values.reshape(-1, num_bins)
        probe_bins = _bin_of(
            mix64(
                np.arange(attempt * num_bins, (attempt + 1) * num_bins, dtype=np.uint64)
                * GOLDEN_GAMMA
            ),
            num_bins,
        )
        probe_cells = empty_cells + (probe_bins - np.arange(num_bins))[empty_bins]
        found = occupied[probe_cells]
        values[empty_cells[found]] = values[probe_cells[found]]
        empty_cells = empty_cells[~found]
        empty_bins = empty_bins[~found]


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket, seeding the hash with the band index."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    buckets = np.arange(num_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        buckets = mix64(buckets * GOLDEN_GAMMA + banded[:, :, row])
    return buckets


def _bin_of(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)
