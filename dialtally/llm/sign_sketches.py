"""Compact SimHash sketches for pruning dissimilar pairs before fetching the full vectors.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit with probability
angle / pi, as in Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

import math

import numpy as np
import pyarrow as pa

from dialtally.llm.arrays import binary_array, flatten_bytes

BITS = 256


class SignSketches:
    """Random-hyperplane sketches with a calibrated agreement threshold.

    Two vectors with similarity `cosine` score below `least_agreement` with probability at most `miss_rate`.
    """

    def __init__(self, dimensions: int, cosine: float, miss_rate: float, seed: int = 1):
        self.width = dimensions
        self._planes = np.random.default_rng(seed).standard_normal(
            (dimensions, BITS), np.float32
        )
        p_mismatch = math.acos(cosine) / math.pi
        match_pmf = [
            math.comb(BITS, k) * (1 - p_mismatch) ** k * p_mismatch ** (BITS - k)
            for k in range(BITS + 1)
        ]
        min_matching_bits = int(np.count_nonzero(np.cumsum(match_pmf) <= miss_rate))
        self.least_agreement = 2 * min_matching_bits - BITS

    def of(self, vectors: np.ndarray) -> pa.Array:
        """Return the sketch of each row as a binary value."""
        return binary_array(
            np.packbits(vectors @ self._planes > 0),
            np.arange(len(vectors) + 1) * (BITS // 8),
        )


def as_signs(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack sketches into rows of +1/-1, whose dot product is their *agreement*: matching minus differing bits."""
    return (
        np.unpackbits(flatten_bytes(sketches)[0]).reshape(-1, BITS) * np.float32(2) - 1
    )
