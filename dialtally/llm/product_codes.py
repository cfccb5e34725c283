"""Spherical-cap filters whose directions are the codewords of random product codes.

Implements the method of Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A vector passes a filter if its inner product with the filter's direction
exceeds the cap threshold. Each direction concatenates one short codeword per block of coordinates, so a few hundred
codewords define millions of filters, and those that a vector passes can be enumerated without an exhaustive search.
"""

import math

import numpy as np

from dialtally.llm.arrays import lengths_to_offsets

# Fraction of vectors that pass at least one filter of a code. A code's filters overlap, so a vector that passes one
# tends to pass several with little gain in recall. Many selective codes thus need fewer filters than a few lenient ones.
_PASS_RATE = 0.25

_MAX_WORDS_PER_BLOCK = 128
_MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS = 4000


class ProductCodes:
    """Product codes of `filters` directions each, with a false negative rate of `miss_rate` at similarity `cosine`.

    The cap threshold and the number of codes are calibrated on random pairs. Vectors are randomly rotated first, so
    the calibration holds for any pair with that cosine similarity. All codes share one codebook and differ only in
    their coordinate permutations and sign flips, so their size barely grows with the number of vectors.
    """

    def __init__(
        self,
        dimensions: int,
        filters: int,
        cosine: float,
        miss_rate: float,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        num_blocks = max(2, math.ceil(math.log(filters, _MAX_WORDS_PER_BLOCK)))
        block_width = max(math.ceil(dimensions / num_blocks), _MIN_BLOCK_WIDTH)
        self.width = num_blocks * block_width
        codebook = _l2_normalize(
            rng.standard_normal(
                (num_blocks, math.ceil(filters ** (1 / num_blocks)), block_width)
            )
        )
        self.words = (codebook / math.sqrt(num_blocks)).astype(np.float32)
        self.filters = self.words.shape[1] ** num_blocks

        samples, noise = _l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, self.width))
        )
        orthogonal = _l2_normalize(
            noise - (noise * samples).sum(axis=1, keepdims=True) * samples
        )
        neighbours = cosine * samples + math.sqrt(1 - cosine**2) * orthogonal
        self.cap = float(
            np.quantile(
                self._block_products(samples).max(axis=2).sum(axis=0), 1 - _PASS_RATE
            )
        )
        hits = [
            set(zip(*self.list_decode(vectors))) for vectors in (samples, neighbours)
        ]
        collision_rate = (
            max(len({row for row, _ in hits[0] & hits[1]}), 1) / _TRIAL_PAIRS
        )
        num_codes = math.ceil(math.log(miss_rate) / math.log(1 - collision_rate))

        self._rotation = np.linalg.qr(rng.standard_normal((self.width, self.width)))[
            0
        ].astype(np.float32)
        self._orders = rng.permuted(
            np.tile(np.arange(self.width), (num_codes, 1)), axis=1
        )
        self._signs = rng.choice(np.float32([-1, 1]), (num_codes, self.width))

    def passed_filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted IDs of the filters each vector passes across all codes, as a flat array and row offsets."""
        rotated = _l2_normalize(vectors).astype(np.float32) @ self._rotation
        rows, filter_ids = [], []
        for code, (permutation, signs) in enumerate(zip(self._orders, self._signs)):
            code_rows, code_filter_ids = self.list_decode(
                rotated.take(permutation, axis=1) * signs
            )
            rows.append(code_rows)
            filter_ids.append(code * self.filters + code_filter_ids)
        rows = np.concatenate(rows)
        row_order = np.argsort(rows, kind="stable")
        return np.concatenate(filter_ids)[row_order], lengths_to_offsets(
            np.bincount(rows, minlength=len(vectors))
        )

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs for the filters of one code that unit vectors pass.

        Directions are built block by block. A prefix is pruned as soon as even the best codewords for the remaining
        blocks cannot reach the cap threshold, so the cost scales with the number of filters passed.
        """
        products = self._block_products(vectors)
        max_products = products.max(axis=2)
        slack = max_products.sum(axis=0) - self.cap
        rows = np.flatnonzero(slack >= 0)
        filter_ids = np.zeros(len(rows), np.int64)
        slack = slack[rows]
        for block_products, block_max in zip(products, max_products):
            margins = slack[:, None] - (block_max[rows, None] - block_products[rows])
            prefix, codeword = np.nonzero(margins >= 0)
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * margins.shape[1] + codeword
            slack = margins[prefix, codeword]
        return rows, filter_ids

    def _block_products(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inner products, indexed by (block, vector, codeword)."""
        num_blocks, _, block_width = self.words.shape
        return vectors.reshape(len(vectors), num_blocks, block_width).transpose(
            1, 0, 2
        ) @ self.words.transpose(0, 2, 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
