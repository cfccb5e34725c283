"""Byte-level BPE encoding and decoding by splitting at forced boundaries.

Two bytes that are never adjacent in any vocabulary token can never be merged, so the text can be split between
them. Combined with the word boundaries of the pre-tokenizer regex, this yields short fragments that are encoded
independently and then concatenated. Fragments repeat often, so each distinct fragment in a chunk of rows is
encoded only once. The token ids match those of the `tokenizers` library.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dialtally.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_equal_runs,
)
from dialtally.llm.tasks import Results, sanitize_text, with_computed_columns
from dialtally.llm.word_pattern import find_word_boundaries

# Fragments up to this length use the vectorized merge, whose cost is quadratic in length. Longer ones use a heap.
_SHORT_FRAGMENT = 48

# Larger than other chunk sizes, because the fraction of distinct fragments falls as the chunk grows.
ENCODING_CHUNK_BYTES = 4 * 1024**2

# Bytes that a vocabulary file stores as themselves. The rest are mapped to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, vocabulary: "Vocabulary", text_column: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token ids of the full text, replacing any existing column of that name.

    No tokens are added, and there is no truncation or padding. Null or empty text yields no ids. Rows are encoded
    independently, so duplicate rows get the same ids and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> Results:
        return {"ids": list_array(*vocabulary.encode(*flatten_bytes(texts)))}

    return with_computed_columns(
        docs,
        encode_batch,
        "ids array<int>",
        sanitize_text(text_column),
        size=ENCODING_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: "Vocabulary", ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column, replacing any existing one.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 is replaced with
    U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> Results:
        offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        return {
            "decoded": _as_text(
                vocabulary.decode(
                    pc.fill_null(pc.list_flatten(id_lists), -1).to_numpy(), offsets
                )
            )
        }

    return with_computed_columns(df, decode_batch, "decoded string", col(ids_column))


def round_trip(
    docs: DataFrame, vocabulary: "Vocabulary", text_column: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single step, using one Python worker per task instead of two.

    Adds `packed_ids`, the token ids as little-endian uint32 values, and `decoded`, the text decoded from them.
    """

    def round_trip_batch(texts: pa.Array) -> Results:
        ids, offsets = vocabulary.encode(*flatten_bytes(texts))
        decoded = _as_text(vocabulary.decode(ids, offsets))
        return {
            "packed_ids": binary_array(ids.astype("<u4"), offsets),
            "decoded": decoded,
        }

    schema = "packed_ids binary, decoded string"
    return with_computed_columns(
        docs,
        round_trip_batch,
        schema,
        sanitize_text(text_column),
        size=ENCODING_CHUNK_BYTES,
    )


@dataclass
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        pairs: The two input ids of each merge, packed into one integer and ordered by rank.
        products: The output token id of each merge.
        specials: The ids of the special tokens, which are matched before any splitting.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    products: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. The file only needs to exist on the driver."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        code_point_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        byte_to_char = {
            byte: chr(code_point) for code_point, byte in code_point_to_byte.items()
        }

        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: token.translate(code_point_to_byte).encode("latin-1", "ignore")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token for token, token_id in special_tokens.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [vocab[byte_to_char[byte]] for byte in range(256)], np.int32
            ),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            products=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            specials=special_tokens,
        )

    @cached_property
    def forced_cuts(self) -> np.ndarray:
        """Boolean mask of the byte pairs that occur in no token, indexed by `256 * first + second`."""
        data, offsets = flatten_bytes(self.tokens)
        inside_token = np.ones(len(data) + 1, bool)
        inside_token[offsets] = False
        is_forced = np.ones(256 * 256, bool)
        is_forced[_byte_pairs(data)[inside_token[1:-1]]] = False
        return is_forced

    def fragment_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets at which concatenated texts can be split without changing their tokenization."""
        starts, ends = self._find_specials(data, offsets)
        is_boundary = find_word_boundaries(
            data, np.concatenate([offsets, starts, ends])
        )
        is_boundary[1:-1] |= self.forced_cuts.take(_byte_pairs(data))
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated UTF-8 texts, returning the flat token ids and each text's offset into them."""
        boundaries = self.fragment_offsets(data, offsets)
        fragments = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_fragments(fragments.dictionary).take(fragments.indices)
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flattened lists of token ids into one byte string per list."""
        data, token_offsets = flatten_bytes(
            self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens))))
        )
        return binary_array(data, token_offsets[offsets])

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of special tokens, preferring the longest match at each position."""
        spans = []
        if self.specials:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            text, bounds = data.tobytes(), offsets.tolist()
            if any(token in text for token in self.specials):
                spans = [
                    match.span()
                    for text_range in zip(bounds, bounds[1:])
                    for match in pattern.finditer(text, *text_range)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Return the list of token ids for each fragment."""
        data, offsets = flatten_bytes(fragments)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Merges happen in place, compacting each fragment's ids towards its start offset.
        ids = self.byte_ids.take(data)
        for token, token_id in self.specials.items():
            if (index := fragments.index(token).as_py()) >= 0:
                ids[starts[index]], lengths[index] = token_id, 1
        short_indices = np.flatnonzero(lengths <= _SHORT_FRAGMENT)
        for index in np.flatnonzero(lengths > _SHORT_FRAGMENT):
            merged = self._merge_by_heap(
                ids[starts[index] : offsets[index + 1]].tolist()
            )
            ids[starts[index] : starts[index] + len(merged)], lengths[index] = (
                merged,
                len(merged),
            )
        lengths[short_indices] = self._merge_side_by_side(
            ids, starts[short_indices], lengths[short_indices]
        )
        return list_array(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or the maximum uint32 value if the pair has no merge."""
        keys = (left.astype(np.int64) << 32) | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges to the fragments in `ids` in place, and return their new lengths.

        The longest fragments are stacked into a matrix. Each row applies its lowest-rank merge and is then batched
        with the fragments that are one token shorter.
        """
        order = np.argsort(lengths.astype(np.uint8), kind="stable")
        by_length = {
            int(lengths[order[start]]): order[start : start + count]
            for start, count in zip(*find_equal_runs(lengths[order]))
        }
        max_width = max(by_length, default=1)
        rows, symbols, ranks = (
            order[:0],
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width - 1), np.uint32),
        )
        for width in range(max_width, 1, -1):
            if width in by_length:
                new_symbols = ids[starts[by_length[width], None] + np.arange(width)]
                rows, symbols = np.append(rows, by_length[width]), np.vstack(
                    [symbols, new_symbols]
                )
                ranks = np.vstack(
                    [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
                )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_ranks < len(self.products)
            (
                ids[starts[rows[~can_merge], None] + np.arange(width)],
                lengths[rows[~can_merge]],
            ) = (symbols[~can_merge], width)
            rows, symbols, ranks, merge_pos, min_ranks = (
                arr.compress(can_merge, 0)
                for arr in (rows, symbols, ranks, merge_pos, min_ranks)
            )

            before_merge = np.tri(width - 1, k=-1, dtype=bool).take(merge_pos, axis=0)
            symbols = np.where(before_merge, symbols[:, :-1], symbols[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            symbols[np.arange(len(rows)), merge_pos] = self.products[min_ranks]
            for column in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((column >= 0) & (column < width - 2))
                column = column[row]
                ranks[row, column] = self._ranks(
                    symbols[row, column], symbols[row, column + 1]
                )
        ids[starts[rows]], lengths[rows] = symbols[:, 0], 1
        return lengths

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply merges to one fragment of any length. Ids merged into their left neighbour are marked -1, then dropped."""
        get_rank = self._rank_of_pair.get
        ids = [-1, *ids, -1]
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(ids) - 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (rank := get_rank(ids[left] << 32 | ids[next_index[left]])) is not None:
                heapq.heappush(heap, rank << 32 | left)

        for left in range(1, len(ids) - 2):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            right = next_index[left]
            if get_rank(ids[left] << 32 | ids[right]) == rank:
                ids[left], ids[right] = int(self.products[rank]), -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [token_id for token_id in ids if token_id >= 0]


def _as_text(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in values.to_pylist()]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def _require_plain_byte_bpe(config: dict) -> None:
    """Reject tokenizers with unsupported options rather than produce ids that differ from theirs."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
