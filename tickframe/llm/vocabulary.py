"""Byte-level BPE: pre-tokenizing text, encoding pieces to token ids, and decoding ids."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tickframe.operators.batches import to_list_array, as_numpy

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizer pattern for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added to Unicode after version 16.0.
_POST_UNICODE_16_CHARS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The leading range is a cheap prefilter, so most text skips the long character class.
_POST_UNICODE_16_PATTERN = re.compile(
    rf"[\u0558-\U0010ffff](?<=[{_POST_UNICODE_16_CHARS}])"
)
_UNASSIGNED = "\uffff"

_NO_MERGE = np.iinfo(np.int32).max
_SHORT_PIECE_LENGTH = 48


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file of `base64-token rank` lines, by default the multilingual one in `$TOKENIZER_DIR`.

    Only the driver needs the file. The ranks are serialized with the tasks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class PreTokenizer:
    """Splits text into pattern matches using Unicode 16.0 character classes, as tiktoken does.

    `regex` also recognizes newer letters and numbers, which would shift boundaries and change token
    ids. These are masked with an unassigned character before matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def split(self, text: str) -> list[str]:
        masked_text, masked_count = _POST_UNICODE_16_PATTERN.subn(_UNASSIGNED, text)
        if not masked_count:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


class BpeEncoder:
    """Encodes pieces by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        missing = [value for value in range(256) if bytes([value]) not in ranks]
        if missing:
            raise ValueError(
                f"the ranks are not byte-level: {len(missing)} bytes have no token"
            )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.array([*self._merges], np.int64))
        self._merged = np.array([*self._merges.values(), _NO_MERGE], np.int32)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Duplicate pieces are encoded only once."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary())
        sizes = as_numpy(pc.binary_length(distinct))
        starts = np.cumsum(sizes) - sizes
        buffer = pc.binary_join(
            to_list_array(np.array([len(distinct)]), distinct), b""
        )[0].as_buffer()
        # Merge in place: each piece's token ids overwrite the start of its byte range.
        ids = self._byte_ids[np.frombuffer(buffer, np.uint8)]
        counts = sizes.copy()
        self._merge_short(ids, starts, counts)
        for piece in np.flatnonzero(sizes > _SHORT_PIECE_LENGTH):
            merged = self._merge_long(
                ids[starts[piece] : starts[piece] + sizes[piece]].tolist()
            )
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        in_use = np.arange(len(ids)) < np.repeat(starts + counts, sizes)
        return to_list_array(counts, ids[in_use]).take(dict_encoded.indices)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply one vectorized merge per width, carrying merged pieces to the next smaller width."""
        max_width = min(_SHORT_PIECE_LENGTH, counts.max(initial=0))
        pieces = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(counts == width)
            pieces = np.concatenate([pieces, new_pieces])
            tokens = np.concatenate(
                [tokens, ids[starts[new_pieces, None] + np.arange(width)]]
            )
            pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
            merge_ranks = np.full(tokens.shape, _NO_MERGE, np.int32)
            pair_indices = self._pairs.get_indexer(pairs.ravel())
            merge_ranks[:, :-1] = self._merged[pair_indices].reshape(pairs.shape)
            rows = np.arange(len(pieces))
            positions = merge_ranks.argmin(axis=1)
            min_ranks = merge_ranks[rows, positions]
            done = min_ranks == _NO_MERGE
            ids[starts[pieces[done], None] + np.arange(width)] = tokens[done]
            counts[pieces[done]] = width
            tokens[rows, positions] = min_ranks
            tokens = np.where(
                np.arange(width - 1) <= positions[:, None],
                tokens[:, :-1],
                tokens[:, 1:],
            )
            pieces, tokens = pieces[~done], tokens[~done]

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to a long piece in O(n log n), using a heap over a linked list."""
        length = len(tokens)
        next_index = list(range(1, length + 1))
        prev_index = list(range(-1, length))

        def get_merge_rank(left: int) -> int | None:
            if left < 0 or tokens[left] < 0 or next_index[left] == length:
                return None
            return self._merges.get(tokens[left] << 32 | tokens[next_index[left]])

        heap = [
            rank * length + left
            for left in range(length)
            if (rank := get_merge_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), length)
            if get_merge_rank(left) == rank:
                right = next_index[left]
                tokens[left], tokens[right] = rank, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for changed in (prev_index[left], left):
                    if (rank := get_merge_rank(changed)) is not None:
                        heapq.heappush(heap, rank * length + changed)
        return [token for token in tokens if token >= 0]


class BpeDecoder:
    """Decodes ids by concatenating their tokens' raw bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(as_numpy(ids.value_lengths().fill_null(0)), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)
