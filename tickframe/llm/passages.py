"""Split text into passages so that identical byte windows always share a key.

A window's anchor is its minimiser (Roberts et al., 2004): the minimum hash over its substrings of
just over half its length. The anchor depends only on the window's content, and adjacent windows
usually share it. A passage is a run of windows with the same anchor, so only passages that share an
anchor need to be compared. A bitmask records which of a passage's windows are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickframe.llm.arrays import (
    iter_bounded_slices,
    changes,
    make_hash_multipliers,
    find_run_starts,
    mix64,
    expand_group_indices,
)
from tickframe.llm.run_index import RunIndex

MASK_BITS = 32
_BATCH_BYTES = 1 << 15
_PASSAGES_PER_INDEX = 1 << 13


@dataclass(frozen=True)
class Anchors:
    """Runs of consecutive windows, each with a key, a start offset and a window count."""

    keys: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Anchors:
        return Anchors(self.keys[rows], self.offsets[rows], self.windows[rows])


class PassageLayout:
    """Passage layout for `window`-byte windows and `key_bits`-bit keys.

    Key collisions add work but do not affect correctness.
    """

    def __init__(self, window: int, key_bits: int = 64):
        if window < 1:
            raise ValueError("a match must be at least one byte long")
        self.window = window
        self._key_shift = 64 - key_bits
        self._anchor_bytes = max(1, window * 4 // 7)
        self._width = (window + MASK_BITS - 1) // 8 * 8
        header = {
            "key": "u8",
            "doc": "i8",
            "block": "u4",
            "offset": "u4",
            "windows": "u1",
        }
        self.dtype = np.dtype([*header.items(), ("text", "u1", self._width)])

    def anchors(self, data: np.ndarray, bounds: np.ndarray) -> Anchors:
        """Return the runs that cover every window of each document `data[bounds[i]:bounds[i + 1]]`."""
        limits = np.maximum(bounds[:-1], bounds[1:] - self.window + 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[limits] = True
        batches = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        n_windows = len(data) - self.window + 1
        for start in range(0, n_windows, _BATCH_BYTES):
            min_hashes = self._smallest_hashes(
                data[start : start + _BATCH_BYTES + self.window - 1]
            )
            run_starts = np.flatnonzero(
                changes(min_hashes) | is_boundary[start : start + len(min_hashes)]
            )
            batches.append(
                (mix64(min_hashes[run_starts]) >> self._key_shift, run_starts + start)
            )
        keys, offsets = map(np.concatenate, zip(*batches))
        runs = Anchors(keys, offsets, np.diff(offsets, append=n_windows))
        runs = runs[offsets < limits[np.searchsorted(bounds, offsets, "right") - 1]]

        max_windows = self._width - self.window + 1
        run_idx, chunk_idx = expand_group_indices(-(-runs.windows // max_windows))
        windows = np.minimum(
            runs.windows[run_idx] - chunk_idx * max_windows, max_windows
        )
        return Anchors(
            runs.keys[run_idx], runs.offsets[run_idx] + chunk_idx * max_windows, windows
        )

    def cut(
        self, data: np.ndarray, anchors: Anchors, doc_ids: np.ndarray, block: int
    ) -> np.ndarray:
        """Extract the passages at `anchors` as records that can be compared without their block."""
        passages = np.empty(len(anchors.keys), self.dtype)
        passages["key"], passages["doc"], passages["block"] = (
            anchors.keys,
            doc_ids,
            block,
        )
        passages["offset"], passages["windows"] = anchors.offsets, anchors.windows
        text_slices = sliding_window_view(np.pad(data, (0, self._width)), self._width)
        passages["text"] = text_slices[anchors.offsets]
        passages["text"] *= np.arange(self._width) < self._sizes(passages)[:, None]
        return passages

    def rekey_by_content(self, passages: np.ndarray) -> None:
        """Rekey single-window passages by content hash to reduce skew from a hot anchor."""
        passages["key"] = _hash_words(_as_uint64_words(passages)) >> self._key_shift

    def key_ranges(self, keys: np.ndarray, n_ranges: int) -> np.ndarray:
        """Assign each key to one of `n_ranges` equal ranges. Keys in a range share leading bits."""
        return keys // np.uint64(-(-(1 << 64 - self._key_shift) // n_ranges))

    def find_repeats(
        self, passages: np.ndarray, exact_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's mask of windows seen in earlier documents, and its representative.

        Among identical passages, only one from the earliest document and one from a later document
        go through the index. Each represents the others in its class, which must have the same
        result. With `exact_only`, passages that share only an anchor are not compared.
        """
        words = _as_uint64_words(passages)
        keys = passages["key"].copy()
        doc_ids = passages["doc"].copy()
        digests = _hash_words(words)
        all_windows = full_masks(passages)
        representatives = _find_representatives(
            words, digests ^ keys, all_windows, doc_ids
        )
        keys = digests if exact_only else keys
        active = np.flatnonzero(representatives == np.arange(len(passages)))
        active = active[np.lexsort((doc_ids[active], keys[active]))]
        # Keys with a single distinct text match in a few steps, so group them separately.
        has_variants = _in_mixed_run(changes(keys[active]), digests[active])
        active = active[np.argsort(has_variants, kind="stable")]

        # Compare each key's documents in groups of two, then four and so on, so that each is checked
        # against every earlier one. Fully duplicated passages add no new matches and are dropped.
        masks = np.zeros(len(passages), np.uint32)
        ranks = _rank_docs_within_key(keys[active], doc_ids[active])
        while len(active):
            for rows, buckets in _iter_bucket_batches(keys[active], ranks):
                rows, is_probe = active[rows], ranks[rows] % 2 == 1
                masks[rows[is_probe]] |= self._stream(
                    passages.take(rows), buckets, is_probe
                )
            has_unmatched = masks[active] != all_windows[active]
            active = active[has_unmatched]
            ranks = ranks[has_unmatched] // 2
            is_pending = _in_mixed_run(changes(keys[active]), ranks)
            active = active[is_pending]
            ranks = ranks[is_pending]
        return masks[representatives], representatives

    def _stream(
        self, passages: np.ndarray, buckets: np.ndarray, is_probe: np.ndarray
    ) -> np.ndarray:
        """Index the non-probe passages and return each probe's mask of full-window matches."""
        text = passages["text"]
        sizes = self._sizes(passages)
        index = RunIndex(text[~is_probe], sizes[~is_probe], buckets[~is_probe])
        lengths = index.matching_statistics(
            text[is_probe], sizes[is_probe], buckets[is_probe], self.window
        )
        is_match = lengths[:, :MASK_BITS] >= self.window
        return is_match @ (1 << np.arange(MASK_BITS, dtype=np.uint32))

    def _sizes(self, passages: np.ndarray) -> np.ndarray:
        return passages["windows"].astype(np.int64) + self.window - 1

    def _smallest_hashes(self, data: np.ndarray) -> np.ndarray:
        size = self._anchor_bytes
        padded = np.pad(data, (0, 8))
        words = np.ndarray(len(data), "<u8", padded, strides=1) << 8 * max(0, 8 - size)
        words ^= words >> 29
        count = len(data) - size + 1
        offsets = [*range(0, size - 8, 8), max(0, size - 8)]
        hashes = sum(
            words[offset : offset + count] * multiplier
            for offset, multiplier in zip(offsets, make_hash_multipliers(len(offsets)))
        )
        span, target_span = 1, self.window - size + 1
        while span < target_span:
            step = min(span, target_span - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes


def full_masks(passages: np.ndarray) -> np.ndarray:
    """Return a mask per passage with the bits for all of its windows set."""
    return ((1 << passages["windows"].astype(np.int64)) - 1).astype(np.uint32)


def iter_set_bits(masks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bit position with the indices of the masks that have it set."""
    return ((bit, np.flatnonzero(masks >> bit & 1)) for bit in range(MASK_BITS))


def _as_uint64_words(passages: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(passages["text"]).view("<u8")


def _hash_words(words: np.ndarray) -> np.ndarray:
    return mix64((words ^ words >> 29) @ make_hash_multipliers(words.shape[1]))


def _find_representatives(
    words: np.ndarray,
    keyed_digests: np.ndarray,
    all_windows: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    order = np.lexsort((doc_ids, keyed_digests ^ all_windows))
    words = words.take(order, axis=0)
    doc_ids = doc_ids[order]
    is_run_start = changes(keyed_digests[order], all_windows[order])
    is_run_start[1:] |= (words[1:] != words[:-1]).any(axis=1)
    is_later_doc = doc_ids > doc_ids[find_run_starts(is_run_start)]
    representatives = np.empty_like(order)
    representatives[order] = order[
        find_run_starts(is_run_start | changes(is_later_doc))
    ]
    return representatives


def _rank_docs_within_key(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return zero-based dense document ranks per key. Rows must be sorted by key and document."""
    global_ranks = np.cumsum(changes(keys, doc_ids))
    return global_ranks - global_ranks[find_run_starts(changes(keys))]


def _in_mixed_run(is_run_start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag the rows of runs whose first and last values differ."""
    return (values[is_run_start] != values[np.roll(is_run_start, -1)])[
        np.cumsum(is_run_start) - 1
    ]


def _iter_bucket_batches(
    keys: np.ndarray, ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and bucket IDs. A bucket pairs a key's even rank with the next."""
    rows = np.flatnonzero(_in_mixed_run(changes(keys, ranks // 2), ranks))
    is_bucket_start = changes(keys[rows], ranks[rows] // 2)
    buckets = np.cumsum(is_bucket_start) - 1
    bounds = np.append(np.flatnonzero(is_bucket_start), len(rows))
    for batch in iter_bounded_slices(np.diff(bounds), _PASSAGES_PER_INDEX):
        row_slice = slice(bounds[batch.start], bounds[batch.stop])
        yield rows[row_slice], buckets[row_slice] - batch.start
