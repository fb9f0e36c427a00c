"""Read-only multimap keyed by 64-bit hashes, with batched lookups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickframe.llm.arrays import iter_bounded_slices, expand_group_indices

_BATCH_HITS = 1 << 14


class Postings:
    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]
        # A prefilter on the leading bits rejects nearly all absent keys before the binary search.
        prefix_bits = len(keys).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[keys >> self._shift] = True

    def find(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, values) arrays with one entry per match, in bounded batches."""
        candidates = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self.keys, probes[candidates])
        counts = np.searchsorted(self.keys, probes[candidates], "right") - starts
        for batch in iter_bounded_slices(counts, _BATCH_HITS):
            probe_idx, match_offset = expand_group_indices(counts[batch])
            if len(probe_idx):
                yield candidates[batch][probe_idx], self.values[
                    starts[batch][probe_idx] + match_offset
                ]


def frequencies(values: np.ndarray) -> np.ndarray:
    """Return the occurrence count for each element of `values`."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
