"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

This is the r-index of Gagie, Navarro and Prezza (2020): the BWT is run-length encoded, and the
suffix array is sampled only at run boundaries. Patterns are matched by backward search; on a
mismatch, the search jumps to the nearest run boundary that continues the longest match, as
described by Boucher et al. (2021).

Strings are assigned to numbered buckets, and each pattern is searched in a single bucket. This lets
a task hold many independent collections in one index and advance all their patterns with each
NumPy call.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickframe.llm.arrays import changes

# A symbol is a byte value plus one; zero is the string terminator.
_SYMBOL_BITS = 9
_FIRST_SORT_DEPTH = 5
_DISCRIMINATING_LENGTH = 8
MAX_BUCKETS = 1 << (63 - _FIRST_SORT_DEPTH * _SYMBOL_BITS)


class RunIndex:
    """Indexes the first `sizes[i]` bytes of each row of `strings` in bucket `buckets[i]`."""

    def __init__(self, strings: np.ndarray, sizes: np.ndarray, buckets: np.ndarray):
        width = strings.shape[1]
        symbols, prefixes = _symbols_and_prefixes(strings, sizes, buckets)
        suffixes = _build_suffix_array(prefixes)
        bwt = (
            np.repeat(buckets, sizes + 1)[suffixes] << _SYMBOL_BITS
            | symbols[suffixes - 1]
        )
        run_starts = np.flatnonzero(changes(bwt))
        run_end_by_start = np.empty(len(bwt), np.int64)
        run_end_by_start[run_starts] = np.append(run_starts[1:], len(bwt)) - 1

        # Store runs in first-column order: by bucket and symbol, then by row.
        runs = np.sort(bwt[run_starts] << 32 | run_starts)
        self._runs = np.append(runs, MAX_BUCKETS << _SYMBOL_BITS << 32)
        self._heads, self._first_rows = self._runs >> 32, self._runs & 0xFFFFFFFF
        self._last_rows = run_end_by_start[self._first_rows]
        run_lengths = self._last_rows - self._first_rows + 1
        self._row_shifts = np.cumsum(run_lengths) - run_lengths - self._first_rows
        self._first_samples = suffixes[self._first_rows]
        self._last_samples = suffixes[self._last_rows]
        self._top_sample = suffixes[0]
        self._text = sliding_window_view(np.pad(symbols, (0, width)), width + 1)

    @property
    def run_count(self) -> int:
        return len(self._runs) - 1

    def matching_statistics(
        self,
        patterns: np.ndarray,
        sizes: np.ndarray,
        buckets: np.ndarray,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest same-bucket match starting at each pattern position.

        Patterns use the same format and row width as the indexed strings. The search for a pattern
        stops early, leaving zeros, once no match starting further left could reach `min_length`.
        """
        statistics = np.zeros(patterns.shape, np.int32)
        symbols = patterns + np.uint16(1)
        bucket_offsets = buckets << _SYMBOL_BITS
        active = np.flatnonzero(sizes)
        column = sizes[active]
        row = np.zeros_like(active)
        length = np.zeros_like(active)
        position = np.full_like(active, self._top_sample)
        while len(active):
            column = column - 1
            symbol = bucket_offsets[active] + symbols[active, column]
            row, position, length = self._extend(symbol, row, position, length)
            statistics[active, column] = length
            still_active = (column > 0) & (length + column >= min_length)
            # Fast path: if the text preceding a match equals the rest of the pattern, no later
            # step can mismatch, so the remaining statistics can be filled in directly.
            if len(
                candidates := np.flatnonzero(
                    (length == _DISCRIMINATING_LENGTH) & (position >= column)
                )
            ):
                distance = (
                    column[candidates, None] - np.arange(patterns.shape[1])
                ).astype(np.int32)
                is_equal = (
                    self._text[position[candidates] - column[candidates], :-1]
                    == symbols[active[candidates]]
                )
                full_match = (is_equal | (distance <= 0)).all(axis=1)
                statistics[active[candidates[full_match]]] += (
                    (distance > 0) * (distance + _DISCRIMINATING_LENGTH)
                )[full_match]
                still_active[candidates[full_match]] = False
            if not still_active.all():
                state = active, column, row, position, length
                active, column, row, position, length = (
                    values[still_active] for values in state
                )
        return statistics

    def _extend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend `symbol` to each match, given its BWT `row`, text `position` and `length`."""
        run = np.searchsorted(self._runs, symbol << 32 | row, "right") - 1
        mismatches = np.flatnonzero(
            (self._heads[run] != symbol) | (row > self._last_rows[run])
        )
        if len(mismatches):
            prev_run = run[mismatches]
            next_run = run[mismatches] + 1
            target_symbol = symbol[mismatches]
            match = (position[mismatches], length[mismatches])
            prev_sample = self._last_samples[prev_run]
            next_sample = self._first_samples[next_run]
            prev_length = self._surviving_length(
                self._heads[prev_run] == target_symbol, prev_sample, *match
            )
            next_length = self._surviving_length(
                self._heads[next_run] == target_symbol, next_sample, *match
            )
            use_prev = prev_length >= next_length
            run[mismatches] = np.where(use_prev, prev_run, next_run)
            row[mismatches] = np.where(
                use_prev, self._last_rows[prev_run], self._first_rows[next_run]
            )
            position[mismatches] = np.where(use_prev, prev_sample, next_sample)
            length[mismatches] = np.maximum(prev_length, next_length)
        found = length >= 0
        row = np.where(found, row + self._row_shifts[run], 0)
        return row, np.where(found, position - 1, self._top_sample), length + 1

    def _surviving_length(
        self,
        is_valid: np.ndarray,
        sample: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return each match's common prefix length with the suffix at `sample`, or -1 if invalid."""
        lcp = np.full(len(is_valid), -1)
        length = length[is_valid]
        width = length.max(initial=0) + 1
        differs = (
            self._text[sample[is_valid], :width]
            != self._text[position[is_valid], :width]
        )
        differs[:, -1] = True
        lcp[is_valid] = np.minimum(differs.argmax(axis=1), length)
        return lcp


def _symbols_and_prefixes(
    strings: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and a packed (bucket, leading symbols) key per suffix."""
    n_strings, width = strings.shape
    padded = np.zeros((n_strings, width + _FIRST_SORT_DEPTH), np.uint16)
    padded[:, :width] = (strings + np.uint16(1)) * (np.arange(width) < sizes[:, None])
    valid_mask = np.arange(width + 1) <= sizes[:, None]
    prefixes = np.repeat(buckets.astype(np.int64), sizes + 1)
    for depth in range(_FIRST_SORT_DEPTH):
        prefixes <<= _SYMBOL_BITS
        prefixes |= padded[:, depth : depth + width + 1][valid_mask]
    return padded[:, : width + 1][valid_mask], prefixes


def _build_suffix_array(prefixes: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Equal suffixes keep their original order."""
    suffixes = np.argsort(prefixes, kind="stable")
    keys = prefixes[suffixes]
    is_group_start = changes(keys) | (keys & (1 << _SYMBOL_BITS) - 1 == 0)
    rows = np.arange(len(keys))
    rank = np.empty(len(keys), np.int64)
    depth = _FIRST_SORT_DEPTH
    while len(rows):
        rank[suffixes[rows]] = np.maximum.accumulate(np.where(is_group_start, rows, 0))
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffixes[rows]
        keys = rank[tied] << 32 | rank[tied + depth]
        order = np.argsort(keys, kind="stable")
        suffixes[rows], is_group_start, depth = (
            tied[order],
            changes(keys[order]),
            2 * depth,
        )
    return suffixes
