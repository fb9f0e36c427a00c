"""NumPy helpers shared by the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def changes(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever any column differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def find_run_starts(changed: np.ndarray) -> np.ndarray:
    """For each row, the latest row at or before it at which `changed` is true."""
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted `keys`, each with the sum of its `counts`."""
    starts = np.flatnonzero(changes(keys))
    return keys[starts], np.add.reduceat(counts, starts)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items laid out in groups of these sizes: each item's group and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group,
        np.arange(len(group)) - (np.cumsum(sizes, dtype=np.int64) - sizes)[group],
    )


def iter_bounded_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices over all rows, each within the budget unless it is a single row."""
    totals = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values; the constants are those of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def make_hash_multipliers(count: int) -> np.ndarray:
    """Fixed odd 64-bit factors, one for each position of a hashed sequence."""
    return mix64(np.arange(count)) | np.uint64(1)
