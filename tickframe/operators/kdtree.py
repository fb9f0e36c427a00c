"""A k-d tree for batched nearest-neighbour search over points tagged with epochs.

The neighbour join uses it twice: to find the table cells a query must search, and to find the
nearest points within each cell's task. A query only matches points from strictly earlier epochs.
All distances are squared, and a query's limit is its squared search radius.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_LEAF_SIZE = 192
_BATCH_QUERIES = 8_192
_BATCH_DISTANCES = 250_000
_TIER_RATIO = 3
# Leaves within this fraction of a query's limit are searched first, which prunes many others.
_CLOSE_LEAVES = 0.1
# Allows for floating-point error in the matrix product used to prefilter by distance.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Splits:
    """Per-node split `axis`, threshold `cut` and `left` child (0 for a leaf; right is left + 1)."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> Splits:
        """Split nodes at the median of their highest-variance axis.

        A node becomes a leaf when it has at most `leaf_size` points or all of them are identical.
        """
        queue = deque([np.ascontiguousarray(points.T)])
        nodes = []
        while queue:
            coords = queue.popleft()
            if (
                coords.shape[1] <= leaf_size
                or not (varies := (coords != coords[:, :1]).any(axis=1)).any()
            ):
                nodes.append((0, 0.0, 0))
                continue
            axis = np.where(varies, coords.var(axis=1), -1).argmax()
            values, mid = coords[axis], coords.shape[1] // 2
            is_right = (values >= np.partition(values, mid)[mid]) & (
                values > values.min()
            )
            left_max = values[~is_right].max()
            right_min = values[is_right].min()
            threshold = max(
                left_max / 2 + right_min / 2, np.nextafter(left_max, right_min)
            )
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1))
            queue += [
                coords.compress(~is_right, axis=1),
                coords.compress(is_right, axis=1),
            ]
        return cls(*map(np.array, zip(*nodes)))

    def leaves_of(
        self, points: np.ndarray, should_skip: Callable | None = None
    ) -> np.ndarray:
        """Return each point's leaf, taking the sibling wherever `should_skip(rows, nodes)`."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.left[nodes[rows]] > 0]):
            parents = nodes[rows]
            is_right = points[rows, self.axis[parents]] >= self.cut[parents]
            if should_skip:
                is_right ^= should_skip(rows, self.left[parents] + is_right)
            nodes[rows] = self.left[parents] + is_right
        return nodes


class BoundingBoxTree:
    """Tree splits with a bounding box and two epoch bounds per node.

    Values are given for the non-empty `leaves` and propagated upwards. `min_epoch` is the earliest
    epoch, and `ready_epoch` the earliest at which one leaf has enough points to answer a query.
    """

    def __init__(
        self, splits: Splits, leaves: np.ndarray, low, high, min_epoch, ready_epoch
    ):
        self._splits, num_nodes = splits, len(splits.left)
        self._low, self._high = (
            np.full((num_nodes, low.shape[1]), fill) for fill in (np.inf, -np.inf)
        )
        self._first, self._ready = np.full((2, num_nodes), np.inf)
        self._low[leaves], self._high[leaves] = low, high
        self._first[leaves], self._ready[leaves] = min_epoch, ready_epoch
        for node in np.flatnonzero(splits.left)[::-1]:
            children = slice(splits.left[node], splits.left[node] + 2)
            self._high[node] = self._high[children].max(axis=0)
            for bound in (self._low, self._first, self._ready):
                bound[node] = bound[children].min(axis=0)

    @classmethod
    def of_regions(
        cls, splits: Splits, num_dims: int, min_epoch: int
    ) -> BoundingBoxTree:
        """Build a tree whose boxes cover the full split regions, populated from `min_epoch` on."""
        low, high = (
            np.full((len(splits.left), num_dims), fill) for fill in (-np.inf, np.inf)
        )
        for node in np.flatnonzero(splits.left):
            left, axis = splits.left[node], splits.axis[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis] = low[left + 1, axis] = splits.cut[node]
        leaves = np.flatnonzero(splits.left == 0)
        return cls(splits, leaves, low[leaves], high[leaves], min_epoch, min_epoch)

    def homes(self, queries: np.ndarray, epochs: np.ndarray) -> np.ndarray:
        """Return each query's home leaf: a nearby leaf with enough earlier points, if any has."""
        return self._splits.leaves_of(
            queries, lambda rows, nodes: self._ready[nodes] >= epochs[rows]
        )

    def within(
        self, queries: np.ndarray, epochs: np.ndarray, limits: np.ndarray
    ) -> tuple:
        """Find the leaves that may contain an earlier point within each query's limit.

        Returns parallel arrays of query indices, leaf indices and squared query-to-box distances.
        """
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = []
        while len(rows) or not matches:
            coords = queries.take(rows, axis=0)
            closest = self._low.take(nodes, axis=0)
            np.maximum(closest, coords, out=closest)
            np.minimum(closest, self._high.take(nodes, axis=0), out=closest)
            box_dists = _squared_norms(np.subtract(coords, closest, out=closest))
            candidates = np.flatnonzero(
                (box_dists < limits[rows]) & (self._first[nodes] < epochs[rows])
            )
            left = self._splits.left[nodes[candidates]]
            leaf_idx = candidates[left == 0]
            internal_idx = np.flatnonzero(left)
            matches.append((rows[leaf_idx], nodes[leaf_idx], box_dists[leaf_idx]))
            rows = rows[candidates[internal_idx]]
            left = left[internal_idx]
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate([left, left + 1])
        return tuple(map(np.concatenate, zip(*matches)))


class NearestNeighbours:
    """Each query's top-k point indices (`rows`) and squared distances (`squares`), nearest first.

    An empty slot has row -1 and the query's limit as its distance.
    """

    def __init__(self, limits: np.ndarray, k: int):
        self.squares = np.repeat(limits[:, None], k, axis=1)
        self.rows = np.full(self.squares.shape, -1, np.int32)

    @property
    def limits(self) -> np.ndarray:
        """The squared distance a candidate must be below to enter each query's top k."""
        return self.squares[:, -1]

    def consider(
        self, query_ids: np.ndarray, sq_dists: np.ndarray, rows: np.ndarray
    ) -> None:
        """Merge previously unseen candidates into each query's top k. Ties keep the first seen."""
        k = self.rows.shape[1]
        unique_ids = np.unique(query_ids)
        query_ids = np.concatenate([np.repeat(unique_ids, k), query_ids])
        sq_dists = np.concatenate([self.squares[unique_ids].ravel(), sq_dists])
        rows = np.concatenate([self.rows[unique_ids].ravel(), rows])
        # Downcast the IDs because NumPy sorts small integer types in linear time.
        order = np.lexsort(
            (sq_dists, query_ids.astype(np.min_scalar_type(len(self.rows))))
        )
        top_k = order[
            np.searchsorted(query_ids[order], unique_ids)[:, None] + np.arange(k)
        ]
        self.squares[unique_ids], self.rows[unique_ids] = sq_dists[top_k], rows[top_k]


class EpochIndex:
    """In-memory index for exact search of the `k` nearest neighbours from earlier epochs.

    An early query may have few eligible points and would have to skip all the others. The index
    therefore builds tiers of trees over shrinking prefixes of the epoch-sorted points, and each
    query uses the smallest tier that contains all its eligible points.
    """

    def __init__(self, points: np.ndarray, epochs: np.ndarray, k: int):
        self._order = np.argsort(epochs, kind="stable")
        self._k = k
        self._points, self._epochs = points[self._order], epochs[self._order]

    def nearest(
        self,
        queries: np.ndarray,
        epochs: np.ndarray,
        limits: np.ndarray | None = None,
        refine: Callable | None = None,
    ) -> NearestNeighbours:
        """Find each query's nearest neighbours within its limit.

        If given, `refine(query_ids, limits)` returns the positions of the queries that need an
        exact search. The others get approximate neighbours from a single leaf, whose distances are
        upper bounds on the true ones.
        """
        result = NearestNeighbours(
            np.full(len(queries), np.inf) if limits is None else limits, self._k
        )
        num_eligible = np.searchsorted(self._epochs, epochs)
        while size := num_eligible.max(initial=0):
            tier = np.flatnonzero(
                num_eligible > (size // _TIER_RATIO if size > _LEAF_SIZE else 0)
            )
            num_eligible[tier] = 0
            tree = _PointTree(self._points[:size], self._epochs[:size], self._k)
            home_leaves = tree.boxes.homes(queries[tier], epochs[tier])
            order = np.argsort(home_leaves, kind="stable")
            original_ids = self._order[tree.order]
            for batch in np.split(
                order, range(_BATCH_QUERIES, len(tier), _BATCH_QUERIES)
            ):
                rows = tier[batch]
                search = _KnnSearch(
                    tree,
                    queries[rows],
                    epochs[rows],
                    home_leaves[batch],
                    result.limits[rows],
                )
                best = search.best
                search.widen(
                    refine(rows, best.limits) if refine else np.arange(len(rows))
                )
                result.squares[rows] = best.squares
                result.rows[rows] = np.where(best.rows < 0, -1, original_ids[best.rows])
        return result


class _PointTree:
    """A k-d tree with its points sorted by leaf and epoch; `order` is the sort permutation."""

    def __init__(self, points: np.ndarray, epochs: np.ndarray, k: int):
        splits = Splits.fit(points, max(_LEAF_SIZE, 4 * k))
        leaves = splits.leaves_of(points)
        self.order = np.lexsort((epochs, leaves))
        self.k = k
        self.points, self.epochs = points[self.order], epochs[self.order]
        self._bounds = np.searchsorted(
            leaves[self.order], np.arange(len(splits.left) + 1)
        )
        nonempty_leaves = np.flatnonzero(np.diff(self._bounds))
        starts = self._bounds[nonempty_leaves]
        stops = self._bounds[nonempty_leaves + 1]
        kth_epochs = self.epochs.take(starts + k - 1, mode="clip")
        box_bounds = (
            ufunc.reduceat(self.points, starts) for ufunc in (np.minimum, np.maximum)
        )
        ready_epochs = np.where(stops - starts >= k, kth_epochs, np.inf)
        self.boxes = BoundingBoxTree(
            splits, nonempty_leaves, *box_bounds, self.epochs[starts], ready_epochs
        )
        self.centre = np.median(self.points[starts], axis=0)
        centred = self.points - self.centre
        self.terms = np.column_stack(
            [-2 * centred, _squared_norms(centred) * (1 - _ROUNDING_TOLERANCE)]
        )

    def by_leaf(
        self, rows: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Group query `rows` by leaf and yield bounded batches with that leaf's slice of points."""
        order = np.argsort(
            leaves.astype(np.min_scalar_type(len(self._bounds))), kind="stable"
        )
        rows, leaves = rows[order], leaves[order]
        for begin, end in pairwise(
            np.flatnonzero(np.diff(leaves, prepend=-1, append=-1)).tolist()
        ):
            leaf_start, leaf_stop = self._bounds[leaves[begin] :][:2].tolist()
            batch_size = max(1, _BATCH_DISTANCES // (leaf_stop - leaf_start))
            for offset in range(begin, end, batch_size):
                yield rows[offset : min(offset + batch_size, end)], slice(
                    leaf_start, leaf_stop
                )


class _KnnSearch:
    """A k-NN tree traversal for a batch of queries, starting from their `home_leaves`.

    A matrix product prefilters each leaf's points, and exact distances are computed only for the
    remaining candidates.
    """

    def __init__(
        self, tree: _PointTree, queries: np.ndarray, epochs, home_leaves, limits
    ):
        self._tree = tree
        self._queries = queries
        self._epochs = epochs
        self._homes = home_leaves
        centred = queries - tree.centre
        self._terms = np.column_stack([centred, np.ones(len(queries))])
        self._norms = _squared_norms(centred)
        self.best = NearestNeighbours(limits, tree.k)
        self._visit(np.arange(len(queries)), home_leaves)

    def widen(self, query_ids: np.ndarray) -> None:
        """Search all remaining leaves that could contain closer neighbours for these queries."""
        limits = self.best.limits[query_ids]
        rows, leaves, box_dists = self._tree.boxes.within(
            self._queries[query_ids], self._epochs[query_ids], limits
        )
        is_close = box_dists < limits[rows] * _CLOSE_LEAVES
        rows = query_ids[rows]
        is_unvisited = leaves != self._homes[rows]
        for phase_mask in (is_close, ~is_close):
            should_visit = (
                phase_mask & is_unvisited & (box_dists < self.best.limits[rows])
            )
            self._visit(rows[should_visit], leaves[should_visit])

    def _visit(self, rows: np.ndarray, leaves: np.ndarray) -> None:
        tree = self._tree
        k = self._tree.k
        candidates = []
        num_candidates = 0
        thresholds = self.best.limits * (1 + _ROUNDING_TOLERANCE) - self._norms * (
            1 - _ROUNDING_TOLERANCE
        )
        for query_ids, leaf_slice in tree.by_leaf(rows, leaves):
            scores = self._terms.take(query_ids, axis=0) @ tree.terms[leaf_slice].T
            mask = scores <= thresholds[query_ids, None]
            leaf_size = scores.shape[1]
            mask &= tree.epochs[leaf_slice] < self._epochs[query_ids, None]
            if leaf_size > k and np.count_nonzero(mask) > 2 * k * len(query_ids):
                kth_score = np.partition(np.where(mask, scores, np.inf), k - 1, axis=1)[
                    :, k - 1
                ]
                margin = (
                    8
                    * _ROUNDING_TOLERANCE
                    * (np.abs(kth_score) + 2 * self._norms[query_ids])
                )
                mask &= scores <= (kth_score + margin)[:, None]
            query_idx, point_idx = np.divmod(np.flatnonzero(mask), leaf_size)
            candidates.append((query_ids[query_idx], point_idx + leaf_slice.start))
            num_candidates += len(point_idx)
            if num_candidates > _BATCH_DISTANCES:
                self._measure(candidates)
                candidates, num_candidates = [], 0
        if num_candidates:
            self._measure(candidates)

    def _measure(self, candidates: list[tuple[np.ndarray, np.ndarray]]) -> None:
        query_ids, point_ids = map(np.concatenate, zip(*candidates))
        deltas = self._queries.take(query_ids, axis=0) - self._tree.points.take(
            point_ids, axis=0
        )
        sq_dists = _squared_norms(deltas)
        is_closer = sq_dists < self.best.limits[query_ids]
        self.best.consider(
            query_ids[is_closer], sq_dists[is_closer], point_ids[is_closer]
        )


def run_positions(values: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run of equal `values` (sorted and non-negative)."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
