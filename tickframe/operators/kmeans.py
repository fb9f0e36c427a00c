"""Reproducible k-means for a small number of standardised feature columns.

K-means needs restarts to be reliable, but each would cost many passes over the full table. They run
on a weighted grid summary instead, and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
)

from tickframe.functions.columns import clamp

log = logging.getLogger(__name__)

_MAX_CELLS = 120_000
_CELLS_PER_UNIT = 8
_RESTARTS = 12
_MAX_ITERATIONS = 100
_CONVERGENCE_FRACTION = 0.995


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the `centres` used to assign rows, and the resulting cluster `means`."""

    centres: np.ndarray
    means: np.ndarray
    converged: bool = True


@dataclass(frozen=True)
class _IterationResult:
    """The result of one iteration of Lloyd's algorithm.

    `settled_share` is the fraction of rows whose assignment did not change. `spare_point` is a
    candidate centroid for an additional cluster, or None if every cluster has one distinct point.
    """

    clustering: Clustering
    settled_share: float
    spare_point: np.ndarray | None


def nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row."""
    if not len(centroids):
        return lit(None).cast("int")
    distances = array(*(_squared_distance(columns, centroid) for centroid in centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def kmeans(
    df: DataFrame, columns: Sequence[str], k: int, max_steps: int = _MAX_ITERATIONS
) -> Clustering:
    """Fit `k` non-empty clusters, or one per distinct point if there are fewer than `k`.

    If the fit has not converged after `max_steps`, log a warning and set `converged` to False.
    """
    centroids = _init_centroids_from_grid(df, columns, k)
    if not len(centroids):
        return Clustering(centroids, centroids)
    result = _run_kmeans_iteration(df, columns, centroids, centroids)
    for _ in range(max_steps):
        centroids = result.clustering.means
        needs_centroid = len(centroids) < k and result.spare_point is not None
        if needs_centroid:
            centroids = np.vstack([centroids, result.spare_point])
        next_result = _run_kmeans_iteration(
            df, columns, centroids, result.clustering.centres
        )
        if next_result.settled_share >= _CONVERGENCE_FRACTION and not needs_centroid:
            return result.clustering
        result = next_result
    log.warning("k-means has not settled after %d steps", max_steps)
    return replace(result.clustering, converged=False)


def _run_kmeans_iteration(
    df: DataFrame,
    columns: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> _IterationResult:
    max_point_exprs = (
        array(*(max_by(name, axis) for name in columns)) for axis in columns
    )
    stats_df = (
        df.withColumn("cluster", nearest_centroid(columns, centroids))
        .groupBy("cluster")
        .agg(
            count("*"),
            count_if(col("cluster") == nearest_centroid(columns, prev_centroids)),
            array(*map(avg, columns)),
            array(*(F.max(name) - F.min(name) for name in columns)),
            array(*max_point_exprs),
        )
    )
    cluster_ids, sizes, num_unchanged, means, ranges, max_points = map(
        np.array, zip(*sorted(stats_df.collect()))
    )
    widest_idx = np.unravel_index(ranges.argmax(), ranges.shape)
    candidate = max_points[widest_idx] if ranges[widest_idx] > 0 else None
    return _IterationResult(
        Clustering(centroids[cluster_ids], means),
        num_unchanged.sum() / sizes.sum(),
        candidate,
    )


def _init_centroids_from_grid(
    df: DataFrame, columns: Sequence[str], k: int
) -> np.ndarray:
    """Return the best centroids from several k-means++ runs on a weighted grid of bounded size."""
    max_bin = (int(_MAX_CELLS ** (1 / len(columns))) - 1) // 2
    bins = [
        clamp(floor(asinh(name) * _CELLS_PER_UNIT), -max_bin, max_bin)
        for name in columns
    ]
    cell_stats = df.groupBy(*bins).agg(count("*"), *map(avg, columns)).collect()
    cells = np.array(sorted(cell_stats)).reshape(-1, 2 * len(columns) + 1)
    weights = cells[:, len(columns)]
    points = cells[:, len(columns) + 1 :]
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)
    initialisations = (
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(_RESTARTS)
    )
    runs = (_run_lloyd(points, weights, init) for init in initialisations)
    best = min(
        runs,
        key=lambda centroids: weights
        @ _pairwise_squared_distances(points, centroids).min(axis=1),
    )
    return best[np.lexsort(best.T[::-1])]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    for _ in range(k):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _pairwise_squared_distances(
            points, points[indices]
        ).min(axis=1)
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        membership = (
            np.eye(len(centroids))[
                _pairwise_squared_distances(points, centroids).argmin(axis=1)
            ].T
            * weights
        )
        membership = membership[membership.any(axis=1)]
        prev_centroids = centroids
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def _squared_distance(columns: Sequence[str], centroid: np.ndarray) -> Column:
    deltas = [
        col(name) - coordinate for name, coordinate in zip(columns, centroid.tolist())
    ]
    return sum(delta * delta for delta in deltas)
