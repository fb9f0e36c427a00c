"""Least-squares projection onto non-increasing convex curves, as a column expression.

The minimum-norm adjustment that satisfies linear inequality constraints reduces to one non-negative
least-squares (NNLS) problem (Lawson and Hanson, 1974, chapter 23). The active-set method is exact
and takes about one iteration per binding constraint, or none if the curve is already feasible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickframe.functions.columns import ColumnLike

# Constraint violations up to this size, relative to the curve, are treated as rounding error.
_TOLERANCE = 1e-13


def nearest_convex_curve(xs: ColumnLike, ys: ColumnLike) -> Column:
    """Return the least-squares convex fit to `ys` over ascending `xs`.

    The fitted values are non-negative, and all slopes are between -1 and 0.
    """

    def project(xs_batch: pa.Array, ys_batch: pa.Array) -> pa.Array:
        curves = (
            (x.values.to_numpy(), y.values.to_numpy())
            for x, y in zip(xs_batch, ys_batch)
        )
        return pa.array([_project(*curve) for curve in curves], pa.list_(pa.float64()))

    return arrow_udf(project, "array<double>")(xs, ys)


def _project(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    # Slopes must be non-decreasing, with boundary slopes of -1 on the left and 0 on the right.
    identity = np.eye(len(xs))
    slopes = np.diff(identity, axis=0) / np.diff(xs)[:, None]
    constraints = np.vstack(
        [np.diff(slopes, axis=0, prepend=0, append=0), identity[-1]]
    )
    violations = -(constraints @ ys)
    violations[0] -= 1

    # The zero curve satisfies all constraints, so the scaled adjustment has a norm of at most 1.
    scale = np.linalg.norm(ys) or 1.0
    matrix = np.vstack([constraints.T, violations / scale])
    matrix /= np.linalg.norm(matrix, axis=0)
    target = np.eye(len(matrix))[-1]
    residual = matrix @ _solve_nnls(matrix, target) - target
    return np.maximum(ys - scale * residual[:-1] / residual[-1], 0)


def _solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a non-negative least-squares problem with the active-set method.

    Each iteration reduces the residual, so a free set can only repeat due to rounding error.
    """
    weights = np.zeros(matrix.shape[1])
    visited = set()
    while (free := weights > 0).tobytes() not in visited:
        visited.add(free.tobytes())
        neg_gradient = np.where(free, 0, matrix.T @ (target - matrix @ weights))
        if neg_gradient.max() <= _TOLERANCE:
            break
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(weights)
            candidate[free] = np.linalg.lstsq(matrix[:, free], target)[0]
            negative = np.flatnonzero(candidate < 0)
            if not len(negative):
                break
            step_sizes = weights[negative] / (weights[negative] - candidate[negative])
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            free[negative[step_sizes.argmin()]] = False
        weights = candidate
    return weights
