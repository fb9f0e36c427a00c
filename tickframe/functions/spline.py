"""Natural cubic splines over array columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickframe.functions.columns import ColumnLike


def natural_spline(
    knots: ColumnLike, values: ColumnLike, grid: Sequence[float], min_knots: int = 2
) -> Column:
    """Fit a spline through each row's points and evaluate it on `grid`, with flat extrapolation.

    `knots` must be strictly ascending. Rows with fewer than `min_knots` knots yield null.
    """
    points = np.asarray(grid, dtype=float)

    def evaluate(x: pa.Array, y: pa.Array) -> pa.Array:
        sizes = x.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        flat_x = x.flatten().to_numpy()
        flat_y = y.flatten().to_numpy()
        curves = np.zeros((len(sizes), len(points)))
        for size in np.unique(sizes[sizes >= min_knots]):
            rows = np.flatnonzero(sizes == size)
            indices = starts[rows, None] + np.arange(size)
            curves[rows] = _interpolate(flat_x[indices], flat_y[indices], points)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * len(points)
        return pa.ListArray.from_arrays(
            offsets, curves.ravel(), mask=pa.array(sizes < min_knots)
        )

    # Mark the UDF nondeterministic so a filter on the result doesn't evaluate it twice per row.
    return arrow_udf(evaluate, "array<double>").asNondeterministic()(knots, values)


def _interpolate(x: np.ndarray, y: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Evaluate one spline per row of `x` and `y`."""
    d2y = _second_derivatives(x, y)
    clipped = np.clip(points, x[:, :1], x[:, -1:])
    left = (
        np.minimum((x[:, None, :] <= clipped[:, :, None]).sum(axis=2), x.shape[1] - 1)
        - 1
    )
    row = np.arange(len(x))[:, None]
    width = x[row, left + 1] - x[row, left]
    w_right = (clipped - x[row, left]) / width
    w_left = 1 - w_right
    curvature = (w_left**3 - w_left) * d2y[row, left] + (
        w_right**3 - w_right
    ) * d2y[row, left + 1]
    return w_left * y[row, left] + w_right * y[row, left + 1] + curvature * width**2 / 6


def _second_derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve every row's tridiagonal system at once, by elimination and back substitution."""
    width = np.diff(x)
    diagonal = 2 * (width[:, :-1] + width[:, 1:])
    rhs = 6 * np.diff(np.diff(y) / width)
    interior = range(diagonal.shape[1])
    for i in interior[1:]:
        factor = width[:, i] / diagonal[:, i - 1]
        diagonal[:, i] -= factor * width[:, i]
        rhs[:, i] -= factor * rhs[:, i - 1]
    d2y = np.zeros_like(x)
    for i in reversed(interior):
        d2y[:, i + 1] = (rhs[:, i] - width[:, i + 1] * d2y[:, i + 2]) / diagonal[:, i]
    return d2y
