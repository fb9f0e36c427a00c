"""Piecewise-constant segmentation (change point detection), as a column expression.

Dynamic programming finds the minimum-cost segmentation. Start positions that can no longer be
optimal are pruned (PELT; Killick, Fearnhead and Eckley, 2012), which does not affect the result.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickframe.functions.columns import ColumnLike

_TIE_TOLERANCE = 1e-9
_SEGMENT_FIELDS = {
    "start": pa.int32(),
    "size": pa.int32(),
    "level": pa.float64(),
    "cost": pa.float64(),
}
_SEGMENTS_TYPE = pa.list_(pa.struct(_SEGMENT_FIELDS))


def fit_constant_segments(values: ColumnLike, penalty: float) -> Column:
    """Split an array of doubles into segments with `start` (0-based), `size`, `level` and `cost`.

    A segment's cost is `penalty` plus the sum of squared deviations from its mean. Total cost is
    minimised; near ties are broken by the longest last segment, then the one before it, and so on.
    """

    def summarise_segments(series: np.ndarray) -> list[tuple]:
        parts = (
            (start, series[start:stop])
            for start, stop in pairwise(_find_segment_bounds(series, penalty))
        )
        return [
            (offset, len(part), part.mean(), penalty + len(part) * part.var())
            for offset, part in parts
        ]

    def segment(batch: pa.Array) -> pa.Array:
        return pa.array(
            [summarise_segments(series.values.to_numpy()) for series in batch],
            _SEGMENTS_TYPE,
        )

    return arrow_udf(segment, from_arrow_type(_SEGMENTS_TYPE))(values)


def _find_segment_bounds(series: np.ndarray, penalty: float) -> list[int]:
    """Return the minimum-cost segment boundaries, from 0 to the length of the series."""
    centred = np.append(0, series - series.sum() / max(len(series), 1))
    cum_sums = np.cumsum(centred)
    cum_squares = np.cumsum(centred**2)
    min_cost = np.zeros(len(centred))
    last_start = np.zeros(len(centred), int)
    starts = np.array([0])
    for stop in range(1, len(centred)):
        explained = (cum_sums[stop] - cum_sums[starts]) ** 2 / (stop - starts)
        costs = min_cost[starts] + cum_squares[stop] - cum_squares[starts] - explained
        best = costs.min()
        min_cost[stop], last_start[stop] = (
            best + penalty,
            starts[np.argmax(costs <= best + _TIE_TOLERANCE)],
        )
        starts = np.append(starts[costs <= min_cost[stop] + 2 * _TIE_TOLERANCE], stop)
    bounds = [len(series)]
    while bounds[-1]:
        bounds.append(int(last_start[bounds[-1]]))
    return bounds[::-1]
