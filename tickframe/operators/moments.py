"""Second moments of many columns in one pass.

Using built-in functions would take a separate aggregate for each of thousands of column pairs.
Instead, each task reduces its Arrow batches with matrix products, and Spark merges the small
partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first

from tickframe.functions.columns import ColumnLike
from tickframe.operators.batches import as_matrix

_STATISTICS = ("count", "mean_x", "mean_y", "xx", "yy", "xy")


def pairwise_moments(df: DataFrame, left: ColumnLike, right: ColumnLike) -> DataFrame:
    """Compute pairwise-complete moments between the elements of the arrays `left` and `right`.

    Returns one row per pair with at least one complete observation: the array indices `x` and `y`,
    `count`, `mean_x`, `mean_y` and the centred sums of products `xx`, `yy` and `xy`. The sums are
    centred at every step, so floating-point cancellation adds no variance to a constant element.
    """
    schema = ", ".join(
        ["x bigint", "y bigint", *(f"{name} double" for name in _STATISTICS)]
    )
    partials_df = (
        df.select(left, right)
        .toDF("left", "right")
        .mapInArrow(_aggregate_partition, schema)
    )

    count = col("count")
    window = Window.partitionBy("x", "y")
    pooled_means = {
        f"pooled_{side}": F.sum(count * col(f"mean_{side}")).over(window)
        / F.sum(count).over(window)
        for side in "xy"
    }
    deltas = {side: col(f"mean_{side}") - col(f"pooled_{side}") for side in "xy"}
    return (
        partials_df.withColumns(pooled_means)
        .groupBy("x", "y")
        .agg(
            F.sum(count).cast("bigint").alias("count"),
            first("pooled_x").alias("mean_x"),
            first("pooled_y").alias("mean_y"),
            *(
                F.sum(col(a + b) + count * deltas[a] * deltas[b]).alias(a + b)
                for a, b in ("xx", "yy", "xy")
            ),
        )
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA result with one unit vector per row of `vectors`, sorted by descending variance."""

    count: int
    mean: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def varies(self) -> bool:
        """Whether the data varies by more than floating-point error."""
        return self.total_variance > 1e-24 * float(self.mean @ self.mean)


def principal_components(
    df: DataFrame, vector_col: str, num_dims: int, k: int
) -> PrincipalComponents:
    """Compute the top `k` principal components of arrays of `num_dims` doubles.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    scatter = np.zeros((num_dims, num_dims))
    mean = np.zeros(num_dims)
    count = 0
    for row in pairwise_moments(df, vector_col, vector_col).collect():
        scatter[row.x, row.y], mean[row.x], count = row.xy, row.mean_x, row["count"]
    covariance = scatter / max(count - 1, 1)
    variances, vectors = np.linalg.eigh(covariance)
    vectors = vectors.T[::-1][:k]
    top_loadings = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return PrincipalComponents(
        count,
        mean,
        vectors * np.sign(top_loadings),
        variances[::-1][:k],
        float(covariance.trace()),
    )


def _aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stats = None
    for batch in batches:
        x, y = map(as_matrix, batch.columns)
        if stats is None:
            stats = np.zeros((len(_STATISTICS), x.shape[1], y.shape[1]))
        _update_moments(stats, x, y)
    if stats is not None:
        x, y = np.nonzero(stats[0])
        yield pa.record_batch([x, y, *stats[:, x, y]], names=["x", "y", *_STATISTICS])


def _update_moments(stats: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Add a batch to the running statistics in place, grouping its rows by null pattern."""
    not_null = ~np.isnan(np.hstack([x, y]))
    patterns = np.packbits(not_null, axis=1)
    order = np.lexsort(patterns.T)
    boundaries = np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
    for rows in np.split(order, boundaries):
        x_mask, y_mask = np.split(not_null[rows[0]], [x.shape[1]])
        pair_idx = (slice(None), *np.ix_(x_mask, y_mask))
        stats[pair_idx] = _merged(
            stats[pair_idx], x[np.ix_(rows, x_mask)], y[np.ix_(rows, y_mask)]
        )


def _merged(stats: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Apply the pairwise update of Chan, Golub and LeVeque (1979) for rows without nulls."""
    count, mean_x, mean_y, xx, yy, xy = stats
    delta_x = x.mean(axis=0)[:, None] - mean_x
    delta_y = y.mean(axis=0) - mean_y
    x, y = x - x.mean(axis=0), y - y.mean(axis=0)
    batch_weight = len(x) / (count + len(x))
    return [
        count + len(x),
        mean_x + batch_weight * delta_x,
        mean_y + batch_weight * delta_y,
        xx + (x * x).sum(axis=0)[:, None] + count * batch_weight * delta_x * delta_x,
        yy + (y * y).sum(axis=0) + count * batch_weight * delta_y * delta_y,
        xy + x.T @ y + count * batch_weight * delta_x * delta_y,
    ]
