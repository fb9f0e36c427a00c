"""Lower convex hulls and tightest lower-bound lines for integer points.

The hull of a union equals the hull of the partial hulls. Each task therefore reduces its partition
to a few hull vertices and only those are shuffled, so groups can be any size. Vertices are selected
with exact integer arithmetic, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lead, least, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

_NO_POINTS = np.empty((2, 0), np.int64)


def lower_hull(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the vertices of each group's lower hull. `x` and `y` must be non-null long columns."""
    points_df = points_df.select(*by, "x", "y")
    schema = to_arrow_schema(points_df.schema)

    def compute_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hulls: dict[tuple, np.ndarray] = {}
        for batch in batches:
            grouped = pa.table(batch).group_by(list(by), use_threads=False)
            groups = grouped.aggregate([("x", "list"), ("y", "list")])
            for *key, xs, ys in zip(
                *(groups[name] for name in (*by, "x_list", "y_list"))
            ):
                key = tuple(value.as_py() for value in key)
                new_points = np.stack([xs.values.to_numpy(), ys.values.to_numpy()])
                hulls[key] = _lower_hull_vertices(
                    np.hstack([hulls.get(key, _NO_POINTS), new_points])
                )
        for key, (xs, ys) in hulls.items():
            yield pa.record_batch(
                [*([value] * len(xs) for value in key), xs, ys], schema=schema
            )

    partial_hulls_df = points_df.mapInArrow(compute_hulls, points_df.schema)
    return partial_hulls_df.repartition(*by).mapInArrow(compute_hulls, points_df.schema)


def fit_lower_bound_line(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit the line on or below all points of each group that minimises their mean residual.

    Returns the point `count`, the minimum x as `origin`, the line's `intercept` at that origin, its
    `slope`, and the mean residual as `mean_excess`. The line is the hull edge that spans the mean
    of x (Moon, Skelly and Towsley, 1999). If the mean falls exactly on a vertex, the feasible slope
    closest to 0 is used. The `by` columns must not be null.
    """
    window = Window.partitionBy(*by).orderBy("x")
    x = col("x")
    y = col("y")
    count = col("count")

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    def slope_to(offset: int) -> Column:
        return (lead(y, offset).over(window) - y) / (lead(x, offset).over(window) - x)

    totals_df = points_df.groupBy(*by).agg(
        F.count("*").alias("count"),
        F.sum(to_decimal(x)).alias("xs"),
        F.sum(to_decimal(y)).alias("ys"),
    )
    edge_cols = {
        "origin": first(x).over(window),
        "left": slope_to(-1),
        "right": slope_to(1),
    }
    delta_cols = {
        "dx": col("xs") - to_decimal(count) * x,
        "dy": col("ys") - to_decimal(count) * y,
    }
    flattest_slope = least(greatest(lit(0.0), "left"), "right")
    residual_sum = col("dy").cast("double") - col("slope") * col("dx").cast("double")
    return (
        lower_hull(points_df, by)
        .join(totals_df, list(by))
        .withColumns(edge_cols | delta_cols)
        .withColumn("next_dx", lead("dx", default=-1).over(window))
        .where("dx >= 0 AND next_dx < 0")
        .withColumn(
            "slope", when(col("dx") == 0, flattest_slope).otherwise(col("right"))
        )
        .select(
            *by,
            count,
            "origin",
            (y - col("slope") * (x - col("origin"))).alias("intercept"),
            "slope",
            (residual_sum / count).alias("mean_excess"),
        )
    )


def _lower_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Run Andrew's monotone chain on the points whose y is a strict prefix or suffix minimum."""
    points = points[:, np.lexsort(points[::-1])]
    points = points[:, np.append(True, points[0, 1:] > points[0, :-1])]

    def is_prefix_min(ys: np.ndarray) -> np.ndarray:
        return np.append(True, ys[1:] < np.minimum.accumulate(ys)[:-1])

    chain: list[list[int]] = []
    for x, y in points[
        :, is_prefix_min(points[1]) | is_prefix_min(points[1, ::-1])[::-1]
    ].T.tolist():
        while len(chain) > 1:
            (x0, y0), (x1, y1) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append([x, y])
    return np.array(chain, np.int64).T
