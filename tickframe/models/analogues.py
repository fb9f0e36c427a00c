"""Analogue (k-nearest-neighbour) forecasting from similar market states on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    lit,
    size,
    try_divide,
    unix_date,
)

from tickframe.futures.features import move_name
from tickframe.markets import PAST_OFFSETS_MS
from tickframe.models.moves import BASIS_POINTS, HORIZON_MS
from tickframe.operators.neighbours import find_prior_neighbours


def find_nearest_past_states(
    moves: DataFrame, num_neighbours: int = 5, **search_options
) -> DataFrame:
    """Find the nearest same-product neighbours of each long-dataset row with all six past moves.

    Distance is Euclidean over those moves in basis points, and only earlier days are searched.
    `predicted` is the neighbours' mean move over the next minute, and `actual` is the row's own.
    The search is exact; `search_options` are passed to `find_prior_neighbours`.
    """
    feature_cols = [move_name(offset) for offset in PAST_OFFSETS_MS]
    states = moves.dropna(subset=feature_cols).select(
        "file_date",
        "ts",
        "product",
        unix_date("file_date").alias("day"),
        *((col(name) * BASIS_POINTS).alias(name) for name in feature_cols),
        (col(move_name(HORIZON_MS)) * BASIS_POINTS).alias("actual"),
    )
    payload_cols = ["file_date", "ts", "actual"]
    matched = find_prior_neighbours(
        states,
        "product",
        "day",
        feature_cols,
        payload_cols,
        num_neighbours,
        **search_options,
    )
    outcomes = array_compact("nearest.actual")
    total = aggregate(outcomes, lit(0.0), lambda acc, x: acc + x)
    return matched.select(
        "file_date",
        "ts",
        "product",
        size("nearest").alias("neighbours"),
        col("nearest.file_date").alias("neighbour_dates"),
        col("nearest.ts").alias("neighbour_times"),
        col("nearest.distance").alias("distances"),
        "actual",
        try_divide(total, size(outcomes)).alias("predicted"),
    )
