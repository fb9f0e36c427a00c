"""Block bootstrap confidence intervals for the mean of values that are correlated within blocks.

This is a Poisson bootstrap: each resample assigns every block an independent Poisson(1) weight. The
weights are seeded by the block's hash, so they are consistent across groups and tasks. The input is
read once and aggregated to a sum and a count per block; rows are never replicated per resample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.operators.batches import as_numpy

_MAX_CACHED_WEIGHTS = 1 << 26


def bootstrap_means(
    df: DataFrame,
    by: Sequence[str],
    block_col: str,
    value_col: str,
    confidence: float = 0.95,
    resamples: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return `blocks`, `count`, `mean` and the confidence bounds `low` and `high` for each group.

    Rows with a null `value_col` are dropped, and resamples that give a group zero weight are
    discarded. A group's block totals are collected into one row, so blocks should be coarse, such
    as days; each may contain any number of rows.
    """
    if not 0 < confidence < 1 or resamples < 100:
        raise ValueError(
            "the confidence must lie between 0 and 1, and needs 100 resamples or more"
        )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_bounds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_MAX_CACHED_WEIGHTS // resamples)
        def draw_weights(block_hash: int) -> np.ndarray:
            return (
                np.random.default_rng(block_hash % 2**64)
                .poisson(1, resamples)
                .astype(np.uint8)
            )

        def compute_ci(blocks: pa.StructArray) -> np.ndarray:
            hashes, sums, counts = map(as_numpy, blocks.flatten())
            totals, sizes = np.stack([sums, counts]) @ np.stack(
                [*map(draw_weights, hashes.tolist())]
            )
            return np.quantile(
                totals[sizes > 0] / sizes[sizes > 0], quantiles, method="inverted_cdf"
            )

        for batch in batches:
            yield pa.array(
                [compute_ci(group.values) for group in batch], pa.list_(pa.float64())
            )

    block_totals = struct(xxhash64(block_col, lit(seed)), "sum", "count")
    return (
        df.dropna(subset=value_col)
        .groupBy(*by, block_col)
        .agg(
            F.sum(col(value_col).cast("double")).alias("sum"), count("*").alias("count")
        )
        .groupBy(*by)
        .agg(
            count("*").alias("blocks"),
            F.sum("count").alias("count"),
            (F.sum("sum") / F.sum("count")).alias("mean"),
            sort_array(collect_list(block_totals)).alias("_totals"),
        )
        .withColumn("_bounds", arrow_udf(compute_bounds, "array<double>")("_totals"))
        .withColumns({"low": col("_bounds")[0], "high": col("_bounds")[1]})
        .drop("_totals", "_bounds")
    )
