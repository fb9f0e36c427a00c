"""Rolling means over a trailing time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_micros,
)

_SPANS_PER_TILE = 8


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    span_us: int,
    output_col: str,
) -> DataFrame:
    """Add the per-group mean of `value_col` over the trailing `span_us` microseconds, inclusive.

    Each group is partitioned into time buckets that overlap the end of the previous bucket. The
    mean uses a difference of cumulative sums, as a sliding frame would be re-aggregated per row.
    """
    bucket_width = span_us * _SPANS_PER_TILE
    time_us = col("_at")
    home_bucket, last_bucket = (
        t - pmod(t, lit(bucket_width)) for t in (time_us, time_us + span_us)
    )
    window = Window.partitionBy(*keys, "_tile").orderBy(time_us)
    cumulative = window.rangeBetween(Window.unboundedPreceding, 0)
    expired = window.rangeBetween(Window.unboundedPreceding, -span_us - 1)
    total = F.sum(value_col).over(cumulative) - coalesce(
        F.sum(value_col).over(expired), lit(0)
    )
    count = F.count(value_col).over(cumulative) - F.count(value_col).over(expired)
    return (
        df.withColumn("_at", unix_micros(time_col))
        .withColumn(
            "_tile", explode(sequence(home_bucket, last_bucket, lit(bucket_width)))
        )
        .withColumn(output_col, try_divide(total, count))
        .filter(col("_tile") == home_bucket)
        .drop("_at", "_tile")
    )
