"""Exact medians for groups that may not fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from tickframe.operators.scan import scan, total
from tickframe.workspace import materialize_lookup, materialize


def describe(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `count`, `mean`, exact `median` and sample `stddev`, ignoring nulls.

    Spark's built-in `median` holds all of a group's distinct values in one buffer. This builds a
    histogram instead and finds the middle ranks from its cumulative counts. Groups with only null
    values still produce a row. The `by` columns must not be null.
    """
    value = col(value_col)
    frequency = col("_copies")
    count = col("count")
    histogram_df = materialize(
        df.groupBy(*by, value_col).agg(F.count(value_col).alias("_copies"))
    )
    group_stats_df = materialize(
        histogram_df.groupBy(*by).agg(
            F.sum(frequency).alias("count"),
            try_divide(F.sum(frequency * value), F.sum(frequency)).alias("mean"),
        )
    )
    ranked = scan(histogram_df.filter(value.isNotNull()), by, [value_col]).running(
        _rank=total(frequency)
    )
    lower_median = F.min(when(2 * col("_rank") >= count, value))
    upper_median = F.min(when(2 * col("_rank") > count, value))
    sum_of_squares = F.sum(frequency * (value - col("mean")) ** 2)
    median_stddev_df = (
        ranked.rows.join(materialize_lookup(group_stats_df), list(by))
        .groupBy(*by)
        .agg(
            ((lower_median + upper_median) / 2).alias("median"),
            sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("stddev"),
        )
    )
    return group_stats_df.join(median_stddev_df, list(by), "left")
