"""Realised variance at several sampling rates, to separate volatility from microstructure noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    log,
    struct,
    try_divide,
)

from tickframe.futures.contracts import CONTRACT_DAY_KEY, get_priced_ticks
from tickframe.operators.halos import with_bounded_window_columns

LAGS = (1, 2, 5, 10, 20, 50)

_BASIS_POINTS = 10_000


def volatility_signature(
    ticks: DataFrame, specs: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute each contract's daily realised variance at a one-tick lag and at each of `lags`.

    `variance` is in squared basis points, averaged over all subsamples with stride `lag_ticks`, so
    every tick is used. Noise inflates it at short lags; `two_scale_variance` corrects this bias
    (Zhang, Mykland and Ait-Sahalia, 2005) and can be negative on days with few ticks. Lags that
    are too long for the contract's daily tick count produce no row.
    """
    lags = sorted({1, *lags})
    if lags[0] < 1:
        raise ValueError("a lag must be at least one tick")

    def build_return_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"r{lag}": col("level") - F.lag("level", lag).over(window) for lag in lags
        }

    def aggregate_returns(lag: int) -> Column:
        log_return = col(f"r{lag}")
        return struct(
            lit(lag).alias("lag_ticks"),
            count(log_return).alias("returns"),
            (F.sum(log_return * log_return) / lag).alias("variance"),
        )

    order_cols = ["local_time", "seq"]
    log_price = (log("wmid") * _BASIS_POINTS).alias("level")
    series = get_priced_ticks(ticks, specs).select(
        *CONTRACT_DAY_KEY, *order_cols, log_price
    )
    sample_ratio = col("returns") / col("lag_ticks") / col("finest.returns")
    two_scale_variance = try_divide(
        col("variance") - sample_ratio * col("finest.variance"), 1 - sample_ratio
    )
    return (
        with_bounded_window_columns(
            series, CONTRACT_DAY_KEY, order_cols, lags[-1], build_return_columns
        )
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            aggregate_returns(1).alias("finest"),
            array(*map(aggregate_returns, lags)).alias("scales"),
        )
        .select(*CONTRACT_DAY_KEY, "finest", inline("scales"))
        .filter(col("returns") > 0)
        .withColumn("two_scale_variance", two_scale_variance)
        .drop("finest")
    )
