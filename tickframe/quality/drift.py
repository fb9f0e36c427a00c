"""Estimation of the recorder's clock offset and drift relative to the exchange.

Queueing can only increase a tick's delay. The lower bound of the delays is therefore the network
latency plus the clock offset, and its slope over the day is the clock drift.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from tickframe.functions.clock import HOUR, MILLISECOND
from tickframe.operators.hulls import fit_lower_bound_line
from tickframe.quality.audit import feed_delay


def clock_drift(ticks: DataFrame, max_delay: int = HOUR) -> DataFrame:
    """Estimate the initial clock offset, drift and mean excess delay per market and day.

    Exchange timestamps more than `max_delay` microseconds from receive time are excluded as invalid.
    """
    points = (
        ticks.withColumn("y", feed_delay())
        .filter(F.abs("y") <= max_delay)
        .withColumn("x", unix_micros("local_time") - col("y"))
    )
    return fit_lower_bound_line(points, ["market", "file_date"]).select(
        "market",
        "file_date",
        col("count").alias("ticks"),
        timestamp_micros("origin").alias("start_time"),
        (col("intercept") / MILLISECOND).alias("offset_ms"),
        (col("slope") * (HOUR / MILLISECOND)).alias("drift_ms_per_hour"),
        (col("mean_excess") / MILLISECOND).alias("mean_excess_ms"),
    )


def rollover_tolerance(drift: DataFrame, margin: float = 10.0) -> int:
    """Estimate a panel `rollover_tolerance` that covers the opening ticks of the given days.

    Returns the maximum daily value of offset + `margin` * mean excess delay, in microseconds. At
    most 1/`margin` of the ticks can be that far above the lower bound.
    """
    [tolerance_ms] = drift.agg(
        F.max(col("offset_ms") + margin * col("mean_excess_ms"))
    ).first()
    return max(0, math.ceil((tolerance_ms or 0) * MILLISECOND))
