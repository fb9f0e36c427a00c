"""Gap-based sessionization of time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag

from tickframe.functions.clock import elapsed_micros, floor_time
from tickframe.operators.blocks import GroupStats
from tickframe.workspace import materialize_lookup


def sessionize(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    max_gap: int,
    *,
    end_time: str | None = None,
    name: str = "session",
    within: GroupStats | None = None,
) -> DataFrame:
    """Assign 0-based session IDs per group, splitting at gaps above `max_gap` microseconds.

    No such gap fits inside a time bucket of that length, so only the first and last timestamps of
    each bucket are sorted, and groups may have any size. For a row that aggregates several events
    within one bucket, `end_time` names the column with the last timestamp.

    `df` is read twice, so materialize it if it is expensive. If `within` shows that the enclosing
    groups are small, the rows are sorted directly instead.
    """
    if within and not within.large:
        return _assign_session_ids(df, by, time, end_time or time, max_gap, name)
    df = df.withColumn("_interval", floor_time(time, max_gap))
    intervals = df.groupBy(*by, "_interval").agg(
        F.min(time).alias("_first"), F.max(end_time or time).alias("_last")
    )
    sessions = _assign_session_ids(
        intervals, by, "_first", "_last", max_gap, name
    ).drop("_first", "_last")
    return df.join(materialize_lookup(sessions), [*by, "_interval"]).drop("_interval")


def _assign_session_ids(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    name: str,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(start)
    return (
        intervals.withColumn(
            "_after_gap", elapsed_micros(lag(end).over(window), start) > max_gap
        )
        .withColumn(name, count_if("_after_gap").over(window).cast("int"))
        .drop("_after_gap")
    )
