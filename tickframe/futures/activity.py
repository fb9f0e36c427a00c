"""Detect change points in message rate: closes, quiet periods and bursts within market sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    log1p,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from tickframe.functions.clock import MINUTE, elapsed_micros, floor_time, shift_time
from tickframe.functions.quotes import product_code
from tickframe.functions.segments import fit_constant_segments
from tickframe.futures.panels import SESSION_KEY, SESSION_GAP
from tickframe.operators.sessions import sessionize
from tickframe.workspace import materialize

PENALTY = 6.0

_SERIES_KEY = ["file_date", "session_start", "product"]


def activity_change_points(ticks: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Split each product's sessions into segments of roughly constant ln(1 + ticks per minute).

    A higher `penalty` gives fewer segments. Ticks are aggregated to per-minute counts before any
    shuffle, so the work per session depends on its duration rather than its tick count.
    """

    def offset_to_minute(offset: Column) -> Column:
        return shift_time(
            floor_time("session_start", MINUTE), offset.cast("long") * MINUTE
        )

    start = col("segment.start")
    size = col("segment.size")
    segment_counts = F.slice("counts", start + 1, size)
    return (
        _count_ticks_per_minute(ticks)
        .withColumn(
            "segments", fit_constant_segments(transform("counts", log1p), penalty)
        )
        .select(
            *_SERIES_KEY,
            "counts",
            posexplode_outer("segments").alias("place", "segment"),
        )
        .select(
            *_SERIES_KEY,
            (col("place") + 1).alias("segment_no"),
            offset_to_minute(start).alias("first_minute"),
            offset_to_minute(start + size - 1).alias("last_minute"),
            aggregate(
                segment_counts, lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("ticks"),
            "segment.level",
            "segment.cost",
        )
    )


def _count_ticks_per_minute(ticks: DataFrame) -> DataFrame:
    """Build a zero-filled `counts` array of ticks per minute for each session and product."""
    minute_counts = materialize(
        ticks.withColumns(
            {"product": product_code(), "minute": floor_time("local_time", MINUTE)}
        )
        .groupBy("file_date", "product", "minute")
        .agg(
            F.count("*").alias("ticks"),
            F.min("local_time").alias("first"),
            F.max("local_time").alias("last"),
        )
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    minute_offset = (
        elapsed_micros(F.min("minute").over(session_window), "minute") / MINUTE
    ).cast("int")

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0).cast("long"), count)

    def fill_preceding_gap(entry: Column, index: Column) -> Column:
        prev_offset = coalesce(get("busy", index - 1).place, lit(-1))
        return array_append(zeros(entry.place - prev_offset - 1), entry.ticks)

    trailing_zeros = zeros(col("last_place") - element_at("busy", -1).place)
    return (
        sessionize(minute_counts, ["file_date"], "first", SESSION_GAP, end_time="last")
        .withColumns(
            {
                "session_start": F.min("first").over(session_window),
                "place": minute_offset,
            }
        )
        .withColumn("last_place", F.max("place").over(session_window))
        # Repartition explicitly: AQE would size these tasks by their small input, not their CPU cost.
        .repartition(ticks.sparkSession.sparkContext.defaultParallelism, *_SERIES_KEY)
        .groupBy(*_SERIES_KEY, "last_place")
        .agg(sort_array(collect_list(struct("place", "ticks"))).alias("busy"))
        .withColumn(
            "counts",
            concat(flatten(transform("busy", fill_preceding_gap)), trailing_zeros),
        )
    )
