"""Repair exchange timestamps so that they are ordered and unique.

The exchange dates ticks after midnight a day early and assigns the same timestamp to several ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickframe.functions.clock import (
    DAY,
    MILLISECOND,
    format_local_date,
    elapsed_micros,
    shift_time,
)
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    MESSAGE_KEY,
    deduplicate_messages,
)
from tickframe.markets import FUTURES
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import previous, scan

DUPLICATE_TIMESTAMP_OFFSET = 500 * MILLISECOND


def compute_day_starts(
    ticks: DataFrame, *extra_aggs: Column, zone: str = FUTURES.zone
) -> DataFrame:
    """Return the receive time of each day's first tick (`day_start`) and its date string in `zone`.

    `extra_aggs` are additional aggregates to compute per day.
    """
    return (
        ticks.groupBy("file_date")
        .agg(min_by("local_time", "seq").alias("day_start"), *extra_aggs)
        .withColumn("trade_date", format_local_date("day_start", zone))
    )


def apply_overnight_rollover(
    ticks: DataFrame, day_starts: DataFrame, tolerance: int = 0
) -> DataFrame:
    """Join `day_starts` and add `ts`: the exchange time, plus a day if it precedes `day_start`.

    `day_starts` is the output of `compute_day_starts`. Opening ticks are timestamped just before
    they are received, so they also roll over unless `tolerance` (in microseconds) covers the feed
    latency. Ticks with a null exchange time are dropped.
    """
    needs_rollover = elapsed_micros("exchange_time", "day_start") > tolerance
    return (
        ticks.filter(col("exchange_time").isNotNull())
        .join(
            broadcast(day_starts), "file_date"
        )  # Safe to broadcast: one row per calendar day
        .withColumn("rolled", needs_rollover)
        .withColumn(
            "ts", shift_time("exchange_time", when(needs_rollover, DAY).otherwise(0))
        )
    )


def get_timestamp_candidates(
    ticks: DataFrame, series_key: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the candidate ticks for each final timestamp `ts`, with their `seq` and `value_cols`.

    When ticks in a series share a timestamp, the first keeps it and the rest are shifted forward
    half a second (`nudged`), where only the last can be kept. Each timestamp therefore needs at
    most two rows. If candidates collide, the one with the higher `seq` takes precedence.
    """
    first_values, last_values = (
        [agg_func(name, "seq").alias(name) for name in ("seq", *value_cols)]
        for agg_func in (min_by, max_by)
    )
    original = struct("ts", lit(False).alias("nudged"), *first_values)
    shifted = struct(
        shift_time("ts", DUPLICATE_TIMESTAMP_OFFSET).alias("ts"),
        lit(True).alias("nudged"),
        *last_values,
    )
    candidates = when(count("*") > 1, array(original, shifted)).otherwise(
        array(original)
    )
    return (
        ticks.groupBy(*series_key, "ts")
        .agg(candidates.alias("_claims"))
        .select(*series_key, inline("_claims"))
    )


def repair_exchange_times(ticks: DataFrame, tolerance: int = 0) -> DataFrame:
    """Return deduplicated messages with the repaired `ts` and `rolled`, `nudged` and `kept` flags.

    All steps share one shuffle, unless a contract-day group is large enough to be split into blocks.
    """
    contract_stats = GroupStats.measure(ticks, CONTRACT_DAY_KEY)
    is_duplicate_ts = col("ts").eqNullSafe(col("before"))

    def with_previous_ts(df: DataFrame, tiebreaker: str) -> DataFrame:
        df = contract_stats.share(df)
        order_by = ["ts", tiebreaker]
        ordered = scan(
            df,
            CONTRACT_DAY_KEY,
            order_by,
            contract_stats,
            gathered=not contract_stats.large,
        )
        return ordered.running(before=previous("ts")).rows

    partitioned = contract_stats.gather(ticks.select(*MESSAGE_KEY, "seq"))
    messages = deduplicate_messages(partitioned, contracts=contract_stats)
    rolled = apply_overnight_rollover(messages, compute_day_starts(ticks), tolerance)
    columns = ["seq", *CONTRACT_DAY_KEY, "exchange_time", "ts", "rolled"]
    shifted = with_previous_ts(rolled.select(*columns), "seq").withColumns(
        {
            "nudged": is_duplicate_ts,
            "ts": shift_time(
                "ts", when(is_duplicate_ts, DUPLICATE_TIMESTAMP_OFFSET).otherwise(0)
            ),
            "last_first": bitwise_not("seq"),
        }
    )
    repaired = with_previous_ts(shifted.drop("before"), "last_first")
    return repaired.select(*columns, "nudged", (~is_duplicate_ts).alias("kept"))
