"""Quote gap detection, distinguishing illiquid contracts from feed-wide outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from tickframe.functions.clock import elapsed_micros, floor_time
from tickframe.functions.quotes import is_two_sided
from tickframe.futures.contracts import (
    ACTIVE_VOLUME_THRESHOLD,
    CONTRACT_DAY_KEY,
    active_contracts,
)
from tickframe.futures.jumps import MAX_QUOTE_GAP
from tickframe.operators.intervals import (
    Span,
    find_concurrent_spans,
    overlap_join,
    point_join,
    subtract_spans,
)
from tickframe.workspace import materialize_daily_lookup, materialize

GAP_SPAN = Span("start", "end")
_OUTAGE_SPAN = Span("start_time", "end_time")


def quote_gaps(
    ticks: DataFrame,
    min_gap: int = MAX_QUOTE_GAP,
    min_volume: int = ACTIVE_VOLUME_THRESHOLD,
) -> DataFrame:
    """Find receive-time gaps of at least `min_gap` between each active contract's two-sided quotes.

    Such a gap cannot fit inside a time bucket of that length. Ticks are therefore pre-aggregated to
    the first and last quote per bucket before any shuffle, so busy contracts do not cause skew.
    """
    contract_window = Window.partitionBy(*CONTRACT_DAY_KEY)
    quote_time = when(is_two_sided(), col("local_time"))
    return (
        ticks.groupBy(*CONTRACT_DAY_KEY, floor_time("local_time", min_gap))
        .agg(
            F.min(quote_time).alias("end"),
            F.max(quote_time).alias("last"),
            F.max("volume").alias("lots"),
        )
        .withColumn("daily_volume", F.max("lots").over(contract_window))
        .filter((col("daily_volume") > min_volume) & col("end").isNotNull())
        .withColumn("start", lag("last").over(contract_window.orderBy("end")))
        .filter(elapsed_micros(*GAP_SPAN) >= min_gap)
        .select(*CONTRACT_DAY_KEY, *GAP_SPAN)
    )


def overlapping_gaps(gaps: DataFrame) -> DataFrame:
    """Find overlapping pairs of `quote_gaps` across contracts, with the overlap in microseconds."""
    gaps = materialize(gaps)
    sides = (
        gaps.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("symbol", *GAP_SPAN)}
        )
        for side in "ab"
    )
    a = Span("start_a", "end_a")
    b = Span("start_b", "end_b")
    overlap = elapsed_micros(greatest(a.start, b.start), least(a.end, b.end))
    return (
        overlap_join(*sides, ["file_date"], a, b)
        .filter(col("symbol_a") < col("symbol_b"))
        .select(
            "file_date", "symbol_a", "symbol_b", *a, *b, overlap.alias("overlap_us")
        )
    )


def feed_outages(ticks: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find the maximal spans in which more than `min_share` of a day's active contracts have a gap.

    `ticks` and `symbols` count the data received during the outage, excluding its start time. They
    are zero for a trading break or lost connection, and nonzero for a partial feed failure.
    """
    outages = _find_outages(quote_gaps(ticks), active_contracts(ticks), min_share)
    outage_key = ["file_date", _OUTAGE_SPAN.start]
    tick_times = ticks.select(*CONTRACT_DAY_KEY, "local_time")
    received_counts = (
        point_join(tick_times, outages, ["file_date"], "local_time", _OUTAGE_SPAN)
        .filter(col("local_time") > col(_OUTAGE_SPAN.start))
        .groupBy(*outage_key)
        .agg(count("*").alias("ticks"), count_distinct("symbol").alias("symbols"))
    )
    return outages.join(received_counts, outage_key, "left").select(
        "file_date",
        *_OUTAGE_SPAN,
        "active_contracts",
        col("peak").alias("most_silent"),
        *(zeroifnull(name).alias(name) for name in ("ticks", "symbols")),
    )


def quote_uptime(ticks: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Compute each active contract's daily quote uptime ratio, excluding feed outages.

    Trading breaks and other `feed_outages` are not specific to a contract, so they are subtracted
    from both its first-to-last quote span (`open_us`) and its gaps. The remaining gaps are counted
    in `silences`. Contracts with no open time are omitted.
    """
    quote_time = when(is_two_sided(), col("local_time"))
    is_gap = col("silent")
    daily_spans = materialize(
        ticks.groupBy(*CONTRACT_DAY_KEY)
        .agg(F.min(quote_time), F.max(quote_time), F.max("volume"))
        .toDF(*CONTRACT_DAY_KEY, *GAP_SPAN, "lots")
        .filter(col("lots") > ACTIVE_VOLUME_THRESHOLD)
        .select(*CONTRACT_DAY_KEY, *GAP_SPAN, lit(False).alias("silent"))
    )
    gaps = materialize(quote_gaps(ticks).withColumn("silent", lit(True)))
    outages = _find_outages(gaps, daily_spans, min_share)
    gap_us = when(is_gap, elapsed_micros(*GAP_SPAN))
    return (
        subtract_spans(
            daily_spans.union(gaps), outages, ["file_date"], GAP_SPAN, _OUTAGE_SPAN
        )
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            F.sum(when(~is_gap, elapsed_micros(*GAP_SPAN))).alias("open_us"),
            zeroifnull(F.sum(gap_us)).alias("silent_us"),
            count(gap_us).alias("silences"),
            F.max(gap_us).alias("longest_silence_us"),
        )
        .withColumn("uptime", 1 - col("silent_us") / col("open_us"))
    )


def _find_outages(gaps: DataFrame, contracts: DataFrame, min_share: float) -> DataFrame:
    """Find the spans in which more than `min_share` of a day's `contracts` have concurrent `gaps`."""
    day_columns = ["file_date", "active_contracts"]
    active_counts = materialize_daily_lookup(
        contracts.groupBy("file_date").count().toDF(*day_columns)
    )
    min_concurrent = floor(col("active_contracts") * min_share) + 1
    gaps = gaps.withColumnsRenamed(dict(zip(GAP_SPAN, _OUTAGE_SPAN))).join(
        active_counts, "file_date"
    )
    return materialize(
        find_concurrent_spans(gaps, day_columns, _OUTAGE_SPAN, min_concurrent)
    )
