"""Data quality checks on a feed's timestamps, quotes and symbols."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from tickframe.functions.clock import DAY, HOUR, MILLISECOND, elapsed_micros
from tickframe.functions.quotes import product_code, is_two_sided
from tickframe.markets import FUTURES, OPTIONS
from tickframe.operators.scan import highest, position, previous, scan
from tickframe.sources.tables import read_tables

MARKET_DAY = ["file_date", "market"]

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def union_markets(ticks_by_market: Mapping[str, DataFrame]) -> DataFrame:
    """Union ticks from several markets and add a `market` column. Missing columns become null."""
    tagged = (
        ticks.withColumn("market", lit(name)) for name, ticks in ticks_by_market.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def read_both_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the futures and option ticks from a folder of input tables."""
    futures, options = read_tables(spark, folder, "futures_ticks", "option_ticks")
    return union_markets({FUTURES.market: futures, OPTIONS.market: options})


def quality_report(
    ticks: DataFrame, specs: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count invalid quotes, unknown symbols and out-of-order rows per market and day."""
    checks = {
        "not_two_sided": ~coalesce(is_two_sided(), lit(False)),
        "crossed": is_two_sided() & (col("bp0") > col("ap0")),
        "no_exchange_time": col("exchange_time").isNull(),
    }
    symbol_stats = (
        scan(ticks.withColumns(checks), [*MARKET_DAY, "symbol"], ["seq"])
        .running(previous_volume=previous("volume"))
        .rows.groupBy(*MARKET_DAY, "symbol")
        .agg(
            count("*").alias("ticks"),
            *(count_if(name).alias(name) for name in checks),
            count_if(col("volume") < col("previous_volume")).alias("volume_drops"),
        )
    )
    listings = union_markets(
        {
            FUTURES.market: specs.select(col("product").alias("code")),
            OPTIONS.market: instruments.select(col("symbol").alias("code")),
        }
    ).withColumn("listed", lit(True))
    code = when(col("market") == FUTURES.market, product_code()).otherwise(
        col("symbol")
    )
    daily_stats = (
        symbol_stats.withColumn("code", code)
        .join(listings, ["market", "code"], "left")
        .groupBy(*MARKET_DAY)
        .agg(
            count("*").alias("symbols"),
            F.sum(when(col("listed"), 0).otherwise(col("ticks"))).alias(
                "unknown_symbol"
            ),
            *(F.sum(name).alias(name) for name in ("ticks", *checks, "volume_drops")),
        )
    )
    clock_stats = (
        scan(ticks, MARKET_DAY, ["seq"])
        .running(previous_time=previous("local_time"))
        .rows.groupBy(*MARKET_DAY)
        .agg(
            count_if(col("local_time") < col("previous_time")).alias("clock_steps_back")
        )
    )
    return daily_stats.join(clock_stats, MARKET_DAY).select(
        "market",
        "file_date",
        "ticks",
        "symbols",
        *checks,
        "unknown_symbol",
        "clock_steps_back",
        "volume_drops",
    )


def with_repaired_time(ticks: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add `repaired_time`, strictly increasing within each file, and the adjustment `shift_us`.

    Timestamps are shifted as little as possible. Row i must be at least i - j microseconds after
    any earlier row j, so its repaired time is i plus the running maximum of (time - row number).
    """
    return (
        scan(ticks, partition_by, ["seq"])
        .running(_row_no=position())
        .running(_origin=highest(unix_micros("local_time") - col("_row_no")))
        .rows.withColumn(
            "repaired_time", timestamp_micros(col("_origin") + col("_row_no"))
        )
        .withColumn("shift_us", elapsed_micros("local_time", "repaired_time"))
        .drop("_row_no", "_origin")
    )


def repair_receive_times(ticks: DataFrame) -> DataFrame:
    """Return each tick's receive time and a repaired one, strictly increasing per market and day."""
    repaired = with_repaired_time(ticks, MARKET_DAY)
    return repaired.select(
        "market", "seq", "file_date", "local_time", "repaired_time", "shift_us"
    )


def feed_delay() -> Column:
    """Return exchange-to-receive latency in microseconds, correcting timestamps a day early."""
    delay = elapsed_micros("exchange_time", "local_time")
    return when(delay > 12 * HOUR, delay - DAY).otherwise(delay)


def latency_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate feed latency percentiles per market and day, with relative error 1/`accuracy`."""
    latency_ms = feed_delay() / MILLISECOND
    quantiles = percentile_approx(
        latency_ms, list(_LATENCY_QUANTILES.values()), accuracy
    )
    return (
        ticks.filter(col("exchange_time").isNotNull())
        .groupBy("market", "file_date")
        .agg(
            count("*").alias("ticks"),
            *(quantiles[i].alias(name) for i, name in enumerate(_LATENCY_QUANTILES)),
        )
    )
