"""Daily option chains: unexpired options, front-month options and the underlying future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    row_number,
    when,
)

from tickframe.functions.quotes import max_volume_struct, weighted_mid
from tickframe.markets import CALL, INDEX_FUTURE, PUT
from tickframe.operators.asof import get_last_per_timestamp

TICK_COLUMNS = ["seq", "file_date", "local_time", "exchange_time", "symbol"]
TERM_COLUMNS = ["instrument_class", "strike", "expiry"]
QUOTE_COLUMNS = ["bp0", "bz0", "ap0", "az0", "volume", "last", "lastsize"]
FRONT_COLUMNS = [*TICK_COLUMNS, *TERM_COLUMNS, *QUOTE_COLUMNS]
UNDERLYING_COLUMNS = ["und_bid", "und_ask", "und"]

# 1.5 times the index future's tick size.
FUTURE_WIDE_SPREAD = 0.075

# Time to expiry is floored at half a day on an option's last trading day.
MIN_DAYS_LEFT = 0.5
DAYS_PER_YEAR = 365


def with_terms(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add instrument class, strike and expiry, dropping ticks with no matching instrument."""
    quotes = ticks.select(*TICK_COLUMNS, *QUOTE_COLUMNS)
    return quotes.join(instruments, "symbol").select(*FRONT_COLUMNS)


def option_sign() -> Column:
    """Return 1 for a call and -1 for a put."""
    return when(col("instrument_class") == CALL, 1.0).otherwise(-1.0)


def is_live_option() -> Column:
    """Return whether the instrument is an unexpired call or put as of `file_date`."""
    is_option = col("instrument_class").isin(CALL, PUT) & (col("strike") > 0)
    return is_option & (col("expiry") >= col("file_date"))


def years_left() -> Column:
    return greatest(datediff("expiry", "file_date"), lit(MIN_DAYS_LEFT)) / DAYS_PER_YEAR


def live_options(listed_ticks: DataFrame) -> DataFrame:
    """Filter to unexpired calls and puts, and add `years_left`."""
    return listed_ticks.filter(is_live_option()).withColumn("years_left", years_left())


def summarize_days(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate ticks to one row per day in a single pass.

    Each row has the tick count (`ticks`), the earliest `expiry` among unexpired options with ticks,
    and the highest-volume index future (`und_symbol`), with ties broken by the earlier tick.
    """
    is_future = col("instrument_class") == INDEX_FUTURE
    joined = ticks.select(*TICK_COLUMNS, "volume").join(instruments, "symbol", "left")
    return joined.groupBy("file_date").agg(
        count("*").alias("ticks"),
        F.min(when(is_live_option(), col("expiry"))).alias("expiry"),
        F.max(when(is_future, max_volume_struct("symbol")))["symbol"].alias(
            "und_symbol"
        ),
    )


def future_price() -> Column:
    """Return the weighted mid of an index future tick, or null if its quote is invalid."""
    return weighted_mid(FUTURE_WIDE_SPREAD)


def underlying_quotes(future_ticks: DataFrame) -> DataFrame:
    """Return the underlying's last valid quote per timestamp, as `UNDERLYING_COLUMNS`."""
    quotes = future_ticks.withColumns(
        {"und_bid": col("bp0"), "und_ask": col("ap0"), "und": future_price()}
    )
    valid_quotes = quotes.filter(col("und").isNotNull())
    return get_last_per_timestamp(
        valid_quotes, ["file_date", "local_time"], UNDERLYING_COLUMNS
    )


def strike_ladder(front_ticks: DataFrame) -> DataFrame:
    """Rank each day's front-month strikes and count their call and put ticks."""
    strike_rank = row_number().over(Window.partitionBy("file_date").orderBy("strike"))
    return (
        front_ticks.groupBy("file_date", "strike", "expiry")
        .agg(
            count_if(col("instrument_class") == CALL).alias("call_ticks"),
            count_if(col("instrument_class") == PUT).alias("put_ticks"),
        )
        .withColumn("strike_no", strike_rank)
        .select("file_date", "strike", "expiry", "strike_no", "call_ticks", "put_ticks")
    )
