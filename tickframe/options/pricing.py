"""Theoretical quotes, greeks and implied futures quotes for option ticks with a `smile_vol`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from tickframe.functions.black import black_d1, black_price, normal_cdf, normal_pdf
from tickframe.options.chain import option_sign

IMPLIED_COLUMNS = [
    f"imp_fut_{suffix}" for suffix in ("bp", "bz", "ap", "az", "tp", "tz")
]

# Below this absolute delta, an option is too insensitive to imply a reliable futures price.
MIN_DELTA = 0.01


def with_theo_quotes(options: DataFrame) -> DataFrame:
    """Add `theo_bid` and `theo_ask`: the model price at the futures quote that hedges each side."""
    is_call = option_sign() > 0
    bid, ask = col("und_bid"), col("und_ask")
    options = _with_price(options, "theo_bid", when(is_call, bid).otherwise(ask))
    return _with_price(options, "theo_ask", when(is_call, ask).otherwise(bid))


def with_greeks(options: DataFrame) -> DataFrame:
    """Add `delta` and `vega`, with vega expressed per unit of volatility."""
    forward = col("und")
    greeks = {
        "delta": option_sign() * normal_cdf("_d1"),
        "vega": forward * normal_pdf(col("_d1")) * sqrt("years_left"),
    }
    return (
        options.withColumn("_d1", _signed_d1(forward)).withColumns(greeks).drop("_d1")
    )


def with_implied_future(options: DataFrame, min_delta: float = MIN_DELTA) -> DataFrame:
    """Add `IMPLIED_COLUMNS`: the tick's bid, ask and trade as implied futures prices and sizes.

    The implied price is the futures price at which the model matches the option price, to first
    order in `delta`. A long put is short the future, so bid and ask are swapped for puts.
    """
    delta = col("delta")

    def to_futures_equivalent(price: Column, size: Column) -> tuple[Column, Column]:
        is_valid = (price > 0) & (F.abs(delta) >= min_delta)
        futures_price = col("und") + (price - col("_fair")) / delta
        return when(is_valid, futures_price), when(is_valid, size * F.abs(delta))

    def select_side(call_col: str, put_col: str) -> Column:
        return when(option_sign() > 0, col(call_col)).otherwise(col(put_col))

    implied_exprs = (
        *to_futures_equivalent(select_side("bp0", "ap0"), select_side("bz0", "az0")),
        *to_futures_equivalent(select_side("ap0", "bp0"), select_side("az0", "bz0")),
        *to_futures_equivalent(when(col("lastsize") > 0, col("last")), col("lastsize")),
    )
    return (
        _with_price(options, "_fair", col("und"))
        .withColumns(dict(zip(IMPLIED_COLUMNS, implied_exprs, strict=True)))
        .drop("_fair")
    )


def _total_volatility() -> Column:
    return col("smile_vol") * sqrt("years_left")


def _signed_d1(forward: Column) -> Column:
    return option_sign() * black_d1(forward, col("strike"), _total_volatility())


def _with_price(options: DataFrame, output_col: str, forward: Column) -> DataFrame:
    return (
        options.withColumn("_d1", _signed_d1(forward))
        .withColumn("_d2", col("_d1") - option_sign() * _total_volatility())
        .withColumn(
            output_col, black_price(option_sign(), forward, col("strike"), "_d1", "_d2")
        )
        .drop("_d1", "_d2")
    )
