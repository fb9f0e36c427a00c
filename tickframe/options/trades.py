"""Option trade analytics: signed order flow and markouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from tickframe.functions.clock import MILLISECOND, MINUTE, floor_time
from tickframe.functions.quotes import has_trade, mid_price, is_two_sided
from tickframe.futures.contracts import CONTRACT_DAY_KEY
from tickframe.markets import FUTURE_OFFSETS_MS
from tickframe.operators.asof import Lookup, asof_join, get_last_per_timestamp
from tickframe.operators.dedup import keep_first
from tickframe.operators.horizons import stack_offsets
from tickframe.options.market import OptionMarket
from tickframe.options.pricing import with_greeks

_TRADE_KEY = [*CONTRACT_DAY_KEY, "exchange_time", "volume", "last", "lastsize"]


def signed_trades(market: OptionMarket) -> DataFrame:
    """Return deduplicated front-month trades with greeks and `sign`: 1 (buy), -1 (sell) or null."""
    price = col("last")
    aggressor = when(price >= col("ap0"), 1).when(price <= col("bp0"), -1)
    trades = with_greeks(market.on_smile.filter(has_trade())).select(
        *_TRADE_KEY,
        *("seq", "local_time", "und", "delta", "vega"),
        when(is_two_sided(), aggressor).alias("sign"),
    )
    return keep_first(trades, _TRADE_KEY).drop("exchange_time", "volume", "copies")


def delta_flow(market: OptionMarket) -> DataFrame:
    """Aggregate front-month trades into net futures-equivalent lots and net vega per minute."""
    signed_lots = col("sign") * col("lastsize")
    net_greeks = (
        zeroifnull(F.sum(signed_lots * col(greek))).alias(f"net_{greek}")
        for greek in ("delta", "vega")
    )
    return (
        signed_trades(market)
        .groupBy("file_date", floor_time("local_time", MINUTE).alias("minute_start"))
        .agg(count("*").alias("trades"), F.sum("lastsize").alias("lots"), *net_greeks)
    )


def markouts(
    market: OptionMarket, offsets_ms: Sequence[int] = FUTURE_OFFSETS_MS
) -> DataFrame:
    """Compute the passive side's per-lot markout for each signed trade at each offset.

    `hedged_markout` includes the P&L of a futures delta hedge. Offsets beyond the end of the day
    use the last prices.
    """

    def build_offset_lookups(column: str) -> dict[str, Lookup]:
        return {
            f"{column}_{offset}": Lookup(column, offset * MILLISECOND)
            for offset in offsets_ms
        }

    day_stats = market.days
    trades = day_stats.share(signed_trades(market).dropna(subset="sign"))
    mids = market.front.filter(is_two_sided()).withColumn("mid", mid_price())
    priced_trades = asof_join(
        day_stats.share(market.with_underlying(trades, build_offset_lookups("und"))),
        day_stats.share(
            get_last_per_timestamp(mids, [*CONTRACT_DAY_KEY, "local_time"], ["mid"])
        ),
        day_stats.narrowed(market.ticks, CONTRACT_DAY_KEY),
        time="local_time",
        lookups=build_offset_lookups("mid"),
        probe_id="seq",
    )
    prices_by_offset = {
        offset: struct(
            *(col(f"{column}_{offset}").alias(column) for column in ("mid", "und"))
        )
        for offset in offsets_ms
    }
    markout = col("sign") * (col("last") - col("later.mid"))
    hedge_pnl = col("sign") * col("delta") * (col("later.und") - col("und"))
    return priced_trades.select(
        *trades.columns, stack_offsets(prices_by_offset, "later")
    ).select(
        *("seq", *CONTRACT_DAY_KEY, "offset_ms", "sign"),
        col("last").alias("price"),
        col("lastsize").alias("lots"),
        markout.alias("markout"),
        (markout + hedge_pnl).alias("hedged_markout"),
    )
