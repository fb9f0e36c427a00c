"""A model-free volatility index computed from out-of-the-money options across all strikes.

Ticks are aggregated to one quote per option and minute before any sort, so downstream row counts
are bounded by the number of minutes and listed options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    dense_rank,
    explode,
    lag,
    lead,
    sequence,
    sqrt,
    struct,
    when,
)

from tickframe.functions.clock import MINUTE, shift_time
from tickframe.functions.columns import last_by
from tickframe.functions.quotes import mid_price
from tickframe.markets import CALL, PUT
from tickframe.operators.asof import Lookup
from tickframe.options.chain import DAYS_PER_YEAR, TERM_COLUMNS, years_left
from tickframe.options.market import OptionMarket
from tickframe.options.smile import SNAPSHOT, out_of_the_money, with_snapshot
from tickframe.workspace import materialize

_MINUTE_KEYS = ["file_date", "minute_no"]


def variance_index(market: OptionMarket, horizon_days: int = 30) -> DataFrame:
    """Compute volatility over `horizon_days`, in percent, for each minute with an option tick.

    Total variance is interpolated between the valid expiries on either side of the horizon. If
    only one exists, its volatility is used. If neither exists, the index is null.
    """
    closes = materialize(
        with_snapshot(market.live)
        .groupBy(*SNAPSHOT, *TERM_COLUMNS)
        .agg(last_by(mid_price(), "local_time", "seq").alias("mid"))
        .withColumn("minute_no", dense_rank().over(_day_window().orderBy("snapshot")))
        .withColumn("last_no", F.max("minute_no").over(_day_window()))
    )
    end_time = shift_time("snapshot", MINUTE - 1).alias("local_time")
    minute_ends = closes.select(*_MINUTE_KEYS, "snapshot", end_time)
    snapshots = market.with_underlying(
        minute_ends.distinct(), {"und": Lookup("und")}, "minute_no"
    )
    snapshots = materialize(snapshots)

    term = struct("expiry", years_left().alias("years"), "variance")
    is_near = datediff("expiry", "file_date") <= horizon_days
    terms = (
        _total_variances(_forward_fill_mids(closes).join(snapshots, _MINUTE_KEYS))
        .groupBy(*_MINUTE_KEYS)
        .agg(
            F.max(when(is_near, term)).alias("near"),
            F.min(when(~is_near, term)).alias("next"),
        )
    )
    near_term = col("near")
    next_term = col("next")
    horizon_years = horizon_days / DAYS_PER_YEAR
    weight = (horizon_years - near_term.years) / (next_term.years - near_term.years)
    annualized_variance = coalesce(
        (near_term.variance + weight * (next_term.variance - near_term.variance))
        / horizon_years,
        near_term.variance / near_term.years,
        next_term.variance / next_term.years,
    )
    return snapshots.join(terms, _MINUTE_KEYS, "left").select(
        *SNAPSHOT,
        "und",
        near_term.expiry.alias("near_expiry"),
        next_term.expiry.alias("next_expiry"),
        (100 * sqrt(annualized_variance)).alias("vol_index"),
    )


def _forward_fill_mids(closes: DataFrame) -> DataFrame:
    """Forward-fill each option's mid by minute, starting from its first quote of the day."""
    next_quote_minute = lead("minute_no").over(
        _day_window(*TERM_COLUMNS).orderBy("minute_no")
    )
    return (
        closes.dropna(subset="mid")
        .withColumn("until", coalesce(next_quote_minute - 1, "last_no"))
        .withColumn("minute_no", explode(sequence("minute_no", "until")))
        .select(*_MINUTE_KEYS, *TERM_COLUMNS, "mid")
    )


def _total_variances(quotes: DataFrame) -> DataFrame:
    """Compute total `variance` per minute and expiry, requiring an out-of-the-money put and call."""
    strike = col("strike")
    strike_window = _day_window("minute_no", "expiry").orderBy("strike")
    lower = lag(strike).over(strike_window)
    upper = lead(strike).over(strike_window)
    strike_interval = coalesce((upper - lower) / 2, upper - strike, strike - lower)
    has_class = {kind: bool_or(col("instrument_class") == kind) for kind in (CALL, PUT)}
    return (
        quotes.filter(out_of_the_money())
        .withColumn("share", 2 * col("mid") * strike_interval / (strike * strike))
        .groupBy(*_MINUTE_KEYS, "expiry")
        .agg(when(has_class[CALL] & has_class[PUT], F.sum("share")).alias("variance"))
        .dropna()
    )


def _day_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("file_date", *keys)
