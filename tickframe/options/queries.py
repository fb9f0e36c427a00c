"""Option queries. Each takes a Spark session and the folder containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.options import (
    arbitrage,
    chain,
    pricing,
    smile,
    studies,
    trades,
    variance,
)
from tickframe.options.market import OptionMarket

_TICK_COLUMNS = ["seq", "file_date", "symbol"]


def front_month_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return option ticks for each day's nearest expiry, with strike and time to expiry."""
    return OptionMarket.read(spark, folder).front


def underlying_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-volume index future's quote as of each front-month tick."""
    market = OptionMarket.read(spark, folder)
    return market.underlying_table(market.with_underlying(market.front))


def strike_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's front-month strikes in ascending order."""
    return chain.strike_ladder(front_month_options(spark, folder))


def implied_vol(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the implied volatility of each front-month quote."""
    return _front_vols(spark, folder).select(*_TICK_COLUMNS, "mid", "und", "raw_vol")


def vol_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return option price, volatility and moneyness by minute and strike."""
    return smile.vol_grid(smile.build_snapshots(_front_vols(spark, folder)))


def splined_vols(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each minute's volatility smile on a fixed moneyness grid."""
    return smile.splined_vols(
        smile.fit_smiles(smile.build_snapshots(_front_vols(spark, folder)))
    )


def theo_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a theoretical bid and ask per front-month tick from the last completed smile."""
    quotes = pricing.with_theo_quotes(OptionMarket.read(spark, folder).on_smile)
    return quotes.select(*_TICK_COLUMNS, "smile_vol", "theo_bid", "theo_ask")


def option_greeks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delta and vega for each front-month tick."""
    greeks = pricing.with_greeks(OptionMarket.read(spark, folder).on_smile)
    return greeks.select(*_TICK_COLUMNS, "delta", "vega")


def implied_future_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each front-month tick's bid, ask and trade to implied futures prices and sizes."""
    return OptionMarket.read(spark, folder).implied.select(
        *_TICK_COLUMNS, *pricing.IMPLIED_COLUMNS
    )


def parity_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each strike's put-call parity forward price and its basis to the future."""
    return studies.parity_forward(OptionMarket.read(spark, folder))


def butterfly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each minute's quotes for butterfly arbitrage."""
    return studies.butterfly_check(front_month_options(spark, folder))


def arbitrage_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Minimally adjust each minute's option prices to remove arbitrage."""
    return arbitrage.repair_arbitrage(front_month_options(spark, folder))


def daily_vol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise daily smile level, skew and curvature, along with realised volatility."""
    return studies.daily_vol_summary(OptionMarket.read(spark, folder))


def vol_term_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute near-the-money volatility per day and quoted expiry."""
    return studies.vol_term_structure(OptionMarket.read(spark, folder))


def option_delta_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate option trades into net delta and vega per minute."""
    return trades.delta_flow(OptionMarket.read(spark, folder))


def option_jump_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each front-month option's price change around jumps in the underlying."""
    return studies.jump_responses(OptionMarket.read(spark, folder))


def option_trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unhedged and delta-hedged markouts for the passive side of each option trade."""
    return trades.markouts(OptionMarket.read(spark, folder))


def variance_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a model-free 30-day volatility index per minute."""
    return variance.variance_index(OptionMarket.read(spark, folder))


def _front_vols(spark: SparkSession, folder: str) -> DataFrame:
    market = OptionMarket.read(spark, folder)
    return market.with_vols(market.front)
