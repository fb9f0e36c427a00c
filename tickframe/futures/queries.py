"""Futures queries. Each takes a SparkSession and the folder containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.futures import (
    activity,
    backtest,
    contagion,
    contracts,
    covariance,
    exchange_clock,
    execution,
    folds,
    jumps,
    labels,
    leaders,
    microstructure,
    panels,
    signature,
    spreads,
    volume_clock,
    volumes,
)
from tickframe.sources.tables import read_ticks, read_ticks_and_specs


def enrich_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with its product, contract specification, running VWAP and weighted mid."""
    tick_cols = ["seq", "file_date", "local_time", "exchange_time", "symbol"]
    enriched = contracts.enrich_ticks(*read_ticks_and_specs(spark, folder))
    return enriched.select(
        *tick_cols, "product", "multiplier", "tick_size", "vwap", "wmid"
    )


def dedup_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate messages, keeping the first occurrence of each and its occurrence count."""
    return contracts.deduplicate_messages(read_ticks(spark, folder))


def rank_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's daily volume, with its rank and share within its product."""
    ranked = contracts.rank_contracts(dedup_ticks(spark, folder))
    volume_cols = ["daily_volume", "reached_seq", "volume_rank", "volume_share"]
    return ranked.select("file_date", "product", "symbol", *volume_cols)


def liquid_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's leader and runner-up contracts with their closing prices."""
    return contracts.liquid_closes(*read_ticks_and_specs(spark, folder))


def active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's contracts that meet the jump study's volume threshold."""
    return contracts.active_contracts(read_ticks(spark, folder))


def day_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily file's start time and the corresponding market calendar date."""
    return exchange_clock.compute_day_starts(read_ticks(spark, folder))


def repair_exchange_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated messages with ordered, collision-free exchange timestamps."""
    return exchange_clock.repair_exchange_times(read_ticks(spark, folder))


def session_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each day's trading sessions with their time range and size."""
    return panels.session_catalog(_load_session_prices(spark, folder))


def align_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each liquid contract's price along the shared market timeline."""
    return panels.build_panels(
        _load_session_prices(spark, folder), [0]
    ).withColumnRenamed("p_0", "wmid")


def stack_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return session panels in long format, with one row per timestamp, offset and contract."""
    return panels.stack_panels(panels.build_panels(_load_session_prices(spark, folder)))


def session_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each liquid contract's price range and realised volatility per session."""
    return panels.session_volatility(_load_session_prices(spark, folder))


def calendar_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread between each product's leader and runner-up, with its trailing mean."""
    ticks, specs = read_ticks_and_specs(spark, folder)
    return panels.calendar_spreads(panels.build_session_prices(ticks, specs), specs)


def price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticks at which an active contract's quote jumped."""
    ticks = read_ticks(spark, folder)
    return jumps.price_jumps(ticks, contracts.active_contracts(ticks))


def jump_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily jump counts and magnitudes for each active contract."""
    return jumps.jump_counts(*read_ticks_and_specs(spark, folder))


def contiguous_quote_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each contract's intervals of uninterrupted quoting."""
    return jumps.contiguous_quote_runs(read_ticks(spark, folder))


def event_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active contract's price moves around each jump, along with the jump size."""
    return jumps.run_jump_study(*read_ticks_and_specs(spark, folder)).responses


def jump_response_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each product's typical price response around each product's jumps."""
    return jumps.response_profile(event_returns(spark, folder))


def co_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often one contract's jump is followed within seconds by another's."""
    return contagion.co_jumps(price_jumps(spark, folder))


def jump_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Find market-wide clusters of jumps and the contract that started each."""
    return contagion.jump_cascades(price_jumps(spark, folder))


def jump_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each day's active contracts by how much other contracts follow their jumps."""
    return contagion.influence_rank(
        active_symbols(spark, folder), co_jumps(spark, folder)
    )


def leader_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Build each product's roll calendar."""
    return leaders.leader_rolls(*read_ticks_and_specs(spark, folder))


def continuous_leader_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous, back-adjusted tick series from each product's leaders."""
    return leaders.continuous_leader_series(*read_ticks_and_specs(spark, folder))


def intraday_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each intraday change in a product's leader, based on cumulative volume."""
    return leaders.intraday_leaders(read_ticks(spark, folder))


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build one-minute bars of weighted mid and traded lots."""
    return microstructure.minute_bars(*read_ticks_and_specs(spark, folder))


def inferred_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Infer trades from cumulative volume and turnover."""
    return microstructure.inferred_trades(*read_ticks_and_specs(spark, folder))


def quote_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each contract's daily time-weighted spread and depth."""
    return microstructure.quote_liquidity(*read_ticks_and_specs(spark, folder))


def heavy_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price levels with a large share of each contract's daily volume."""
    return microstructure.heavy_price_levels(read_ticks(spark, folder))


def distinct_book_states(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's distinct top-of-book states per day, per month and overall."""
    return microstructure.distinct_book_states(read_ticks(spark, folder))


def decayed_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate exponentially weighted volatility at each priced tick."""
    return microstructure.decayed_volatility(*read_ticks_and_specs(spark, folder))


def jump_strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades and equity curves for trading each active contract on each contract's jumps."""
    return backtest.jump_strategy_backtest(*read_ticks_and_specs(spark, folder))


def tick_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leaders' daily covariance matrix from all their asynchronous ticks."""
    return covariance.tick_covariance(*read_ticks_and_specs(spark, folder))


def volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up lots and turnover by contract, product and market, per day, per week and overall."""
    return volumes.volume_rollup(read_ticks(spark, folder))


def spread_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up exact spread percentiles by contract, product and market, and by weekday and hour."""
    return spreads.spread_cube(*read_ticks_and_specs(spark, folder))


def activity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each product's sessions into segments with a stable message rate."""
    return activity.activity_change_points(read_ticks(spark, folder))


def jump_response_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean jump responses with 95% confidence intervals by resampling days."""
    return jumps.response_intervals(event_returns(spark, folder))


def barrier_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each priced tick by the first barrier hit: 3 price ticks up or down, or 5 minutes."""
    return labels.barrier_labels(*read_ticks_and_specs(spark, folder))


def vwap_execution_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the slippage of an order that follows the historical volume profile."""
    return execution.vwap_execution_backtest(*read_ticks_and_specs(spark, folder))


def label_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute uniqueness and return-attribution sample weights for each barrier label."""
    return labels.label_weights(*read_ticks_and_specs(spark, folder))


def purged_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each barrier label's test fold and the folds that must exclude it from training."""
    return folds.purged_folds(
        barrier_labels(spark, folder).drop("exit_seq", "move_ticks")
    )


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build up to 50 equal-volume bars per contract and day, with order flow toxicity (VPIN)."""
    return volume_clock.volume_bars(*read_ticks_and_specs(spark, folder))


def volatility_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each contract's raw and noise-corrected daily variance at six sampling rates."""
    return signature.volatility_signature(*read_ticks_and_specs(spark, folder))


def _load_session_prices(spark: SparkSession, folder: str) -> panels.SessionPrices:
    return panels.build_session_prices(*read_ticks_and_specs(spark, folder))
