"""Queries that replay the streaming jobs over a folder of input tables.

Each query feeds the full history to its job in several batches, restarting the job between
batches, then reads back and returns the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.futures.microstructure import select_ohlc
from tickframe.markets import FUTURES
from tickframe.plans.ingest import ingest, tick_store
from tickframe.plans.queries import LOADED_FUTURES_COLUMNS
from tickframe.quality.audit import read_both_markets
from tickframe.sources.archive import restore_source
from tickframe.sources.store import Store
from tickframe.sources.tables import (
    read_table,
    read_tables,
    read_ticks,
    read_ticks_and_specs,
)
from tickframe.streaming import feeds, jumps, signals, silence, spells, views
from tickframe.streaming.ingest import start_ingest
from tickframe.workspace import new_temp_path


def stream_ingest_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the futures dumps through a watched folder and return the stored ticks."""
    output_path = new_temp_path(spark, "ticks")
    finished_days = read_table(spark, folder, "finished_days")
    feeds.replay_staged_files(
        spark,
        restore_source(spark, folder, FUTURES),
        lambda watched_path: start_ingest(
            spark, watched_path, output_path, finished=finished_days
        ),
    )
    store = tick_store(spark, output_path, FUTURES)
    if not store.tables:  # No files arrived, so create empty tables.
        ingest(store, FUTURES, [])
    return store.read("ticks").select(*LOADED_FUTURES_COLUMNS)


def stream_clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated and enriched ticks."""
    return _replay_to_store(
        views.start_clean_ticks, *read_ticks_and_specs(spark, folder)
    ).read("ticks")


def stream_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return jump alerts for contracts that were already active at the time of the jump."""
    return _replay_to_store(jumps.start_price_jumps, read_ticks(spark, folder)).read(
        "jumps"
    )


def stream_jump_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract's price moves over the seconds and minutes after each jump alert."""
    store = _replay_to_store(
        jumps.start_jump_outcomes, *read_ticks_and_specs(spark, folder)
    )
    return store.read("outcomes").select(
        "event_seq", "file_date", "symbol", "offset_ms", "move_ticks"
    )


def stream_past_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six lookback moves for each priced tick, using only data received by then."""
    return _replay_to_store(
        signals.start_past_moves, *read_ticks_and_specs(spark, folder)
    ).read("moves")


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market sessions, based on receive time."""
    return _replay_to_store(views.start_sessions, read_ticks(spark, folder)).read(
        "sessions"
    )


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-minute OHLC bars, corrected for late-arriving ticks."""
    store = _replay_to_store(
        views.start_minute_bars, *read_ticks_and_specs(spark, folder)
    )
    return select_ohlc(store.read("bars"), "top_volume")


def stream_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest two-sided quote for each instrument in both markets."""
    return _replay_to_store(
        views.start_latest_quotes, read_both_markets(spark, folder)
    ).read("quotes")


def stream_implied_vol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the implied volatility of each live option tick, using the latest futures quote."""
    inputs = read_tables(spark, folder, "option_ticks", "instruments")
    return _replay_to_store(signals.start_implied_vol, *inputs).read("vols")


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-contract gap alerts (a minute or more) with the ticks that raised and ended them."""
    store = _replay_to_store(silence.start_silence_alerts, read_ticks(spark, folder))
    return store.read("alerts").select(*silence.ALERT_COLUMNS)


def stream_trading_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's activity sessions, including those that are still open."""
    return spells.read_activity_sessions(
        _replay_to_store(spells.start_trading_spells, read_ticks(spark, folder))
    )


def _replay_to_store(
    start: Callable[..., StreamingQuery], ticks: DataFrame, *static_dfs: DataFrame
) -> Store:
    output_path = new_temp_path(ticks.sparkSession, "stream")
    feeds.replay(ticks, lambda feed: start(feed, output_path, *static_dfs))
    return Store(ticks.sparkSession, output_path)
