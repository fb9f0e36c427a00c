"""Backtest a strategy that trades every active contract on each contract's price jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickframe.functions.clock import MILLISECOND, MINUTE, elapsed_micros, shift_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY, active_contracts, with_specs
from tickframe.futures.jumps import price_jumps
from tickframe.operators.asof import (
    Lookup,
    SeriesUniverse,
    asof_join,
    get_last_per_timestamp,
)
from tickframe.operators.blocks import GroupStats
from tickframe.operators.dedup import keep_first
from tickframe.operators.thinning import thin_events
from tickframe.workspace import materialize_lookup, materialize

_CONTRACT_TIME_KEY = [*CONTRACT_DAY_KEY, "local_time"]


def jump_strategy_backtest(
    ticks: DataFrame,
    specs: DataFrame,
    *,
    delay: int = 500 * MILLISECOND,
    holding: int = MINUTE,
    max_quote_age: int = MINUTE,
) -> DataFrame:
    """Simulate a one-lot trade per executable signal and responder, with running `equity` per pair.

    A position opens `delay` after the jump, in the jump's direction, if the responder's quote is
    less than `max_quote_age` old. It closes after `holding`. Both entry and exit cross the spread.
    """
    day_stats = GroupStats.measure(ticks, ["file_date"])
    active = materialize_lookup(with_specs(active_contracts(ticks), specs))
    responders = active.select(*CONTRACT_DAY_KEY, "multiplier").dropna()
    valid_quotes = (
        ticks.filter((col("bp0") > 0) & (col("bp0") < col("ap0")))
        .join(responders, CONTRACT_DAY_KEY, "left_semi")
        .withColumn("quoted", col("local_time"))
    )
    offsets = {"entry": delay, "exit": delay + holding}
    lookups = {
        f"{leg}_{side}": Lookup(side, offsets[leg])
        for leg in offsets
        for side in ("bp0", "ap0")
    }
    signals_with_quotes = asof_join(
        _select_executable_signals(price_jumps(ticks, active, day_stats), holding),
        day_stats.share(
            get_last_per_timestamp(
                valid_quotes, _CONTRACT_TIME_KEY, ["bp0", "ap0", "quoted"]
            )
        ),
        day_stats,
        time="local_time",
        lookups={**lookups, "quoted": Lookup("quoted", delay)},
        roster=SeriesUniverse(responders, "symbol"),
        probe_id="event_seq",
    )
    is_long = col("side") == 1
    entry_time = shift_time("local_time", delay)
    entry_price = when(is_long, col("entry_ap0")).otherwise(col("entry_bp0"))
    exit_price = when(is_long, col("exit_bp0")).otherwise(col("exit_ap0"))
    trades = signals_with_quotes.filter(
        elapsed_micros("quoted", entry_time) < max_quote_age
    ).select(
        *("file_date", "event_seq", "trigger_symbol"),
        col("symbol").alias("responder_symbol"),
        "side",
        entry_time.alias("entry_time"),
        entry_price.alias("entry_price"),
        exit_price.alias("exit_price"),
        (col("side") * (exit_price - entry_price) * col("multiplier")).alias("pnl"),
    )
    # Partition size is bounded: a pair trades at most once per holding period while both are listed.
    pair_window = Window.partitionBy("trigger_symbol", "responder_symbol")
    return trades.withColumn(
        "equity", F.sum("pnl").over(pair_window.orderBy("file_date", "entry_time"))
    )


def _select_executable_signals(jumps: DataFrame, holding: int) -> DataFrame:
    """Select single-direction jumps outside the holding period of the contract's last signal."""
    is_up = col("up").isNotNull()
    directional_jumps = jumps.filter(is_up != col("down").isNotNull())
    signals = directional_jumps.select(
        *_CONTRACT_TIME_KEY, "seq", when(is_up, 1).otherwise(-1).alias("side")
    )
    signals = materialize(keep_first(signals, _CONTRACT_TIME_KEY).drop("copies"))
    executable = signals.join(
        thin_events(signals, CONTRACT_DAY_KEY, "local_time", holding),
        _CONTRACT_TIME_KEY,
    )
    return materialize(
        executable.withColumnsRenamed({"symbol": "trigger_symbol", "seq": "event_seq"})
    )
