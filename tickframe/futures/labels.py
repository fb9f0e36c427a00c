"""Triple-barrier labels for positions opened at each tick, and their sample weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tickframe.functions.clock import MINUTE
from tickframe.futures.contracts import CONTRACT_DAY_KEY, get_priced_ticks
from tickframe.operators.blocks import GroupStats
from tickframe.operators.passage import find_first_passages
from tickframe.operators.scan import position, previous, scan, total
from tickframe.workspace import materialize

# Floating-point tolerance for reaching a barrier, in units of tick size.
_ROUNDING_TOLERANCE = 1e-6


def barrier_labels(
    ticks: DataFrame,
    specs: DataFrame,
    barrier_ticks: float = 3,
    horizon: int = 5 * MINUTE,
) -> DataFrame:
    """Label each priced tick by the first barrier hit: upper (1), lower (-1) or neither (0).

    The barriers are `barrier_ticks` tick sizes above and below the entry price. The exit is the
    tick that hits a barrier or, for label 0, the contract's last tick within `horizon` microseconds.
    The label and exit are null if no tick follows within the horizon on the same day.
    """
    return _compute_labelled_prices(ticks, specs, barrier_ticks, horizon).drop("price")


def label_weights(
    ticks: DataFrame,
    specs: DataFrame,
    barrier_ticks: float = 3,
    horizon: int = 5 * MINUTE,
) -> DataFrame:
    """Compute sample weights for the non-null `barrier_labels` to account for overlapping paths.

    Each tick-to-tick step is split evenly among its concurrent labels. A label's `uniqueness` is
    its mean share over the `path_ticks` steps to its exit, and `own_move_ticks` is its share of
    their price moves. Both use differences of running totals, so paths are never materialized.
    """
    tick_key = [*CONTRACT_DAY_KEY, "seq"]
    labels = _compute_labelled_prices(ticks, specs, barrier_ticks, horizon)
    labels = materialize(labels.drop("move_ticks", "held_us"))
    contract_stats = GroupStats.measure(labels, CONTRACT_DAY_KEY)
    exit_counts = labels.groupBy(
        *CONTRACT_DAY_KEY, col("exit_seq").alias("seq")
    ).count()
    concurrency_delta = col("label").isNotNull().cast("long") - zeroifnull("count")
    deltas = contract_stats.share(
        labels.join(exit_counts, tick_key, "left").withColumn(
            "change", concurrency_delta
        )
    )

    concurrency = col("open_after") - col("change")
    running_totals = struct(
        "place", *(zeroifnull(name).alias(name) for name in ("shares", "moves"))
    )
    entry_totals = materialize(
        scan(deltas, CONTRACT_DAY_KEY, ["local_time", "seq"], contract_stats)
        .running(place=position(), open_after=total("change"), before=previous("price"))
        .running(
            shares=total(try_divide(lit(1), concurrency)),
            moves=total(try_divide(col("price") - col("before"), concurrency)),
        )
        .rows.select(
            *tick_key, "local_time", "label", "exit_seq", running_totals.alias("start")
        )
    )
    exit_totals = entry_totals.select(
        *CONTRACT_DAY_KEY, col("seq").alias("exit_seq"), col("start").alias("end")
    )
    path_length, share_sum, attributed_move = (
        col("end")[name] - col("start")[name] for name in ("place", "shares", "moves")
    )
    return entry_totals.join(exit_totals, [*CONTRACT_DAY_KEY, "exit_seq"]).select(
        "seq",
        *CONTRACT_DAY_KEY,
        "local_time",
        "label",
        path_length.alias("path_ticks"),
        (share_sum / path_length).alias("uniqueness"),
        attributed_move.alias("own_move_ticks"),
    )


def _compute_labelled_prices(
    ticks: DataFrame, specs: DataFrame, barrier_ticks: float, horizon: int
) -> DataFrame:
    """Compute the `barrier_labels` along with each tick's `price` in units of tick size."""
    series = get_priced_ticks(ticks, specs).select(
        *CONTRACT_DAY_KEY,
        "seq",
        unix_micros("local_time").alias("at"),
        col("wmid").alias("value"),
        col("tick_size").alias("unit"),
    )
    barrier = barrier_ticks - _ROUNDING_TOLERANCE
    move = (col("exit_value") - col("value")) / col("unit")
    outcome_columns = {
        "label": when(move >= barrier, 1).when(move <= -barrier, -1).otherwise(0),
        "exit_seq": col("exit_seq"),
        "move_ticks": move,
        "held_us": col("exit_at") - col("at"),
    }
    has_path = col("exit_seq") != col("seq")
    return find_first_passages(series, CONTRACT_DAY_KEY, barrier, horizon).select(
        "seq",
        *CONTRACT_DAY_KEY,
        timestamp_micros("at").alias("local_time"),
        *(when(has_path, value).alias(name) for name, value in outcome_columns.items()),
        (col("value") / col("unit")).alias("price"),
    )
