"""Measure price jump contagion across contracts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    unix_micros,
    zeroifnull,
)

from tickframe.functions.clock import MILLISECOND, SECOND
from tickframe.futures.contracts import CONTRACT_DAY_KEY
from tickframe.operators.asof import Lookup, SeriesUniverse, asof_join
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import scan, total
from tickframe.operators.sessions import sessionize
from tickframe.workspace import materialize_lookup, materialize

CO_JUMP_WINDOW = 5 * SECOND
DAMPING = 0.85

_SCORE_TOLERANCE = 1e-14


def co_jumps(jumps: DataFrame, within: int = CO_JUMP_WINDOW) -> DataFrame:
    """Count how often one contract's jumps follow another's by at most `within` microseconds.

    Jump pairs are never materialized, since their number is quadratic in the size of a burst.
    Instead, running totals of jump counts and timestamps are computed per follower and differenced
    over each trigger's interval.
    """
    jumps = materialize(
        jumps.select(
            *CONTRACT_DAY_KEY,
            "seq",
            "local_time",
            col("up").isNotNull().cast("int").alias("is_up"),
            col("down").isNotNull().cast("int").alias("is_down"),
        )
    )
    jump_count = col("is_up") + col("is_down")
    # Use a decimal because sums of epoch microseconds overflow 64 bits.
    epoch_micros = unix_micros("local_time").cast("decimal(20,0)")
    metrics = {
        "ups": col("is_up"),
        "downs": col("is_down"),
        "moments": jump_count * epoch_micros,
    }
    per_timestamp = jumps.groupBy(*CONTRACT_DAY_KEY, "local_time").agg(
        *(F.sum(metric).alias(f"new_{name}") for name, metric in metrics.items())
    )
    day_stats = GroupStats.measure(jumps, ["file_date"])
    running_totals = scan(
        day_stats.share(per_timestamp), CONTRACT_DAY_KEY, ["local_time"], day_stats
    ).running(**{name: total(f"new_{name}") for name in metrics})
    triggers_with_totals = asof_join(
        jumps.withColumnRenamed("symbol", "trigger_symbol"),
        day_stats.share(running_totals.rows),
        day_stats,
        time="local_time",
        lookups={
            f"{name}_{bound}": Lookup(name, offset)
            for name in metrics
            for bound, offset in (("before", 0), ("after", within))
        },
        roster=SeriesUniverse(
            materialize_lookup(jumps.select(*CONTRACT_DAY_KEY).distinct()), "symbol"
        ),
        probe_id="seq",
    )
    follower_jump_count = col("ups") + col("downs")
    same_direction_count = col("is_up") * col("ups") + col("is_down") * col("downs")
    total_lag = (col("moments") - follower_jump_count * epoch_micros).cast("double")
    pair_count = F.sum(jump_count * follower_jump_count)
    return (
        triggers_with_totals.withColumns(
            {
                name: col(f"{name}_after") - zeroifnull(f"{name}_before")
                for name in metrics
            }
        )
        .where((follower_jump_count > 0) & (col("symbol") != col("trigger_symbol")))
        .groupBy("file_date", "trigger_symbol", col("symbol").alias("follower_symbol"))
        .agg(
            pair_count.alias("pairs"),
            F.sum(same_direction_count).alias("same_direction"),
            count("*").alias("followed_ticks"),
            (F.sum(jump_count * total_lag) / pair_count / MILLISECOND).alias(
                "mean_lag_ms"
            ),
        )
    )


def jump_cascades(jumps: DataFrame, max_gap: int = CO_JUMP_WINDOW) -> DataFrame:
    """Sessionize market-wide jumps into cascades, listing contracts in order of their first jump."""
    cascade_key = ["file_date", "cascade"]
    count_columns = {"jumps": "*", "up_jumps": "up", "down_jumps": "down"}
    per_contract = (
        sessionize(
            materialize(jumps), ["file_date"], "local_time", max_gap, name="cascade"
        )
        .groupBy(*cascade_key, "symbol")
        .agg(
            F.min(struct("local_time", "seq", "symbol")).alias("entry"),
            F.max("local_time").alias("last_time"),
            *(count(column).alias(name) for name, column in count_columns.items()),
        )
    )
    cascades = per_contract.groupBy(*cascade_key).agg(
        sort_array(collect_list("entry")).alias("entries"),
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    first_entry = col("entries")[0]
    return cascades.select(
        "file_date",
        first_entry["seq"].alias("first_seq"),
        first_entry["symbol"].alias("first_symbol"),
        first_entry["local_time"].alias("first_time"),
        "last_time",
        *count_columns,
        col("entries.symbol").alias("symbols"),
    )


def influence_rank(
    active: DataFrame, co_jump_counts: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute the daily PageRank of `active` contracts, with edges from followers to triggers.

    `co_jump_counts` is the output of `co_jumps`. A day's graph has one node per active contract
    regardless of the tick count, so each day is computed in a single task.
    """
    edges = co_jump_counts.where(col("same_direction") > 0).select(
        "file_date", "follower_symbol", "trigger_symbol", "same_direction"
    )

    def rank_day(day_nodes: pd.DataFrame, day_edges: pd.DataFrame) -> pd.DataFrame:
        symbols = pd.Index(day_nodes["symbol"])
        scores = _compute_pagerank(
            len(symbols),
            symbols.get_indexer(day_edges["follower_symbol"]),
            symbols.get_indexer(day_edges["trigger_symbol"]),
            day_edges["same_direction"].to_numpy(float),
            damping,
        )
        return day_nodes.assign(score=scores)

    return (
        active.select(*CONTRACT_DAY_KEY)
        .groupBy("file_date")
        .cogroup(edges.groupBy("file_date"))
        .applyInPandas(rank_day, "file_date date, symbol string, score double")
    )


def _compute_pagerank(
    num_nodes: int,
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    damping: float,
) -> np.ndarray:
    out_weight = np.bincount(source, weight, num_nodes)
    scores = np.full(num_nodes, 1 / num_nodes)
    # Each iteration shrinks the error by at least the damping factor.
    for _ in range(int(np.log(_SCORE_TOLERANCE) / np.log(damping)) + 1):
        contributions = np.bincount(
            target, scores[source] * weight / out_weight[source], num_nodes
        )
        scores = (1 - damping) / num_nodes + damping * (
            contributions + scores[out_weight == 0].sum() / num_nodes
        )
    return scores
