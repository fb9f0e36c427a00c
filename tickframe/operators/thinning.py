"""Greedy thinning: keep a group's first event, then each one a minimum gap after the last kept.

Each selection depends on the previous one, but no task has to hold a whole group. Time is split
into fixed-width tiles. Each tile computes its exit (last selected event) for every possible entry
(first selected event). These few transitions are chained per group, and each tile is then thinned
from its actual entry.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tickframe.operators.batches import to_list_array
from tickframe.workspace import materialize

_GAPS_PER_TILE = 15
_TRANSITIONS_SCHEMA = "array<struct<entry bigint, exit bigint>>"
_MIN_TIME = -(2**62)


def thin_events(
    events: DataFrame, by: Sequence[str], time: str, min_gap: int
) -> DataFrame:
    """Greedily select `time` values at least `min_gap` microseconds apart within each group."""
    tile_width = min_gap * _GAPS_PER_TILE

    def floor_to_tile(micros: Column) -> Column:
        return (micros - pmod(micros, lit(tile_width))).alias("_tile")

    def compute_transitions(tiles: pa.Array) -> pa.Array:
        transitions = [
            _tile_transitions(times.values.to_numpy(), min_gap) for times in tiles
        ]
        endpoints = np.concatenate([np.empty((2, 0), np.int64), *transitions], axis=1)
        sizes = np.array([len(entries) for entries, _ in transitions])
        return to_list_array(
            sizes, pa.StructArray.from_arrays([*endpoints], ["entry", "exit"])
        )

    event_micros = unix_micros(time)
    times = sort_array(collect_set(event_micros)).alias("_times")
    tiles = materialize(events.groupBy(*by, floor_to_tile(event_micros)).agg(times))
    entries = (
        tiles.select(
            *by,
            explode(
                arrow_udf(compute_transitions, _TRANSITIONS_SCHEMA)("_times")
            ).alias("_route"),
        )
        .groupBy(*by)
        .agg(sort_array(collect_list("_route")).alias("_routes"))
        .select(
            *by, inline(_filter_transitions(col("_routes"), lit(_MIN_TIME), min_gap))
        )
        .select(*by, floor_to_tile(col("_exit")), "_before")
    )
    event_transitions = transform(
        "_times", lambda ts: struct(ts.alias("entry"), ts.alias("exit"))
    )
    selected_time = explode(
        _filter_transitions(event_transitions, col("_before"), min_gap)["_exit"]
    ).alias(time)
    thinned = tiles.join(entries, [*by, "_tile"]).select(*by, selected_time)
    return thinned.withColumn(time, timestamp_micros(time))


def _tile_transitions(times: np.ndarray, min_gap: int) -> np.ndarray:
    """Return a tile's entry and exit times, keeping the latest entry for each possible exit."""
    next_indices = np.searchsorted(times, times + min_gap)
    entries = exits = np.arange(min(next_indices[0] + 1, len(times)))
    for _ in range(_GAPS_PER_TILE):
        exits = np.where(next_indices[exits] < len(times), next_indices[exits], exits)
    is_latest = np.append(exits[1:] != exits[:-1], True)
    return times[np.stack([entries[is_latest], exits[is_latest]])]


def _filter_transitions(
    transitions: Column, previous_exit: Column, min_gap: int
) -> Column:
    """Keep the sorted transitions whose entry is at least `min_gap` after the last kept exit.

    Returns an array of structs with the preceding exit (`_before`) and the transition's `_exit`.
    """

    def accumulate(acc: Column, transition: Column) -> Column:
        last_exit = element_at(acc, -1)["_exit"]
        step = struct(last_exit.alias("_before"), transition["exit"].alias("_exit"))
        meets_min_gap = transition["entry"] >= last_exit + min_gap
        return when(meets_min_gap, array_append(acc, step)).otherwise(acc)

    initial = array(struct(previous_exit, previous_exit)).cast(
        "array<struct<_before bigint, _exit bigint>>"
    )
    return aggregate(
        transitions, initial, accumulate, lambda acc: F.slice(acc, 2, size(acc))
    )
