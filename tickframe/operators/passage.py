"""First-passage search: find where each row's path first hits a barrier or its horizon ends.

Comparing each row with its whole path would be quadratic in a dense series. A min/max segment tree
skips segments that hit no barrier, so the cost per row is logarithmic in the path length.

A series too large for one task is split into blocks. The minima and maxima of later blocks are
added to the same tree, and a row that exits in one of them is shuffled there for a second search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickframe.operators.batches import as_numpy
from tickframe.operators.blocks import BLOCK, BlockPlan, plan_blocks
from tickframe.workspace import materialize_lookup, materialize

_ORDER_COLUMNS = ["at", "seq"]
_EXIT_COLUMNS = {"exit_at": "at", "exit_seq": "seq", "exit_value": "value"}
_MAX_TIME = 2**63 - 1


def find_first_passages(
    series: DataFrame, by: Sequence[str], barrier: float, horizon: int
) -> DataFrame:
    """Add `exit_at`, `exit_seq` and `exit_value`, given non-null `at`, `seq`, `value` and `unit`.

    A row's path is the later rows of its group, ordered by `at` and `seq`, up to `horizon` after
    its own time. The exit is the first of them whose value is at least `barrier` units away, or the
    last if none is. A row with an empty path is its own exit.
    """
    if barrier <= 0:
        raise ValueError("the barrier must be positive")
    search = _BarrierSearch(barrier, horizon)
    blocks = plan_blocks(series, by, _ORDER_COLUMNS)
    schema = series.withColumns(
        {name: col(source) for name, source in _EXIT_COLUMNS.items()}
    ).schema
    if not blocks.split:
        groups = blocks.gather(series).groupBy(*by)
        return groups.applyInArrow(
            lambda rows: search.in_block(rows).drop_columns(BLOCK), schema
        )

    blocked_df = materialize(blocks.assign(series, *_ORDER_COLUMNS))
    local_results = materialize(
        blocked_df.groupBy(*blocks.keys)
        .cogroup(
            _lookahead_summaries(blocked_df, blocks, horizon).groupBy(*blocks.keys)
        )
        .applyInArrow(
            lambda rows, lookahead: search.in_block(
                rows.drop_columns(BLOCK), lookahead
            ),
            StructType(list(schema)).add(BLOCK, "integer"),
        )
    )
    # Many rows may exit in the same block, so salt the key to avoid skew.
    pending = local_results.dropna(subset=BLOCK).drop(*_EXIT_COLUMNS)
    num_salts = ceil(count("*") / blocks.groups.limit).alias("_pieces")
    salt_counts = materialize_lookup(pending.groupBy(*blocks.keys).agg(num_salts))
    keys = [*blocks.keys, "_piece"]
    pending = pending.join(salt_counts, blocks.keys)
    targets = blocked_df.join(salt_counts, blocks.keys)
    pending = pending.withColumn(
        "_piece", pmod(xxhash64(*_ORDER_COLUMNS), col("_pieces"))
    )
    targets = targets.withColumn(
        "_piece", explode(sequence(lit(0), col("_pieces") - 1))
    )
    cogrouped = pending.groupBy(*keys).cogroup(targets.groupBy(*keys))
    input_cols = series.columns
    remote_results = cogrouped.applyInArrow(
        lambda rows, target: search.abroad(rows.select(input_cols), target), schema
    )
    return local_results.filter(col(BLOCK).isNull()).drop(BLOCK).union(remote_results)


def _lookahead_summaries(
    blocked_df: DataFrame, blocks: BlockPlan, horizon: int
) -> DataFrame:
    """Pair each block with its own summary and those of later blocks within the horizon."""
    next_start = lead("start", default=_MAX_TIME).over(
        Window.partitionBy(*blocks.by).orderBy(BLOCK)
    )
    summaries = materialize(
        blocked_df.filter(blocks.may_be_split())
        .groupBy(*blocks.keys)
        .agg(F.min("value"), F.max("value"), F.min("at"), F.max("at") + horizon)
        .toDF(*blocks.keys, "low", "high", "start", "reach")
        .withColumn("next_at", next_start)
    )
    other_blocks = summaries.withColumnRenamed(BLOCK, "other").drop("reach")
    pairs = summaries.select(*blocks.keys, "reach").join(other_blocks, list(blocks.by))
    return pairs.filter((col("other") >= col(BLOCK)) & (col("start") <= col("reach")))


@dataclass(frozen=True)
class _BarrierSearch:
    barrier: float
    horizon: int

    def in_block(self, rows: pa.Table, lookahead: pa.Table | None = None) -> pa.Table:
        """Find each row's exit in this block, or the ID of the later block that contains it."""
        rows = _sort_rows(rows)
        segments, block_ids = _rows_to_segments(rows), np.zeros(1, np.int32)
        if lookahead:
            lookahead = lookahead.sort_by("other")
            summaries = [
                as_numpy(lookahead[name]) for name in ("low", "high", "next_at")
            ]
            segments[2][-1], block_ids = summaries[2][0], as_numpy(lookahead["other"])
            segments = [
                np.append(local, summary[1:])
                for local, summary in zip(segments, summaries)
            ]
        exit_indices = self._exits(rows, np.arange(len(rows)), *segments)
        block_offsets = np.maximum(exit_indices - len(rows) + 1, 0)
        result = _with_exits(rows, rows, exit_indices - block_offsets)
        return result.append_column(
            BLOCK, pa.array(block_ids[block_offsets], mask=block_offsets == 0)
        )

    def abroad(self, rows: pa.Table, target: pa.Table) -> pa.Table:
        """Add exits to rows from earlier blocks that are known to exit in the `target` block."""
        target = _sort_rows(target)
        exit_indices = self._exits(
            rows, np.zeros(len(rows), np.int64), *_rows_to_segments(target)
        )
        return _with_exits(rows, target, exit_indices)

    def _exits(
        self, rows: pa.Table, starts: np.ndarray, lows, highs, next_times
    ) -> np.ndarray:
        """Find each row's first segment, from its start on, that hits a barrier or ends its path.

        If the current node contains the exit, the search descends to its left child. Otherwise it
        advances to the largest node that begins where the current one ends.
        """
        size = 1 << (len(lows) - 1).bit_length()
        lows = _build_segment_tree(lows, size, np.minimum)
        highs = _build_segment_tree(highs, size, np.maximum)
        next_times = _build_segment_tree(next_times, size, np.maximum)
        values, units, times = (
            as_numpy(rows[name]) for name in ("value", "unit", "at")
        )
        nodes = starts + size
        active_rows = np.arange(len(rows))
        while len(active_rows):
            node = nodes[active_rows]
            value = values[active_rows]
            max_move = (
                np.maximum(highs[node] - value, value - lows[node]) / units[active_rows]
            )
            has_exit = (max_move >= self.barrier) | (
                next_times[node] > times[active_rows] + self.horizon
            )
            unresolved = ~has_exit | (node < size)
            active_rows = active_rows[unresolved]
            node = node[unresolved]
            has_exit = has_exit[unresolved]
            nodes[active_rows] = np.where(
                has_exit, 2 * node, (node + 1) // ((node + 1) & ~node)
            )
        return nodes - size


def _build_segment_tree(leaves: np.ndarray, size: int, combine: np.ufunc) -> np.ndarray:
    """Build a segment tree in which node n has children 2n and 2n + 1, and leaves start at `size`."""
    levels = [np.pad(leaves, (0, size - len(leaves)), "edge")]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


def _rows_to_segments(rows: pa.Table) -> list[np.ndarray]:
    """Convert sorted rows to single-row segments: arrays of lows, highs and next-row times."""
    values = as_numpy(rows["value"])
    return [values, values, np.append(as_numpy(rows["at"])[1:], _MAX_TIME)]


def _sort_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in _ORDER_COLUMNS])


def _with_exits(rows: pa.Table, target: pa.Table, exit_indices: np.ndarray) -> pa.Table:
    for name, source in _EXIT_COLUMNS.items():
        rows = rows.append_column(name, target[source].take(exit_indices))
    return rows
