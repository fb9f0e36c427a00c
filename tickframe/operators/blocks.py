"""Skew handling: range-partition ordered groups that are too large for one task.

A window function processes each group in a single task, which does not scale when one day or one
contract holds a large share of the table. `plan_blocks` computes group sizes and, for oversized
groups only, samples block boundaries along their sort order. Operators then process each block
independently and propagate a small summary between blocks. The boundaries affect only load
balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tickframe.functions.columns import ColumnLike, column, last_by
from tickframe.workspace import materialize

BLOCK = "_block"

# Session config: maximum rows in a group before it is split. Derived from the data if unset.
MAX_GROUP_ROWS = "spark.tickframe.maxGroupRows"

# A group is split if it would produce more rows than this, regardless of core count. A smaller group
# is split if it exceeds an even per-task share of the rows, unless it is too small to benefit.
MAX_TASK_ROWS = 4_000_000
_MIN_ROWS_TO_SPLIT = 50_000
_TASKS_PER_CORE = 2
_MIN_TASK_ROWS = 5_000

_BLOCKS_PER_LIMIT = 4
_SAMPLES_PER_BLOCK = 16
# Caps the boundaries collected to the driver, and lets one double encode three sort keys exactly.
_MAX_BLOCKS = 65_536


@dataclass(frozen=True)
class GroupStats:
    """Group size statistics for a DataFrame, computed once and reused across a pipeline.

    If no group is `large`, the pipeline can repartition once with `gather` and needs no further
    shuffles. Otherwise each step shuffles on its own finer-grained keys, and reused results are
    checkpointed. `limit` and `partitions` are based on the output row count, at `fan_out` rows per
    input row, because AQE sizes partitions by compressed input bytes, which poorly predict the cost
    of a window or a fan-out. `crowded` is true if a default shuffle, which may be coalesced to one
    partition per core, could put too many groups into one task.
    """

    by: tuple[str, ...]
    largest: int
    limit: int
    partitions: int
    fan_out: int = 1
    crowded: bool = False

    @classmethod
    def measure(cls, df: DataFrame, by: Sequence[str], fan_out: int = 1) -> GroupStats:
        """Compute group statistics with one aggregation over the grouping columns."""
        sizes = df.groupBy(*by).count().agg(F.max("count"), F.sum("count"))
        largest, total_rows = (count or 0 for count in sizes.collect()[0])
        return cls.of_size(df.sparkSession, by, largest, total_rows, fan_out)

    @classmethod
    def of_size(
        cls,
        spark: SparkSession,
        by: Sequence[str],
        largest: int,
        total_rows: int,
        fan_out: int = 1,
    ) -> GroupStats:
        """Build group statistics from precomputed row counts."""
        target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        default_limit = min(
            max(total_rows // target_tasks, _MIN_ROWS_TO_SPLIT),
            MAX_TASK_ROWS // fan_out,
        )
        limit = int(spark.conf.get(MAX_GROUP_ROWS, str(default_limit)))
        limit = max(limit, _BLOCKS_PER_LIMIT * (total_rows // _MAX_BLOCKS + 1))
        output_rows = total_rows * fan_out
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_for_parallelism = min(
            max(target_tasks, shuffle_partitions), output_rows // _MIN_TASK_ROWS + 1
        )
        min_for_size = _BLOCKS_PER_LIMIT * output_rows // MAX_TASK_ROWS
        n_partitions = max(min_for_parallelism, min_for_size)
        may_overload_task = min_for_size > min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        )
        return cls(tuple(by), largest, limit, n_partitions, fan_out, may_overload_task)

    @property
    def large(self) -> bool:
        """Whether any group is too large for one task."""
        return self.largest > self.limit

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the grouping columns, unless any group is oversized."""
        return df if self.large else df.repartition(self.partitions, *self.by)

    def share(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` if any group is oversized, since skew handling reads it more than once."""
        return materialize(df) if self.large else df

    def narrowed(self, df: DataFrame, by: Sequence[str]) -> GroupStats:
        """Return statistics for a finer grouping, recomputed only if a group could be oversized.

        `df` must have no more rows than the DataFrame these statistics describe.
        """
        if self.large:
            return GroupStats.measure(df, by, self.fan_out)
        return replace(self, by=tuple(by))


@dataclass(frozen=True)
class BlockPlan:
    """The boundaries at which a DataFrame's groups are split into blocks.

    Each boundary in `cuts` is a group hash followed by sort key values. `leading_keys` holds the
    values of the first grouping column for the groups that are split.
    """

    groups: GroupStats
    cuts: tuple[tuple[float, ...], ...] = ()
    leading_keys: tuple = ()

    @property
    def by(self) -> tuple[str, ...]:
        return self.groups.by

    @property
    def split(self) -> bool:
        """Whether any group is split."""
        return bool(self.cuts)

    @property
    def keys(self) -> list[str]:
        """The partition keys: the grouping columns, plus the block number if any group is split."""
        return [*self.by, BLOCK] if self.split else list(self.by)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by `keys`, with an explicit partition count to prevent AQE coalescing."""
        return df.repartition(self.groups.partitions, *self.keys)

    def arrange(self, df: DataFrame, *order_by: ColumnLike) -> DataFrame:
        """Repartition for writing, keeping small groups whole and spreading large ones over tasks."""
        return self.gather(self.assign(df, *order_by)).drop(BLOCK)

    def may_be_split(self) -> Column:
        """Return a pushdown-friendly predicate that matches all split groups, and possibly others."""
        leading_key = col(self.by[0])
        return leading_key.isin(*self.leading_keys) | leading_key.isNull()

    def assign(
        self, df: DataFrame, *order_by: ColumnLike, name: str = BLOCK
    ) -> DataFrame:
        """Add the block number, which is non-decreasing in `order_by` within each group."""
        if not self.split:
            return df
        # Encode each sort key as its rank among the boundary values. The ranks are the digits of a
        # mixed-radix number that compares with the boundaries exactly as the composite key does.
        df = df.withColumn("_position", lit(0.0))
        boundary_positions = np.zeros(len(self.cuts))
        for key, values in zip(
            _sort_keys(self.by, order_by), np.array(self.cuts).T, strict=True
        ):
            edges = np.unique([values, np.nextafter(values, np.inf)])
            base = len(edges) + 1
            df = _bucketize(df.withColumn("_key", key), "_key", edges, "_digit")
            df = df.withColumn("_position", col("_position") * base + col("_digit"))
            df = df.drop("_digit")
            boundary_positions = boundary_positions * base + np.searchsorted(
                edges, values, side="right"
            )
        df = _bucketize(df, "_position", np.unique(boundary_positions), name)
        return df.withColumn(name, col(name).cast("int"))

    def carried_in(
        self,
        df: DataFrame,
        series_keys: Sequence[str],
        order_by: str,
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Return the last non-null `value_cols` of the group's earlier blocks, per block and series.

        `df` must already have block numbers. Values are also forward-filled into blocks where a
        series has no rows.
        """
        last_values = (
            df.filter(self.may_be_split())
            .groupBy(*self.keys, *series_keys)
            .agg(*(last_by(value, order_by).alias(value) for value in value_cols))
        )
        max_sort_key = [lit(np.inf)] * (len(self.cuts[0]) - 1)
        window = Window.partitionBy(*self.by, *series_keys).orderBy(BLOCK)
        fill_ranges = self.assign(last_values, *max_sort_key, name="_final").select(
            *self.keys,
            *series_keys,
            *(
                last(value, ignorenulls=True).over(window).alias(value)
                for value in value_cols
            ),
            coalesce(lead(BLOCK).over(window), "_final").alias("_until"),
        )
        return (
            fill_ranges.filter(col("_until") > col(BLOCK))
            .withColumn(BLOCK, explode(sequence(col(BLOCK) + 1, "_until")))
            .drop("_until")
        )


def plan_blocks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    parent_stats: GroupStats | None = None,
    fan_out: int = 1,
) -> BlockPlan:
    """Sample block boundaries for the oversized groups of `df`.

    `order_by` is one or two non-null numeric columns; if two, the first must be exactly
    representable as a double. Group sizes are not computed if `parent_stats` describes a coarser
    grouping with no oversized groups. Without `parent_stats`, `fan_out` gives the number of output
    rows per input row.
    """
    if len(order_by) not in (1, 2):
        raise ValueError("blocks are cut on one or two sort keys")
    stats = (
        parent_stats.narrowed(df, by)
        if parent_stats
        else GroupStats.measure(df, by, fan_out)
    )
    if not stats.large:
        return BlockPlan(stats)
    block_rows = stats.limit // _BLOCKS_PER_LIMIT
    stride = min(block_rows, _SAMPLES_PER_BLOCK)
    window = Window.partitionBy(*by)
    boundary_rows = (
        df.select(*by, struct(*_sort_keys(by, order_by)).alias("_cut"))
        .sample(stride / block_rows, seed=0)
        .withColumn("_rank", row_number().over(window.orderBy("_cut")))
        .withColumn("_sampled", F.count("*").over(window))
        .filter(
            (col("_rank") % stride == 0)
            & (col("_sampled") > stride * _BLOCKS_PER_LIMIT)
        )
        .select(by[0], "_cut")
        .collect()
    )
    boundaries = tuple(tuple(boundary) for _, boundary in boundary_rows)
    return BlockPlan(
        stats, boundaries, tuple({leading_key for leading_key, _ in boundary_rows})
    )


def _sort_keys(by: Sequence[str], order_by: Sequence[ColumnLike]) -> list[Column]:
    return [column(key).cast("double") for key in (xxhash64(*by), *order_by)]


def _bucketize(
    df: DataFrame, input_col: str, edges: np.ndarray, name: str
) -> DataFrame:
    """Replace `input_col` with its bucket index `name`: the number of `edges` at or below it."""
    splits = [-np.inf, *edges.tolist(), np.inf]
    return (
        Bucketizer(splits=splits, inputCol=input_col, outputCol=name)
        .transform(df)
        .drop(input_col)
    )
