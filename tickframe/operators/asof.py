"""As-of joins: look up the latest value at, or at fixed offsets from, each probe's timestamp.

Probes (left side) and quotes (right side) are unioned, shuffled once and sorted by time. Each
offset is then a range window frame over that order, which avoids both a non-equi join and
duplicating probes per offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, max_by, pmod, when

from tickframe.functions.clock import to_numeric
from tickframe.operators.blocks import BLOCK, BlockPlan, GroupStats, plan_blocks
from tickframe.workspace import materialize

_MIN_TIME_SENTINEL = -(2**62)
_MIN_PROBE_SENTINEL = -(2.0**64)


class Lookup(NamedTuple):
    """The last non-null `value` at or before the probe's time plus `offset` microseconds."""

    value: str
    offset: int = 0


class SeriesUniverse(NamedTuple):
    """The set of series to look up for each probe.

    `table` has one row per series, identified by the column `series`, and is joined to the probes
    on their common columns. Its other columns are added to the result.
    """

    table: DataFrame
    series: str


def get_last_per_timestamp(
    quotes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: str = "seq",
) -> DataFrame:
    """Deduplicate on `keys`, which include the time, keeping the last `value_cols` by `order_by`."""
    return quotes.groupBy(*keys).agg(
        *(max_by(value, order_by).alias(value) for value in value_cols)
    )


def asof_join(
    probes: DataFrame,
    quotes: DataFrame,
    stats: GroupStats,
    *,
    time: str,
    lookups: Mapping[str, Lookup],
    roster: SeriesUniverse | None = None,
    probe_id: str | None = None,
) -> DataFrame:
    """Add one column per entry of `lookups` to `probes`, matching within the groups of `stats`.

    Both DataFrames must contain the grouping columns and a non-null `time` column (timestamp or
    microseconds). `quotes` must have at most one row per series and timestamp, and `probes` must
    have no duplicate rows. With a `roster`, each probe produces one row per series, and each series
    is a separate group. Only the probes are replicated, and they are read once more to size the tasks.

    `stats` is computed on the source table of both DataFrames. If any group is oversized, both are
    read several times, so expensive inputs should be checkpointed. Oversized groups are split into
    time blocks, and the numeric `probe_id` column breaks ties between probes with equal timestamps.
    """
    has_large_groups = stats.large
    if roster:
        join_keys = [name for name in roster.table.columns if name in probes.columns]
        probes = probes.join(roster.table, join_keys)
        series_stats = GroupStats.measure(
            probes, [*stats.by, roster.series], fan_out=len(lookups)
        )
        stats = replace(
            series_stats, partitions=max(series_stats.partitions, stats.partitions)
        )
    join = _AsOfJoin(probes.columns, _alias_lookups(lookups))
    probes = probes.withColumn("_at", to_numeric(probes, time))
    quotes = quotes.select(
        *stats.by,
        to_numeric(quotes, time).alias("_at"),
        *(col(value.removeprefix("_quoted_")).alias(value) for value in join.values),
    )
    if not has_large_groups and not stats.large:
        return join.sweep(probes, quotes, BlockPlan(stats))
    return join.in_blocks(
        probes.withColumn("_tie", col(probe_id or "_at")), quotes, stats
    )


def asof_self_join(
    df: DataFrame, stats: GroupStats, *, time: str, lookups: Mapping[str, Lookup]
) -> DataFrame:
    """As-of join `df` with itself, replacing the lookups' source columns with their results."""
    value_cols = [lookup.value for lookup in lookups.values()]
    if stats.large:
        df = materialize(df)
        return asof_join(df.drop(*value_cols), df, stats, time=time, lookups=lookups)
    with_time = df.withColumn("_at", to_numeric(df, time))
    return with_time.select("*", *_build_range_lookups(lookups, stats.by)).drop(
        "_at", *value_cols
    )


def _alias_lookups(lookups: Mapping[str, Lookup]) -> dict[str, Lookup]:
    """Prefix the lookups' value columns to avoid name collisions with probe columns."""
    return {
        name: Lookup(f"_quoted_{value}", offset)
        for name, (value, offset) in lookups.items()
    }


def _build_range_lookups(
    lookups: Mapping[str, Lookup], keys: Sequence[str]
) -> list[Column]:
    window = Window.partitionBy(*keys).orderBy("_at")
    return [
        last(value, ignorenulls=True)
        .over(window.rangeBetween(Window.unboundedPreceding, offset))
        .alias(name)
        for name, (value, offset) in lookups.items()
    ]


@dataclass(frozen=True)
class _AsOfJoin:
    probe_columns: list[str]
    lookups: Mapping[str, Lookup]

    @property
    def values(self) -> list[str]:
        return sorted({lookup.value for lookup in self.lookups.values()})

    @property
    def offsets(self) -> list[int]:
        return sorted({lookup.offset for lookup in self.lookups.values()})

    def sweep(
        self, probes: DataFrame, quotes: DataFrame, plan: BlockPlan, *extra_cols: str
    ) -> DataFrame:
        """Resolve each lookup using only the quotes in the probe's block."""
        combined = probes.withColumn("_probe", lit(True)).unionByName(
            quotes.withColumn("_probe", lit(False)), allowMissingColumns=True
        )
        if plan.split or plan.groups.crowded or plan.groups.fan_out > 1:
            combined = plan.gather(combined)
        lookup_cols = _build_range_lookups(self.lookups, plan.keys)
        resolved = combined.select(
            *self.probe_columns, *extra_cols, "_probe", *lookup_cols
        )
        return resolved.filter("_probe").drop("_probe")

    def in_blocks(
        self, probes: DataFrame, quotes: DataFrame, stats: GroupStats
    ) -> DataFrame:
        """Join in time blocks, seeding each block with the latest values from earlier blocks."""
        quote_tiebreaker = lit(_MIN_PROBE_SENTINEL)
        offsets = lit(self.offsets).cast("array<bigint>")
        # A burst of probes adds load at every lookup time, so boundary sampling must cover all offsets.
        sampled_offset = offsets[pmod(F.hash("_at", "_tie"), lit(len(self.offsets)))]
        workload = probes.select(
            *stats.by, (col("_at") + sampled_offset).alias("_at"), "_tie"
        )
        workload = workload.union(quotes.select(*stats.by, "_at", quote_tiebreaker))
        plan = plan_blocks(workload, stats.by, ["_at", "_tie"], fan_out=stats.fan_out)
        if not plan.split:
            return self.sweep(probes, quotes, plan)

        quotes = plan.assign(quotes, "_at", quote_tiebreaker)
        seeds = plan.carried_in(quotes, [], "_at", self.values)
        quotes = quotes.unionByName(
            materialize(seeds.withColumn("_at", lit(_MIN_TIME_SENTINEL)))
        )
        probes = plan.assign(probes, col("_at") + self.offsets[0], "_tie")
        if len(self.offsets) == 1:
            return self.sweep(probes, quotes, plan)

        probes = plan.assign(
            probes, col("_at") + self.offsets[-1], "_tie", name="_final"
        )
        is_single_block = col(BLOCK) == col("_final")
        cross_block_probes = probes.filter(plan.may_be_split() & ~is_single_block).drop(
            BLOCK
        )
        return self.sweep(probes.filter(is_single_block), quotes, plan).unionByName(
            self._across_cuts(
                cross_block_probes, quotes.filter(plan.may_be_split()), plan, offsets
            )
        )

    def _across_cuts(
        self, probes: DataFrame, quotes: DataFrame, plan: BlockPlan, offsets: Column
    ) -> DataFrame:
        """Replicate each probe once per block its offsets fall in, then merge the partial results."""
        exploded = probes.withColumn("_offset", explode(offsets))
        block_probes = (
            plan.assign(exploded, col("_at") + col("_offset"), "_tie")
            .groupBy(*self.probe_columns, "_at", BLOCK)
            .agg(F.min("_offset").alias("_from"), F.max("_offset").alias("_to"))
        )
        min_offset = col("_from")
        max_offset = col("_to")
        merge_exprs = [
            F.max(when(lit(offset).between(min_offset, max_offset), col(name))).alias(
                name
            )
            for name, (_, offset) in self.lookups.items()
        ]
        partial_results = self.sweep(block_probes, quotes, plan, "_from", "_to")
        return partial_results.groupBy(*self.probe_columns).agg(*merge_exprs)
