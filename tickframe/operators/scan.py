"""Running aggregates over ordered groups of any size.

    scan(ticks, by=["file_date", "symbol"], order=["seq"]).running(before=previous("bp0")).rows

Groups that fit in a task use a plain window. Larger ones are split into blocks: each block
evaluates the window independently and then merges in a one-row summary of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    lag,
    last,
    lit,
    struct,
    when,
)

from tickframe.functions.clock import to_numeric
from tickframe.functions.columns import ColumnLike, column, first_by, last_by
from tickframe.operators.blocks import BLOCK, BlockPlan, GroupStats, plan_blocks

# Weights double every half-life, and reset after this many half-lives to avoid overflow.
_HALF_LIVES_PER_EPOCH = 256


@dataclass(frozen=True)
class _AssociativeAggregate:
    """A window function (`along`), its per-block aggregate (`whole`) and a `merge` of two results."""

    along: Callable[[Column], Column]
    whole: Callable[[Column, Sequence[str]], Column]
    merge: Callable[[Column, Column], Column]


_LAST = _AssociativeAggregate(
    along=lambda value: last(value, ignorenulls=True),
    whole=lambda value, order: last_by(value, *order),
    merge=lambda earlier, later: coalesce(later, earlier),
)
_FIRST = _AssociativeAggregate(
    along=lambda value: first(value, ignorenulls=True),
    whole=lambda value, order: first_by(value, *order),
    merge=coalesce,
)
_MAX = _AssociativeAggregate(
    along=F.max, whole=lambda value, _: F.max(value), merge=greatest
)
_SUM = _AssociativeAggregate(
    along=F.sum,
    whole=lambda value, _: F.sum(value),
    merge=lambda earlier, later: coalesce(earlier + later, earlier, later),
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of non-null values from a group's first row to offset `last_row` (0 or -1)."""

    fold: _AssociativeAggregate
    value: Column
    last_row: int


def earliest(value: ColumnLike) -> RunningAggregate:
    """Return the first non-null value up to and including the current row."""
    return RunningAggregate(_FIRST, column(value), 0)


def latest(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(_LAST, column(value), 0)


def previous(value: ColumnLike) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(_LAST, column(value), -1)


def highest(value: ColumnLike) -> RunningAggregate:
    """Return the running maximum, including the current row."""
    return RunningAggregate(_MAX, column(value), 0)


def highest_before(value: ColumnLike) -> RunningAggregate:
    """Return the running maximum, excluding the current row."""
    return RunningAggregate(_MAX, column(value), -1)


def total(value: ColumnLike) -> RunningAggregate:
    """Return the running sum, including the current row."""
    return RunningAggregate(_SUM, column(value), 0)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return total(lit(1))


@dataclass(frozen=True)
class Scan:
    """A DataFrame with an ordering within each group. Chained steps share one shuffle."""

    frame: DataFrame
    blocks: BlockPlan
    order: tuple[str, ...]
    gathered: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(BLOCK)

    def running(self, **aggregates: RunningAggregate) -> Scan:
        """Add one column per aggregate."""
        window = Window.partitionBy(*self.blocks.keys).orderBy(*self.order)
        windows = {
            end: window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
        }
        specs = aggregates.items()
        frame = self._in_place().withColumns(
            {name: s.fold.along(s.value).over(windows[s.last_row]) for name, s in specs}
        )
        if not self.blocks.split:
            return replace(self, frame=frame)

        summaries = self._summarise(
            self.frame,
            *(s.fold.whole(s.value, self.order).alias(name) for name, s in specs),
        )
        prior_blocks = self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(s.fold.along(col(n)).over(prior_blocks).alias(n) for n, s in specs)
        )
        merged = {
            name: s.fold.merge(col("_carry")[name], col(name)) for name, s in specs
        }
        return self._take_in(frame, summaries, carry, merged)

    def decayed_sum(
        self, name: str, value: Column, elapsed: Column, half_life: int
    ) -> Scan:
        """Add an exponentially decayed running sum of `value` with the given `half_life`.

        `elapsed` is the time since the previous row, as a non-negative integer.
        """
        frame = self._in_place().withColumns({name: value, "_elapsed": elapsed})
        frame = _with_decayed_sum(frame, self.blocks.keys, self.order, name, half_life)
        if not self.blocks.split:
            return replace(self, frame=frame.drop("_age"))

        summaries = self._summarise(
            frame,
            last_by(name, *self.order).alias(name),
            F.max("_age").alias("_elapsed"),
        )
        summaries = _with_decayed_sum(
            summaries, self.blocks.by, [BLOCK], name, half_life
        )
        carry = lag(name).over(self._across_blocks())
        decayed_carry = coalesce("_carry", lit(0.0)) * F.pow(
            0.5, col("_age") / half_life
        )
        merged = self._take_in(
            frame, summaries, carry, {name: col(name) + decayed_carry}
        )
        return replace(merged, frame=merged.frame.drop("_age"))

    def _in_place(self) -> DataFrame:
        """Return the window input, repartitioned by block if needed.

        Summaries read `frame` directly so that they are partially aggregated before any shuffle.
        """
        if self.gathered or not self.blocks.split:
            return self.frame
        return self.blocks.gather(self.frame)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.blocks.by).orderBy(BLOCK)

    def _summarise(self, frame: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            frame.filter(self.blocks.may_be_split())
            .groupBy(*self.blocks.keys)
            .agg(*aggregates)
        )

    def _take_in(
        self,
        frame: DataFrame,
        summaries: DataFrame,
        carry: Column,
        merged: dict[str, Column],
    ) -> Scan:
        carries = summaries.select(*self.blocks.keys, carry.alias("_carry"))
        joined = frame.join(carries, self.blocks.keys, "left").withColumns(merged)
        return replace(self, frame=joined.select(*frame.columns), gathered=True)


def scan(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    within: GroupStats | None = None,
    *,
    gathered: bool = False,
) -> Scan:
    """Order each group of `frame` by one or two non-null numeric or timestamp columns without ties.

    Unless `within` shows that the enclosing groups are small, group sizes are computed first and
    `frame` may be read again, so materialize it if it is expensive. The number of tasks scales with
    the row count, unless `gathered` indicates that the caller has already partitioned by group.
    """
    sort_keys = [to_numeric(frame, name) for name in order]
    blocks = plan_blocks(frame, by, sort_keys, within)
    if blocks.groups.crowded and not blocks.split and not gathered:
        frame = blocks.gather(frame)
    return Scan(blocks.assign(frame, *sort_keys), blocks, tuple(order))


def _with_decayed_sum(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    half_life: int,
) -> DataFrame:
    """Replace column `name` with its decayed sum, and `_elapsed` with its running total `_age`.

    Weighting each value by 2^(age / half_life) makes the recurrence a plain running sum. Only the
    previous epoch is carried forward: older values have decayed by a factor of more than 2^256.
    """
    epoch_length = half_life * _HALF_LIVES_PER_EPOCH
    bounds = (Window.unboundedPreceding, 0)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    epoch_window = Window.partitionBy(*keys, "_epoch").orderBy(*order)
    carry_window = Window.partitionBy(*keys).orderBy("_epoch", *order)

    epochs_elapsed = col("_epoch") - lag("_epoch").over(carry_window)
    carry = lag("_sum").over(carry_window) * F.pow(
        0.5, epochs_elapsed * _HALF_LIVES_PER_EPOCH
    )
    filled_carry = last("_handed_over", ignorenulls=True).over(
        carry_window.rowsBetween(*bounds)
    )
    return (
        frame.withColumn(
            "_age", F.sum("_elapsed").over(group_window.rowsBetween(*bounds))
        )
        .withColumn("_epoch", expr(f"_age div {epoch_length}"))
        .withColumn("_weight", F.pow(2.0, col("_age") % epoch_length / half_life))
        .withColumn(
            "_sum",
            F.sum(col(name) * col("_weight")).over(epoch_window.rowsBetween(*bounds)),
        )
        .withColumn("_handed_over", when(epochs_elapsed > 0, carry))
        .withColumn(
            name, (col("_sum") + coalesce(filled_carry, lit(0.0))) / col("_weight")
        )
        .drop("_elapsed", "_epoch", "_weight", "_sum", "_handed_over")
    )
