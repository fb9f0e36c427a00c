"""Streaming state persisted in the job's own store.

Order-dependent jobs maintain a `context` table with the few earlier ticks that can still affect
later results. Each micro-batch runs the batch operators over the union of its ticks and that
context. This spreads a high-volume contract across many tasks, as in a batch job, whereas per-key
state would confine it to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    inline,
    lit,
    max_by,
    struct,
)

from tickframe.sources.store import (
    TableChange,
    Period,
    Store,
    cluster_for_write,
    replace_days,
)


def union_with_stored(
    df: DataFrame, store: Store, table: str, periods: Iterable[Period] | None = None
) -> DataFrame:
    """Union a batch's rows with those that earlier batches committed to `table`."""
    if table not in store.tables:
        return df
    return df.union(store.read(table, periods).select(*df.columns))


def union_with_context(
    new_ticks: DataFrame, store: Store, days: Sequence[date]
) -> DataFrame:
    """Flag a batch's ticks as `is_new` and union them with the stored context for `days`."""
    return union_with_stored(
        new_ticks.withColumn("is_new", lit(True)), store, "context", days
    )


def replace_context(ticks: DataFrame, days: Sequence[date]) -> TableChange:
    """Build a change that overwrites the context for `days` with `ticks`."""
    return replace_days(cluster_for_write(ticks.withColumn("is_new", lit(False))), days)


def top_rows(
    df: DataFrame, group_cols: Sequence[str], *order_cols: Column
) -> DataFrame:
    """Return each group's top row by each of `order_cols`, with duplicates removed."""
    row_struct = struct(*(name for name in df.columns if name not in group_cols))
    max_rows = array_distinct(
        array_compact(
            array(*(max_by(row_struct, order_col) for order_col in order_cols))
        )
    )
    return (
        df.groupBy(*group_cols)
        .agg(max_rows.alias("_rows"))
        .select(*group_cols, inline("_rows"))
    )
