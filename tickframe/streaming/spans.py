"""Partition streaming tables into time spans, so a batch reads and rewrites only those it affects."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, unix_micros, zeroifnull

from tickframe.functions.clock import HOUR, floor_time
from tickframe.functions.columns import ColumnLike
from tickframe.sources.store import (
    SPAN_PARTITION_COLUMNS,
    TableChange,
    append,
    cluster_for_write,
    replace_days,
)

# Part of the storage layout: an existing stream cannot resume if this value changes.
SPAN_DURATION = HOUR


def span_id(time_col: ColumnLike) -> Column:
    """Return the ID of the span containing `time_col`. Null timestamps map to span 0."""
    return zeroifnull(
        call_function(
            "div", unix_micros(floor_time(time_col, SPAN_DURATION)), lit(SPAN_DURATION)
        )
    )


def distinct_spans(df: DataFrame) -> set[tuple[date, int]]:
    """Collect the distinct (`file_date`, `span`) pairs in one batch."""
    return set(map(tuple, df.select(*SPAN_PARTITION_COLUMNS).distinct().collect()))


def append_by_span(df: DataFrame) -> TableChange:
    return append(cluster_for_write(df, SPAN_PARTITION_COLUMNS), SPAN_PARTITION_COLUMNS)


def replace_spans(df: DataFrame, spans: Iterable[tuple[date, int]]) -> TableChange:
    return replace_days(
        cluster_for_write(df, SPAN_PARTITION_COLUMNS), spans, SPAN_PARTITION_COLUMNS
    )
