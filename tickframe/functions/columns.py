"""General helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, max_by, min_by, struct, when

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def clamp(value: Column, low: float, high: float) -> Column:
    """Hold `value` between two bounds; unlike `least` and `greatest`, null stays null."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def first_by(value: ColumnLike, *order: ColumnLike) -> Column:
    """Aggregate: the non-null value that comes first in `order`."""
    return min_by(value, _sort_key_if_not_null(value, order))


def last_by(value: ColumnLike, *order: ColumnLike) -> Column:
    """Aggregate: the non-null value that comes last in `order`."""
    return max_by(value, _sort_key_if_not_null(value, order))


def _sort_key_if_not_null(value: ColumnLike, order: tuple[ColumnLike, ...]) -> Column:
    # A lone key stays primitive, which keeps the aggregate hash-based.
    key = column(order[0]) if len(order) == 1 else struct(*order)
    return when(column(value).isNotNull(), key)
