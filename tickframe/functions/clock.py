"""Time arithmetic in whole microseconds, independent of the session's time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    translate,
    try_multiply,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from tickframe.functions.columns import ColumnLike, column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MAX_EPOCH_MILLIS = 9_000_000_000_000


def to_numeric(df: DataFrame, name: str) -> Column:
    """Return the named column, converted to epoch microseconds if it is a timestamp."""
    return (
        unix_micros(name) if df.schema[name].dataType == TimestampType() else col(name)
    )


def floor_time(time: ColumnLike, interval_micros: int) -> Column:
    """Round `time` down to a multiple of `interval_micros`."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def shift_time(time: ColumnLike, micros: int | Column) -> Column:
    return timestamp_micros(unix_micros(time) + micros)


def elapsed_micros(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def from_epoch_nanos(nanos: ColumnLike) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return timestamp_micros(call_function("div", column(nanos), lit(1_000)))


def to_epoch_nanos(time: ColumnLike) -> Column:
    """Convert a timestamp to epoch nanoseconds; null on 64-bit overflow."""
    return try_multiply(unix_micros(time), lit(1_000))


def from_epoch_millis(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a timestamp; null if negative or implausibly large."""
    millis = column(millis)
    return timestamp_millis(when(millis.between(0, MAX_EPOCH_MILLIS), millis))


def to_market_time(time: ColumnLike, zone: str) -> Column:
    """Convert `time` to wall-clock time in `zone`, as a TIMESTAMP_NTZ."""
    wall_micros = unix_micros(from_utc_timestamp(time, zone))
    return timestamp_add("MICROSECOND", wall_micros, expr("TIMESTAMP_NTZ '1970-01-01'"))


def format_local_date(time: ColumnLike, zone: str) -> Column:
    """Format the local date of `time` in `zone` as YYYYMMDD."""
    return translate(to_market_time(time, zone).cast("date").cast("string"), "-", "")


def arrival_sort_key() -> Column:
    """Return a numeric sort key that orders ticks by `local_time`, then by `seq`.

    Unlike a struct of the two, it has a fixed width, so aggregating on it avoids a sort.
    """
    return unix_micros("local_time").cast("decimal(19,0)") * lit(
        Decimal(2**64)
    ) + col("seq")
