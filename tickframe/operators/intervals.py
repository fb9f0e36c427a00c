"""Range joins and sweep-line operations over half-open intervals of arbitrary lengths.

Spark would plan an inequality join as a nested loop within each key. Instead, each interval is
assigned to at most five bins of a width based on its length, and each point probes one bin per
width in use. The result is an equi-join in which a day-long interval costs no more than a
second-long one and no pair matches twice.

Bounds are timestamps or integers. Intervals that are empty or have a null bound contain no points,
and null join keys never match. Inputs are read more than once, so checkpoint expensive ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    stack,
    struct,
)

from tickframe.functions.clock import to_numeric
from tickframe.operators.scan import highest_before, scan, total
from tickframe.workspace import materialize

# Bin widths are the powers of four, up to 2^62.
_BITS_PER_LEVEL, _TOP_LEVEL = 2, 31


class Span(NamedTuple):
    """Column names for an interval's start (inclusive) and end (exclusive)."""

    start: str
    end: str

    def is_proper(self) -> Column:
        return col(self.start) < col(self.end)


def point_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    span: Span,
) -> DataFrame:
    """Join each point to all intervals containing `time_col`. Only `on` columns may be shared."""
    start, end = (to_numeric(intervals_df, name).cast("long") for name in span)
    length = greatest(end.cast("double") - start, lit(1))
    level = least(floor(log2(length) / _BITS_PER_LEVEL), lit(_TOP_LEVEL))
    shift = (level * _BITS_PER_LEVEL).cast("int")
    valid_df = intervals_df.filter(span.is_proper()).withColumn("_shift", shift)
    [shifts] = valid_df.agg(
        collect_set("_shift")
    ).first()  # At most one value per level

    def to_bin(value: Column) -> Column:
        return call_function("shiftright", value, col("_shift"))

    binned_df = valid_df.withColumn(
        "_bin", explode(sequence(to_bin(start), to_bin(end - 1)))
    )
    return (
        points_df.withColumn("_shift", explode(lit(sorted(shifts)).cast("array<int>")))
        .withColumn("_bin", to_bin(to_numeric(points_df, time_col).cast("long")))
        .join(binned_df, [*on, "_shift", "_bin"])
        .filter((col(span.start) <= col(time_col)) & (col(time_col) < col(span.end)))
        .drop("_shift", "_bin")
    )


def overlap_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Join intervals whose overlap has positive length, returning each pair once.

    When two intervals overlap, one contains the other's start. Equal starts match in both
    directions, so only the match where the left interval contains the right start is kept.
    """
    right_starts_df = point_join(
        right_df.filter(right_span.is_proper()),
        left_df,
        on,
        right_span.start,
        left_span,
    )
    left_starts_df = point_join(
        left_df.filter(left_span.is_proper()), right_df, on, left_span.start, right_span
    )
    starts_differ = col(left_span.start) != col(right_span.start)
    return left_starts_df.filter(starts_differ).unionByName(right_starts_df)


def find_concurrent_spans(
    intervals_df: DataFrame, by: Sequence[str], span: Span, min_depth: Column | int
) -> DataFrame:
    """Find each group's maximal spans covered by at least `min_depth` intervals.

    `peak` is the maximum overlap depth within a span. `min_depth` must be positive and may depend
    on the `by` columns. Depth is a running sum over start and end events, which avoids a self-join.
    """
    events = stack(lit(2), span.start, lit(1), span.end, lit(-1)).alias("_at", "_step")
    grouped_events = (
        intervals_df.filter(span.is_proper()).select(*by, events).groupBy(*by, "_at")
    )
    active_after = col("_depth") >= min_depth
    active_before = col("_depth") - col("_step") >= min_depth
    return (
        scan(
            materialize(grouped_events.agg(F.sum("_step").alias("_step"))), by, ["_at"]
        )
        .running(_depth=total("_step"))
        .running(_span=total((active_after & ~active_before).cast("int")))
        .rows.filter(active_before | active_after)
        .groupBy(*by, "_span")
        .agg(
            F.min("_at").alias(span.start),
            F.max("_at").alias(span.end),
            F.max("_depth").alias("peak"),
        )
        .drop("_span")
    )


def merge_spans(
    intervals_df: DataFrame,
    by: Sequence[str],
    span: Span,
    *agg_exprs: Column,
    max_gap: int = 0,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most `max_gap` apart.

    Zero-length intervals are included. `agg_exprs` aggregate the intervals in each merged span.
    """
    start, end = (to_numeric(intervals_df, name) for name in span)
    is_new_span = coalesce(start - col("_reached") > max_gap, lit(True))
    return (
        scan(intervals_df, by, span)
        .running(_reached=highest_before(end))
        .running(_span=total(is_new_span.cast("int")))
        .rows.groupBy(*by, "_span")
        .agg(
            F.min(span.start).alias(span.start),
            F.max(span.end).alias(span.end),
            *agg_exprs,
        )
        .drop("_span")
    )


def subtract_spans(
    intervals_df: DataFrame,
    exclusions_df: DataFrame,
    on: Sequence[str],
    span: Span,
    exclusion: Span,
) -> DataFrame:
    """Subtract same-key exclusions from each interval, returning one row per maximal remainder.

    Intervals are joined to the gaps between exclusions, so every match is an output row no matter
    how many exclusions overlap. `on` must name at least one column. Intervals with a null key are
    returned unchanged.
    """
    intervals_df = intervals_df.filter(span.is_proper())
    gap = Span("_reached", "_next")
    # Zero-length sentinel exclusions at both ends of a key's range bound its first and last gaps.
    bounds_df = intervals_df.groupBy(*on).agg(
        array(F.min(span.start), F.max(span.end)).alias("_ends")
    )
    sentinels_df = bounds_df.select(*on, explode("_ends").alias("_at")).select(
        "*", "_at"
    )
    covered_df = (
        exclusions_df.dropna(subset=list(on))
        .filter(exclusion.is_proper())
        .select(*on, *exclusion)
        .union(sentinels_df)
    )
    longest_df = covered_df.groupBy(*on, exclusion.start).agg(
        F.max(exclusion.end).alias(exclusion.end)
    )

    join_key = struct(*on).alias("_on")  # A struct key makes the join null-safe
    gaps_df = (
        scan(materialize(longest_df), on, [exclusion.start])
        .running(_reached=highest_before(exclusion.end))
        .rows.select(join_key, gap.start, col(exclusion.start).alias(gap.end))
        .filter(gap.is_proper())
    )
    return (
        overlap_join(
            intervals_df.select("*", join_key), materialize(gaps_df), ["_on"], span, gap
        )
        .withColumn(span.start, greatest(span.start, gap.start))
        .withColumn(span.end, least(span.end, gap.end))
        .select(*intervals_df.columns)
    )
