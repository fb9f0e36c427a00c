"""Test interval joins and sweeps against brute force, and the feed gap reports built on them."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, at, rows, make_tick, make_ticks_df
from tickframe.functions.clock import SECOND
from tickframe.operators.intervals import (
    Span,
    find_concurrent_spans,
    merge_spans,
    overlap_join,
    point_join,
    subtract_spans,
)
from tickframe.quality.gaps import (
    feed_outages,
    quote_gaps,
    quote_uptime,
    overlapping_gaps,
)
from tickframe.session import setting
from tickframe.sources.tables import from_rows

A = Span("a_start", "a_end")
B = Span("b_start", "b_end")


def make_intervals_df(spark, side: str, intervals: list[tuple]):
    indexed = [(index, *interval) for index, interval in enumerate(intervals)]
    return from_rows(
        spark, indexed, f"{side} int, key string, {side}_start long, {side}_end long"
    )


def generate_random_intervals(seed: int) -> list[tuple]:
    """Generate mixed-length intervals, including tied, adjacent, duplicate, empty and null cases."""
    rng = random.Random(seed)
    starts = [rng.randrange(-60, 60) * rng.choice([1, 1, 4096]) for _ in range(250)]
    lengths = [-1, 0, 1, 2, 3, 4, 15, 16, 17, 5000, 10**12]
    intervals = [
        (rng.choice("xxy"), start, start + rng.choice(lengths)) for start in starts
    ]
    return [
        *intervals,
        *intervals[:5],
        ("x", -(2**63), 2**63 - 1),
        ("x", None, 5),
        (None, 0, 9),
    ]


def filter_valid_intervals(intervals: list[tuple]) -> list[tuple]:
    return [
        (n, *row)
        for n, row in enumerate(intervals)
        if None not in row and row[1] < row[2]
    ]


def test_overlap_join_matches_brute_force_without_duplicates(spark):
    left = generate_random_intervals(1)
    right = generate_random_intervals(2)
    joined = overlap_join(
        make_intervals_df(spark, "a", left),
        make_intervals_df(spark, "b", right),
        ["key"],
        A,
        B,
    )
    assert rows(joined, "a", "b") == [
        (a, b)
        for a, a_key, a_start, a_end in filter_valid_intervals(left)
        for b, b_key, b_start, b_end in filter_valid_intervals(right)
        if a_key == b_key and max(a_start, b_start) < min(a_end, b_end)
    ]


def test_point_join_matches_containing_intervals(spark):
    intervals = [("x", start, end) for _, start, end in generate_random_intervals(3)]
    points = spark.range(-70, 70)
    spans = make_intervals_df(spark, "a", intervals)
    assert rows(point_join(points, spans, [], "id", A), "id", "a") == [
        (point, a)
        for point in range(-70, 70)
        for a, _, start, end in filter_valid_intervals(intervals)
        if start <= point < end
    ]
    assert point_join(points, spans.limit(0), [], "id", A).isEmpty()


def test_overlap_join_avoids_nested_loop_with_skewed_interval_lengths(spark, capsys):
    count = 200_000
    short_spans = spark.range(count).selectExpr(
        "id * 400000 AS a_start", "id * 400000 + 500000 AS a_end"
    )
    left = short_spans.union(
        from_rows(spark, [(0, 86_400 * SECOND)], short_spans.schema)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined = overlap_join(left, left.toDF(*B), [], A, B)
        joined.explain()
        assert joined.count() == (3 * count - 2) + 2 * count + 1
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


@pytest.mark.parametrize("depth", [1, 3])
def test_concurrent_spans_match_brute_force(spark, whole_or_cut, depth):
    rng = random.Random(4)
    intervals = [("x", n, n + rng.randrange(9)) for n in rng.choices(range(300), k=150)]
    depths = [sum(start <= t < end for _, start, end in intervals) for t in range(310)]
    runs = [
        list(run)
        for meets_depth, run in groupby(range(310), lambda n: depths[n] >= depth)
        if meets_depth
    ]
    result = find_concurrent_spans(
        make_intervals_df(spark, "a", intervals), ["key"], A, depth
    )
    assert rows(result, *A, "peak") == [
        (r[0], r[-1] + 1, max(depths[n] for n in r)) for r in runs
    ]


def test_merge_spans_uses_running_max_end(spark):
    intervals = [
        ("x", 0, 10),
        ("x", 1, 2),
        ("x", 12, 12),
        ("x", 15, 16),
        ("x", 15, 16),
        ("y", 3, 4),
    ]
    merged = merge_spans(
        make_intervals_df(spark, "a", intervals), ["key"], A, F.count("*"), max_gap=2
    )
    assert sorted(merged.collect()) == [
        ("x", 0, 12, 3),
        ("x", 15, 16, 2),
        ("y", 3, 4, 1),
    ]


def test_subtract_spans_matches_brute_force(spark, whole_or_cut):
    rng = random.Random(5)

    def sample_intervals(keys: str, max_length: int) -> list[tuple]:
        starts = rng.choices(range(400), k=150)
        return [(rng.choice(keys), n, n + rng.randint(-1, max_length)) for n in starts]

    intervals, exclusions = sample_intervals("xxyz", 40), sample_intervals("xxxy", 5)
    intervals += [*intervals[:5], ("x", -900, 900), ("x", None, 5), (None, 0, 9)]
    exclusions += [
        *exclusions[:5],
        ("y", -(2**63), 50),
        ("y", 300, 2**63 - 1),
        ("x", 7, None),
        (None, 2, 4),
    ]
    expected = []
    for a, key, start, end in filter_valid_intervals(intervals):
        excluded_ranges = [
            range(*bounds)
            for _, b_key, *bounds in filter_valid_intervals(exclusions)
            if b_key == key
        ]
        runs = groupby(
            range(start, end),
            lambda t: any(t in excluded for excluded in excluded_ranges),
        )
        segments = (list(run) for covered, run in runs if not covered)
        expected += [(a, key, segment[0], segment[-1] + 1) for segment in segments]
    expected.append(
        (len(intervals) - 1, None, 0, 9)
    )  # Null keys never match an exclusion.
    left = make_intervals_df(spark, "a", intervals)
    right = make_intervals_df(spark, "b", exclusions)
    assert rows(subtract_spans(left, right, ["key"], A, B)) == expected


def test_subtract_spans_handles_empty_inputs(spark):
    left, right = (make_intervals_df(spark, side, [("x", 0, 9)]) for side in "ab")
    assert rows(subtract_spans(left, right.limit(0), ["key"], A, B)) == [(0, "x", 0, 9)]
    assert subtract_spans(left.limit(0), right, ["key"], A, B).isEmpty()


def test_gap_overlaps_require_active_contracts_and_positive_duration(spark):
    quotes = {"ag": [0, 59, 119, 300], "cu": [200, 100, 100, 119], "rb": [0, 100]}
    ticks = [
        make_tick(second, symbol)
        for symbol, seconds in quotes.items()
        for second in seconds
    ]
    ticks += [
        make_tick(0, "zn", volume=50_000),
        make_tick(500, "zn", volume=9),
        make_tick(150, "ag", price=None),
    ]
    ticks = make_ticks_df(spark, ticks)
    assert rows(overlapping_gaps(quote_gaps(ticks))) == [
        (DAY, "ag", "cu", at(119), at(300), at(119), at(200), 81 * SECOND),
        (DAY, "ag", "rb", at(59), at(119), at(0), at(100), 41 * SECOND),
    ]
    assert rows(feed_outages(ticks)) == [
        (DAY, at(59), at(100), 3, 2, 0, 0),
        (DAY, at(119), at(200), 3, 2, 1, 1),
    ]


def test_quote_uptime_excludes_feed_outages(spark):
    quotes = {
        "ag": [0, 50, 100, 300, 350, 400],
        "cu": [0, 50, 100, 300, 350],
        "rb": [0, 20, 330],
    }
    ticks = [
        make_tick(second, symbol)
        for symbol, seconds in quotes.items()
        for second in seconds
    ]
    assert rows(quote_uptime(make_ticks_df(spark, ticks)).drop("file_date")) == [
        ("ag", 200 * SECOND, 0, 0, None, 1),
        ("cu", 150 * SECOND, 0, 0, None, 1),
        ("rb", 130 * SECOND, 110 * SECOND, 2, 80 * SECOND, pytest.approx(2 / 13)),
    ]
