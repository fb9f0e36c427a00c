"""Tests for lower convex hulls and clock drift, checked against brute-force line fitting."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.builders import at, rows, make_tick, make_ticks_df
from tests.compare import run_sql
from tickframe.futures.exchange_clock import repair_exchange_times
from tickframe.operators.hulls import fit_lower_bound_line, lower_hull
from tickframe.quality import queries
from tickframe.quality.audit import union_markets
from tickframe.quality.drift import clock_drift, rollover_tolerance
from tickframe.session import setting
from tickframe.sources.tables import from_rows


def brute_force_line_fit(points: list[tuple[int, int]]) -> tuple:
    """Return the best (intercept, slope, mean excess) over all pairwise slopes and zero."""
    origin, candidates = min(x for x, _ in points), []
    slopes = {
        Fraction(y1 - y2, x1 - x2)
        for (x1, y1), (x2, y2) in combinations(points, 2)
        if x1 != x2
    }
    for slope in slopes | {Fraction(0)}:
        intercepts = [y - slope * (x - origin) for x, y in points]
        candidates.append(
            (
                sum(intercepts) / len(intercepts) - min(intercepts),
                abs(slope),
                min(intercepts),
                slope,
            )
        )
    excess, _, intercept, slope = min(candidates)
    return intercept, slope, excess


def test_lower_bound_line_matches_brute_force_across_partitions(spark):
    rng = random.Random(1)
    groups = [
        [
            (10**15 + rng.randrange(5), rng.randrange(-4, 5))
            for _ in range(1 + group % 7)
        ]
        for group in range(300)
    ]
    input_rows = [
        (group, *point) for group, points in enumerate(groups) for point in points
    ]
    df = from_rows(spark, input_rows, "g int, x long, y long").repartition(5)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 40):
        actual = rows(
            fit_lower_bound_line(df, ["g"]), "g", "intercept", "slope", "mean_excess"
        )
    expected = [
        (group, *brute_force_line_fit(points)) for group, points in enumerate(groups)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected, float), abs=1e-12)


def test_large_group_reduces_to_exact_hull_vertices(spark):
    # The middle vertex is one unit below a line, a gap that double precision cannot resolve.
    scale = 10**18
    points_df = spark.range(1, 300_000, numPartitions=6).selectExpr(
        "0 AS g", "id AS x", "id + 5 AS y"
    )
    vertices = [(0, 0, 0), (0, scale, scale - 1), (0, 2 * scale, 2 * scale)]
    assert (
        rows(
            lower_hull(
                points_df.union(from_rows(spark, vertices, points_df.schema)), ["g"]
            )
        )
        == vertices
    )


def test_injected_drift_is_recovered_and_sets_rollover_tolerance(spark):
    rng, ticks = random.Random(2), []
    for i in range(200):
        exchange_seconds = 36 * i
        queue_delay = rng.randrange(50) / 1000 if i % 10 else 0
        rollover_offset = timedelta(days=i > 150)
        receive_seconds = (
            exchange_seconds + 0.020 + 0.003 * exchange_seconds / 3600 + queue_delay
        )
        ticks.append(
            make_tick(
                receive_seconds, exchange_time=at(exchange_seconds) - rollover_offset
            )
        )
    pre_rollover_df = make_ticks_df(spark, ticks[:150])
    ticks += [make_tick(9, exchange_time=None), make_tick(9, exchange_time=at(4000))]
    drift_df = clock_drift(union_markets({"futures": make_ticks_df(spark, ticks)}))
    [actual] = rows(drift_df, "ticks", "start_time", "offset_ms", "drift_ms_per_hour")
    assert actual == (200, at(0), pytest.approx(20), pytest.approx(3))
    for tolerance, false_rollovers in ((0, 1), (rollover_tolerance(drift_df), 0)):
        assert (
            repair_exchange_times(pre_rollover_df, tolerance).where("rolled").count()
            == false_rollovers
        )


def test_sample_drift_lines_touch_points_on_both_sides_of_mean_timestamp(spark, folder):
    """Check optimality: no other lower bound line can be higher at the mean timestamp."""
    points = run_sql(
        folder,
        """
        SELECT market, file_date, epoch_us(local_time) - epoch_us(exchange_time) AS delay,
               delay - 86400000000 * (delay > 43200000000)::BIGINT AS y,
               epoch_us(local_time) - y AS x
        FROM (SELECT 'futures' AS market, * FROM futures_ticks
              UNION ALL BY NAME SELECT 'options' AS market, * FROM option_ticks)
        WHERE abs(y) <= 3600000000
        """,
    )
    groups = dict(iter(points.to_pandas().groupby(["market", "file_date"])))
    for line in queries.clock_drift(spark, folder).collect():
        day_points = groups.pop((line.market, line.file_date))
        hours = (day_points.x - day_points.x.min()) / 3.6e9
        excess = day_points.y / 1000 - line.offset_ms - line.drift_ms_per_hour * hours
        assert (line.ticks, line.mean_excess_ms) == (
            len(day_points),
            pytest.approx(excess.mean()),
        )
        assert excess.min() > -1e-6
        assert hours[excess < 1e-6].min() <= hours.mean() <= hours[excess < 1e-6].max()
    assert not groups
