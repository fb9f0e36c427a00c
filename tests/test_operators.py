"""Tests for the generic operators against brute force, with and without block splitting."""

import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit, spark_partition_id

from tests.builders import at, rows
from tickframe.functions.clock import SECOND
from tickframe.operators import scan as scans
from tickframe.operators.asof import (
    Lookup,
    SeriesUniverse,
    asof_join,
    get_last_per_timestamp,
)
from tickframe.operators.blocks import (
    BLOCK,
    MAX_GROUP_ROWS,
    MAX_TASK_ROWS,
    GroupStats,
    plan_blocks,
)
from tickframe.operators.dedup import keep_first
from tickframe.operators.huber import fit_huber_quadratic
from tickframe.operators.kmeans import kmeans, nearest_centroid
from tickframe.operators.medians import describe
from tickframe.operators.moments import pairwise_moments, principal_components
from tickframe.operators.sessions import sessionize
from tickframe.operators.thinning import thin_events
from tickframe.operators.trailing import trailing_mean
from tickframe.session import setting
from tickframe.sources.tables import from_rows

SCHEMA = "seq bigint, day string, symbol string, time timestamp, value double"


def make_events() -> list[tuple]:
    """Generate events with a skewed group, a hot timestamp, a series that ends early and many nulls."""
    rng = random.Random(3)
    return [
        (
            seq,
            rng.choice(["big"] * 12 + ["small"]),
            rng.choice("aab" if seq > 20 else "c"),
            at(rng.choice([500, rng.randrange(1000), rng.randrange(seq * 3 + 1)])),
            rng.choice([None, float(rng.randrange(-9, 10))]),
        )
        for seq in range(300)
    ]


EVENTS = make_events()


@pytest.fixture
def events(spark):
    return from_rows(spark, EVENTS, SCHEMA).repartition(3)


def test_blocks_balance_skewed_keys_and_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key",
        "if(id % 2 = 0, 7777, id) AS time",
        "id * id AS seq",
    )
    with setting(spark, MAX_GROUP_ROWS, 2_000):
        blocks = plan_blocks(df, ["key"], ["time", "seq"])
    assigned_pdf = (
        blocks.assign(df, "time", "seq").toPandas().sort_values(["key", "time", "seq"])
    )
    assert assigned_pdf.groupby(["key", BLOCK]).size().max() <= 2_000
    assert assigned_pdf.groupby("key")[BLOCK].is_monotonic_increasing.all()
    assert (assigned_pdf.groupby("key")[BLOCK].nunique().drop(-1) == 1).all()


def test_partitions_are_sized_by_output_row_count(spark):
    def make_skewed_df(count: int):
        return spark.range(count).selectExpr(
            "if(id % 3 = 0, -1, id % 500) AS day", "id AS seq"
        )

    fan_out = 1_000
    blocks = plan_blocks(make_skewed_df(60_000), ["day"], ["seq"], fan_out=fan_out)
    sizes_df = (
        blocks.arrange(make_skewed_df(60_000), "seq")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(rows(sizes_df, "count"))[0] * fan_out <= 2 * MAX_TASK_ROWS
    tenfold_stats = GroupStats.measure(make_skewed_df(600_000), ["day"], fan_out)
    assert tenfold_stats.partitions > 9 * blocks.groups.partitions


def test_small_and_empty_dataframes_are_not_split(events):
    assert not plan_blocks(events, ["day"], ["seq"]).split
    assert not plan_blocks(events.limit(0), ["day"], ["seq"]).split


def test_running_aggregates(events, whole_or_cut):
    agg_names = ["earliest", "latest", "previous", "highest", "highest_before", "total"]
    ordered_scan = scans.scan(events, ["day"], ["time", "seq"])
    assert ordered_scan.blocks.split == (whole_or_cut == "cut")
    result = ordered_scan.running(
        **{name: getattr(scans, name)("value") for name in agg_names}
    )

    expected = []
    for seq, day, _, time, value in EVENTS:
        day_events = sorted((e[3], e[0], e[4]) for e in EVENTS if e[1] == day)
        prior = [v for t, s, v in day_events if (t, s) < (time, seq) and v is not None]
        seen = prior + [value] * (value is not None)
        first, last, total = (
            (seen[0], seen[-1], sum(seen)) if seen else (None, None, None)
        )
        maxima = max(seen, default=None), max(prior, default=None)
        expected.append(
            (seq, first, last, prior[-1] if prior else None, *maxima, total)
        )
    assert rows(result.rows, "seq", *agg_names) == expected


def test_decayed_sum_is_stable_over_thousands_of_half_lives(spark, whole_or_cut):
    rng = random.Random(5)
    gaps = [0, 1, 7, 40, 90] * 9 + [9000]
    records = [(i, rng.random(), rng.choice(gaps)) for i in range(900)]
    df = from_rows(spark, records, "seq bigint, value double, gap bigint")
    decayed = scans.scan(df.withColumn("day", lit(1)), ["day"], ["seq"]).decayed_sum(
        "sum", col("value"), col("gap"), half_life=10
    )
    expected = [0.0]
    for _, value, gap in records:
        expected.append(expected[-1] * 0.5 ** (gap / 10) + value)
    actual = [value for _, value in rows(decayed.rows, "seq", "sum")]
    assert actual == pytest.approx(expected[1:], rel=1e-11)


def test_asof_join_returns_latest_value_per_series(events, whole_or_cut):
    offsets = {"before": -40, "now": 0, "soon": 1, "later": 300}
    result = asof_join(
        events.select("day", "seq", "time", "value"),
        get_last_per_timestamp(events.dropna(), ["day", "symbol", "time"], ["value"]),
        GroupStats.measure(events, ["day"]),
        time="time",
        lookups={
            name: Lookup("value", seconds * SECOND) for name, seconds in offsets.items()
        },
        roster=SeriesUniverse(events.select("day", "symbol").distinct(), "symbol"),
        probe_id="seq",
    )

    def get_asof_value(day, symbol, time, seconds):
        quotes = [e for e in EVENTS if e[1:3] == (day, symbol) and e[4] is not None]
        eligible = [
            (e[3], e[0], e[4])
            for e in quotes
            if (e[3] - time).total_seconds() <= seconds
        ]
        return max(eligible)[2] if eligible else None

    assert rows(result, "seq", "symbol", "value", *offsets) == [
        (
            seq,
            symbol,
            value,
            *(
                get_asof_value(day, symbol, time, seconds)
                for seconds in offsets.values()
            ),
        )
        for seq, day, _, time, value in EVENTS
        for symbol in sorted({e[2] for e in EVENTS if e[1] == day})
    ]


def test_keep_first_treats_nulls_as_equal(events):
    key_counts = Counter((e[2], e[4]) for e in EVENTS)
    first_by_key = {(e[2], e[4]): e for e in reversed(EVENTS)}
    expected = sorted((*event, key_counts[key]) for key, event in first_by_key.items())
    assert rows(keep_first(events, ["symbol", "value"])) == expected


@pytest.mark.parametrize("known_small", [False, True])
def test_sessions_split_only_at_gaps_above_the_limit(events, known_small):
    group_stats = GroupStats.measure(events, ["day"]) if known_small else None
    result = sessionize(events, ["day"], "time", 5 * SECOND, within=group_stats)

    def get_session_id(day, time):
        times = sorted({e[3] for e in EVENTS if e[1] == day and e[3] <= time})
        return sum((b - a).total_seconds() > 5 for a, b in zip(times, times[1:]))

    assert rows(result, "seq", "session") == [
        (e[0], get_session_id(e[1], e[3])) for e in EVENTS
    ]


def test_thin_events_matches_sequential_scan(spark):
    rng = random.Random(8)
    times = {
        "dense": [rng.randrange(4_000) / 2 for _ in range(3_000)],
        "sparse": [rng.randrange(40_000) for _ in range(300)],
        "on the gap": list(range(0, 900, 10)),
        "lone": [7],
    }
    expected = []
    for name, seconds in sorted(times.items()):
        last_selected = -np.inf
        for second in sorted(seconds):
            if second >= last_selected + 10:
                expected.append((name, at(last_selected := second)))
    records = [
        (name, at(second)) for name, seconds in times.items() for second in seconds
    ]
    df = from_rows(spark, records, "name string, time timestamp")
    assert rows(thin_events(df, ["name"], "time", 10 * SECOND)) == expected


def test_trailing_mean_window_bounds_are_inclusive(events):
    def compute_mean(day, time):
        window = [
            e[4]
            for e in EVENTS
            if e[1] == day and 0 <= (time - e[3]).total_seconds() <= 10
        ]
        values = [value for value in window if value is not None]
        return statistics.fmean(values) if values else None

    result = trailing_mean(events, ["day"], "time", "value", 10 * SECOND, "mean")
    assert rows(result, "seq", "mean") == [
        (e[0], compute_mean(e[1], e[3])) for e in EVENTS
    ]


def test_describe_returns_exact_medians(spark, whole_or_cut):
    rng = random.Random(1)
    groups = {
        "even": [rng.random() for _ in range(200)],
        "odd": [float(rng.randrange(40)) for _ in range(201)] + [None],
        "one": [2.5],
        "void": [None, None],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    result = describe(from_rows(spark, records, "name string, x double"), ["name"], "x")
    expected = (
        pd.DataFrame(records).groupby(0)[1].agg(["count", "mean", "median", "std"])
    )
    np.testing.assert_allclose(
        result.toPandas().set_index("name").sort_index(), expected
    )


def test_pairwise_moments_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    values = np.c_[rng.normal(1e6, 1, (400, 3)), np.full(400, 0.1)]
    values[rng.random(values.shape) < 0.3] = np.nan
    records = [([None if np.isnan(v) else v for v in row],) for row in values]
    df = from_rows(spark, records, "v array<double>").repartition(3)
    pairs = pairwise_moments(df, "v", "v").collect()
    assert len(pairs) == 16
    for pair in pairs:
        pair_values = values[:, [pair.x, pair.y]]
        pair_values = pair_values[~np.isnan(pair_values).any(axis=1)]
        scatter = np.cov(pair_values.T) * (len(pair_values) - 1)
        assert pair["count"] == len(pair_values)
        assert [pair.xx, pair.xy, pair.yy] == pytest.approx(
            scatter.flat[[0, 1, 3]], abs=1e-6
        )
        assert pair.x != 3 or pair.xx < 1e-25


def test_constant_vectors_have_no_principal_components(spark):
    df = from_rows(spark, [([0.1, 0.7],)] * 50, "v array<double>").repartition(3)
    assert not principal_components(df, "v", 2, 1).varies
    assert not principal_components(df.limit(0), "v", 2, 1).varies


def test_huber_fit_is_independent_of_group_size(spark, caplog):
    rng = np.random.default_rng(4)
    x = rng.uniform(-0.1, 0.1, 600)
    y = (
        0.15
        - 0.3 * x
        + 2 * x * x
        + rng.normal(0, 0.002, 600)
        + (rng.random(600) < 0.05)
    )
    exact_rows = [("exact", value, 1 + value) for value in x[:9]] + [
        ("one point", 0.1, 0.3)
    ]
    df = from_rows(
        spark,
        [*zip(["small"] * 600, x, y), *exact_rows],
        "name string, x double, y double",
    )
    repeated_name = explode(array_repeat(lit("large"), 300))
    df = df.union(df.where("name = 'small'").withColumn("name", repeated_name))

    fits_df = fit_huber_quadratic(df, ["name"], "x", "y", 0.005)
    coefficients = dict(rows(fits_df.where("converged"), "name", "coefficients"))
    assert coefficients["small"] == pytest.approx([0.15, -0.3, 2], rel=0.05)
    assert coefficients["large"] == pytest.approx(coefficients["small"], rel=1e-6)
    assert coefficients["exact"] == pytest.approx([1, 1, 0], abs=1e-9)
    assert np.dot(coefficients["one point"], [1, 0.1, 0.01]) == pytest.approx(0.3)

    one_step_df = fit_huber_quadratic(df, ["name"], "x", "y", 0.005, max_steps=1)
    assert rows(one_step_df.where("NOT converged"), "name") == [("large",), ("small",)]
    assert "2 Huber fits have not converged" in caplog.text


def test_kmeans_reports_non_convergence(spark, caplog):
    df = spark.range(50).selectExpr("id / 10 AS a")
    assert kmeans(df, ["a"], 3).converged
    assert not kmeans(df, ["a"], 3, max_steps=0).converged
    assert "has not settled" in caplog.text


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_kmeans_separates_points_closer_than_grid_resolution(spark, distinct):
    df = from_rows(
        spark, [(i % distinct * 1e-4, 0.0) for i in range(60)], "a double, b double"
    )
    model = kmeans(df, ["a", "b"], 4)
    labels_df = df.select(
        nearest_centroid(["a", "b"], model.centres).alias("label")
    ).distinct()
    assert rows(labels_df) == [(label,) for label in range(min(distinct, 4))]
