"""Tests for change point detection, checked against brute-force segmentation."""

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.builders import rows
from tests.compare import run_sql_definition, run_sql
from tickframe.functions.segments import fit_constant_segments
from tickframe.futures import queries
from tickframe.sources.tables import from_rows


def brute_force_segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    def sort_key(starts: tuple) -> tuple:
        segments = np.split(values, starts[1:])
        return (
            round(
                sum(penalty + len(segment) * segment.var() for segment in segments), 7
            ),
            starts[::-1],
        )

    split_points = range(1, len(values))
    segmentations = (
        (0, *splits)
        for size in range(len(values))
        for splits in combinations(split_points, size)
    )
    return list(min(segmentations, key=sort_key))


def find_unpruned_segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    min_costs, best_starts = [0.0], [[]]
    for stop in range(1, len(values) + 1):
        tail = values[:stop][::-1]
        segment_costs = np.cumsum(tail**2) - np.cumsum(tail) ** 2 / np.arange(
            1, stop + 1
        )
        total_costs = min_costs + segment_costs[::-1] + penalty
        start = np.flatnonzero(total_costs <= total_costs.min() + 1e-9)[0]
        min_costs.append(total_costs[start])
        best_starts.append([*best_starts[start], start])
    return best_starts[-1]


@pytest.mark.parametrize("penalty", [0.5, 2.0])
def test_segmentation_minimizes_cost_and_breaks_ties_by_longest_last_segment(
    spark, penalty
):
    rng = np.random.default_rng(1)
    series = [rng.integers(0, 3, 1 + i % 8).astype(float) for i in range(160)]
    df = from_rows(
        spark, enumerate([*map(list, series), []]), "n int, values array<double>"
    )
    actual = rows(
        df.select("n", fit_constant_segments("values", penalty).start.alias("starts"))
    )
    expected = [brute_force_segment_starts(values, penalty) for values in series]
    assert [starts for _, starts in actual] == [*expected, []]
    assert [
        find_unpruned_segment_starts(values, penalty) for values in series
    ] == expected


def test_sample_session_change_points_match_reference(spark, folder):
    ticks = run_sql(
        folder, "SELECT *, left(symbol, 2) AS code FROM futures_ticks"
    ).to_pandas()
    expected = []
    for day, start_time, end_time, *_ in run_sql_definition(
        folder, "stream_sessions"
    ).itertuples(index=False):
        minutes = pd.date_range(start_time.floor("min"), end_time, freq="min")
        session_ticks = ticks[
            (ticks.file_date == day) & ticks.local_time.between(start_time, end_time)
        ]
        for product, product_ticks in session_ticks.groupby("code"):
            counts = (
                product_ticks.local_time.dt.floor("min")
                .value_counts()
                .reindex(minutes, fill_value=0)
            )
            values = np.log1p(counts.to_numpy())
            segment_bounds = pairwise(
                [*find_unpruned_segment_starts(values, 6), len(values)]
            )
            for segment_id, (start, stop) in enumerate(segment_bounds, 1):
                fit = (
                    values[start:stop].mean(),
                    6 + (stop - start) * values[start:stop].var(),
                )
                span = minutes[start], minutes[stop - 1], counts.iloc[start:stop].sum()
                expected.append(
                    (
                        day,
                        start_time,
                        product,
                        segment_id,
                        *span,
                        *map(pytest.approx, fit),
                    )
                )
    actual = rows(queries.activity_change_points(spark, folder))
    assert actual == sorted(expected, key=lambda row: row[:4])
    assert sum(row[6] for row in actual) == len(ticks)
