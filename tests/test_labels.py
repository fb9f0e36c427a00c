"""Test barrier labels and the execution backtest against hand-calculated results."""

from datetime import timedelta

import numpy as np
import pytest

from tests.builders import DAY, NEXT_DAY, rows, make_tick, make_ticks_df
from tickframe.functions.clock import SECOND
from tickframe.futures.execution import vwap_execution_backtest
from tickframe.futures.labels import barrier_labels, label_weights
from tickframe.operators.passage import find_first_passages
from tickframe.sources.tables import from_rows


def test_first_passages_match_brute_force(spark, whole_or_cut):
    rng, count = np.random.default_rng(1), 500
    times = np.cumsum(
        rng.choice([0, 0, 1, 2, 60], count, p=[0.4, 0.3, 0.2, 0.09, 0.01])
    )
    values = np.cumsum(rng.choice([-0.5, 0, 0, 0.5], count))
    expected = []
    for row in range(count):
        path = [index for index in range(row, count) if times[index] <= times[row] + 30]
        barrier_hits = (
            index for index in path if abs(values[index] - values[row]) >= 3
        )
        expected.append((row, next(barrier_hits, path[-1])))
    records = [
        (0, *row, 0.5) for row in zip(range(count), times.tolist(), values.tolist())
    ]
    series = from_rows(
        spark, records, "g int, seq long, at long, value double, unit double"
    )
    assert (
        rows(
            find_first_passages(series.repartition(3), ["g"], 6, 30), "seq", "exit_seq"
        )
        == expected
    )


def test_labels_stop_at_barrier_horizon_or_end_of_day(spark, specs):
    prices = {0: 100, 10: 102, 15: None, 20: 103, 310: 100, 610: 102, 910.5: 109}
    ticks = [make_tick(second, price=price) for second, price in prices.items()]
    labels = barrier_labels(
        make_ticks_df(spark, [*ticks, make_tick(911, file_date=NEXT_DAY)]), specs
    )
    assert rows(labels, "seq", "label", "exit_seq", "move_ticks", "held_us") == [
        (1, 1, 4, 3, 20 * SECOND),
        (2, 0, 5, -2, 300 * SECOND),
        (4, -1, 5, -3, 290 * SECOND),
        (5, 0, 6, 2, 300 * SECOND),
        *((seq, None, None, None, None) for seq in (6, 7, 8)),
    ]


def test_uniqueness_and_price_moves_are_split_across_overlapping_labels(spark, specs):
    prices = [100, 102, 103, 105, 109]
    ticks = make_ticks_df(
        spark, [make_tick(second, price=price) for second, price in enumerate(prices)]
    )
    actual = rows(
        label_weights(ticks, specs), "seq", "path_ticks", "uniqueness", "own_move_ticks"
    )
    assert actual == [
        (1, 2, 0.75, 2.5),
        (2, 2, 0.5, 1.5),
        (3, 2, 0.5, 3),
        (4, 1, 0.5, 2),
    ]


def test_vwap_execution_follows_mean_volume_profile_of_prior_leaders(spark, specs):
    days = [
        ("rb1705", [(0, 100, 10_000), (1800, 100, 40_000)]),
        ("rb1710", [(0, 100, 30_000), (1800, 104, 40_000)]),
        ("rb1710", [(0, 100, 10_000), (60, 102, 20_000), (1800, None, 40_000)]),
    ]
    ticks = [
        make_tick(
            86_400 * n + second, symbol, price, volume=lots, turnover=1000.0 * lots
        )
        | {"file_date": DAY + timedelta(n)}
        for n, (symbol, quotes) in enumerate(days)
        for second, price, lots in quotes
    ]
    result = vwap_execution_backtest(make_ticks_df(spark, ticks), specs)
    actual = rows(result, "history_days", "filled_share", "fill_price", "slippage_bps")
    assert np.array(actual) == pytest.approx(
        np.array([(1, 1, 103, 300), (2, 0.5, 101, 100)])
    )
