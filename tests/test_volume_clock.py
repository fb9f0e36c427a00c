"""Test volume bars against a hand-computed example."""

from tests.builders import rows, make_tick, make_ticks_df
from tickframe.futures.volume_clock import volume_bars


def test_large_trade_is_split_across_bars(spark, specs):
    # Two lots of unknown side, seven bought at 101, a late snapshot, and one sold at 99.
    cumulative_totals = [(2, 2000.0), (9, 9070.0), (2, 2000.0), (10, 10_060.0)]
    ticks = [
        make_tick(n, volume=volume, turnover=turnover)
        for n, (volume, turnover) in enumerate(cumulative_totals)
    ]
    ticks.append(make_tick(9, "cu1704", volume=0))
    bars = volume_bars(make_ticks_df(spark, ticks), specs, bars_per_day=3, memory=2)
    assert rows(
        bars, "bar", "trades", "lots", "buy_lots", "sell_lots", "vwap", "toxicity"
    ) == [
        (0, 2, 4, 2, 0, 100.5, 0.5),
        (1, 1, 4, 4, 0, 101, 0.75),
        (2, 2, 2, 1, 1, 100, 4 / 6),
    ]
