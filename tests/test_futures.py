"""Test futures analytics thresholds and edge cases against hand-calculated results."""

import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import NEXT_DAY, at, rows, make_tick, make_ticks_df
from tickframe.functions.clock import SECOND
from tickframe.futures import contagion, contracts, jumps, leaders, panels
from tickframe.futures.exchange_clock import repair_exchange_times


@pytest.fixture(scope="module")
def three_prices(spark, specs):
    ticks = make_ticks_df(
        spark,
        [make_tick(0, price=100), make_tick(4, price=102), make_tick(10, price=101)],
    )
    return panels.build_session_prices(ticks, specs)


def test_duplicate_message_is_dropped_even_if_quote_differs(spark):
    ticks = make_ticks_df(
        spark,
        [make_tick(0, price=100, turnover=5.0), make_tick(0, price=200, turnover=5.0)],
    )
    assert rows(contracts.deduplicate_messages(ticks), "seq", "bp0", "copies") == [
        (1, 99.5, 2)
    ]


def test_liquid_contracts_at_volume_thresholds(spark):
    volumes = {
        "ag01": 9_999,
        "ag02": 9_000,
        "al01": 10_000,
        "al02": 1_000,
        "au01": 10_000,
        "au02": 1_001,
        "au03": 1_001,
        "bu01": 10_000,
        "cu02": 20_000,
        "cu01": 20_000,
    }
    ticks = make_ticks_df(
        spark, [make_tick(0, symbol, volume=lots) for symbol, lots in volumes.items()]
    )
    assert dict(rows(contracts.liquid_contracts(ticks), "symbol", "is_leader")) == {
        "al01": True,
        "au01": True,
        "au02": False,
        "bu01": True,
        "cu01": False,
        "cu02": True,
    }


def test_active_contracts_require_volume_above_threshold(spark):
    ticks = make_ticks_df(
        spark,
        [make_tick(0, "rb01", volume=50_000), make_tick(0, "rb02", volume=50_001)],
    )
    assert rows(contracts.active_contracts(ticks), "symbol") == [("rb02",)]


def test_timestamps_before_day_start_roll_forward_unless_within_tolerance(spark):
    ticks = make_ticks_df(
        spark,
        [
            make_tick(0, local_time=at(0.003)),
            make_tick(1),
            make_tick(9, exchange_time=at(9 - 86_400)),
        ],
    )
    strict = rows(repair_exchange_times(ticks), "seq", "ts")
    assert strict == [(1, at(86_400)), (2, at(1)), (3, at(9))]
    assert rows(repair_exchange_times(ticks, SECOND), "ts") == [
        (at(0),),
        (at(1),),
        (at(9),),
    ]


def test_duplicate_timestamps_are_shifted_and_last_row_is_kept(spark):
    ticks = make_ticks_df(
        spark, [make_tick(0), make_tick(0.5), make_tick(0), make_tick(0)]
    )
    assert rows(repair_exchange_times(ticks), "seq", "ts", "nudged", "kept") == [
        (1, at(0), False, True),
        (2, at(0.5), False, False),
        (3, at(0.5), True, False),
        (4, at(0.5), True, True),
    ]


def test_sessions_are_market_wide_and_reset_forward_fill(spark, specs):
    ticks = [
        make_tick(0),
        make_tick(1200, "cu01", 7),
        make_tick(2400, price=None),
        make_tick(3601, "cu01", 8),
    ]
    panel = panels.build_panels(
        panels.build_session_prices(make_ticks_df(spark, ticks), specs), [0]
    )
    assert rows(panel.filter(col("symbol") == "rb1710"), "ts", "session", "p_0") == [
        (at(0), 0, 100),
        (at(1200), 0, 100),
        (at(2400), 0, 100),
        (at(3601), 1, None),
    ]


@pytest.mark.parametrize(("null_past_end", "beyond"), [(False, 101), (True, None)])
def test_price_lookups_outside_session_bounds(three_prices, null_past_end, beyond):
    panel = panels.build_panels(three_prices, null_past_end=null_past_end)
    actual = rows(panel, "ts", "p_m5000", "p_m1000", "p_5000", "p_300000")
    assert actual[1] == (at(4), None, 100, 102, beyond)


def test_jumps_skip_empty_quotes_and_long_gaps(spark):
    quotes = [
        (0, 100, 101),
        (1, 101, 102),
        (2, 0, 103),
        (3, 104, 105),
        (62.999, 101, 102),
    ]
    quotes += [(122.999, 110, 111), (100, 112, 105)]
    ticks = make_ticks_df(
        spark, [make_tick(t, bp0=float(bid), ap0=float(ask)) for t, bid, ask in quotes]
    )
    result = jumps.price_jumps(ticks, contracts.active_contracts(ticks))
    assert rows(result, "seq", "up", "down") == [(4, 2, None), (5, None, 2), (7, 1, 5)]


@pytest.mark.parametrize(("tick_of", "move"), [("trigger", 20), ("responder", 2)])
def test_jump_responses_use_selected_tick_size(spark, specs, tick_of, move):
    ticks = make_ticks_df(
        spark,
        [
            make_tick(0),
            make_tick(0, "cu01", 500),
            make_tick(1, price=110),
            make_tick(6, "cu01", 520),
        ],
    )
    study = jumps.run_jump_study(
        ticks, specs, offsets_ms=[-5000, 5000], tick_of=tick_of
    )
    copper_responses = study.responses.filter(
        "trigger_symbol = 'rb1710' AND responder_symbol = 'cu01'"
    )
    assert rows(copper_responses, "offset_ms", "move_ticks") == [
        (-5000, None),
        (5000, move),
    ]


def test_co_jumps_counts_burst_without_materializing_pairs(spark):
    burst = spark.range(40_000).selectExpr(
        "id AS seq",
        "DATE '2017-03-01' AS file_date",
        "if(id < 20000, 'a', 'b') AS symbol",
        "timestamp_micros(1488330000000000 + id) AS local_time",
        "1.0D AS up",
        "CAST(NULL AS double) AS down",
    )
    actual = rows(contagion.co_jumps(burst), "trigger_symbol", "pairs", "mean_lag_ms")
    assert actual == [("a", 20_000**2, 20.0)]


def test_continuous_series_is_back_adjusted_to_latest_leader(spark, specs):
    ticks = [
        make_tick(0, "rb01", 100),
        make_tick(86_400, "rb01", 110, file_date=NEXT_DAY),
        make_tick(86_400, "rb02", 220, file_date=NEXT_DAY, volume=70_000),
    ]
    series = leaders.continuous_leader_series(make_ticks_df(spark, ticks), specs)
    adjusted = rows(series, "symbol", "spell_no", "adjusted_wmid")
    assert adjusted == [("rb01", 1, 200), ("rb02", 2, 220)]
