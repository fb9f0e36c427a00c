"""Test boundary cases of futures reports and audits against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from tests.builders import DAY, NEXT_DAY, at, rows, make_tick, make_ticks_df
from tickframe.futures import contagion, jumps, leaders, microstructure, panels
from tickframe.futures.backtest import jump_strategy_backtest
from tickframe.futures.covariance import tick_covariance
from tickframe.markets import FUTURES, OPTIONS
from tickframe.models.ticks import estimate_jump_impact
from tickframe.plans import schedule
from tickframe.quality import audit
from tickframe.sources.tables import from_rows


def close(expected: list[tuple]) -> list:
    return [pytest.approx(row) for row in expected]


def test_session_catalog_volatility_and_stacked_panels(spark, specs):
    ticks = [
        make_tick(0),
        make_tick(5, price=110),
        make_tick(1205, price=99),
        make_tick(1205, "rb1801", None, volume=9_000),
    ]
    ticks += [make_tick(2405.5), make_tick(5_000), make_tick(7_000)]
    series = panels.build_session_prices(make_ticks_df(spark, ticks), specs)
    assert rows(panels.session_catalog(series).drop("file_date", "trade_date")) == [
        (0, at(0), at(1205), 3, 2, 1, True),
        (1, at(2405.5), at(2405.5), 1, 2, 1, True),
        (2, at(5_000), at(5_000), 1, 2, 1, True),
        (3, at(7_000), at(7_000), 1, 2, 1, False),
    ]
    first_session = (0, 100, 110, 99, 99, math.hypot(math.log(1.1), math.log(0.9)), 0.1)
    volatility = panels.session_volatility(series).drop(
        "file_date", "symbol", "is_leader"
    )
    assert rows(volatility) == close(
        [first_session, *((n, 100, 100, 100, 100, 0, 0) for n in (1, 2, 3))]
    )

    stacked = rows(
        panels.stack_panels(panels.build_panels(series)),
        "ts",
        "label",
        "offset_ms",
        "wmid",
    )
    assert len(stacked) == 6 * 2 * 12
    offset_prices = [row[3] for row in stacked if row[:2] == (at(5), "rb1710")]
    assert offset_prices == [None] * 4 + [100] * 2 + [110] * 6
    assert {row[3] for row in stacked if row[1] == "rb1801$"} == {None}


def test_calendar_spread_mean_uses_five_minute_trailing_window(spark, specs):
    ticks = [
        make_tick(0, "al1704", 110),
        make_tick(1, "al1705", 100, volume=7_000),
        make_tick(301, "al1704", 120),
    ]
    series = panels.build_session_prices(
        make_ticks_df(spark, [*ticks, make_tick(301.5)]), specs
    )
    spreads = panels.calendar_spreads(series, specs)
    assert rows(
        spreads, "ts", "runner_up_symbol", "spread", "spread_ticks", "trailing_mean"
    ) == [
        (at(1), "al1705", 10, 2, 10),
        (at(301), "al1705", 20, 4, 15),
        (at(301.5), "al1705", 20, 4, 20),
    ]


def test_gap_of_exactly_one_minute_ends_run_and_suppresses_jump(spark, specs):
    prices = [(0, 100), (59.5, 104), (60, None), (119.5, 200), (10, 198)]
    ticks = [make_tick(second, price=price) for second, price in prices]
    ticks = make_ticks_df(
        spark,
        [*ticks, make_tick(0, "xq1", None), make_tick(0, "cu1", None, volume=50_000)],
    )
    assert rows(jumps.contiguous_quote_runs(ticks).drop("file_date", "symbol")) == [
        (1, 1, 2, at(0), at(59.5), 2, None),
        (2, 4, 5, at(119.5), at(10), 2, 60_000_000),
    ]
    assert rows(jumps.jump_counts(ticks, specs).drop("file_date")) == [
        ("rb1710", 60_000, 4, 2, 1, 1, 3),
        ("xq1", 60_000, 0, 0, 0, 0, None),
    ]


def test_gap_of_exactly_five_seconds_does_not_split_cascade(spark):
    events = [(2, "b", 0, 1.0, None), (1, "c", 0, 1.0, 1.0), (3, "b", 5, None, 1.0)]
    events = [
        (seq, DAY, symbol, at(t), *sizes)
        for seq, symbol, t, *sizes in [*events, (4, "a", 10.5, 1.0, None)]
    ]
    schema = "seq bigint, file_date date, symbol string, local_time timestamp"
    schema += ", up double, down double"
    assert rows(
        contagion.jump_cascades(from_rows(spark, events, schema)).drop("file_date")
    ) == [
        (1, "c", at(0), at(5), 3, 2, 2, ["c", "b"]),
        (4, "a", at(10.5), at(10.5), 1, 1, 0, ["a"]),
    ]


def test_response_profile_and_impact_ignore_null_moves(spark):
    moves = [
        (5_000, 1.0, 1.0),
        (5_000, 4.0, 2.0),
        (5_000, None, 9.0),
        (-1_000, None, 1.0),
    ]
    responses = from_rows(
        spark,
        [("rb1", "rb2", "up", *move) for move in [*moves, (10_000, 3.0, -2.0)]],
        "trigger_symbol string, responder_symbol string, direction string, offset_ms int, "
        "move_ticks double, jump_ticks double",
    )
    profile = jumps.response_profile(responses).drop(
        *jumps.PRODUCT_PAIR_KEY, "direction"
    )
    expected = [
        (-1_000, 0, None, None, None),
        (5_000, 2, 2.5, 2.5, 4.5**0.5),
        (10_000, 1, 3, 3, None),
    ]
    assert rows(profile) == close(expected)
    expected = [
        ("rb", "rb", False, 5_000, 2, 1.8, 0.4**0.5),
        ("rb", "rb", False, 10_000, 1, -1.5, 0),
    ]
    assert rows(estimate_jump_impact(responses)) == close(expected)


def test_day_without_leader_does_not_trigger_roll(spark, specs):
    days = [DAY + timedelta(offset) for offset in range(5)]
    quotes = [(0, "rb1", 100, 10_000), (1, "rb1", 100, 9_999), (2, "rb1", 100, 10_000)]
    quotes += [(3, "rb1", 80, 5), (3, "rb2", 120, 10_000), (4, "rb1", 100, 10_000)]
    ticks = [
        make_tick(0, symbol, price, file_date=days[n], volume=lots)
        for n, symbol, price, lots in quotes
    ]
    assert rows(
        leaders.leader_rolls(make_ticks_df(spark, ticks), specs).drop("product")
    ) == [
        (1, "rb1", days[0], days[2], 2, None, None),
        (2, "rb2", days[3], days[3], 1, "rb1", 1.5),
        (3, "rb1", days[4], days[4], 1, "rb2", None),
    ]


def test_volume_tie_does_not_change_intraday_leader(spark):
    volumes = [
        ("rb2", 0),
        ("rb1", 5),
        ("rb2", 5),
        ("rb2", None),
        ("rb2", 6),
        ("rb2", 9),
        ("RB1", 1),
    ]
    ticks = make_ticks_df(
        spark, [make_tick(0, symbol, volume=lots) for symbol, lots in volumes]
    )
    changes = rows(leaders.intraday_leaders(ticks), "seq", "symbol", "previous_symbol")
    assert changes == [(2, "rb1", None), (5, "rb2", "rb1"), (7, "RB1", None)]


def test_minute_bars_order_by_time_then_seq_and_keep_volume_monotonic(spark, specs):
    quotes = [
        (30, 104, 7),
        (0, 101, None),
        (0, 99, 5),
        (30, 102, 6),
        (60, None, 4),
        (180, 100, 10),
    ]
    ticks = make_ticks_df(
        spark, [make_tick(t, price=price, volume=lots) for t, price, lots in quotes]
    )
    assert rows(
        microstructure.minute_bars(ticks, specs).drop("file_date", "symbol")
    ) == [
        (at(0), 4, 101, 104, 99, 102, 7, 7),
        (at(60), 1, None, None, None, None, 7, 0),
        (at(180), 1, 100, 100, 100, 100, 10, 3),
    ]


def test_trade_is_inferred_only_when_volume_exceeds_running_max(spark, specs):
    totals = [
        (2, 2_000.0),
        (2, 2_000.0),
        (1, 900.0),
        (9, None),
        (3, 3_010.0),
        (4, 4_000.0),
        (5, 5_000.0),
    ]
    ticks = make_ticks_df(
        spark,
        [make_tick(0, volume=lots, turnover=turnover) for lots, turnover in totals],
    )
    assert rows(
        microstructure.inferred_trades(ticks, specs), "seq", "lots", "price", "side"
    ) == [
        (1, 2, 100, "unknown"),
        (5, 1, 101, "buy"),
        (6, 1, 99, "sell"),
        (7, 1, 100, "unknown"),
    ]


def test_quote_duration_is_capped_at_one_minute(spark, specs):
    ticks = [
        make_tick(0),
        make_tick(100, ap0=104.5, bz0=5),
        make_tick(120, bz0=None),
        make_tick(130),
        make_tick(0, "xq1"),
    ]
    liquidity = microstructure.quote_liquidity(make_ticks_df(spark, ticks), specs)
    assert rows(liquidity.drop("file_date")) == [
        ("rb1710", 80_000_000, 2, 0.75, 3),
        ("xq1", 0, None, None, None),
    ]


def test_heavy_price_levels_five_percent_threshold_is_inclusive(spark):
    trades = [
        (100.0, 92, 1.0),
        (101.0, 5, 2.0),
        (102.0, 3, 3.0),
        (102.0, 3, 3.0),
        (0.0, 50, 4.0),
    ]
    ticks = [
        make_tick(0, last=price, lastsize=lots, turnover=turnover)
        for price, lots, turnover in trades
    ]
    levels = microstructure.heavy_price_levels(make_ticks_df(spark, ticks))
    assert rows(levels, "price", "lots", "total_lots") == [
        (100, 92, 100),
        (101, 5, 100),
    ]


def test_backtest_holds_one_position_and_pays_spread(spark, specs):
    prices = [
        (0, 100),
        (1, 105),
        (1.5, 105.5),
        (30, 110),
        (61, 120),
        (61.5, 119.5),
        (100, 119),
    ]
    ticks = [make_tick(second, price=price) for second, price in prices]
    ticks += [make_tick(1.5, "cu1704", 500), make_tick(1.5, "xq1704")]
    trades = jump_strategy_backtest(make_ticks_df(spark, ticks), specs)
    assert rows(trades.drop("file_date", "trigger_symbol")) == [
        (2, "cu1704", 1, at(1.5), 500.5, 499.5, -5, -5),
        (2, "rb1710", 1, at(1.5), 106, 119, 130, 130),
        (5, "rb1710", 1, at(61.5), 120, 118.5, -15, 115),
    ]


def test_covariance_treats_adjacent_return_intervals_as_non_overlapping(spark, specs):
    ticks = [
        make_tick(t, price=price)
        for t, price in [(0, 100), (10, 200), (20, 100), (1221, 900)]
    ]
    ticks += [
        make_tick(10, "cu1", 100),
        make_tick(25, "cu1", 400),
        make_tick(30, "ag1"),
        make_tick(40, "ag1"),
    ]
    squared_return = math.log(2) ** 2
    assert rows(
        tick_covariance(make_ticks_df(spark, ticks), specs).drop("file_date")
    ) == close(
        [
            ("ag", "ag", 1, 0, None),
            ("ag", "cu", 0, 0, None),
            ("ag", "rb", 0, 0, None),
            ("cu", "cu", 1, 4 * squared_return, 1),
            ("cu", "rb", 1, -2 * squared_return, -(0.5**0.5)),
            ("rb", "rb", 2, 2 * squared_return, 1),
        ]
    )


def test_day_status_uses_first_matching_rule(spark):
    folders = [
        ("20160430", True),
        ("20160501", True),
        ("20170301", False),
        ("20170302", False),
    ]
    folders = from_rows(
        spark, [*folders, ("20170231", True)], "folder string, has_metadata boolean"
    )
    log_entries = [
        ("futures", day) for day in (date(2016, 4, 30), DAY, DAY, date(2020, 1, 1))
    ]
    available_days = (
        schedule.capture_days(folders, dataset) for dataset in (FUTURES, OPTIONS)
    )
    plan = schedule.day_status(
        from_rows(spark, log_entries, "dataset string, file_date date"), *available_days
    )
    assert [status for *_, status in rows(plan)] == [
        *("too_early", "pending", "finished", "no_metadata"),
        *("too_early", "too_early", "pending", "pending"),
    ]


def test_audit_counts_each_issue_and_repair_minimally_shifts_receive_times(
    spark, specs
):
    ticks = [
        make_tick(5),
        make_tick(5, price=None, volume=None),
        make_tick(4, bp0=102.0, volume=1),
    ]
    ticks += [
        make_tick(6, "RB1710", ap0=99.5, exchange_time=None),
        make_tick(0, file_date=NEXT_DAY),
    ]
    feed = audit.union_markets({"futures": make_ticks_df(spark, ticks)})
    assert rows(
        audit.quality_report(feed, specs, from_rows(spark, [], "symbol string"))
    ) == [
        ("futures", DAY, 4, 2, 1, 1, 1, 1, 1, 1),
        ("futures", NEXT_DAY, 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    shifts = rows(audit.repair_receive_times(feed), "seq", "shift_us")
    assert shifts == [(1, 0), (2, 1), (3, 1_000_002), (4, 0), (5, 0)]
