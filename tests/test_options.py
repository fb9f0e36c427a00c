"""Tests for the option analytics, using a synthetic market with exact Black model prices."""

from datetime import timedelta

import pytest

from tests.builders import DAY, exact_black_price, rows, make_tick, make_ticks_df
from tickframe.markets import CALL, INDEX_FUTURE, PUT
from tickframe.options import studies
from tickframe.options.market import OptionMarket
from tickframe.sources.tables import SCHEMAS, from_rows

VOL = 0.2
EXPIRY = DAY + timedelta(365)
STRIKES = (95, 100, 105, 300)
INSTRUMENTS = [
    ("future", INDEX_FUTURE, None, EXPIRY),
    ("thin future", INDEX_FUTURE, None, EXPIRY),
    ("expired", CALL, 100.0, DAY - timedelta(1)),
    ("silent", CALL, 100.0, DAY),
    ("back month", CALL, 100.0, EXPIRY + timedelta(30)),
    *((f"call {strike}", CALL, float(strike), EXPIRY) for strike in STRIKES),
    *((f"put {strike}", PUT, float(strike), EXPIRY) for strike in STRIKES),
]


def option(seconds: float, option_type: str, strike: int, extra: float = 0.0) -> dict:
    price = (
        exact_black_price(1 if option_type == "call" else -1, 100, strike, 1, VOL)
        + extra
    )
    return make_tick(seconds, f"{option_type} {strike}", price)


def make_option_market(spark, ticks: list[dict]) -> OptionMarket:
    instruments_df = from_rows(spark, INSTRUMENTS, SCHEMAS["instruments"])
    return OptionMarket(make_ticks_df(spark, ticks, "option_ticks"), instruments_df)


@pytest.fixture(scope="module")
def enriched(spark) -> dict:
    ticks = {
        "before the future": option(0, "call", 100),
        "same instant": option(1, "put", 95),
        "future": make_tick(1, "future"),
        "thin future": make_tick(2, "thin future", 500, volume=5),
        "first call": option(3, "call", 100),
        "high call": option(4, "call", 105),
        "expired": make_tick(5, "expired"),
        "back month": make_tick(6, "back month"),
        "unlisted": make_tick(7, "unlisted"),
        "call": option(600, "call", 100),
        "put": option(601, "put", 100),
        "far call": option(602, "call", 300, extra=1),
    }
    names = list(ticks)
    market = make_option_market(spark, list(ticks.values()))
    return {names[row.seq - 1]: row for row in market.enriched.collect()}


def test_front_month_is_nearest_expiry_with_ticks(enriched):
    assert not enriched.keys() & {"future", "expired", "back month", "unlisted"}
    assert len(enriched) == 7


def test_futures_quote_asof_join_includes_equal_timestamps(enriched):
    assert enriched["before the future"].raw_vol is None
    assert enriched["same instant"].raw_vol == pytest.approx(VOL)


def test_smile_applies_after_its_minute_ends_and_is_forward_filled(enriched):
    assert enriched["high call"].delta is None
    assert enriched["call"].delta == pytest.approx(0.53983, abs=1e-5)
    assert enriched["call"].vega == pytest.approx(39.69525, abs=1e-5)


def test_theoretical_quotes_satisfy_put_call_parity(enriched):
    call, put = enriched["call"], enriched["put"]
    assert call.delta - put.delta == pytest.approx(1)
    assert call.theo_bid - put.theo_ask == pytest.approx(99.5 - 100)
    assert call.theo_ask - put.theo_bid == pytest.approx(100.5 - 100)


def test_put_bid_implies_futures_ask(enriched):
    put = enriched["put"]
    assert put.imp_fut_ap == pytest.approx(100 - 0.5 / put.delta)
    assert put.imp_fut_bp == pytest.approx(100 + 0.5 / put.delta)
    assert (put.imp_fut_tp, put.imp_fut_tz) == pytest.approx((100, -put.delta))


def test_implied_futures_price_is_null_for_near_zero_delta(enriched):
    assert 0 < enriched["far call"].delta < 0.01
    assert enriched["far call"].imp_fut_bp is None


def test_overpriced_middle_strike_is_a_butterfly_violation(spark):
    fair = [option(0, "call", strike) for strike in (95, 100, 105)]
    mispriced = [
        option(60, "call", strike, 2 * (strike == 100)) for strike in (95, 100, 105)
    ]
    result = studies.butterfly_check(make_option_market(spark, fair + mispriced).front)
    assert [violation for _, violation in rows(result, "snapshot", "violation")] == [
        False,
        True,
    ]
