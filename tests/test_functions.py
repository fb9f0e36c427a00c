import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.builders import exact_black_price
from tickframe.functions import black, clock, parsing, quotes
from tickframe.functions.spline import natural_spline
from tickframe.sources.tables import from_rows


def evaluate(spark, expression, schema: str, inputs: list) -> list:
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        from_rows(spark, records, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_evaluates_to(spark, expression, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, list(cases)))) == cases


def test_parse_integer_accepts_only_plain_integers(spark):
    invalid = ["", "1.0", "1e3", "nan", "1\t", "٣", "9223372036854775808", "1 "]
    cases = {"12": 12, "-1": -1, "007": 7, "9223372036854775807": 2**63 - 1}
    assert_evaluates_to(
        spark, parsing.parse_integer("x"), "x string", cases | dict.fromkeys(invalid)
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    invalid = [
        "",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "N/A",
        "1d",
        "0x10",
        "1e999",
        "-",
        ".",
    ]
    cases = {"1.5": 1.5, "1.97e+09": 1.97e9, "-.5": -0.5, "3.": 3.0}
    assert_evaluates_to(
        spark, parsing.parse_decimal("x"), "x string", cases | dict.fromkeys(invalid)
    )


def test_parse_day_accepts_only_valid_dates(spark):
    invalid = [
        "20160931",
        "20150229",
        "20160823.bak",
        "2016823",
        "tmp",
        " 20160823",
        "00000101",
    ]
    cases = {"20160229": date(2016, 2, 29)} | dict.fromkeys(invalid)
    assert_evaluates_to(spark, parsing.parse_day("x"), "x string", cases)


def test_epoch_conversions_are_exact(spark):
    instant = datetime(2017, 3, 1, 0, 0, 0, 999_999, UTC)
    assert_evaluates_to(
        spark, clock.from_epoch_nanos("x"), "x bigint", {1488326400999999999: instant}
    )
    assert_evaluates_to(
        spark, clock.to_epoch_nanos("x"), "x timestamp", {instant: 1488326400999999000}
    )
    millis = {
        0: datetime(1970, 1, 1, tzinfo=UTC),
        -1: None,
        9 * 10**12 + 1: None,
        2**63 - 1: None,
    }
    assert_evaluates_to(spark, clock.from_epoch_millis("x"), "x bigint", millis)


def test_format_local_date_uses_market_time_zone(spark):
    cases = {
        datetime(2016, 5, 2, 15, 59, 59, tzinfo=UTC): "20160502",
        datetime(2016, 5, 2, 16, tzinfo=UTC): "20160503",
    }
    assert_evaluates_to(
        spark, clock.format_local_date("x", "Asia/Shanghai"), "x timestamp", cases
    )


def test_floor_time_rounds_down_before_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 30, 0, UTC): datetime(
            1969, 12, 31, 23, 59, 0, 0, UTC
        )
    }
    assert_evaluates_to(
        spark, clock.floor_time("x", clock.MINUTE), "x timestamp", cases
    )


def test_weighted_mid_uses_sizes_only_for_tight_spreads(spark):
    cases = {
        (3800.0, 30, 3801.0, 10): 3800.75,
        (3800.0, 30, 3802.0, 10): 3801.0,
        (3804.0, 30, 3800.0, 10): 3801.0,
        (0.0, 30, 3801.0, 10): None,
        (3800.0, 0, 3801.0, 0): None,
        (3800.0, None, 3805.0, 10): None,
    }
    schema = "bp0 double, bz0 bigint, ap0 double, az0 bigint"
    assert_evaluates_to(spark, quotes.weighted_mid(1.5), schema, cases)


def test_vwap_is_null_without_volume(spark):
    cases = {
        (3_800_000.0, 100, 10.0): 3800.0,
        (1.0, 0, 10.0): None,
        (1.0, 1, None): None,
    }
    schema = "turnover double, volume bigint, multiplier double"
    assert_evaluates_to(spark, quotes.running_vwap(), schema, cases)


def test_normal_cdf_is_accurate_and_propagates_null(spark):
    points = [*np.linspace(-9, 9, 181), -1e200, 1e200]
    *values, null_result = evaluate(
        spark, black.normal_cdf("x"), "x double", [*points, None]
    )
    assert values == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], abs=1e-14
    )
    assert null_result is None


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    sign=st.sampled_from([1, -1]),
    deviations_out=st.floats(-5, 5),
    years=st.floats(0.5 / 365, 1),
    vol=st.floats(0.005, 4.99),
)
def test_solver_recovers_implied_volatility(sign, deviations_out, years, vol):
    strike = 260 * math.exp(np.clip(deviations_out * vol * math.sqrt(years), -2, 2))
    price = exact_black_price(sign, 260, strike, years, vol)
    assume(price - max(sign * (260 - strike), 0) > 2 * black.MIN_TIME_VALUE)
    solved = black.solve_vols(*np.array([[sign], [260], [strike], [years], [price]]))
    assert solved[0] == pytest.approx(vol, rel=1e-7)


def test_implied_vol_is_null_for_missing_or_out_of_range_inputs(spark):
    inputs = [
        (1.0, 100.0, 100.0, 1.0, 7.965567455),
        (1.0, 110.0, 100.0, 1.0, 9.0),
        (1.0, 110.0, 100.0, 1.0, 10.0000009),
        (-1.0, 100.0, 100.0, 1.0, 99.0),
        (1.0, None, 100.0, 1.0, 5.0),
        (1.0, 100.0, 100.0, 1.0, None),
    ]
    schema = "s double, f double, k double, t double, p double"
    solved, *unsolved = evaluate(spark, black.implied_vol(*"sfktp"), schema, inputs)
    assert solved == pytest.approx(0.2)
    assert unsolved == [None] * 5


def test_spline_interpolates_knots_and_extrapolates_flat(spark):
    grid = [-1.0, 0.0, 0.5, 1.0, 2.0, 5.0, 9.0]
    inputs = [
        ([0.0, 1.0, 2.0], [0.0, 1.0, 0.0]),
        ([0.0, 1.0], [1.0, 2.0]),
        ([0.0, 0.5, 1.0, 2.0, 5.0], [3.0, -1.0, 4.0, 1.0, 5.0]),
        ([], []),
    ]
    spline = natural_spline("x", "y", grid, min_knots=3)
    three_knots, two_knots, five_knots, empty = evaluate(
        spark, spline, "x array<double>, y array<double>", inputs
    )
    assert three_knots == pytest.approx([0, 0, 0.6875, 1, 0, 0, 0])
    assert five_knots == pytest.approx([3, 3, -1, 4, 1, 5, 5])
    assert two_knots is None and empty is None


def test_arrival_sort_key_orders_by_time_then_seq(spark):
    times = [datetime(year, 1, 1, tzinfo=UTC) for year in (1900, 1970, 2017, 9999)]
    times += [time.replace(microsecond=1) for time in times]
    ticks = sorted(
        (time, seq) for time in times for seq in (-(2**63), -1, 0, 2**63 - 1)
    )
    keys = evaluate(
        spark, clock.arrival_sort_key(), "local_time timestamp, seq bigint", ticks
    )
    assert keys == sorted(set(keys))
