"""Edge-case tests for the option reports, using a synthetic market priced with the Black model."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    exact_black_price,
    rows,
    make_tick,
    make_ticks_df,
)
from tests.test_options import EXPIRY, VOL, make_option_market, option
from tickframe.markets import CALL, INDEX_FUTURE, PUT
from tickframe.models.smiles import implied_signal_model
from tickframe.options import chain, smile, studies, trades
from tickframe.options.market import OptionMarket
from tickframe.options.variance import variance_index
from tickframe.sources.store import Store
from tickframe.sources.tables import SCHEMAS, from_rows

ATM_PRICE = exact_black_price(1, 100, 100, 1, VOL)
DELTA = math.erfc(-VOL / 2 / math.sqrt(2)) / 2
VEGA = 100 * math.exp(-(VOL**2) / 8) / math.sqrt(2 * math.pi)
FLAT_SMILE = [
    make_tick(0, "future"),
    option(1, "put", 95),
    option(2, "call", 100),
    option(3, "call", 105),
]


def close(expected: list[tuple]) -> list:
    return [pytest.approx(row, abs=1e-6) for row in expected]


def test_strike_ladder_vol_grid_parity_and_vol_summaries(spark):
    ticks = [*FLAT_SMILE, option(3, "call", 105), option(59.5, "put", 100, extra=-0.25)]
    ticks += [
        make_tick(60, "future", 101),
        make_tick(60, "put 105", None),
        option(61, "call", 95),
    ]
    market = make_option_market(spark, ticks)
    ladder_df = chain.strike_ladder(market.front).drop("file_date", "expiry")
    assert rows(ladder_df) == [(95, 1, 1, 1), (100, 2, 1, 1), (105, 3, 2, 1)]

    grid = rows(smile.vol_grid(market.smiles), "strike", "seq", "raw_vol", "moneyness")
    assert grid == close(
        [(95, 2, VOL, math.log(0.95)), (100, 3, VOL, 0), (105, 5, VOL, math.log(1.05))]
    )
    parity = rows(
        studies.parity_forward(market), "strike", "forward_price", "und", "basis"
    )
    assert parity == close([(100, 100.25, 100, 0.25)])

    summary_df = studies.daily_vol_summary(market).drop("file_date")
    assert rows(summary_df) == close(
        [(1, VOL, VOL, VOL, 0, 0, math.sqrt(252) * math.log(1.01))]
    )
    [(_, expiry, days_to_expiry, quote_count, median_vol)] = rows(
        studies.vol_term_structure(market)
    )
    assert (expiry, days_to_expiry, quote_count) == (EXPIRY, 365, 2)
    assert exact_black_price(-1, 100, 100, 1, 2 * median_vol - VOL) == pytest.approx(
        ATM_PRICE - 0.25
    )


def test_flow_and_markouts_count_each_signed_trade_once(spark):
    def make_trade(seconds: float, price_col: str, lots: int) -> dict:
        quote = option(seconds, "call", 100)
        return {**quote, "last": quote[price_col], "lastsize": lots}

    quote_ticks = [
        {**row, "lastsize": 0}
        for row in [*FLAT_SMILE, option(65, "call", 100, extra=2)]
    ]
    trade_ticks = [
        make_trade(10, "bp0", 7),
        make_trade(60, "ap0", 3),
        make_trade(60, "ap0", 3),
        make_trade(61, "last", 2),
    ]
    market = make_option_market(
        spark, [*quote_ticks, make_tick(70, "future", 104), *trade_ticks]
    )
    flow_df = trades.delta_flow(market).drop("file_date", "minute_start")
    assert rows(flow_df) == close([(1, 7, 0, 0), (2, 5, 3 * DELTA, 3 * VEGA)])
    markouts_df = trades.markouts(market, [5_000, 10_000])
    assert rows(markouts_df, "sign", "offset_ms", "markout", "hedged_markout") == close(
        [
            (-1, 5_000, 0.5, None),
            (-1, 10_000, 0.5, None),
            (1, 5_000, -1.5, -1.5),
            (1, 10_000, -1.5, 4 * DELTA - 1.5),
        ]
    )


def test_jump_responses_require_a_prior_option_quote(spark):
    ticks = [
        make_tick(0, "future"),
        make_tick(10, "future", 105),
        make_tick(9, "call 100", 8),
        make_tick(15, "call 100", 11),
    ]
    responses_df = studies.jump_responses(
        make_option_market(spark, [*ticks, make_tick(12, "put 100", 5)])
    )
    assert rows(
        responses_df.filter("offset_ms IN (-5000, -1000, 5000)").drop("file_date")
    ) == [
        ("up", "call 100", -5_000, 0, None),
        ("up", "call 100", -1_000, 1, 0),
        ("up", "call 100", 5_000, 1, 3),
        *(("up", "put 100", offset, 0, None) for offset in (-5_000, -1_000, 5_000)),
    ]


def test_signal_model_is_fitted_on_training_days_and_saved(spark, tmp_path):
    quotes = [
        make_tick(0, "future"),
        make_tick(5, "future", 101),
        make_tick(15, "future", 104),
    ]
    market = make_option_market(
        spark, [*quotes, make_tick(0, "future", file_date=NEXT_DAY)]
    )
    implied = [
        (DAY, 0, 100.0, 100.0),
        (DAY, 10, 101.0, 109.0),
        (NEXT_DAY, 0, 100.0, 99.875),
    ]
    market.implied = from_rows(
        spark,
        [
            (seq, day, "put", at(seconds), underlying, price, price, -0.5)
            for seq, (day, seconds, underlying, price) in enumerate(implied)
        ],
        "seq bigint, file_date date, symbol string, local_time timestamp, und double, "
        "imp_fut_bp double, imp_fut_ap double, delta double",
    )
    model = implied_signal_model(market, col("file_date") == NEXT_DAY).save(tmp_path)
    assert rows(
        Store(spark, tmp_path).read("parameters"), "slope", "intercept"
    ) == close([(16, 1)])
    assert rows(model.rows, "signal", "actual", "predicted") == close([(-0.0625, 0, 0)])


def test_variance_index_interpolates_between_usable_expiries(spark):
    near_expiry = DAY + timedelta(20)
    next_expiry = DAY + timedelta(40)
    instruments = [("F", INDEX_FUTURE, None, next_expiry)]
    instruments += [
        ("p", PUT, 80.0, near_expiry),
        ("c", CALL, 100.0, near_expiry),
        ("x", PUT, 100.0, near_expiry),
    ]
    instruments += [("P", PUT, 80.0, next_expiry), ("C", CALL, 100.0, next_expiry)]
    ticks = [
        make_tick(0, "p", 1.6),
        make_tick(1, "c", 5),
        make_tick(2, "x", 50),
        make_tick(60, "P", 3.2),
    ]
    ticks += [make_tick(119.5, "F"), make_tick(600, "C", 10)]
    market = OptionMarket(
        make_ticks_df(spark, ticks, "option_ticks"),
        from_rows(spark, instruments, SCHEMAS["instruments"]),
    )
    # Total variances: 2 * 20 * (1.6 / 80^2 + 5 / 100^2) = 0.03 (near expiry) and 0.06 (next expiry).
    assert rows(variance_index(market).drop("file_date")) == [
        (at(0), None, None, None, None),
        (
            at(60),
            100,
            near_expiry,
            None,
            pytest.approx(100 * math.sqrt(0.03 * 365 / 20)),
        ),
        (
            at(600),
            100,
            near_expiry,
            next_expiry,
            pytest.approx(100 * math.sqrt(0.045 * 365 / 30)),
        ),
    ]
