"""Tests that sketch estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd

from tests.compare import run_sql_definition, run_sql
from tickframe.futures.queries import distinct_book_states
from tickframe.quality.queries import latency_quantiles

RANK_ERROR = 0.001


def assert_near_rank(estimate: float, values: pd.Series, quantile: float) -> None:
    sorted_values = np.sort(values)
    low = math.floor((quantile - RANK_ERROR) * len(sorted_values))
    high = math.ceil((quantile + RANK_ERROR) * len(sorted_values)) + 1
    low, high = np.clip([low, high], 1, len(sorted_values)) - 1
    assert sorted_values[low] - 1e-12 <= estimate <= sorted_values[high] + 1e-12


def test_latency_quantiles(spark, folder):
    ticks = run_sql_definition(folder, "both_markets").dropna(subset="exchange_time")
    delay = (ticks.local_time - ticks.exchange_time) // pd.Timedelta(microseconds=1)
    latency = (
        delay.where(delay <= 12 * 3_600_000_000, delay - 24 * 3_600_000_000) / 1000
    )
    groups = latency.groupby([ticks.market, ticks.file_date])
    result = latency_quantiles(spark, folder).collect()
    assert len(result) == groups.ngroups
    for market, day, count, *estimates in result:
        values = groups.get_group((market, day))
        assert count == len(values)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, values, quantile)


def test_distinct_book_states(spark, folder):
    exact_counts_sql = """
        SELECT left(symbol, 2) AS product, period, count(*) AS quotes,
               count(DISTINCT (symbol, bp0, bz0, ap0, az0)) AS states
        FROM (SELECT *, unnest([file_date::TEXT, left(file_date::TEXT, 7), 'all']) AS period
              FROM futures_ticks WHERE bp0 > 0 AND ap0 > 0)
        GROUP BY ALL
    """
    joined = pd.merge(
        distinct_book_states(spark, folder).toPandas(),
        run_sql(folder, exact_counts_sql).to_pandas(),
        how="outer",
        on=["product", "period", "quotes"],
    )
    assert ((joined.states_x - joined.states_y).abs() <= 0.03 * joined.states_y).all()
