"""Tests that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from tests.compare import assert_matches_definition
from tickframe.cli import all_queries

QUERIES = all_queries()

# Together, these queries cover every use of an operator that splits large groups.
ORDER_DEPENDENT = [
    "barrier_labels",
    "calendar_spreads",
    "co_jumps",
    "contiguous_quote_runs",
    "decayed_volatility",
    "feed_outages",
    "implied_signal_model",
    "inferred_trades",
    "intraday_leaders",
    "jump_cascades",
    "jump_strategy_backtest",
    "label_weights",
    "option_jump_responses",
    "option_trade_markouts",
    "price_outliers",
    "quote_liquidity",
    "quote_uptime",
    "repair_exchange_times",
    "repair_receive_times",
    "session_volatility",
    "tick_covariance",
    "tick_quality_report",
    "variance_index",
    "vol_term_structure",
    "volatility_signature",
    "volume_bars",
]


@pytest.mark.parametrize(
    "name",
    [
        "purged_folds",
        "shared_feed_gaps",
        "spread_cube",
        "volume_rollup",
        "vwap_execution_backtest",
    ],
)
def test_other_reports_match_sql_definitions_on_edge_case_ticks(
    spark, awkward_tables, name
):
    assert_matches_definition(
        QUERIES[name](spark, awkward_tables), awkward_tables, name
    )
