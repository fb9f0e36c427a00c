import numpy as np
import pytest

from tests.builders import rows
from tests.compare import run_sql_definition
from tickframe.futures import queries
from tickframe.operators.bootstrap import bootstrap_means
from tickframe.sources.tables import from_rows

SCHEMA = "g int, day int, value double"


def test_intervals_cover_true_mean_despite_intraday_correlation(spark):
    rng = np.random.default_rng(1)
    values = np.round(
        8 * (2 + rng.normal(size=(200, 40, 1)) + rng.normal(size=(200, 40, 6)))
    )
    df = from_rows(
        spark, [(g, d, v / 8) for (g, d, _), v in np.ndenumerate(values)], SCHEMA
    )
    intervals, repartitioned_intervals = (
        rows(bootstrap_means(input_df, ["g"], "day", "value"), "g", "low", "high")
        for input_df in (df, df.repartition(7))
    )
    assert intervals == repartitioned_intervals
    assert 0.88 <= np.mean([low <= 2 <= high for _, low, high in intervals]) <= 0.99


def test_single_block_has_zero_width_interval_and_all_null_group_is_dropped(spark):
    df = from_rows(
        spark, [(1, 0, 1.0), (1, 0, 4.0), (1, 1, None), (2, 0, None)], SCHEMA
    )
    assert rows(bootstrap_means(df, ["g"], "day", "value")) == [
        (1, 1, 2, 2.5, 2.5, 2.5)
    ]


def test_sample_bounds_approximate_quantiles_of_larger_bootstrap(spark, tables):
    moves = run_sql_definition(tables, "event_returns").dropna(subset="move_ticks")
    symbols = moves.trigger_symbol, moves.responder_symbol
    keys = [
        *(column.str[:2] for column in symbols),
        symbols[0] == symbols[1],
        "direction",
        "offset_ms",
    ]
    daily_stats = (
        moves.groupby([*keys, "file_date"])
        .move_ticks.agg(["sum", "count"])
        .unstack()
        .fillna(0)
    )
    totals = dict(
        zip(daily_stats.index, daily_stats.to_numpy().reshape(len(daily_stats), 2, -1))
    )
    weights = (
        np.random.default_rng(2)
        .poisson(1, (daily_stats["sum"].shape[1], 20_000))
        .astype(float)
    )
    for row in queries.jump_response_intervals(spark, tables).collect():
        sums, counts = group_totals = totals.pop(tuple(row[:5]))
        assert row[5:8] == pytest.approx(
            ((counts > 0).sum(), sum(counts), sum(sums) / sum(counts))
        )
        weighted_sums, sizes = group_totals @ weights
        means = weighted_sums[sizes > 0] / sizes[sizes > 0]
        for bound, min_quantile, max_quantile in (
            (row.low_ticks, 0.01, 0.05),
            (row.high_ticks, 0.95, 0.99),
        ):
            assert (
                np.mean(means <= bound + 1e-9) >= min_quantile
                and np.mean(means < bound - 1e-9) <= max_quantile
            )
