"""Test bounded row windows and the outlier filter and volatility signature built on them."""

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list

from tests.builders import rows, make_tick, make_ticks_df
from tickframe.futures.signature import volatility_signature
from tickframe.operators.halos import with_bounded_window_columns
from tickframe.quality.outliers import drop_outliers


def test_tiling_large_group_preserves_window_frames(spark, cut_groups, capsys):
    def collect_neighbours(window):
        return {"nearby": collect_list("id").over(window.rowsBetween(-2, 2))}

    df = spark.range(203).withColumn("g", (col("id") >= 200).cast("int"))
    result = with_bounded_window_columns(df, ["g"], ["id"], 2, collect_neighbours)
    result.explain()
    assert "_tile" in capsys.readouterr().out
    assert rows(result, "id", "nearby") == [
        (row_id, [other_id for other_id in group if abs(other_id - row_id) <= 2])
        for group in (range(200), range(200, 203))
        for row_id in group
    ]


def test_drop_outliers_removes_spikes_but_keeps_level_shifts_small_moves_and_empty_quotes(
    spark, specs
):
    prices = [100] * 30 + [120] * 30
    prices[5], prices[12], prices[15], prices[59] = 140, 103, None, 90
    ticks = make_ticks_df(
        spark, [make_tick(second, price=price) for second, price in enumerate(prices)]
    )
    filtered = drop_outliers(ticks, specs)
    assert filtered.columns == ticks.columns
    assert rows(filtered, "seq") == [
        (seq,) for seq in range(1, 61) if seq not in (6, 60)
    ]


def test_two_scale_estimator_recovers_variance_under_synthetic_noise(spark, specs):
    rng, count = np.random.default_rng(0), 6000
    basis_points = np.cumsum(rng.normal(0, 1, count)) + rng.normal(0, 2, count)
    prices = (3000 * np.exp(basis_points / 10_000)).tolist()
    ticks = make_ticks_df(
        spark, [make_tick(second, price=price) for second, price in enumerate(prices)]
    )
    result = volatility_signature(ticks, specs, [10])
    lag_1, lag_10 = rows(result, "lag_ticks", "variance", "two_scale_variance")
    assert lag_1 == (1, pytest.approx(9 * count, rel=0.1), None)
    assert lag_10 == (
        10,
        pytest.approx(1.8 * count, rel=0.15),
        pytest.approx(count, rel=0.15),
    )
