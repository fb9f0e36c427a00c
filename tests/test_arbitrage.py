"""Tests for option price arbitrage repair, checked against brute-force active set enumeration."""

from itertools import combinations, groupby

import numpy as np
import pytest

from tests.builders import rows
from tests.compare import run_sql
from tickframe.definitions import build_sql_definition
from tickframe.functions.projection import nearest_convex_curve
from tickframe.markets import CALL
from tickframe.options import queries
from tickframe.sources.tables import from_rows


def compute_constraint_slack(
    strikes: np.ndarray, prices: np.ndarray, min_slope: float
) -> np.ndarray:
    """Return the slack of each no-arbitrage constraint; negative values are violations."""
    slopes = np.diff(prices) / np.diff(strikes)
    boundary_slack = [
        slopes[:1] - min_slope,
        min_slope + 1 - slopes[-1:],
        prices[[0, -1]],
    ]
    return np.concatenate([np.diff(slopes), *boundary_slack])


def brute_force_projection(
    strikes: np.ndarray, mids: np.ndarray, min_slope: float = -1
) -> np.ndarray:
    offsets = compute_constraint_slack(strikes, 0 * mids, min_slope)
    constraints = np.column_stack(
        [
            compute_constraint_slack(strikes, row, min_slope) - offsets
            for row in np.eye(len(mids))
        ]
    )
    slack = compute_constraint_slack(strikes, mids, min_slope)
    feasible = []
    for size in range(len(mids) + 1):
        for active_set in map(list, combinations(range(len(constraints)), size)):
            prices = mids - np.linalg.pinv(constraints[active_set]) @ slack[active_set]
            if compute_constraint_slack(strikes, prices, min_slope).min() > -1e-10:
                feasible.append(prices)
        if not size and feasible:
            break
    return min(feasible, key=lambda prices: np.linalg.norm(prices - mids))


def repair_curves(spark, curves: list[tuple]) -> list[np.ndarray]:
    input_rows = [
        (curve_id, xs.tolist(), ys.tolist()) for curve_id, (xs, ys) in enumerate(curves)
    ]
    df = from_rows(spark, input_rows, "number int, xs array<double>, ys array<double>")
    repaired = rows(
        df.withColumn("new", nearest_convex_curve("xs", "ys")), "number", "new"
    )
    return [np.array(prices) for _, prices in repaired]


def generate_random_curves(sizes: list[int]) -> list[tuple]:
    rng, curves = np.random.default_rng(1), []
    for size in sizes:
        xs = 200 + np.cumsum(rng.choice([0.5, 2.5, 2.5, 20], size))
        noise = rng.normal(0, rng.choice([0.01, 1, 30]), size)
        curves.append((xs, np.round(np.maximum(xs.mean() - xs, 0) + noise, 2)))
    return curves


def test_small_curves_match_brute_force(spark):
    curves = generate_random_curves([1, 2, 3, 4, 5, 6] * 20)
    for curve, prices in zip(curves, repair_curves(spark, curves)):
        assert prices == pytest.approx(brute_force_projection(*curve), abs=1e-8)


def test_long_curve_repair_is_feasible_optimal_and_idempotent(spark):
    curves = generate_random_curves([30, 80, 200] * 4)
    first_pass = repair_curves(spark, curves)
    second_pass = repair_curves(
        spark, [(xs, prices) for (xs, _), prices in zip(curves, first_pass)]
    )
    for (xs, mids), prices, reprojected in zip(curves, first_pass, second_pass):
        assert compute_constraint_slack(
            xs, prices, -1
        ).min() > -1e-7 and reprojected == pytest.approx(prices, abs=1e-6)
        # Every arbitrage-free curve is a mix of call payoffs plus a constant; none is closer to the mids.
        payoffs = np.maximum(xs[:, None] - xs, 0)
        gains = np.append((payoffs - prices) @ (mids - prices), sum(mids - prices))
        assert gains.max() < 1e-9 * mids @ mids


def test_sample_curve_repairs_are_arbitrage_free_and_match_reference(spark, folder):
    latest_quotes_sql = f"""
        SELECT file_date, date_trunc('minute', local_time) AS snapshot, instrument_class, strike,
               seq, (bp0 + ap0) / 2 AS mid
        FROM ({build_sql_definition("front_month_options")}) WHERE bp0 > 0 AND ap0 > 0
        QUALIFY row_number() OVER (PARTITION BY file_date, snapshot, instrument_class, strike
                                   ORDER BY local_time DESC, seq DESC) = 1
        ORDER BY ALL
    """
    actual = rows(queries.arbitrage_repair(spark, folder))
    expected = [
        tuple(row.values()) for row in run_sql(folder, latest_quotes_sql).to_pylist()
    ]
    assert [row[:6] for row in actual] == expected
    for (_, _, option_type), curve in groupby(actual, lambda row: row[:3]):
        strikes, _, mids, prices, adjustments = np.array([row[3:] for row in curve]).T
        min_slope = -1 if option_type == CALL else 0
        assert (
            compute_constraint_slack(strikes, prices, min_slope).min() > -1e-9
            and (adjustments == prices - mids).all()
        )
        if compute_constraint_slack(strikes, mids, min_slope).min() >= 0:
            assert not adjustments.any()
        elif len(strikes) <= 6:
            assert prices == pytest.approx(
                brute_force_projection(strikes, mids, min_slope), abs=1e-8
            )
    assert any(row[-1] for row in actual)
