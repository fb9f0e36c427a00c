"""Test the models against single-machine reference fits of the same data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import exact_black_price, rows
from tests.compare import run_sql_definition, run_sql
from tickframe.definitions import build_sql_definition
from tickframe.futures.queries import jump_influence_rank
from tickframe.markets import CALL, CONTRACT_SPECS
from tickframe.models import queries
from tickframe.models.ticks import build_direction_examples
from tickframe.sources.store import Store
from tickframe.sources.tables import read_ticks

PRODUCTS = [product for product, *_ in CONTRACT_SPECS]


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def get_first_test_day(folder: str):
    days = run_sql(folder, "SELECT DISTINCT file_date FROM futures_ticks ORDER BY 1")[
        0
    ].to_pylist()
    return days[-math.ceil(len(days) / 4)]


def fit_reference_ridge(features: pd.DataFrame, label: pd.Series):
    """Fit ridge regression by augmented least squares and return a prediction function."""
    num_features = features.shape[1]
    design = np.vstack(
        [
            features - features.mean(),
            np.sqrt(100 * len(features)) * np.eye(num_features),
        ]
    )
    weights = np.linalg.lstsq(
        design, np.r_[label - label.mean(), np.zeros(num_features)]
    )[0]
    return (
        lambda new_features: (new_features - features.mean()) @ weights + label.mean()
    )


def compute_principal_components(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    sign_aligned = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in components[:3]
    ]
    return np.array(sign_aligned), singular_values[:3] ** 2 / (singular_values**2).sum()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos = labels.sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * (len(labels) - num_pos)
    )


def test_next_tick_direction_beats_base_rate_on_held_out_days(spark, folder, tmp_path):
    examples = """
        SELECT seq, file_date, coalesce((bz0 - az0) / nullif(bz0 + az0, 0), 0) AS imbalance,
               lead((bp0 + ap0) / 2) OVER w - (bp0 + ap0) / 2 AS change
        FROM (FROM futures_ticks QUALIFY max(volume) OVER (PARTITION BY file_date, symbol) > 50000)
        WHERE bp0 > 0 AND ap0 > 0
        WINDOW w AS (PARTITION BY file_date, symbol ORDER BY seq)
        QUALIFY abs(change) > 1e-6 AND lead(local_time) OVER w < local_time + INTERVAL 60 SECOND
        ORDER BY seq
    """
    examples = run_sql(folder, examples).to_pandas()
    held_out = examples.file_date >= get_first_test_day(folder)
    test = examples[held_out].reset_index()
    result = to_sorted_pandas(
        queries.next_tick_direction(spark, folder, tmp_path), "seq"
    )
    assert result.seq.equals(test.seq) and result.went_up.equals(test.change > 0)

    def log_loss(p_up) -> float:
        return -np.log(np.where(result.went_up, p_up, 1 - p_up)).mean()

    assert log_loss(result.p_up) < log_loss((examples.change[~held_out] > 0).mean())
    assert (
        compute_roc_auc(result.p_up, result.went_up)
        > compute_roc_auc(test.imbalance, result.went_up) - 0.02
    )
    assert Store(spark, tmp_path).read("parameters").count() == 4


def test_direction_features_have_no_lookahead_bias(spark, awkward_tables):
    ticks = read_ticks(spark, awkward_tables)
    cutoff = 1_000
    altered = ticks.withColumns(
        {
            name: when(col("seq") > cutoff, 1).otherwise(col(name))
            for name in ("bz0", "last")
        }
    )
    before, after = (
        build_direction_examples(df).where(col("seq") <= cutoff)
        for df in (ticks, altered)
    )
    assert rows(before) == rows(after)


def test_market_regimes_converge_near_best_kmeans_restart(spark, folder, tmp_path):
    features_sql = f"""
        SELECT ln(count(*)) AS activity, ln(1 + avg(abs(ap0 - bp0) / tick_size)) AS spread,
               ln(1 + (max(wmid) - min(wmid)) / max(tick_size)) AS swing
        FROM ({build_sql_definition("enrich_futures")})
        JOIN futures_ticks USING (file_date, seq, symbol, local_time)
        WHERE wmid IS NOT NULL
        GROUP BY file_date, symbol, epoch_us(local_time) // 300000000
        ORDER BY file_date, symbol, min(local_time)
    """
    result = queries.market_regimes(spark, folder, tmp_path)
    result = to_sorted_pandas(result, "file_date", "symbol", "window_start")
    points = result[["activity", "spread", "swing"]].to_numpy()
    np.testing.assert_allclose(
        points, run_sql(folder, features_sql).to_pandas(), atol=1e-12
    )

    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(30):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_centroid_distances(result.regime.to_numpy())
    assert sorted(result.regime.unique()) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.regime).mean() >= 0.99
    assert distances[result.index, result.regime].sum() <= 1.02 * min(
        map(compute_kmeans_cost, range(10))
    )
    assert Store(spark, tmp_path).read("parameters").count() == 12


def test_jump_influence_rank_satisfies_pagerank_equations(spark, folder):
    edges = run_sql_definition(folder, "co_jumps")
    active = run_sql_definition(folder, "active_symbols")
    result = to_sorted_pandas(jump_influence_rank(spark, folder), "file_date", "symbol")
    assert len(result) == len(active)
    for day, scores in result.groupby("file_date"):
        weights = (
            edges[edges.file_date == day]
            .pivot(
                index="follower_symbol",
                columns="trigger_symbol",
                values="same_direction",
            )
            .reindex(index=scores.symbol, columns=scores.symbol)
            .fillna(0)
            .to_numpy(copy=True)
        )
        weights[weights.sum(axis=1) == 0] = 1
        incoming_rank = scores.score @ (weights / weights.sum(axis=1, keepdims=True))
        np.testing.assert_allclose(
            scores.score, 0.15 / len(scores) + 0.85 * incoming_rank, rtol=1e-10
        )


def test_robust_smile_fit_minimizes_huber_loss(spark, folder):
    quotes = run_sql_definition(folder, "solved_front").query(
        "raw_vol > 0 and out_of_the_money == True"
    )
    quotes_by_hour = {
        key: group
        for key, group in quotes.groupby(["file_date", quotes.local_time.dt.floor("h")])
        if len(group) >= 20 and group.strike.nunique() >= 3
    }
    result = rows(queries.robust_smile_fit(spark, folder))
    assert len(result) == len(quotes_by_hour)
    for day, start, count, *coefficients, mean_loss in result:
        group = quotes_by_hour[day, start]
        design = np.vander(np.log(group.strike / group.und), 3, increasing=True)
        residuals = group.raw_vol.to_numpy() - design @ coefficients
        clipped = np.clip(residuals, -0.005, 0.005)
        assert count == len(group)
        assert mean_loss == pytest.approx(np.mean(clipped * (residuals - clipped / 2)))
        # Huber loss is convex, so it is minimal when clipped residuals are orthogonal to the design.
        assert np.abs(clipped @ np.linalg.qr(design)[0]).max() < 1e-3 * np.linalg.norm(
            clipped
        )


def test_volatility_surface_fits_quotes_and_is_arbitrage_free(spark, folder):
    result = queries.arbitrage_free_surface(spark, folder)
    surface = to_sorted_pandas(result, "file_date", "snapshot", "expiry", "point_no")
    assert surface.notna().all(axis=None)
    assert surface.mean_error.median() < 0.1 * surface.vol.median()

    snapshot_key = ["file_date", "snapshot"]
    quotes = run_sql_definition(folder, "solved_options").query("raw_vol > 0")
    quotes = quotes[
        (quotes.instrument_class == CALL) == (quotes.strike - quotes.und > -1e-9)
    ]
    quotes = quotes.assign(snapshot=quotes.local_time.dt.floor("15min"))
    quotes = quotes.sort_values(["local_time", "seq"])
    quotes = quotes.groupby([*snapshot_key, "expiry", "strike"]).tail(1)
    fits = quotes.merge(surface.query("point_no == 0"), on=[*snapshot_key, "expiry"])
    scaled_moneyness = (
        np.log(fits.strike / fits.und)
        * fits.eta
        / np.sqrt(fits.theta * (1 + fits.theta))
    )
    ssvi_shape = (
        1
        + fits.rho * scaled_moneyness
        + np.sqrt(scaled_moneyness**2 + 2 * fits.rho * scaled_moneyness + 1)
    )
    fits["miss"] = (
        np.sqrt(fits.theta / 2 * ssvi_shape / fits.years_left) - fits.raw_vol
    ).abs()
    errors = fits.groupby(snapshot_key)[["miss", "mean_error"]].mean()
    assert len(errors) == len(surface.groupby(snapshot_key))
    np.testing.assert_allclose(errors.miss, errors.mean_error, atol=1e-7)

    variance_increments = surface.groupby(
        ["file_date", "snapshot", "point_no"]
    ).total_variance.diff()
    assert variance_increments.count() > 0 and variance_increments.min() >= -1e-15

    strikes = np.exp(surface.moneyness.to_numpy())
    call_prices = np.vectorize(exact_black_price)(
        1, 1, strikes, 1, np.sqrt(surface.total_variance)
    )
    slopes = np.diff(call_prices.reshape(-1, 41)) / np.diff(strikes.reshape(-1, 41))
    assert slopes.max() <= 1e-12 and slopes.min() >= -1 - 1e-12
    assert np.diff(slopes).min() >= -1e-12
