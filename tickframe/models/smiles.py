"""Models of the option market: robust smiles, smile factors and the implied futures signal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
    zip_with,
)

from tickframe.functions.clock import HOUR, SECOND, floor_time
from tickframe.functions.columns import clamp
from tickframe.models.holdout import FittedModel
from tickframe.operators.asof import Lookup
from tickframe.operators.huber import fit_huber_quadratic
from tickframe.operators.moments import principal_components
from tickframe.options.market import OptionMarket
from tickframe.options.smile import (
    MIN_STRIKES,
    MONEYNESS_GRID,
    SNAPSHOT,
    moneyness,
    is_smile_input,
)
from tickframe.sources.tables import from_rows
from tickframe.workspace import materialize_lookup, materialize

MIN_QUOTES_PER_HOUR = 20
HUBER_THRESHOLD = 0.005
MAX_SIGNAL = 0.25


def robust_smile_fit(
    implied_vols: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit an hourly, outlier-robust quadratic smile to all out-of-the-money quotes."""
    hour_keys = ["file_date", "hour_start"]
    points = materialize(
        implied_vols.filter(is_smile_input()).select(
            "file_date",
            floor_time("local_time", HOUR).alias("hour_start"),
            "strike",
            moneyness().alias("moneyness"),
            "raw_vol",
        )
    )
    eligible_hours = materialize_lookup(
        points.groupBy(*hour_keys)
        .agg(count("*").alias("quotes"), count_distinct("strike").alias("strikes"))
        .filter(
            (col("quotes") >= MIN_QUOTES_PER_HOUR) & (col("strikes") >= MIN_STRIKES)
        )
    )
    terms = enumerate(["level", "slope", "curvature"])
    coefficient_cols = (col("coefficients")[power].alias(name) for power, name in terms)
    fits = fit_huber_quadratic(
        points.join(eligible_hours, hour_keys),
        [*hour_keys, "quotes"],
        "moneyness",
        "raw_vol",
        threshold,
    )
    return fits.select(*hour_keys, "quotes", *coefficient_cols, "mean_loss")


def smile_factors(smiles: DataFrame, n_factors: int = 3) -> FittedModel:
    """Project each fitted smile onto the leading principal components of all smiles.

    `residual` is the L2 norm of the reconstruction error; large values indicate anomalous snapshots.
    No rows are returned unless there are more smiles than factors. `smiles` is read twice.
    """
    fitted = smiles.filter(col("smile").isNotNull())
    pca = principal_components(fitted, "smile", len(MONEYNESS_GRID), n_factors)

    # The components are orthonormal, so their projections can be subtracted sequentially.
    residual = col("rest")
    scored = fitted.withColumn(
        "rest", _add_scaled_vector(col("smile"), lit(-1.0), pca.mean)
    )
    score_cols = [f"score_{factor_no}" for factor_no in range(1, n_factors + 1)]
    for name, vector in zip(score_cols, pca.vectors):
        scored = scored.withColumn(name, _dot(residual, lit(vector)))
        scored = scored.withColumn(
            "rest", _add_scaled_vector(residual, -col(name), vector)
        )
    parameters = zip(
        ["mean", *score_cols],
        [None, *pca.variances.tolist()],
        [pca.mean.tolist(), *pca.vectors.tolist()],
    )
    schema = "term string, variance double, vols array<double>"
    return FittedModel(
        from_rows(smiles.sparkSession, parameters, schema),
        scored.filter(lit(pca.count > n_factors)).select(
            *SNAPSHOT, *score_cols, sqrt(_dot(residual, residual)).alias("residual")
        ),
    )


def implied_signal_model(
    market: OptionMarket, is_test: Column, horizon: int = 5 * SECOND
) -> FittedModel:
    """Regress the future's next move on the gap between its option-implied and quoted prices.

    The signal is clamped and weighted by delta, because a low delta amplifies any pricing error.
    """
    lead = (col("imp_fut_bp") + col("imp_fut_ap")) / 2 - col("und")
    signal = clamp(col("lead"), -MAX_SIGNAL, MAX_SIGNAL) * F.abs("delta")
    signals = materialize(
        market.implied.withColumn("lead", lead).select(
            "seq", "file_date", "symbol", "local_time", "und", signal.alias("signal")
        )
    )
    examples = market.with_underlying(
        signals.dropna(), {"later": Lookup("und", horizon)}
    ).select(
        "seq",
        "file_date",
        "symbol",
        "signal",
        (col("later") - col("und")).alias("actual"),
    )
    has_variance = F.min("signal") < F.max("signal")
    coefficients = examples.filter(~is_test).agg(
        when(has_variance, regr_slope("actual", "signal")).alias("slope"),
        when(has_variance, regr_intercept("actual", "signal")).alias("intercept"),
    )
    [(slope, intercept)] = coefficients.collect()
    predicted = col("signal") * lit(slope) + lit(intercept)
    return FittedModel(
        from_rows(coefficients.sparkSession, [(slope, intercept)], coefficients.schema),
        examples.filter(is_test).withColumn("predicted", predicted),
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _add_scaled_vector(values: Column, scale: Column, vector: np.ndarray) -> Column:
    return zip_with(values, lit(vector), lambda value, element: value + scale * element)
