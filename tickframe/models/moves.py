"""Models of the products' one-minute moves, in basis points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lag,
    lit,
    rint,
    transform,
    zeroifnull,
)

from tickframe.futures.features import WideMoves, feature_name
from tickframe.markets import PAST_OFFSETS_MS
from tickframe.models.holdout import FittedModel
from tickframe.operators.moments import principal_components
from tickframe.operators.regression import (
    array_total,
    backtest,
    cross_products,
    predictions,
    ridge_coefficients,
)
from tickframe.sources.tables import from_rows
from tickframe.workspace import materialize

BASIS_POINTS = 10_000
HORIZON_MS = 60_000
RIDGE_PENALTY = 100.0


def fit_future_move_model(
    wide: WideMoves, is_test: Column, penalty: float = RIDGE_PENALTY
) -> FittedModel:
    """Fit a ridge regression of each product's next-minute move on all products' past moves.

    The model is trained on the days where `is_test` is false and scores the test days.
    """
    examples = materialize(_build_examples(wide))
    products = wide.products
    terms = [
        "intercept",
        *(feature_name(*entry) for entry in wide.entries(PAST_OFFSETS_MS)),
    ]
    coefficients = np.full((len(products), len(terms)), np.nan)
    parameters = []
    for target, sums in cross_products(
        examples.filter(~is_test)
    ).collect():  # one row per product
        coefficients[target] = ridge_coefficients(sums, penalty)
        parameters += [
            (products[target], *term) for term in zip(terms, coefficients[target])
        ]

    outcomes = arrays_zip(lit(products), "labels", "predictions")
    scored = (
        examples.filter(is_test)
        .withColumn("predictions", predictions(coefficients))
        .select(
            "file_date", "ts", inline(outcomes).alias("product", "actual", "predicted")
        )
        .dropna(subset="actual")
    )
    schema = "product string, term string, weight double"
    return FittedModel(from_rows(examples.sparkSession, parameters, schema), scored)


def walk_forward_scores(wide: WideMoves, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Score each day with the `fit_future_move_model` regression trained on all prior days.

    Cross products are additive across days and sufficient to compute the errors, so a single pass
    over the moves covers training and scoring for every day.
    """
    history_window = Window.partitionBy("target").orderBy("file_date")
    fit = col("fit")
    return (
        cross_products(_build_examples(wide), ["file_date"])
        .withColumn("so_far", array_total("sums", history_window))
        .withColumn("earlier", lag("so_far").over(history_window))
        .filter(col("earlier").isNotNull())
        .withColumn("fit", backtest("earlier", "sums", penalty))
        .select(
            lit(wide.products)[col("target")].alias("product"),
            "file_date",
            rint(col("earlier")[0]).cast("bigint").alias("train_rows"),
            rint(col("sums")[0]).cast("bigint").alias("test_rows"),
            (fit["pp"] - 2 * fit["py"] + fit["yy"]).alias("model_mse"),
            fit["yy"].alias("zero_mse"),
            fit["py"].alias("mean_payoff"),
        )
    )


def product_factors(wide: WideMoves, n_factors: int = 3) -> DataFrame:
    """Return the PCA loadings of the products' next-minute moves, treating missing moves as 0."""
    moves = _build_examples(wide).select(transform("labels", zeroifnull).alias("moves"))
    pca = principal_components(moves, "moves", len(wide.products), n_factors)
    loadings = [
        (factor_no, product, loading, variance / pca.total_variance)
        for factor_no, (vector, variance) in enumerate(
            zip(pca.vectors, pca.variances), start=1
        )
        for product, loading in zip(wide.products, vector)
        if pca.varies
    ]
    schema = "factor_no int, product string, loading double, variance_share double"
    return from_rows(moves.sparkSession, loadings, schema)


def _build_examples(wide: WideMoves) -> DataFrame:
    features, labels = (
        transform(wide.vector(offsets_ms), lambda move: move * BASIS_POINTS)
        for offsets_ms in (PAST_OFFSETS_MS, [HORIZON_MS])
    )
    return wide.rows.select(
        "file_date", "ts", features.alias("inputs"), labels.alias("labels")
    )
