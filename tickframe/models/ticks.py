"""Models of futures ticks: next-quote direction, jump impact and market regimes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    first,
    floor,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickframe.functions.clock import MINUTE, elapsed_micros, floor_time
from tickframe.functions.columns import clamp
from tickframe.functions.quotes import mid_price, is_two_sided
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    active_contracts,
    get_priced_ticks,
)
from tickframe.futures.jumps import MAX_QUOTE_GAP, PRODUCT_PAIR_KEY, with_product_pair
from tickframe.models.holdout import FittedModel
from tickframe.operators.kmeans import kmeans, nearest_centroid
from tickframe.operators.scan import previous, scan
from tickframe.sources.tables import from_rows
from tickframe.workspace import materialize_lookup, materialize

_PRICE_TOLERANCE = 1e-6
_BOOK_FEATURES = ["imbalance", "last_move", "trade_side"]
_MAX_LOG_ODDS = 30.0
_NEWTON_STEPS = 30
_MIN_STDDEV = 1e-12


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Build examples from active contracts' quotes whose mid changes at the next contiguous quote.

    `went_up` is the label. The features have no look-ahead: the order book `imbalance`, the sign of
    the latest mid change (`last_move`), and the sign of the last price minus the mid (`trade_side`).
    """
    bid_size = col("bz0").cast("double")
    ask_size = col("az0").cast("double")
    features = struct(
        "seq",
        "local_time",
        zeroifnull(try_divide(bid_size - ask_size, bid_size + ask_size)).alias(
            "imbalance"
        ),
        _direction(mid_price() - col("previous_mid")).alias("last_move"),
        _direction(when(col("last") > 0, col("last")) - mid_price()).alias(
            "trade_side"
        ),
    )
    # Each tick's move provides the label for the previous tick's features.
    lagged = (
        scan(ticks.filter(is_two_sided()), CONTRACT_DAY_KEY, ["seq"])
        .running(previous_mid=previous(mid_price()))
        .running(example=previous(features))
        .rows.withColumn("move", _direction(mid_price() - col("previous_mid")))
    )
    is_contiguous = elapsed_micros("example.local_time", "local_time") < MAX_QUOTE_GAP
    return (
        lagged.filter(is_contiguous & (col("move") != 0))
        .join(
            materialize_lookup(active_contracts(ticks)), CONTRACT_DAY_KEY, "left_semi"
        )
        .select(*CONTRACT_DAY_KEY, "example.*", (col("move") > 0).alias("went_up"))
    )


def next_tick_direction(
    ticks: DataFrame, is_test: Column, imbalance_bins: int = 100
) -> FittedModel:
    """Fit a logistic regression for whether the next mid is higher, and score the `is_test` days.

    Two features take three values each, and imbalance is bucketed into `imbalance_bins` equal-width
    bins, each represented by its mean. One aggregation therefore reduces any number of training
    examples to about nine weighted rows per bin, on which the model is fitted. Scoring uses the
    unbinned imbalance.
    """
    examples = build_direction_examples(ticks)
    binned = (
        examples.filter(~is_test)
        .groupBy(
            floor(col("imbalance") * (imbalance_bins / 2)), "last_move", "trade_side"
        )
        .agg(
            avg("imbalance").alias("imbalance"),
            F.count("*").alias("examples"),
            count_if("went_up").alias("ups"),
        )
        .select(lit(1.0), *_BOOK_FEATURES, "examples", "ups")
    )
    matrix = np.array(sorted(binned.collect())).reshape(-1, len(binned.columns))
    intercept, *weights = _fit_logistic(
        matrix[:, :-2], matrix[:, -2], matrix[:, -1]
    ).tolist()

    log_odds = intercept + sum(
        weight * col(name) for weight, name in zip(weights, _BOOK_FEATURES)
    )
    p_up = 1 / (1 + exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
    terms = zip(["intercept", *_BOOK_FEATURES], [intercept, *weights])
    return FittedModel(
        from_rows(ticks.sparkSession, terms, "term string, weight double"),
        examples.filter(is_test).select(
            "seq", *CONTRACT_DAY_KEY, "went_up", p_up.alias("p_up")
        ),
    )


def estimate_jump_impact(responses: DataFrame) -> DataFrame:
    """Estimate the sensitivity of each product's subsequent move to jump size.

    `beta` is the least-squares slope of the move on the signed jump size, with no intercept. Moves
    are pre-aggregated by jump size, so the residuals can be computed without a second pass and
    without losing precision by subtracting large sums.
    """
    group_keys = [*PRODUCT_PAIR_KEY, "offset_ms"]
    jump = col("jump_ticks")
    count = col("count")
    mean = col("mean")
    stats_by_size = materialize(
        with_product_pair(responses)
        .filter((col("offset_ms") > 0) & col("move_ticks").isNotNull())
        .groupBy(*group_keys, jump)
        .agg(
            F.count("*").alias("count"),
            avg("move_ticks").alias("mean"),
            var_pop("move_ticks").alias("variance"),
        )
    )
    slopes = stats_by_size.groupBy(*group_keys).agg(
        (F.sum(count * jump * mean) / F.sum(count * jump * jump)).alias("beta")
    )
    sum_squared_errors = F.sum(
        count * (col("variance") + (mean - col("beta") * jump) ** 2)
    )
    return (
        stats_by_size.join(slopes, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("events"),
            first("beta").alias("beta"),
            sqrt(sum_squared_errors / F.sum(count)).alias("rmse"),
        )
    )


def market_regimes(
    ticks: DataFrame, specs: DataFrame, n_regimes: int = 4, width: int = 5 * MINUTE
) -> FittedModel:
    """Cluster all contracts' time windows by activity, spread and price range using k-means."""
    tick_size = col("tick_size")
    features = {
        "activity": log(F.count("*")),
        "spread": log1p(avg(F.abs(col("ap0") - col("bp0")) / tick_size)),
        "swing": log1p((F.max("wmid") - F.min("wmid")) / F.max(tick_size)),
    }
    windows = materialize(
        get_priced_ticks(ticks, specs)
        .groupBy(
            *CONTRACT_DAY_KEY, floor_time("local_time", width).alias("window_start")
        )
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    [(means, stddevs)] = windows.agg(
        array(*(zeroifnull(avg(name)) for name in features)),
        array(*(zeroifnull(stddev_pop(name)) for name in features)),
    ).collect()
    z_scores = {
        f"{name}_score": (col(name) - mean)
        * (1 / stddev if stddev > _MIN_STDDEV else 0)
        for name, mean, stddev in zip(features, means, stddevs)
    }
    points = windows.withColumns(z_scores)
    clusters = kmeans(points, list(z_scores), n_regimes)

    parameters = [
        (regime, name, means[i], stddevs[i], cluster_mean[i], centroid[i])
        for regime, (cluster_mean, centroid) in enumerate(
            zip(clusters.means, clusters.centres)
        )
        for i, name in enumerate(features)
    ]
    schema = (
        "regime int, measure string, overall_mean double, overall_deviation double, "
        "mean_score double, centre_score double"
    )
    labelled = points.withColumn(
        "regime", nearest_centroid(list(z_scores), clusters.centres)
    )
    return FittedModel(
        from_rows(ticks.sparkSession, parameters, schema), labelled.drop(*z_scores)
    )


def _direction(change: Column) -> Column:
    return (
        when(change > _PRICE_TOLERANCE, 1.0)
        .when(change < -_PRICE_TOLERANCE, -1.0)
        .otherwise(0.0)
    )


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method; a standard normal prior keeps weights finite."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (successes - trials * probs) - weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights
