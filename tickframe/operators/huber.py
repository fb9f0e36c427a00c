"""Per-group quadratic Huber regression using a damped Newton method.

Each iteration is one partial aggregation over all rows, so a group of any size is distributed
across the tasks that read it. Only inliers contribute to the Newton Hessian. Adding a fraction of
the outliers' iteratively reweighted least squares (IRLS) curvature makes the step shorter and more
stable, so several damping factors are evaluated in one pass and the lowest-loss result is kept.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    explode,
    lit,
    signum,
    struct,
    when,
)

from tickframe.operators.batches import to_list_array, as_matrix, as_numpy
from tickframe.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

# Damping factors. A factor of 1 gives an IRLS step, which never increases the loss.
_OUTLIER_SHARES = np.array([1, 0.3, 0.1, 0.02, 0.003, 1e-6])


def fit_huber_quadratic(
    df: DataFrame,
    by: Sequence[str],
    x_col: str,
    y_col: str,
    threshold: float,
    *,
    tolerance: float = 1e-10,
    max_steps: int = 100,
) -> DataFrame:
    """Minimise the Huber loss per group, returning `coefficients` of 1, x and x^2 and `mean_loss`.

    The loss is quadratic for residuals up to `threshold` and linear beyond it. A group is marked
    `converged` and skipped in later iterations once the predicted relative loss reduction of a full
    Newton step is below `tolerance`. A warning is logged if any group has not converged after
    `max_steps`. The input is read in every iteration.
    """
    by = list(by)
    points_df = df.select(*by, col(x_col).alias("x"), col(y_col).alias("y"))
    # With an infinite threshold, one step from any starting point gives the least-squares fit.
    initial_df = points_df.withColumn("coefficients", lit([0.0, 0.0, 0.0]))
    fits_df = materialize(_run_iteration(initial_df, by, np.inf, tolerance))
    for step in range(max_steps + 1):
        unconverged_df = fits_df.filter(~col("converged"))
        num_unconverged = unconverged_df.count()
        if not num_unconverged or step == max_steps:
            break
        trials_df = unconverged_df.select(
            *by, explode(array_distinct("trials")).alias("coefficients")
        )
        joined_df = points_df.join(
            broadcast_if_small(trials_df, num_unconverged * len(_OUTLIER_SHARES)), by
        )
        fits_df = materialize(
            fits_df.filter("converged").union(
                _run_iteration(joined_df, by, threshold, tolerance)
            )
        )
    if num_unconverged:
        log.warning(
            "%d Huber fits have not converged after %d steps",
            num_unconverged,
            max_steps,
        )
    return fits_df.drop("trials")


def _run_iteration(
    df: DataFrame, by: list[str], threshold: float, tolerance: float
) -> DataFrame:
    """Select each group's lowest-loss `coefficients` and compute the next iteration's `trials`."""
    x = col("x")
    coeffs = col("coefficients")
    residual = col("residual")
    is_inlier = F.abs(residual) <= threshold
    clipped_residual = when(is_inlier, residual).otherwise(signum(residual) * threshold)
    powers = [lit(1.0), x, x * x, x * x * x, x * x * x * x]

    def compute_moments(weight: Column, num_moments: int) -> Column:
        return array(*(avg(weight * power) for power in powers[:num_moments]))

    trial_stats = {
        "mean_loss": avg(clipped_residual * (residual - clipped_residual / 2)),
        "coefficients": coeffs,
        "descent": compute_moments(clipped_residual, 3),
        "inliers": compute_moments(is_inlier.cast("double"), 5),
        "outliers": compute_moments(
            when(is_inlier, 0.0).otherwise(clipped_residual / residual), 5
        ),
    }

    def propose_trials(best: pa.Array) -> pa.Array:
        best_coeffs, descent, inliers, outliers = (
            as_matrix(best.field(i)) for i in range(1, 5)
        )
        hessian_moments = (
            inliers[:, None] + _OUTLIER_SHARES[:, None] * outliers[:, None]
        )
        steps = _solve_normal_equations(
            hessian_moments[..., np.add.outer(range(3), range(3))], descent[:, None]
        )
        predicted_reduction = (steps[:, -1] * descent).sum(axis=1) / 2
        roundoff = (1e-12 * np.abs(best_coeffs).max(axis=1)) ** 2
        converged = (
            predicted_reduction
            <= tolerance * as_numpy(best.field("mean_loss")) + roundoff
        )
        trials = to_list_array(
            np.full(steps.size // 3, 3), (best_coeffs[:, None] + steps).ravel()
        )
        trials = to_list_array(np.full(len(best), len(_OUTLIER_SHARES)), trials)
        return pa.StructArray.from_arrays(
            [pa.array(converged), trials], ["converged", "trials"]
        )

    proposal = arrow_udf(
        propose_trials, "converged boolean, trials array<array<double>>"
    )("best")
    return (
        df.withColumn(
            "residual", col("y") - (coeffs[0] + coeffs[1] * x + coeffs[2] * x * x)
        )
        .groupBy(*by, coeffs)
        .agg(
            struct(*(expr.alias(name) for name, expr in trial_stats.items())).alias(
                "trial"
            )
        )
        .groupBy(*by)
        .agg(F.min("trial").alias("best"))
        .withColumn("planned", proposal)
        .select(*by, "best.coefficients", "best.mean_loss", "planned.*")
    )


def _solve_normal_equations(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve possibly singular normal equations, using diagonal scaling to keep tiny powers of x."""
    diagonal = matrix.diagonal(axis1=-2, axis2=-1)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    scaled = matrix / scale[..., None] / scale[..., None, :]
    inverse = np.linalg.pinv(scaled, rcond=1e-14, hermitian=True)
    return (inverse * (rhs / scale)[..., None, :]).sum(axis=-1) / scale
