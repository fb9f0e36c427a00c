"""A volatility surface without static arbitrage, per snapshot.

The model is the surface SVI of Gatheral and Jacquier (2014). At log-moneyness k, total variance is

    w = theta / 2 * (1 + rho * phi * k + sqrt((phi * k + rho)^2 + 1 - rho^2))

where theta is the expiry's at-the-money total variance and phi = eta / sqrt(theta * (1 + theta)).
It has no calendar arbitrage if theta never falls with time, and no butterfly arbitrage if
eta^2 * (1 + abs(rho)) <= 4. The fit searches only within those limits, so stray quotes can make it
less accurate but cannot make it unsound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
)

from tickframe.functions.clock import MINUTE
from tickframe.functions.columns import last_by
from tickframe.operators.batches import to_list_array, as_numpy
from tickframe.options.smile import (
    MIN_STRIKES,
    MONEYNESS_GRID,
    SNAPSHOT,
    moneyness,
    is_smile_input,
    with_snapshot,
)

# Back months are quoted too seldom for a snapshot of one minute.
SNAPSHOT_WIDTH = 15 * MINUTE

_MAX_RHO = 0.99
_GRID_POINTS = 7
_GRID_REFINEMENTS = 6
_THETA_STEPS = 4
_BATCH_SNAPSHOTS = 32
_FIT_SCHEMA = "rho double, eta double, thetas array<double>, mean_error double"


def arbitrage_free_surface(solved: DataFrame, width: int = SNAPSHOT_WIDTH) -> DataFrame:
    """Fit a surface to each snapshot's last out-of-the-money quotes, of all expiries together.

    One row per snapshot with at least three quoted options, quoted expiry and point of the
    moneyness grid. `mean_error` is the fit's mean absolute distance from the quoted volatilities.
    """
    quote = struct("years_left", moneyness().alias("moneyness"), "raw_vol")
    calibrate = arrow_udf(_calibrate_in_batches, _FIT_SCHEMA).asNondeterministic()
    # The quotes are few but costly to fit, so adaptive execution must not merge their partitions.
    partitions = solved.sparkSession.sparkContext.defaultParallelism
    fits = (
        with_snapshot(solved.filter(is_smile_input()), width)
        .groupBy(*SNAPSHOT, "expiry", "strike")
        .agg(last_by(quote, "local_time", "seq").alias("quote"))
        .repartition(partitions, *SNAPSHOT)
        .groupBy(*SNAPSHOT)
        .agg(
            sort_array(collect_list("quote")).alias("quotes"),
            sort_array(collect_set(struct("expiry", "quote.years_left"))).alias(
                "terms"
            ),
        )
        .filter(size("quotes") >= MIN_STRIKES)
        .withColumn(
            "fit", calibrate("quotes.years_left", "quotes.moneyness", "quotes.raw_vol")
        )
    )
    variance = total_variance(*map(col, ("moneyness", "theta", "rho", "eta")))
    return (
        fits.select(
            *SNAPSHOT, size("quotes").alias("quotes"), "fit.*", posexplode("terms")
        )
        .withColumn("theta", col("thetas")[col("pos")])
        .select(
            "*", posexplode(lit(list(MONEYNESS_GRID))).alias("point_no", "moneyness")
        )
        .select(
            *SNAPSHOT,
            "col.expiry",
            "point_no",
            "moneyness",
            sqrt(variance / col("col.years_left")).alias("vol"),
            variance.alias("total_variance"),
            "theta",
            "rho",
            "eta",
            "quotes",
            "mean_error",
        )
    )


def total_variance(k, theta, rho, eta):
    """The model's total variance, for columns or arrays."""
    reach = k * eta / (theta * (1 + theta)) ** 0.5
    return theta / 2 * (1 + rho * reach + ((reach + rho) ** 2 + 1 - rho**2) ** 0.5)


class _QuoteBatch:
    """The quotes of some snapshots end to end. A slice is a snapshot's quotes of one expiry."""

    def __init__(self, years: pa.Array, k: pa.Array, vols: pa.Array):
        self.years, self.k, self.vols = (
            as_numpy(lists.flatten()) for lists in (years, k, vols)
        )
        self.sizes = as_numpy(years.value_lengths())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.snapshot = np.repeat(np.arange(len(self.sizes)), self.sizes)

        slice_starts = np.union1d(self.starts, np.flatnonzero(np.diff(self.years)) + 1)
        self._slice_sizes = np.diff(slice_starts, append=len(self.years))
        self.n_terms = np.bincount(self.snapshot[slice_starts])
        self.has_term = np.arange(self.n_terms.max()) < self.n_terms[:, None]
        self.term = np.repeat(self.has_term.nonzero()[1], self._slice_sizes)
        self.term_sizes = self._by_term(self._slice_sizes)

    def term_medians(self, values: np.ndarray) -> np.ndarray:
        """From rows of one value per quote, each row's medians by snapshot and expiry."""
        sizes = self._slice_sizes
        slices = np.arange(len(self._slice_sizes))
        padded = np.full((len(values), len(sizes), sizes.max()), np.inf)
        padded[:, np.arange(sizes.max()) < sizes[:, None]] = values
        padded.sort()
        low = padded[:, slices, (sizes - 1) // 2]
        high = padded[:, slices, sizes // 2]
        return self._by_term((low + high) / 2)

    def _by_term(self, by_slice: np.ndarray) -> np.ndarray:
        table = np.zeros(by_slice.shape[:-1] + self.has_term.shape)
        table[..., self.has_term] = by_slice
        return table


def _calibrate_in_batches(years: pa.Array, k: pa.Array, vols: pa.Array) -> pa.Array:
    starts = range(0, len(years), _BATCH_SNAPSHOTS)
    parts = (slice(start, start + _BATCH_SNAPSHOTS) for start in starts)
    return pa.concat_arrays(
        [_calibrate(_QuoteBatch(years[p], k[p], vols[p])) for p in parts]
    )


def _calibrate(quotes: _QuoteBatch) -> pa.StructArray:
    """Search rho and eta, the latter as a share of its limit, on ever finer grids.

    All snapshots are searched at once. Arrays have a row per point of the grid.
    """
    steps = np.linspace(-1, 1, _GRID_POINTS)
    rho_steps, share_steps = (grid.reshape(-1, 1) for grid in np.meshgrid(steps, steps))
    snapshots = np.arange(len(quotes.sizes))
    own = quotes.snapshot
    best_rho = np.zeros(len(snapshots))
    best_share = np.full(len(snapshots), 0.5)
    span = 1.0
    for _ in range(_GRID_REFINEMENTS):
        rho = np.clip(best_rho + rho_steps * span, -_MAX_RHO, _MAX_RHO)
        share = np.clip(best_share + share_steps * span / 2, 0, 1)
        eta = share * 2 / np.sqrt(1 + np.abs(rho))
        shape = rho[:, own], eta[:, own]
        thetas = _term_variances(quotes, *shape)
        variances = total_variance(quotes.k, thetas[:, own, quotes.term], *shape)
        misses = np.abs(np.sqrt(variances / quotes.years) - quotes.vols)
        errors = np.add.reduceat(misses, quotes.starts, axis=1) / quotes.sizes
        best = errors.argmin(axis=0), snapshots
        best_rho = rho[best]
        best_share = share[best]
        span = span / 2
    best_thetas = to_list_array(quotes.n_terms, thetas[best][quotes.has_term])
    columns = [best_rho, eta[best], best_thetas, errors[best]]
    return pa.StructArray.from_arrays(columns, ["rho", "eta", "thetas", "mean_error"])


def _term_variances(
    quotes: _QuoteBatch, rho: np.ndarray, eta: np.ndarray
) -> np.ndarray:
    """For each candidate shape, each expiry's theta: the median that its quotes imply, in order."""
    implied = quoted = quotes.vols**2 * quotes.years
    for _ in range(_THETA_STEPS):
        implied = implied * quoted / total_variance(quotes.k, implied, rho, eta)
    return _fit_isotonic(quotes.term_medians(implied), quotes.term_sizes)


def _fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequences along the last axis, by the max-min formula.

    The weights are counts, and zeros at the end mark padding.
    """
    result = np.full(values.shape, -np.inf)
    for start in range(values.shape[-1]):
        totals = np.maximum(np.cumsum(weights[..., start:], axis=-1), 1)
        means = np.cumsum((values * weights)[..., start:], axis=-1) / totals
        lowest_ahead = np.minimum.accumulate(means[..., ::-1], axis=-1)[..., ::-1]
        result[..., start:] = np.maximum(result[..., start:], lowest_ahead)
    return result
