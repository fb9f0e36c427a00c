"""Black's (1976) model for options on futures, with a zero interest rate.

`sign` is 1 for a call and -1 for a put. `total_vol` is volatility times the square root of the
years to expiry. Prices and greeks are column expressions; only the iterative solver runs in NumPy.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr, log

from tickframe.functions.columns import ColumnLike

MAX_VOL = 5.0
MIN_TIME_VALUE = 1e-6

_SQRT_TWO_PI = math.sqrt(2 * math.pi)
_MAX_NEWTON_STEPS = 60

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_UNDERFLOW = 40


def normal_pdf(x: Column) -> Column:
    return exp(x * x * -0.5) / _SQRT_TWO_PI


def normal_cdf(x: str) -> Column:
    """Return the standard normal CDF of column `x`, accurate to about 1e-15."""
    return expr(normal_cdf_sql(x))


def normal_cdf_sql(x: str) -> str:
    """Return `normal_cdf` as a plain SQL expression."""
    abs_x = f"least(abs({x}), {_TAIL_UNDERFLOW})"
    numerator, denominator = (
        reduce(
            lambda acc, term: f"({acc} * {abs_x} + {term})",
            (f"{c}e0" for c in coefficients),
        )
        for coefficients in (_TAIL_NUMERATOR, _TAIL_DENOMINATOR)
    )
    tail = f"exp({x} * {x} / -2) * {numerator} / {denominator}"
    is_positive = f"CAST({x} > 0 AS int)"
    return f"({is_positive} + (1 - 2 * {is_positive}) * {tail})"


def black_d1(forward: Column, strike: Column, total_vol: Column) -> Column:
    return log(forward / strike) / total_vol + total_vol / 2


def black_price(
    sign: Column, forward: Column, strike: Column, d1: str, d2: str
) -> Column:
    """Return the Black price. Columns `d1` and `d2` must already be multiplied by `sign`."""
    return sign * (forward * normal_cdf(d1) - strike * normal_cdf(d2))


def implied_vol(
    sign: ColumnLike,
    forward: ColumnLike,
    strike: ColumnLike,
    years: ColumnLike,
    price: ColumnLike,
) -> Column:
    """Return the Black implied volatility for `price`.

    Null if the price has no time value or exceeds the price at `MAX_VOL`.
    """

    def solve(*inputs: pa.Array) -> pa.Array:
        vols = solve_vols(*(values.to_numpy(zero_copy_only=False) for values in inputs))
        return pa.array(vols, from_pandas=True)

    # Mark the UDF nondeterministic so a filter on the result doesn't evaluate it twice per row.
    return arrow_udf(solve, "double").asNondeterministic()(
        sign, forward, strike, years, price
    )


def solve_vols(
    sign: np.ndarray,
    forward: np.ndarray,
    strike: np.ndarray,
    years: np.ndarray,
    price: np.ndarray,
) -> np.ndarray:
    """Compute `implied_vol` on NumPy arrays, with NaN in place of null.

    By put-call parity every quote reduces to its time value. Log time value is concave in total
    volatility, so Newton's method converges from a lower bound without overshooting.
    """
    time_value = price - np.maximum(sign * (forward - strike), 0)
    target = time_value / np.sqrt(forward * strike)
    abs_log_moneyness = np.abs(np.log(forward / strike))
    upper_bound = _scaled_time_value(abs_log_moneyness, MAX_VOL * np.sqrt(years))
    active = np.flatnonzero((time_value > MIN_TIME_VALUE) & (target <= upper_bound))

    total_vol = np.full(len(price), np.nan)
    total_vol[active] = np.fmax(
        target[active] * _SQRT_TWO_PI,
        abs_log_moneyness[active] / np.sqrt(-2 * np.log(target[active])),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if not active.size:
            break
        guess = total_vol[active]
        value = _scaled_time_value(abs_log_moneyness[active], guess)
        slope = (
            np.exp(-((abs_log_moneyness[active] / guess) ** 2) / 2 - guess**2 / 8)
            / _SQRT_TWO_PI
        )
        step = np.log(target[active] / value) * value / slope
        total_vol[active] += step
        active = active[step > 1e-10 * guess]
    return np.minimum(total_vol / np.sqrt(years), MAX_VOL)


def _scaled_time_value(
    abs_log_moneyness: np.ndarray, total_vol: np.ndarray
) -> np.ndarray:
    """Return time value divided by sqrt(forward * strike), given abs(ln(forward / strike))."""
    d1 = total_vol / 2 - abs_log_moneyness / total_vol
    return np.exp(-abs_log_moneyness / 2) * _cdf(d1) - np.exp(
        abs_log_moneyness / 2
    ) * _cdf(d1 - total_vol)


def _cdf(x: np.ndarray) -> np.ndarray:
    abs_x = np.minimum(np.abs(x), _TAIL_UNDERFLOW)
    ratio = np.polyval(_TAIL_NUMERATOR, abs_x) / np.polyval(_TAIL_DENOMINATOR, abs_x)
    tail = np.exp(x * x / -2) * ratio
    return np.where(x > 0, 1 - tail, tail)
