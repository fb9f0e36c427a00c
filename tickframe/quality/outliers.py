"""Detection of off-market futures quotes using a Hampel filter over each contract's ticks.

A single bad quote looks like a jump followed by a reversal. A real jump shifts the rolling median,
whereas a bad quote deviates from the ticks both before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    lit,
    shiftright,
    sort_array,
    transform,
)

from tickframe.futures.contracts import CONTRACT_DAY_KEY, get_priced_ticks
from tickframe.operators.halos import with_bounded_window_columns

# Converts median absolute deviation (MAD) to standard deviation for normally distributed noise.
_MAD_SCALE_FACTOR = 1.4826
# Allowance, in price steps, for floating-point error when comparing against the threshold.
_ROUNDING_TOLERANCE = 1e-6


def price_outliers(
    ticks: DataFrame,
    specs: DataFrame,
    reach: int = 10,
    deviations: float = 5,
    min_steps: float = 3,
) -> DataFrame:
    """Compare each priced tick with the median of a centered window of `reach` ticks per side.

    `is_outlier` is true if the deviation exceeds both `min_steps` price steps and `deviations`
    times `scale_ticks`, the window's robust standard deviation. Windows are truncated at day
    boundaries. The filter looks ahead, so use it to clean historical data, not as a live signal.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        prices = collect_list("wmid").over(window.rowsBetween(-reach, reach))
        return {"prices": sort_array(prices)}

    tick_columns = ["seq", *CONTRACT_DAY_KEY, "local_time", "wmid"]
    series = get_priced_ticks(ticks, specs).select(*tick_columns, "tick_size")
    median = col("local_median")
    tick_size = col("tick_size")
    threshold = (
        greatest(col("scale_ticks") * deviations, lit(min_steps)) + _ROUNDING_TOLERANCE
    )
    return (
        with_bounded_window_columns(
            series,
            CONTRACT_DAY_KEY,
            ["local_time", "seq"],
            reach,
            collect_window_prices,
        )
        .withColumn("local_median", _sorted_array_median("prices"))
        .withColumn(
            "distances", sort_array(transform("prices", lambda p: F.abs(p - median)))
        )
        .select(
            *tick_columns,
            median,
            ((col("wmid") - median) / tick_size).alias("deviation_ticks"),
            (_sorted_array_median("distances") * _MAD_SCALE_FACTOR / tick_size).alias(
                "scale_ticks"
            ),
        )
        .withColumn("is_outlier", F.abs("deviation_ticks") > threshold)
    )


def drop_outliers(ticks: DataFrame, specs: DataFrame, **options) -> DataFrame:
    """Drop ticks flagged by `price_outliers`, which receives `options`. Unpriced ticks are kept."""
    outliers = price_outliers(ticks, specs, **options).filter("is_outlier")
    return ticks.join(outliers, ["file_date", "seq"], "left_anti").select(
        *ticks.columns
    )


def _sorted_array_median(column: str) -> Column:
    """Return the median of a sorted array column."""
    size = F.size(column)
    return (get(column, shiftright(size - 1, 1)) + get(column, shiftright(size, 1))) / 2
