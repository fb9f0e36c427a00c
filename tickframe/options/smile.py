"""Implied volatilities and per-minute volatility smiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    last,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tickframe.functions.black import implied_vol
from tickframe.functions.clock import MINUTE, floor_time
from tickframe.functions.columns import clamp
from tickframe.functions.quotes import mid_price
from tickframe.functions.spline import natural_spline
from tickframe.markets import CALL
from tickframe.options.chain import option_sign

SNAPSHOT = ["file_date", "snapshot"]

# Smiles are evaluated on this grid of log-moneyness, ln(strike / underlying).
GRID_STEP = 0.005
GRID_CENTRE = 20
MONEYNESS_GRID = tuple(
    (i - GRID_CENTRE) * GRID_STEP for i in range(2 * GRID_CENTRE + 1)
)

MIN_STRIKES = 3

_ATM_TOLERANCE = 1e-9


def moneyness(underlying_col: str = "und") -> Column:
    """Return log-moneyness, ln(strike / underlying), using the price in `underlying_col`."""
    return log(col("strike") / col(underlying_col))


def out_of_the_money() -> Column:
    """Return true for calls struck at or above the underlying and puts struck below it."""
    is_at_or_above = col("strike") - col("und") > -_ATM_TOLERANCE
    return (col("instrument_class") == CALL) == is_at_or_above


def is_smile_input() -> Column:
    """Return whether a tick is eligible for smile fitting: out of the money with a `raw_vol`."""
    return out_of_the_money() & col("raw_vol").isNotNull()


def with_snapshot(ticks: DataFrame, bucket_width: int = MINUTE) -> DataFrame:
    """Add `snapshot`: the start of the tick's time bucket (one minute by default)."""
    return ticks.withColumn("snapshot", floor_time("local_time", bucket_width))


def with_raw_vol(options: DataFrame) -> DataFrame:
    """Add each quote's `mid` and its implied volatility `raw_vol`, using `und` as the forward."""
    vol = implied_vol(option_sign(), "und", "strike", "years_left", "mid")
    return options.withColumn("mid", mid_price()).withColumn("raw_vol", vol)


def build_snapshots(vol_ticks: DataFrame) -> DataFrame:
    """Return one row per minute with ticks, holding the closing underlying price and `points`.

    Each point is a strike's latest tick eligible for smile fitting. The array is sorted by strike,
    and its size is bounded by the number of listed strikes.
    """
    quote = struct("strike", "local_time", "seq", "instrument_class", "mid", "raw_vol")
    return (
        with_snapshot(vol_ticks)
        .groupBy(*SNAPSHOT, "strike")
        .agg(
            F.max(when(is_smile_input(), quote)).alias("point"),
            F.max(struct("local_time", "seq", "und")).alias("closing"),
        )
        .groupBy(*SNAPSHOT)
        .agg(
            F.max("closing")["und"].alias("snapshot_und"),
            sort_array(collect_list("point")).alias("points"),
        )
    )


def vol_grid(snapshots: DataFrame) -> DataFrame:
    """Explode `build_snapshots` points into rows of price, volatility and moneyness by strike."""
    return snapshots.select(*SNAPSHOT, "snapshot_und", inline("points")).select(
        *SNAPSHOT,
        "strike",
        "seq",
        "instrument_class",
        "mid",
        "raw_vol",
        "snapshot_und",
        moneyness("snapshot_und").alias("moneyness"),
    )


def fit_smiles(snapshots: DataFrame) -> DataFrame:
    """Add `smile`: a spline through the `build_snapshots` points, evaluated on the moneyness grid.

    The smile is null for snapshots with fewer than `MIN_STRIKES` points.
    """
    knots = transform("points.strike", lambda strike: log(strike / col("snapshot_und")))
    return snapshots.withColumn(
        "smile", natural_spline(knots, "points.raw_vol", MONEYNESS_GRID, MIN_STRIKES)
    )


def splined_vols(smiles: DataFrame) -> DataFrame:
    """Explode fitted smiles into one row per grid point."""
    grid_point = ((col("point_no") - GRID_CENTRE) * GRID_STEP).alias("moneyness")
    return smiles.select(
        *SNAPSHOT, posexplode("smile").alias("point_no", "vol")
    ).select(*SNAPSHOT, "point_no", grid_point, "vol")


def prevailing_smiles(smiles: DataFrame) -> DataFrame:
    """Return the last `smile` completed before each minute starts, avoiding look-ahead bias."""
    preceding = (
        Window.partitionBy("file_date")
        .orderBy("snapshot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return smiles.select(
        *SNAPSHOT, last("smile", ignorenulls=True).over(preceding).alias("smile")
    )


def with_smile_vol(options: DataFrame, smile_lookup: DataFrame) -> DataFrame:
    """Add `smile_vol`: the prevailing smile interpolated at the tick's moneyness, or null if <= 0."""
    last_index = len(MONEYNESS_GRID) - 1
    grid_position = col("_place")
    left_index = least(grid_position.cast("int"), lit(last_index - 1))
    left_vol = col("smile")[left_index]
    right_vol = col("smile")[left_index + 1]
    return (
        with_snapshot(options)
        .join(smile_lookup, SNAPSHOT, "left")
        .withColumn(
            "_place", clamp(moneyness() / GRID_STEP + GRID_CENTRE, 0, last_index)
        )
        .withColumn(
            "smile_vol",
            left_vol + (right_vol - left_vol) * (grid_position - left_index),
        )
        .withColumn("smile_vol", when(col("smile_vol") > 0, col("smile_vol")))
        .drop("snapshot", "smile", "_place")
    )
