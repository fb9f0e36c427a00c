"""Removal of static arbitrage across strikes from option prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    max_by,
    sort_array,
    struct,
)

from tickframe.functions.clock import arrival_sort_key
from tickframe.functions.projection import nearest_convex_curve
from tickframe.functions.quotes import mid_price, is_two_sided
from tickframe.options.chain import option_sign
from tickframe.options.smile import SNAPSHOT, with_snapshot

_CURVE_KEYS = [*SNAPSHOT, "instrument_class"]


def repair_arbitrage(front_ticks: DataFrame) -> DataFrame:
    """Return each minute's last mids and the nearest prices without butterfly or vertical arbitrage.

    Call prices must be convex in strike, with a slope of at least -1. Puts are treated as calls on
    the negated strike. Ticks are aggregated to one per minute and strike before any shuffle, so
    curve size is bounded by the number of strikes. Arbitrage-free curves are left unchanged.
    """
    latest_aggs = (
        max_by(name, arrival_sort_key()).alias(name) for name in ("seq", "mid")
    )
    point = struct((option_sign() * col("strike")).alias("x"), "strike", "seq", "mid")
    return (
        with_snapshot(front_ticks.filter(is_two_sided()).withColumn("mid", mid_price()))
        .groupBy(*_CURVE_KEYS, "strike")
        .agg(*latest_aggs)
        .groupBy(*_CURVE_KEYS)
        .agg(sort_array(collect_list(point)).alias("point"))
        .withColumn("repaired", nearest_convex_curve("point.x", "point.mid"))
        .select(*_CURVE_KEYS, inline(arrays_zip("point", "repaired")))
        .select(*_CURVE_KEYS, "point.strike", "point.seq", "point.mid", "repaired")
        .withColumn("shift", col("repaired") - col("mid"))
    )
