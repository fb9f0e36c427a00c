"""Backtest VWAP execution, which schedules an order by the historical intraday volume curve."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    collect_list,
    flatten,
    floor,
    hour,
    lit,
    map_entries,
    map_from_entries,
    minute,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from tickframe.functions.clock import to_market_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY, PRODUCT_DAY_KEY, liquid_closes
from tickframe.futures.microstructure import minute_bars
from tickframe.markets import FUTURES
from tickframe.workspace import materialize_lookup

_BASIS_POINTS = 10_000


def vwap_execution_backtest(
    ticks: DataFrame, specs: DataFrame, history_days: int = 5, slot_minutes: int = 30
) -> DataFrame:
    """Compare a simulated order's fill price with the market VWAP, per day and leading contract.

    Each slot in market time is weighted by its mean volume share over the product's previous
    `history_days` days with a leader, and fills at the mean close of its minute bars.
    `filled_share` is the fraction of the order allocated to slots that have a price. A product's
    first day has no history and is omitted.
    """
    leaders = liquid_closes(ticks, specs).filter("is_leader")
    leaders = materialize_lookup(
        leaders.select(*PRODUCT_DAY_KEY, "symbol", "close_vwap")
    )
    market_time = to_market_time("minute_start", FUTURES.zone)
    slot = floor((hour(market_time) * 60 + minute(market_time)) / slot_minutes).alias(
        "slot"
    )

    def collect_by_slot(name: str) -> Column:
        return map_from_entries(sort_array(collect_list(struct("slot", name)))).alias(
            name
        )

    def compute_weighted_sum(value_func: Callable[[Column], Column]) -> Column:
        """Sum `value_func(price)` over the slots with a price, weighted by mean volume share."""
        prices = col("price")
        terms = transform(
            flatten("curves"), lambda entry: entry.value * value_func(prices[entry.key])
        )
        total = aggregate(array_compact(terms), lit(0.0), lambda acc, x: acc + x)
        return total / size("curves")

    lookback_window = (
        Window.partitionBy("product")
        .orderBy("file_date")
        .rowsBetween(-history_days, -1)
    )
    volume_curve = transform_values(
        "lots", lambda _, lots: try_divide(lots, "daily_lots")
    )
    slippage = _BASIS_POINTS * (try_divide("fill_price", "market_vwap") - 1)
    return (
        minute_bars(ticks.join(leaders, CONTRACT_DAY_KEY, "left_semi"), specs)
        .groupBy(*CONTRACT_DAY_KEY, slot)
        .agg(F.sum("lots").alias("lots"), avg("close_wmid").alias("price"))
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            collect_by_slot("lots"),
            collect_by_slot("price"),
            F.sum("lots").alias("daily_lots"),
        )
        .join(leaders, CONTRACT_DAY_KEY)
        .withColumn(
            "curves", collect_list(map_entries(volume_curve)).over(lookback_window)
        )
        .filter(size("curves") > 0)
        .withColumn(
            "filled_share",
            compute_weighted_sum(lambda price: when(price.isNotNull(), 1)),
        )
        .select(
            *PRODUCT_DAY_KEY,
            "symbol",
            size("curves").alias("history_days"),
            "filled_share",
            try_divide(compute_weighted_sum(lambda price: price), "filled_share").alias(
                "fill_price"
            ),
            col("close_vwap").alias("market_vwap"),
        )
        .withColumn("slippage_bps", slippage)
    )
