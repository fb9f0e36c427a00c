"""Equal-volume bars and their order flow imbalance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tickframe.futures.contracts import CONTRACT_DAY_KEY, daily_volumes
from tickframe.futures.microstructure import inferred_trades
from tickframe.workspace import materialize_lookup


def volume_bars(
    ticks: DataFrame, specs: DataFrame, bars_per_day: int = 50, memory: int = 10
) -> DataFrame:
    """Build up to `bars_per_day` equal-volume bars per contract and day; the last may be partial.

    A trade that crosses a bar boundary is split across bars, so each lot is counted once. Bar
    indices are derived directly from cumulative volume, so bars have no sequential dependency. Bar
    size is based on the full day's volume, which introduces look-ahead bias in an intraday model.

    `toxicity` is the sum of absolute buy-sell imbalances over the last `memory` bars, divided by
    their total lots: the VPIN of Easley, Lopez de Prado and O'Hara (2012).
    """
    if min(bars_per_day, memory) < 1:
        raise ValueError("a day and the memory need at least one bar each")
    bar_size = expr(f"(daily_volume - 1) div {bars_per_day} + 1").alias("bar_lots")
    daily_totals = daily_volumes(ticks.dropna(subset="turnover")).filter(
        col("daily_volume") > 0
    )
    first_bar = expr("(volume - lots) div bar_lots")
    last_bar = expr("(volume - 1) div bar_lots")
    end_offset = col("volume") - col("bar") * col("bar_lots")
    allocated_lots = least(end_offset, "bar_lots") - greatest(
        end_offset - col("lots"), lit(0)
    )
    allocations = (
        inferred_trades(ticks, specs, "volume")
        .join(
            materialize_lookup(daily_totals.select(*CONTRACT_DAY_KEY, bar_size)),
            CONTRACT_DAY_KEY,
        )
        .withColumn("bar", explode(sequence(first_bar, last_bar)))
        .withColumn("lots", allocated_lots)
    )

    def sum_lots(side: str) -> Column:
        return F.sum(when(col("side") == side, col("lots")).otherwise(0))

    bars = allocations.groupBy(*CONTRACT_DAY_KEY, "bar").agg(
        F.min("local_time").alias("first_time"),
        F.max("local_time").alias("last_time"),
        count("*").alias("trades"),
        F.sum("lots").alias("lots"),
        sum_lots("buy").alias("buy_lots"),
        sum_lots("sell").alias("sell_lots"),
        (F.sum(col("lots") * col("price")) / F.sum("lots")).alias("vwap"),
    )
    trailing_window = (
        Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("bar").rowsBetween(1 - memory, 0)
    )
    imbalance = F.abs(col("buy_lots") - col("sell_lots"))
    return bars.withColumn(
        "toxicity",
        F.sum(imbalance).over(trailing_window) / F.sum("lots").over(trailing_window),
    )
