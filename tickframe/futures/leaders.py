"""Identify each product's leading contract by volume, both intraday and across days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lit, product, when

from tickframe.functions.columns import first_by
from tickframe.functions.quotes import product_code, max_volume_struct
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    PRODUCT_DAY_KEY,
    liquid_contracts,
    get_priced_ticks,
    deduplicate_messages,
)
from tickframe.operators.scan import highest_before, scan
from tickframe.workspace import materialize_lookup


def get_daily_leaders(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each product's daily leader, if any, numbering runs of the same leader in `spell_no`.

    On a roll date, `previous_symbol` is the previous leader and `roll_ratio` is the new leader's
    opening price divided by the previous leader's. Both are null on other days.
    """
    opening_prices = (
        get_priced_ticks(ticks, specs)
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(first_by("wmid", "seq").alias("opening"))
    )
    previous_leader_prices = opening_prices.toDF(
        "file_date", "previous_symbol", "old_opening"
    )
    product_window = Window.partitionBy("product").orderBy("file_date")
    previous_leader = lag("symbol").over(product_window)
    return (
        liquid_contracts(deduplicate_messages(ticks))
        .filter("is_leader")
        .withColumn(
            "previous_symbol", when(previous_leader != col("symbol"), previous_leader)
        )
        .withColumn(
            "spell_no", (count("previous_symbol").over(product_window) + 1).cast("int")
        )
        .join(opening_prices, CONTRACT_DAY_KEY, "left")
        .join(previous_leader_prices, ["file_date", "previous_symbol"], "left")
        .withColumn("roll_ratio", col("opening") / col("old_opening"))
        .select(*PRODUCT_DAY_KEY, "symbol", "spell_no", "previous_symbol", "roll_ratio")
    )


def leader_rolls(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Build the roll calendar, with one row per run of days with the same leader."""
    return (
        get_daily_leaders(ticks, specs)
        .groupBy("product", "spell_no", "symbol")
        .agg(
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            count("*").alias("day_count"),
            F.max("previous_symbol").alias("previous_symbol"),
            F.max("roll_ratio").alias("roll_ratio"),
        )
    )


def continuous_leader_series(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Build a continuous series of each product's leaders, back-adjusted by the roll ratios."""
    later_days_window = (
        Window.partitionBy("product")
        .orderBy(desc("file_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = coalesce(product("roll_ratio").over(later_days_window), lit(1.0))
    factors = get_daily_leaders(ticks, specs).select(
        *CONTRACT_DAY_KEY, "spell_no", factor.alias("factor")
    )
    return (
        get_priced_ticks(ticks, specs)
        .join(materialize_lookup(factors), CONTRACT_DAY_KEY)
        .select(
            "seq",
            "file_date",
            "local_time",
            "product",
            "symbol",
            "spell_no",
            "wmid",
            "factor",
        )
        .withColumn("adjusted_wmid", col("wmid") * col("factor"))
    )


def intraday_leaders(ticks: DataFrame) -> DataFrame:
    """Return the ticks at which a contract becomes its product's leader by cumulative volume."""
    traded = ticks.filter(col("volume") > 0).withColumn("product", product_code())
    is_new_leader = (col("volume") > col("lead.volume")) & (
        col("symbol") != col("lead.symbol")
    )
    return (
        scan(traded, PRODUCT_DAY_KEY, ["seq"])
        .running(lead=highest_before(max_volume_struct("symbol")))
        .rows.filter(col("lead").isNull() | is_new_leader)
        .withColumn("previous_symbol", col("lead.symbol"))
        .select(
            "seq", *PRODUCT_DAY_KEY, "local_time", "symbol", "volume", "previous_symbol"
        )
    )
