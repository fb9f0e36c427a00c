"""Rollups of lots and turnover by contract, product and market, per day, per week and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    extract,
    format_string,
    lit,
    try_divide,
    weekofyear,
    when,
    zeroifnull,
)

from tickframe.functions.quotes import product_code
from tickframe.futures.contracts import CONTRACT_DAY_KEY
from tickframe.operators.rollups import roll_up

_GROUPING_LEVELS = {
    "scope": {"contract": ["product", "symbol"], "product": ["product"], "market": []},
    "grain": {"day": ["day"], "week": ["week"], "history": []},
}


def iso_week(date_col: str) -> Column:
    """Format a date as an ISO 8601 week, e.g. `2016-W09`. The ISO year can differ near New Year."""
    year = extract(lit("YEAROFWEEK"), col(date_col))
    return format_string("%04d-W%02d", year, weekofyear(date_col))


def volume_rollup(ticks: DataFrame) -> DataFrame:
    """Return one row per `scope`, `name` and `period`, with its share of its parent's lots.

    Volume and turnover are cumulative, so each contract's daily totals are their maximums. Ticks
    are read once and pre-aggregated by contract and day before expanding to nine grouping sets.
    """
    daily_totals = ticks.groupBy(*CONTRACT_DAY_KEY).agg(
        count("*").alias("ticks"),
        zeroifnull(F.max("volume")).alias("lots"),
        zeroifnull(F.max("turnover")).alias("turnover"),
    )
    period_cols = {
        "day": col("file_date").cast("string"),
        "week": iso_week("file_date"),
    }
    totals = roll_up(
        daily_totals.withColumns({"product": product_code(), **period_cols}),
        _GROUPING_LEVELS,
        F.sum("ticks").alias("ticks"),
        count_distinct("symbol").alias("contracts"),
        count_distinct("file_date").alias("days"),
        F.sum("lots").alias("lots"),
        F.sum("turnover").alias("turnover"),
    )
    # A parent's lots are the sum of its children's, so a window sum avoids a join between levels.
    parent_key = when(col("scope") == "contract", col("product"))
    parent_window = Window.partitionBy("scope", *period_cols, parent_key)
    share = try_divide("lots", F.sum("lots").over(parent_window))
    return totals.select(
        "scope",
        coalesce("symbol", "product", lit("all")).alias("name"),
        coalesce(*period_cols, lit("all")).alias("period"),
        *("ticks", "contracts", "days", "lots", "turnover"),
        when(col("scope") != "market", share).alias("lots_share"),
    )
