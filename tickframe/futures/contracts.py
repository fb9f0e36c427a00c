"""Enrich futures ticks and select each day's contracts by volume.

Selection uses full-day volume, which introduces look-ahead bias in an intraday model;
`leaders.intraday_leaders` is the point-in-time alternative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, desc, row_number, try_divide

from tickframe.functions.columns import last_by
from tickframe.functions.quotes import (
    WIDE_SPREAD_TICKS,
    contract_label,
    product_code,
    running_vwap,
    max_volume_struct,
    weighted_mid,
)
from tickframe.operators.blocks import GroupStats
from tickframe.operators.dedup import keep_first

CONTRACT_DAY_KEY = ["file_date", "symbol"]
PRODUCT_DAY_KEY = ["file_date", "product"]

# Deduplication key: ticks that match on these columns are duplicates, even if their quotes differ.
MESSAGE_KEY = ("file_date", "exchange_time", "symbol", "turnover")

# Daily volume thresholds: in lots for active contracts and leaders, as a share of the leader's for runners-up.
ACTIVE_VOLUME_THRESHOLD = 50_000
LEADER_VOLUME_THRESHOLD = 10_000
RUNNER_UP_SHARE_THRESHOLD = 0.1


def list_known_products(specs: DataFrame) -> list[str]:
    """Return the sorted product codes in `specs`, which are used as column names in wide tables."""
    return sorted(product for (product,) in specs.select("product").collect())


def with_specs(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the symbol's `product`, `multiplier` and `tick_size`; the last two may be null."""
    return df.withColumn("product", product_code()).join(specs, "product", "left")


def enrich_ticks(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the contract specification, the running VWAP and the weighted mid."""
    return with_wmid(ticks, specs).withColumn("vwap", running_vwap())


def with_wmid(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the contract specification and `wmid`, which is null for an unknown product."""
    wide_spread = col("tick_size") * WIDE_SPREAD_TICKS
    return with_specs(ticks, specs).withColumn("wmid", weighted_mid(wide_spread))


def get_priced_ticks(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the contract specification and `wmid`, dropping ticks where `wmid` is null."""
    return with_wmid(ticks, specs).filter(col("wmid").isNotNull())


def deduplicate_messages(
    ticks: DataFrame,
    key: Sequence[str] = MESSAGE_KEY,
    contracts: GroupStats | None = None,
) -> DataFrame:
    """Keep the first occurrence of each message, with its occurrence count in `copies`.

    Nearly every tick is unique, so tasks are sized by tick count. Pass `contracts` to reuse
    precomputed group sizes per contract and day.
    """
    if not ticks.isStreaming and set(CONTRACT_DAY_KEY) <= set(key):
        contracts = contracts or GroupStats.measure(ticks, CONTRACT_DAY_KEY)
        ticks = contracts.gather(ticks) if contracts.crowded else ticks
    return keep_first(ticks, key)


def daily_volumes(ticks: DataFrame) -> DataFrame:
    """Compute each contract's `daily_volume` as the maximum of its cumulative volume."""
    return ticks.groupBy(*CONTRACT_DAY_KEY).agg(F.max("volume").alias("daily_volume"))


def active_contracts(
    ticks: DataFrame, min_volume: int = ACTIVE_VOLUME_THRESHOLD
) -> DataFrame:
    """Return the contracts whose daily volume exceeds `min_volume`."""
    return daily_volumes(ticks).filter(col("daily_volume") > min_volume)


def rank_contracts(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Rank each product's contracts by daily volume, breaking ties by which reached it first.

    `extra_aggs` are additional aggregates to compute per contract and day.
    """
    product_window = Window.partitionBy(*PRODUCT_DAY_KEY)
    rank_window = product_window.orderBy(desc("daily_volume"), "reached_seq")
    return (
        messages.groupBy(*CONTRACT_DAY_KEY)
        .agg(F.max(max_volume_struct()).alias("_record"), *extra_aggs)
        .filter(col("_record").isNotNull())
        .withColumns(
            {
                "product": product_code(),
                "daily_volume": col("_record.volume"),
                "reached_seq": bitwise_not("_record.earliness"),
            }
        )
        .drop("_record")
        .withColumns(
            {
                "volume_rank": row_number().over(rank_window),
                "volume_share": try_divide(
                    "daily_volume", F.sum("daily_volume").over(product_window)
                ),
                "leader_volume": F.max("daily_volume").over(product_window),
            }
        )
    )


def liquid_contracts(
    messages: DataFrame,
    *extra_aggs: Column,
    leader_volume: int = LEADER_VOLUME_THRESHOLD,
    runner_up_share: float = RUNNER_UP_SHARE_THRESHOLD,
) -> DataFrame:
    """Select each product's leader and runner-up, subject to the volume and share thresholds."""
    rank = col("volume_rank")
    is_liquid_runner_up = (rank == 2) & (
        col("daily_volume") > col("leader_volume") * runner_up_share
    )
    return (
        rank_contracts(messages, *extra_aggs)
        .withColumn("is_leader", rank == 1)
        .filter(
            (col("leader_volume") >= leader_volume)
            & (col("is_leader") | is_liquid_runner_up)
        )
    )


def liquid_closes(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the liquid contracts with their closing VWAP and weighted mid."""
    close_aggs = [
        last_by(price, "seq").alias(f"close_{price}") for price in ("vwap", "wmid")
    ]
    return liquid_contracts(
        deduplicate_messages(enrich_ticks(ticks, specs)), *close_aggs
    ).select(
        *PRODUCT_DAY_KEY,
        "symbol",
        contract_label().alias("label"),
        "is_leader",
        "daily_volume",
        "close_vwap",
        "close_wmid",
    )
