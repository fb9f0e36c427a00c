"""Detect price jumps and measure every active contract's price response around them.

This study uses receive time and file order, and does not deduplicate messages. It shares no
cleaning steps with the panels, which use repaired exchange timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tickframe.functions.clock import MINUTE, elapsed_micros
from tickframe.functions.quotes import product_code, is_two_sided
from tickframe.futures.contracts import (
    ACTIVE_VOLUME_THRESHOLD,
    CONTRACT_DAY_KEY,
    active_contracts,
    get_priced_ticks,
    with_specs,
)
from tickframe.markets import MOVE_OFFSETS_MS
from tickframe.operators.asof import SeriesUniverse, asof_join, get_last_per_timestamp
from tickframe.operators.blocks import GroupStats
from tickframe.operators.bootstrap import bootstrap_means
from tickframe.operators.horizons import (
    price_change,
    build_price_lookups,
    stack_offsets,
)
from tickframe.operators.medians import describe
from tickframe.operators.scan import RunningAggregate, previous, scan, total
from tickframe.workspace import materialize_lookup, materialize

# Consecutive quotes are contiguous only if the gap between their receive times is less than this.
MAX_QUOTE_GAP = MINUTE

JUMP_COLUMNS = ["seq", "file_date", "symbol", "local_time", "up", "down"]
PRODUCT_PAIR_KEY = ["trigger_product", "responder_product", "same_contract"]


def previous_quote_columns() -> dict[str, RunningAggregate]:
    """Build the running aggregates that give `with_jump_sizes` the previous two-sided quote."""
    return {
        f"previous_{name}": previous(when(is_two_sided(), col(name)))
        for name in ("local_time", "bp0", "ap0")
    }


def is_contiguous() -> Column:
    """Check that the gap since `previous_local_time` is under `MAX_QUOTE_GAP`; negative gaps pass."""
    return coalesce(
        elapsed_micros("previous_local_time", "local_time") < MAX_QUOTE_GAP, lit(False)
    )


def is_jump() -> Column:
    return col("up").isNotNull() | col("down").isNotNull()


def with_jump_sizes(quotes: DataFrame) -> DataFrame:
    """Add `contiguous` and the price gap above (`up`) or below (`down`) the previous quote."""
    price_gaps = {
        "up": col("bp0") - col("previous_ap0"),
        "down": col("previous_bp0") - col("ap0"),
    }
    return quotes.withColumn("contiguous", is_contiguous()).withColumns(
        {
            name: when(col("contiguous") & (size > 0), size)
            for name, size in price_gaps.items()
        }
    )


def compute_quote_changes(
    ticks: DataFrame, group_stats: GroupStats | None = None
) -> DataFrame:
    """Compare each two-sided quote with the contract's previous one in file order."""
    quotes = scan(ticks.filter(is_two_sided()), CONTRACT_DAY_KEY, ["seq"], group_stats)
    return with_jump_sizes(quotes.running(**previous_quote_columns()).rows)


def price_jumps(
    ticks: DataFrame, active: DataFrame, group_stats: GroupStats | None = None
) -> DataFrame:
    """Return the ticks where an `active` contract's quote gaps above or below its previous quote."""
    group_stats = group_stats or GroupStats.measure(ticks, CONTRACT_DAY_KEY)
    quote_changes = compute_quote_changes(
        ticks.join(active, CONTRACT_DAY_KEY, "left_semi"), group_stats
    )
    return quote_changes.filter(is_jump()).select(*JUMP_COLUMNS)


def explode_by_direction(jumps: DataFrame) -> DataFrame:
    """Unpivot to one row per jump and `direction`, with its `size`. Crossed quotes can yield both."""
    id_cols = [name for name in jumps.columns if name not in ("up", "down")]
    return jumps.unpivot(id_cols, ["up", "down"], "direction", "size").dropna(
        subset="size"
    )


def jump_counts(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute quote counts, jump counts and the largest jump per active contract and day."""
    counts = {
        "quotes": F.count("*"),
        "contiguous_quotes": count_if("contiguous"),
        "up_jumps": F.count("up"),
        "down_jumps": F.count("down"),
    }
    jump_summary = (
        compute_quote_changes(ticks)
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(greatest("up", "down")).alias("largest"),
        )
    )
    return (
        with_specs(
            active_contracts(ticks).join(jump_summary, CONTRACT_DAY_KEY, "left"), specs
        )
        .fillna(0, list(counts))
        .withColumn("largest_ticks", col("largest") / col("tick_size"))
        .select(*CONTRACT_DAY_KEY, "daily_volume", *counts, "largest_ticks")
    )


def contiguous_quote_runs(ticks: DataFrame) -> DataFrame:
    """Summarize each contract's runs of contiguous two-sided quotes."""
    numbered = (
        scan(ticks.filter(is_two_sided()), CONTRACT_DAY_KEY, ["seq"])
        .running(previous_local_time=previous("local_time"))
        .running(run_no=total((~is_contiguous()).cast("int")))
    )
    return numbered.rows.groupBy(*CONTRACT_DAY_KEY, "run_no").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        min_by("local_time", "seq").alias("first_time"),
        max_by("local_time", "seq").alias("last_time"),
        F.count("*").alias("quotes"),
        min_by(elapsed_micros("previous_local_time", "local_time"), "seq").alias(
            "gap_before_us"
        ),
    )


class JumpStudy(NamedTuple):
    jumps: DataFrame
    responses: DataFrame


def run_jump_study(
    ticks: DataFrame,
    specs: DataFrame,
    *,
    offsets_ms: Sequence[int] = MOVE_OFFSETS_MS,
    min_volume: int = ACTIVE_VOLUME_THRESHOLD,
    tick_of: Literal["trigger", "responder"] = "trigger",
) -> JumpStudy:
    """Detect jumps in active contracts and measure each active contract's move at every offset.

    `move_ticks` is in units of the trigger's or the responder's tick size, as chosen by `tick_of`.
    `jump_ticks` is the jump size in units of the trigger's tick size, negative for a down jump.
    """
    day_stats = GroupStats.measure(ticks, ["file_date"])
    active = materialize_lookup(
        with_specs(active_contracts(ticks, min_volume), specs).select(
            *CONTRACT_DAY_KEY, col("tick_size").alias("responder_tick")
        )
    )
    jumps = materialize(price_jumps(ticks, active, day_stats))
    triggers = with_specs(jumps, specs).select(
        "file_date",
        "local_time",
        col("symbol").alias("trigger_symbol"),
        col("seq").alias("event_seq"),
        col("tick_size").alias("trigger_tick"),
        "up",
        (-col("down")).alias("down"),
    )
    prices = get_priced_ticks(ticks.join(active, CONTRACT_DAY_KEY, "left_semi"), specs)
    triggers_with_prices = asof_join(
        triggers,
        day_stats.share(
            get_last_per_timestamp(prices, [*CONTRACT_DAY_KEY, "local_time"], ["wmid"])
        ),
        day_stats,
        time="local_time",
        lookups=build_price_lookups("wmid", offsets_ms),
        roster=SeriesUniverse(active, "symbol"),
        probe_id="event_seq",
    )
    moves = {
        offset: price_change(offset) / col(f"{tick_of}_tick") for offset in offsets_ms
    }
    responses = explode_by_direction(triggers_with_prices).select(
        "file_date",
        "trigger_symbol",
        "event_seq",
        "direction",
        col("symbol").alias("responder_symbol"),
        stack_offsets(moves, "move_ticks"),
        (col("size") / col("trigger_tick")).alias("jump_ticks"),
    )
    return JumpStudy(jumps, responses)


def with_product_pair(responses: DataFrame) -> DataFrame:
    """Add the `PRODUCT_PAIR_KEY` columns."""
    return responses.withColumns(
        {
            "trigger_product": product_code("trigger_symbol"),
            "responder_product": product_code("responder_symbol"),
            "same_contract": col("trigger_symbol") == col("responder_symbol"),
        }
    )


def response_profile(responses: DataFrame) -> DataFrame:
    """Summarize price responses by product pair, jump direction and offset across all days."""
    group_key = [*PRODUCT_PAIR_KEY, "direction", "offset_ms"]
    return describe(with_product_pair(responses), group_key, "move_ticks").select(
        *group_key,
        col("count").alias("responses"),
        *(col(name).alias(f"{name}_ticks") for name in ("mean", "median", "stddev")),
    )


def response_intervals(responses: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the `response_profile` means with block bootstrap confidence intervals.

    Whole days are resampled because jumps within a day are not independent.
    """
    group_key = [*PRODUCT_PAIR_KEY, "direction", "offset_ms"]
    pairs = with_product_pair(responses)
    return bootstrap_means(
        pairs, group_key, "file_date", "move_ticks", confidence
    ).select(
        *group_key,
        col("blocks").alias("days"),
        col("count").alias("responses"),
        *(col(name).alias(f"{name}_ticks") for name in ("mean", "low", "high")),
    )


def response_catalog(responses: DataFrame) -> DataFrame:
    """Count the jumps and moves in `responses` per day, trigger, direction and responder.

    Both directions are included, even if a trigger jumped in only one.
    """
    group_key = ["file_date", "trigger_symbol", "responder_symbol"]
    seq_col = "event_seq"

    def summarize_direction(direction: str) -> Column:
        def mask_by_direction(name: str) -> Column:
            return when(col("direction") == direction, col(name))

        return struct(
            lit(direction).alias("direction"),
            "responder_symbol",
            F.count(mask_by_direction(seq_col)).alias("events"),
            F.min(mask_by_direction(seq_col)).alias("first_seq"),
            F.max(mask_by_direction(seq_col)).alias("last_seq"),
            *(
                zeroifnull(F.sum(mask_by_direction(name))).alias(name)
                for name in ("moves", "abs_move_sum")
            ),
        )

    return (
        responses.groupBy(*group_key, "direction", seq_col)
        .agg(
            F.count("move_ticks").alias("moves"),
            F.sum(F.abs("move_ticks")).alias("abs_move_sum"),
        )
        .groupBy(*group_key)
        .agg(
            array(summarize_direction("up"), summarize_direction("down")).alias(
                "directions"
            )
        )
        .select("file_date", "trigger_symbol", inline("directions"))
    )
