"""Session panels: liquid contract prices at offsets from each timestamp of the market timeline.

The prices for a timestamp are stored in one array, with a slot (index) for each of the day's liquid
contracts. Forward fills and offset lookups therefore process one row per timestamp, and the arrays
are exploded to one row per contract only in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    log,
    max_by,
    min_by,
    nullifzero,
    row_number,
    size,
    sqrt,
    unix_micros,
    when,
)

from tickframe.functions.clock import MILLISECOND, MINUTE, SECOND, elapsed_micros
from tickframe.functions.quotes import contract_label, product_code
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    MESSAGE_KEY,
    liquid_contracts,
    deduplicate_messages,
    with_wmid,
)
from tickframe.futures.exchange_clock import (
    get_timestamp_candidates,
    compute_day_starts,
    apply_overnight_rollover,
)
from tickframe.markets import OFFSETS_MS
from tickframe.operators.asof import asof_self_join, get_last_per_timestamp
from tickframe.operators.blocks import GroupStats
from tickframe.operators.horizons import build_price_lookups, price_name, stack_offsets
from tickframe.operators.scan import earliest, highest, latest, previous, scan
from tickframe.operators.sessions import sessionize
from tickframe.operators.trailing import trailing_mean
from tickframe.workspace import broadcast_if_small, materialize_lookup, materialize

SESSION_KEY = ["file_date", "session"]
TIMELINE_KEY = ["file_date", "trade_date", "session", "ts"]
SESSION_GAP = 20 * MINUTE

# Night, morning and afternoon. Later sessions are artifacts of outages and timestamp rollovers.
REGULAR_SESSIONS = 3


@dataclass(frozen=True)
class SessionPrices:
    """Cleaned price series of the liquid contracts, used to build panels.

    `prices` has the `TIMELINE_KEY` columns, `symbol`, `is_leader`, `slot` and a nullable `price`.
    `contracts` has `file_date`, `product`, `symbol`, `is_leader` and `slot`. Slots are assigned per
    day, leaders first; `slots` and `leaders` are the maximum daily slot and leader counts.
    """

    prices: DataFrame
    contracts: DataFrame
    slots: int
    leaders: int
    days: GroupStats

    def of_leaders(self, sessions: int = REGULAR_SESSIONS) -> SessionPrices:
        """Filter to leaders in each day's first `sessions`, keeping runner-up timestamps."""
        return replace(
            self,
            prices=self.prices.filter(col("session") < sessions),
            contracts=self.contracts.filter("is_leader"),
            slots=self.leaders,
        )

    def by_product(self, products: Sequence[str]) -> SessionPrices:
        """Reassign slots so the leader of each of `products` has the same slot on every day."""
        position = array_position(
            lit(list(products)).cast("array<string>"), product_code()
        )
        slot = when(col("is_leader"), nullifzero(position) - 1).cast("int")
        reindexed = (
            df.withColumn("slot", slot) for df in (self.prices, self.contracts)
        )
        num_slots = max(len(products), 1)
        return SessionPrices(*reindexed, num_slots, num_slots, self.days)


def build_session_prices(
    ticks: DataFrame,
    specs: DataFrame,
    *,
    price: str = "wmid",
    session_gap: int = SESSION_GAP,
    rollover_tolerance: int = 0,
) -> SessionPrices:
    """Deduplicate ticks, filter to liquid contracts, repair their timestamps and sessionize.

    Sessions are market-wide: a session ends only when no liquid contract has a tick for longer
    than `session_gap`.
    """
    projected = with_wmid(ticks, specs).select(
        *MESSAGE_KEY, "seq", "local_time", "volume", col(price).alias("price")
    )
    messages = materialize(deduplicate_messages(projected).drop("turnover", "copies"))
    contracts, num_slots, num_leaders = _assign_contract_slots(messages)
    day_starts, day_stats = _compute_day_starts_and_sizes(
        messages, fan_out=num_slots
    )  # Deduplication keeps each day's first tick
    liquid_ticks = messages.drop("local_time", "volume").join(
        contracts.drop("product"), CONTRACT_DAY_KEY
    )
    liquid_ticks = day_stats.gather(liquid_ticks)
    series_key = [*CONTRACT_DAY_KEY, "trade_date", "is_leader", "slot"]
    candidates = get_timestamp_candidates(
        apply_overnight_rollover(liquid_ticks, day_starts, rollover_tolerance),
        series_key,
        "price",
    )
    prices = day_stats.share(
        get_last_per_timestamp(candidates, [*series_key, "ts"], ["price"])
    )
    prices = sessionize(prices, ["file_date"], "ts", session_gap, within=day_stats)
    return SessionPrices(prices, contracts, num_slots, num_leaders, day_stats)


def _compute_day_starts_and_sizes(
    ticks: DataFrame, fan_out: int
) -> tuple[DataFrame, GroupStats]:
    """Return the `compute_day_starts` result and daily size statistics in a single pass."""
    spark = ticks.sparkSession
    day_starts = compute_day_starts(
        ticks, count("*").alias("ticks")
    ).toArrow()  # One row per day
    sizes = day_starts["ticks"].to_pylist()
    day_stats = GroupStats.of_size(
        spark, ["file_date"], max(sizes, default=0), sum(sizes), fan_out
    )
    return spark.createDataFrame(day_starts).drop("ticks"), day_stats


def _assign_contract_slots(messages: DataFrame) -> tuple[DataFrame, int, int]:
    """Return liquid contracts with a `slot`, and the maximum daily contract and leader counts."""
    slot_window = Window.partitionBy("file_date").orderBy(desc("is_leader"), "product")
    slot = (row_number().over(slot_window) - 1).alias("slot")
    liquid = liquid_contracts(messages)
    contracts = materialize(
        liquid.select("file_date", "product", "symbol", "is_leader", slot)
    )
    leader_slot = when(col("is_leader"), col("slot"))
    [(row_count, *max_slots)] = contracts.agg(
        count("*"), F.max("slot"), F.max(leader_slot)
    ).collect()
    return broadcast_if_small(contracts, row_count), *(
        (slot or 0) + 1 for slot in max_slots
    )


def build_price_arrays(
    series: SessionPrices,
    offsets_ms: Sequence[int] = OFFSETS_MS,
    *,
    rebased: bool = False,
) -> DataFrame:
    """Return one row per timestamp, with a slot-indexed price array for each offset.

    If `rebased`, each price is divided by its slot's first price in the session.
    """
    slot_cols = [f"_{slot}" for slot in range(series.slots)]
    pivot_exprs = (
        F.expr(f"max(if(slot = {i}, price, null)) AS {name}")
        for i, name in enumerate(slot_cols)
    )
    pivoted = series.days.share(series.prices.groupBy(*TIMELINE_KEY).agg(*pivot_exprs))
    running_aggs = {f"now{slot}": latest(slot) for slot in slot_cols}
    if rebased:
        running_aggs |= {f"opening{slot}": earliest(slot) for slot in slot_cols}
    pivoted = pivoted.withColumn("at", unix_micros("ts"))
    session_stats = series.days.narrowed(pivoted, SESSION_KEY)
    timeline = scan(
        pivoted, SESSION_KEY, ["at"], session_stats, gathered=not series.days.large
    )
    forward_filled = timeline.running(**running_aggs)
    elements_sql = ", ".join(
        f"now{slot} / opening{slot}" if rebased else f"now{slot}" for slot in slot_cols
    )
    return asof_self_join(
        forward_filled.rows.selectExpr(
            *TIMELINE_KEY, "at", f"array({elements_sql}) AS now"
        ),
        session_stats,
        time="at",
        lookups=build_price_lookups("now", offsets_ms),
    ).drop("at")


def build_panels(
    series: SessionPrices,
    offsets_ms: Sequence[int] = OFFSETS_MS,
    *,
    null_past_end: bool = False,
) -> DataFrame:
    """Return one row per timeline timestamp and contract, with its price at each offset.

    Lookups never cross a session boundary. A lookup past the session end returns the last price,
    so labels near the end cover a shorter horizon; `null_past_end` sets them to null instead.
    """
    arrays = build_price_arrays(series, offsets_ms)
    if null_past_end:
        session_ends = materialize_lookup(
            series.prices.groupBy(*SESSION_KEY).agg(F.max("ts").alias("end"))
        )
        masked_prices = {
            name: when(elapsed_micros("ts", "end") >= offset * MILLISECOND, col(name))
            for offset, name in zip(offsets_ms, map(price_name, offsets_ms))
        }
        arrays = (
            arrays.join(session_ends, SESSION_KEY)
            .withColumns(masked_prices)
            .drop("end")
        )
    return explode_by_contract(arrays, series.contracts)


def explode_by_contract(arrays: DataFrame, contracts: DataFrame) -> DataFrame:
    """Explode `build_price_arrays` output to a row per contract, indexing each array by slot."""
    price_exprs = (
        f"{name}[slot] AS {name}" for name in arrays.columns if name not in TIMELINE_KEY
    )
    return arrays.join(contracts, "file_date").selectExpr(
        *TIMELINE_KEY, "symbol", "is_leader", *price_exprs
    )


def stack_panels(
    panels: DataFrame, offsets_ms: Sequence[int] = OFFSETS_MS
) -> DataFrame:
    """Unpivot panels to long format, with one row per timestamp, offset and contract."""
    prices = stack_offsets(
        {offset: col(price_name(offset)) for offset in offsets_ms}, "wmid"
    )
    return (
        panels.withColumn("label", contract_label())
        .select(*SESSION_KEY, "ts", "symbol", "label", prices)
        .select(*SESSION_KEY, "ts", "offset_ms", "symbol", "label", "wmid")
    )


def session_catalog(series: SessionPrices) -> DataFrame:
    """Compute each session's time range and size without building its panel."""
    contract_counts = series.contracts.groupBy("file_date").agg(
        count("*").alias("contracts")
    )
    priced_slot = when(col("price").isNotNull(), col("slot"))
    sessions = series.prices.groupBy(*SESSION_KEY, "trade_date").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("ts").alias("time_points"),
        size(collect_set(priced_slot)).cast("bigint").alias("priced_contracts"),
    )
    return sessions.join(contract_counts, "file_date").select(
        *SESSION_KEY,
        "trade_date",
        "first_ts",
        "last_ts",
        "time_points",
        "contracts",
        "priced_contracts",
        (col("session") < REGULAR_SESSIONS).alias("in_features"),
    )


def session_volatility(series: SessionPrices) -> DataFrame:
    """Compute OHLC prices, realised volatility and maximum drawdown per contract and session.

    Forward-filled prices have zero return, so only the contract's own ticks are needed.
    """
    price = col("price")
    group_key = [*SESSION_KEY, "symbol"]
    priced_ticks = series.prices.dropna(subset="price")
    price_scan = scan(
        priced_ticks, group_key, ["ts"], series.days, gathered=not series.days.large
    )
    log_return = log(price / coalesce("before", price))
    aggregations = {
        "open_wmid": min_by(price, "ts"),
        "high_wmid": F.max(price),
        "low_wmid": F.min(price),
        "close_wmid": max_by(price, "ts"),
        "realized_vol": sqrt(F.sum(log_return * log_return)),
        "max_drawdown": F.max(1 - price / col("peak")),
    }
    return (
        price_scan.running(before=previous(price), peak=highest(price))
        .rows.groupBy(*group_key)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(series.contracts, CONTRACT_DAY_KEY)
        .select(*group_key, "is_leader", *aggregations)
    )


def calendar_spreads(
    series: SessionPrices, specs: DataFrame, span: int = 300 * SECOND
) -> DataFrame:
    """Compute each product's leader-minus-runner-up spread and its trailing mean per timestamp."""
    is_leader = col("is_leader")
    slot = col("slot")
    pairs = materialize_lookup(
        series.contracts.join(specs, "product")
        .groupBy("file_date", "product", "tick_size")
        .agg(
            F.max(when(is_leader, col("symbol"))).alias("leader_symbol"),
            F.max(when(~is_leader, col("symbol"))).alias("runner_up_symbol"),
            F.min(slot).alias("leader_slot"),
            F.max(slot).alias("runner_up_slot"),
        )
        .dropna()
    )
    prices = col(price_name(0))
    spreads = (
        build_price_arrays(series, [0])
        .join(pairs, "file_date")
        .withColumn(
            "spread", prices[col("leader_slot")] - prices[col("runner_up_slot")]
        )
        .dropna(subset="spread")
        .select(
            *SESSION_KEY,
            "ts",
            "product",
            "leader_symbol",
            "runner_up_symbol",
            "spread",
            (col("spread") / col("tick_size")).alias("spread_ticks"),
        )
    )
    return trailing_mean(
        spreads, [*SESSION_KEY, "product"], "ts", "spread", span, "trailing_mean"
    )
