"""Per-contract microstructure metrics: series, bars, trades, spreads, price levels, volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickframe.functions.clock import (
    MINUTE,
    SECOND,
    arrival_sort_key,
    elapsed_micros,
    floor_time,
)
from tickframe.functions.quotes import (
    WIDE_SPREAD_TICKS,
    has_trade,
    mid_price,
    product_code,
    is_two_sided,
    max_volume_struct,
)
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    get_priced_ticks,
    deduplicate_messages,
    with_specs,
    with_wmid,
)
from tickframe.operators.scan import highest_before, position, previous, scan
from tickframe.workspace import materialize_lookup

BAR_KEY = [*CONTRACT_DAY_KEY, "minute_start"]

_PRICE_TOLERANCE = 1e-6
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def symbol_series(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each tick with its weighted mid and its daily and overall row number per contract."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("symbol").orderBy("file_date")
    )
    day_offsets = (
        ticks.groupBy(*CONTRACT_DAY_KEY)
        .count()
        .select(
            *CONTRACT_DAY_KEY, (cumulative_count - col("count")).alias("earlier_ticks")
        )
    )
    return (
        scan(with_wmid(ticks, specs), CONTRACT_DAY_KEY, ["seq"])
        .running(day_tick_no=position())
        .rows.join(materialize_lookup(day_offsets), CONTRACT_DAY_KEY)
        .select(
            "symbol",
            (col("earlier_ticks") + col("day_tick_no")).alias("tick_no"),
            "day_tick_no",
            "file_date",
            "seq",
            "local_time",
            "exchange_time",
            "wmid",
        )
    )


def build_partial_bars(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick partial bar for `merge_bars`.

    `opened` and `closed` hold the `arrival_sort_key` of a bar's first and last priced ticks.
    """
    arrival_key = when(col("wmid").isNotNull(), arrival_sort_key())
    return with_wmid(ticks, specs).select(
        *CONTRACT_DAY_KEY,
        floor_time("local_time", MINUTE).alias("minute_start"),
        lit(1).cast("bigint").alias("ticks"),
        *(arrival_key.alias(name) for name in ("opened", "closed")),
        *(
            col("wmid").alias(f"{name}_wmid")
            for name in ("open", "high", "low", "close")
        ),
        col("volume").alias("top_volume"),
    )


def merge_bars(partial_bars: DataFrame) -> DataFrame:
    """Aggregate partial bars into one row per bar. The result can be merged again incrementally."""
    aggregations = {
        "ticks": F.sum("ticks"),
        "opened": F.min("opened"),
        "closed": F.max("closed"),
        "open_wmid": min_by("open_wmid", "opened"),
        "high_wmid": F.max("high_wmid"),
        "low_wmid": F.min("low_wmid"),
        "close_wmid": max_by("close_wmid", "closed"),
        "top_volume": F.max("top_volume"),
    }
    return partial_bars.groupBy(*BAR_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def select_ohlc(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the bar key, tick count and OHLC prices, followed by `extra_cols`."""
    return bars.select(
        *BAR_KEY,
        "ticks",
        "open_wmid",
        "high_wmid",
        "low_wmid",
        "close_wmid",
        *extra_cols,
    )


def minute_bars(ticks: DataFrame, specs: DataFrame) -> DataFrame:
    """Build one-minute weighted-mid bars, deriving traded lots from cumulative volume."""
    day_window = Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("minute_start")
    bars = (
        merge_bars(build_partial_bars(ticks, specs))
        .withColumn("cum_volume", zeroifnull(F.max("top_volume").over(day_window)))
        .withColumn(
            "lots", col("cum_volume") - lag("cum_volume", 1, 0).over(day_window)
        )
    )
    return select_ohlc(bars, "cum_volume", "lots")


def inferred_trades(ticks: DataFrame, specs: DataFrame, *extra_cols: str) -> DataFrame:
    """Infer trades, with average price and aggressor side, from cumulative volume and turnover.

    A tick counts as a trade only if it raises the running maximum volume, so duplicates and late
    snapshots are ignored. `extra_cols` are additional tick columns to include in the output.
    """
    has_totals = (col("volume") > 0) & col("turnover").isNotNull()
    tick_scan = scan(ticks, CONTRACT_DAY_KEY, ["seq"]).running(
        last_trade=highest_before(when(has_totals, max_volume_struct("turnover"))),
        prior_mid=previous(mid_price()),
    )
    trades = tick_scan.rows.withColumns(
        {
            "lots": col("volume") - zeroifnull("last_trade.volume"),
            "traded_value": col("turnover") - zeroifnull("last_trade.turnover"),
        }
    ).filter(has_totals & (col("lots") > 0))
    premium = col("price") - col("prior_mid")
    side = when(premium > _PRICE_TOLERANCE, "buy").when(
        premium < -_PRICE_TOLERANCE, "sell"
    )
    tick_cols = ["seq", *CONTRACT_DAY_KEY, "local_time", *extra_cols]
    return (
        with_specs(trades, specs)
        .withColumn("price", col("traded_value") / col("lots") / col("multiplier"))
        .select(*tick_cols, "lots", "traded_value", "price", "prior_mid")
        .withColumn("side", side.otherwise("unknown"))
    )


def quote_liquidity(
    ticks: DataFrame, specs: DataFrame, max_duration: int = MINUTE
) -> DataFrame:
    """Compute each contract's daily spread and depth, weighted by each valid quote's duration."""
    depth = col("bz0").cast("double") + col("az0")
    is_valid = (col("bp0") > 0) & (col("ap0") > col("bp0")) & depth.isNotNull()
    quotes = ticks.select(
        *CONTRACT_DAY_KEY,
        "local_time",
        "seq",
        when(is_valid, col("ap0") - col("bp0")).alias("spread"),
        depth.alias("depth"),
    )
    # Each tick supersedes the previous quote, so that quote's duration is computed on this row.
    quote_scan = scan(quotes, CONTRACT_DAY_KEY, ["local_time", "seq"]).running(
        quote=previous(struct("local_time", "spread", "depth"))
    )
    spread = col("quote.spread")
    tick_size = col("tick_size")
    duration = least(
        elapsed_micros("quote.local_time", "local_time"), lit(max_duration)
    )
    weight = when(spread.isNotNull(), duration).otherwise(0)
    metrics = {
        "mean_spread_ticks": spread / tick_size,
        "tight_share": (spread <= tick_size * WIDE_SPREAD_TICKS).cast("double"),
        "mean_depth": col("quote.depth"),
    }
    return (
        with_specs(quote_scan.rows, specs)
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(
            F.sum(weight).alias("quoted_us"),
            *(
                try_divide(F.sum(weight * metric), F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def heavy_price_levels(ticks: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Return the exact set of price levels with at least `min_share` of a contract's daily lots."""
    levels = (
        deduplicate_messages(ticks.filter(has_trade()))
        .groupBy(*CONTRACT_DAY_KEY, col("last").alias("price"))
        .agg(F.sum("lastsize").alias("lots"))
    )
    totals = levels.groupBy(*CONTRACT_DAY_KEY).agg(F.sum("lots").alias("total_lots"))
    return levels.join(totals, CONTRACT_DAY_KEY).filter(
        col("lots") / col("total_lots") >= min_share
    )


def distinct_book_states(ticks: DataFrame) -> DataFrame:
    """Estimate each product's distinct top-of-book states per day, per month and overall.

    HyperLogLog sketches are built once per day and unioned for the longer periods.
    """
    # xxhash64 skips nulls, so the null flags distinguish a null bid size from a null ask size.
    state_hash = xxhash64(
        "symbol", "bp0", "bz0", isnull("bz0"), "ap0", "az0", isnull("az0")
    )
    daily_sketches = (
        ticks.filter(is_two_sided())
        .groupBy(product_code().alias("product"), "file_date")
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg(state_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    day = col("file_date").cast("string")
    return (
        daily_sketches.withColumn(
            "period", explode(array(day, day.substr(1, 7), lit("all")))
        )
        .groupBy("product", "period")
        .agg(
            F.sum("quotes").alias("quotes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("states"),
        )
    )


def decayed_volatility(
    ticks: DataFrame, specs: DataFrame, half_life: int = 300 * SECOND
) -> DataFrame:
    """Compute the square root of the time-decayed sum of squared log returns per priced tick."""
    log_return = log(col("wmid") / coalesce("previous_wmid", "wmid"))
    elapsed_us = greatest(elapsed_micros("previous_time", "local_time"), lit(0))
    return (
        scan(get_priced_ticks(ticks, specs), CONTRACT_DAY_KEY, ["seq"])
        .running(previous_wmid=previous("wmid"), previous_time=previous("local_time"))
        .decayed_sum("variance", log_return * log_return, elapsed_us, half_life)
        .rows.select(
            "seq", *CONTRACT_DAY_KEY, "local_time", sqrt("variance").alias("volatility")
        )
    )


def bid_ask_bounce(ticks: DataFrame, bucketed: bool = False) -> DataFrame:
    """Measure each contract's daily bid-ask bounce from its trade prices in file order.

    `reversals` counts price moves in the opposite direction to the previous move. Bid-ask bounce
    gives successive price changes a negative `autocovariance` (their mean product), from which
    `effective_spread` is estimated (Roll, 1984). The estimate is null on days with no bounce.
    If the ticks are `bucketed` by day and contract, they keep that partitioning at any size.
    """
    price_change = col("last") - col("last_before")
    trade_scan = (
        scan(ticks.filter(has_trade()), CONTRACT_DAY_KEY, ["seq"], gathered=bucketed)
        .running(last_before=previous("last"))
        .running(
            step_before=previous(price_change),
            move_before=previous(nullifzero(price_change)),
        )
    )
    neg_autocov = -col("autocovariance")
    daily_stats = trade_scan.rows.groupBy(*CONTRACT_DAY_KEY).agg(
        count("*").alias("trades"),
        count_if(price_change != 0).alias("moves"),
        count_if(price_change * col("move_before") < 0).alias("reversals"),
        avg(price_change * col("step_before")).alias("autocovariance"),
    )
    return daily_stats.withColumn(
        "effective_spread",
        when(neg_autocov > _PRICE_TOLERANCE**2, 2 * sqrt(neg_autocov)),
    )
