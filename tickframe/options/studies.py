"""Option market reports: arbitrage checks, volatility summaries and jump responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    log,
    max_by,
    min_by,
    sqrt,
    struct,
    when,
)

from tickframe.functions.quotes import mid_price, is_two_sided
from tickframe.futures.jumps import explode_by_direction, is_jump, compute_quote_changes
from tickframe.markets import CALL, MOVE_OFFSETS_MS, PUT
from tickframe.operators.asof import (
    Lookup,
    SeriesUniverse,
    asof_join,
    get_last_per_timestamp,
)
from tickframe.operators.horizons import (
    price_change,
    build_price_lookups,
    price_name,
    stack_offsets,
)
from tickframe.operators.medians import describe
from tickframe.options.market import OptionMarket
from tickframe.options.smile import (
    GRID_CENTRE,
    GRID_STEP,
    SNAPSHOT,
    fit_smiles,
    moneyness,
    build_snapshots,
    with_raw_vol,
    with_snapshot,
)
from tickframe.workspace import materialize_lookup, materialize

TRADING_DAYS_PER_YEAR = 252

_WING_MONEYNESS = 0.05
_BUTTERFLY_ARBITRAGE_THRESHOLD = -1e-6


def parity_forward(market: OptionMarket) -> DataFrame:
    """Compute the put-call parity forward and basis from the last quotes per minute and strike."""
    quote = struct("local_time", "seq", mid_price().alias("mid"))
    call, put = col("call"), col("put")
    pairs = (
        with_snapshot(market.front.filter(is_two_sided()))
        .groupBy(*SNAPSHOT, "strike")
        .agg(
            F.max(when(col("instrument_class") == CALL, quote)).alias("call"),
            F.max(when(col("instrument_class") == PUT, quote)).alias("put"),
        )
        .filter(call.isNotNull() & put.isNotNull())
        .select(
            *SNAPSHOT,
            "strike",
            call["mid"].alias("call_mid"),
            put["mid"].alias("put_mid"),
            (col("strike") + call["mid"] - put["mid"]).alias("forward_price"),
            *(greatest(call, put)[name].alias(name) for name in ("local_time", "seq")),
        )
    )
    return (
        market.with_underlying(market.days.share(pairs), {"und": Lookup("und")})
        .withColumn("basis", col("forward_price") - col("und"))
        .drop("local_time", "seq")
    )


def butterfly_check(front_ticks: DataFrame) -> DataFrame:
    """Compute the cost of a long butterfly on adjacent strikes at each minute's last quotes.

    The payoff is never negative, so a negative cost indicates an off-market price.
    """
    strike_window = Window.partitionBy(*SNAPSHOT, "instrument_class").orderBy("strike")
    lower = col("lower_strike")
    upper = col("upper_strike")
    weight = (upper - col("strike")) / (upper - lower)
    cost = (
        weight * col("lower_ask") + (1 - weight) * col("upper_ask") - col("quote.bp0")
    )
    return (
        with_snapshot(front_ticks.filter(is_two_sided()))
        .groupBy(*SNAPSHOT, "instrument_class", "strike")
        .agg(F.max(struct("local_time", "seq", "bp0", "ap0")).alias("quote"))
        .withColumns(
            {
                "lower_strike": lag("strike").over(strike_window),
                "upper_strike": lead("strike").over(strike_window),
                "lower_ask": lag("quote.ap0").over(strike_window),
                "upper_ask": lead("quote.ap0").over(strike_window),
            }
        )
        .filter(lower.isNotNull() & upper.isNotNull())
        .select(
            *SNAPSHOT,
            "instrument_class",
            "strike",
            lower,
            upper,
            cost.alias("fly_cost"),
        )
        .withColumn("violation", col("fly_cost") < _BUTTERFLY_ARBITRAGE_THRESHOLD)
    )


def daily_vol_summary(market: OptionMarket) -> DataFrame:
    """Summarise daily smile level, skew and curvature, and the underlying's realised volatility."""
    wing_steps = round(_WING_MONEYNESS / GRID_STEP)
    put_vol, atm_vol, call_vol = (
        col("smile")[GRID_CENTRE + step] for step in (-wing_steps, 0, wing_steps)
    )
    implied = (
        fit_smiles(build_snapshots(market.with_vols(market.front)))
        .filter(col("smile").isNotNull())
        .groupBy("file_date")
        .agg(
            count("*").alias("smiles"),
            min_by(atm_vol, "snapshot").alias("open_vol"),
            max_by(atm_vol, "snapshot").alias("close_vol"),
            avg(atm_vol).alias("mean_vol"),
            avg(put_vol - call_vol).alias("mean_skew"),
            avg(put_vol + call_vol - 2 * atm_vol).alias("mean_curvature"),
        )
    )
    day_window = Window.partitionBy("file_date").orderBy("snapshot")
    realized = (
        with_snapshot(market.underlying_quotes)
        .groupBy(*SNAPSHOT)
        .agg(max_by("und", "local_time").alias("close"))
        .withColumn("squared", log(col("close") / lag("close").over(day_window)) ** 2)
        .groupBy("file_date")
        .agg(sqrt(TRADING_DAYS_PER_YEAR * F.sum("squared")).alias("realized_vol"))
    )
    return implied.join(realized, "file_date", "left")


def vol_term_structure(market: OptionMarket, max_moneyness: float = 0.02) -> DataFrame:
    """Compute the median near-the-money implied volatility per day and quoted expiry."""
    near_atm = market.with_underlying(market.live).filter(
        F.abs(moneyness()) <= max_moneyness
    )
    vol_ticks = with_raw_vol(near_atm).filter(col("raw_vol").isNotNull())
    return describe(vol_ticks, ["file_date", "expiry"], "raw_vol").select(
        "file_date",
        "expiry",
        datediff("expiry", "file_date").alias("days_left"),
        col("count").alias("quotes"),
        col("median").alias("median_vol"),
    )


def jump_responses(market: OptionMarket) -> DataFrame:
    """Compute each front-month option's mean move, in price units, around underlying jumps."""
    day_stats = market.days
    jumps = compute_quote_changes(market.underlying_ticks, day_stats).filter(is_jump())
    option_symbols = materialize_lookup(
        market.front.select("file_date", "symbol").distinct()
    )
    mids = market.front.filter(is_two_sided()).withColumn("mid", mid_price())
    jump_prices = asof_join(
        materialize(jumps.select("file_date", "seq", "local_time", "up", "down")),
        day_stats.share(
            get_last_per_timestamp(mids, ["file_date", "symbol", "local_time"], ["mid"])
        ),
        day_stats,
        time="local_time",
        lookups=build_price_lookups("mid", MOVE_OFFSETS_MS),
        roster=SeriesUniverse(option_symbols, "symbol"),
        probe_id="seq",
    )
    group_keys = ["file_date", "direction", "symbol"]
    summaries = (
        explode_by_direction(jump_prices)
        .groupBy(*group_keys)
        .agg(
            *(
                struct(
                    count(price_change(offset)).alias("responses"),
                    avg(price_change(offset)).alias("mean_move"),
                ).alias(price_name(offset))
                for offset in MOVE_OFFSETS_MS
            )
        )
    )
    summary_by_offset = {offset: col(price_name(offset)) for offset in MOVE_OFFSETS_MS}
    return summaries.select(
        *group_keys, stack_offsets(summary_by_offset, "summary")
    ).select(*group_keys, "offset_ms", "summary.*")
