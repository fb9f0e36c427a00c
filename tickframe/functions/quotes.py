"""Expressions over one tick's symbol and top of book (`bp0`, `bz0`, `ap0`, `az0`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    struct,
    substring,
    try_divide,
    when,
)

from tickframe.functions.columns import ColumnLike

# Threshold for spreads wider than one tick, with a margin for floating-point error.
WIDE_SPREAD_TICKS = 1.5


def product_code(symbol: ColumnLike = "symbol") -> Column:
    """Extract the product code (the first two characters) from a futures symbol."""
    return substring(symbol, 1, 2)


def contract_label() -> Column:
    """Return the symbol, with `$` appended unless `is_leader` is true."""
    return concat("symbol", when(col("is_leader"), "").otherwise("$"))


def is_two_sided() -> Column:
    """Check whether the tick has both a bid and an ask. Null counts as false in a filter."""
    return (col("bp0") > 0) & (col("ap0") > 0)


def has_trade() -> Column:
    """Check whether the tick reports a trade. Null counts as false in a filter."""
    return (col("last") > 0) & (col("lastsize") > 0)


def mid_price() -> Column:
    """Return the bid-ask midpoint; null unless the tick is two-sided."""
    return when(is_two_sided(), (col("bp0") + col("ap0")) / 2)


def weighted_mid(spread_threshold: Column | float) -> Column:
    """Return the size-weighted mid price, which is closer to the side with the smaller size.

    Falls back to the plain mid when the spread exceeds `spread_threshold`, where sizes carry
    little information. Null unless the tick is two-sided and has a positive total size.
    """
    bid, ask = col("bp0"), col("ap0")
    bid_size = col("bz0").cast("double")
    ask_size = col("az0").cast("double")
    depth = bid_size + ask_size
    is_wide = ask - bid > spread_threshold
    price = when(is_wide, (bid + ask) / 2).when(
        ~is_wide, (bid * ask_size + ask * bid_size) / depth
    )
    return when(is_two_sided() & (depth > 0), price)


def running_vwap() -> Column:
    """Return the day's running VWAP from cumulative `turnover` and `volume`."""
    return try_divide(try_divide("turnover", "volume"), "multiplier")


def max_volume_struct(*payload: ColumnLike) -> Column:
    """Build a struct whose maximum selects the earliest tick with the highest `volume`.

    Its fields are `volume`, `earliness` (the bitwise complement of `seq`) and the payload.
    """
    record = struct("volume", bitwise_not("seq").alias("earliness"), *payload)
    return when(col("volume").isNotNull(), record)
