"""Test data builders. All ticks, symbols and dumps are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from tickframe.sources.tables import SCHEMAS, from_rows

DAY = date(2017, 3, 1)
NEXT_DAY = date(2017, 3, 2)
MARKET_OPEN = datetime(2017, 3, 1, 1, tzinfo=UTC)
HEADER = "local_time exchange_time symbol bp0 bz0 ap0 az0 volume turnover last lastsize"


def at(seconds: float) -> datetime:
    return MARKET_OPEN + timedelta(seconds=seconds)


def make_tick(
    seconds: float, symbol: str = "rb1710", price: float | None = 100.0, **overrides
) -> dict:
    """Build a tick for a liquid, active contract with mid and weighted mid equal to `price`."""
    return {
        "file_date": DAY,
        "local_time": at(seconds),
        "exchange_time": at(seconds),
        "symbol": symbol,
        "bp0": price and price - 0.5,
        "bz0": 1,
        "ap0": price and price + 0.5,
        "az0": 1,
        "volume": 60_000,
        "last": price,
        "lastsize": 1,
        **overrides,
    }


def make_ticks_df(spark, ticks: list[dict], table: str = "futures_ticks") -> DataFrame:
    """Build a DataFrame from ticks in file order.

    `turnover` defaults to a unique value, so each tick is a distinct message unless it sets one.
    """
    columns = [field.split()[0] for field in SCHEMAS[table].split(", ")]
    records = [
        {"seq": seq, "turnover": float(seq), **row} for seq, row in enumerate(ticks, 1)
    ]
    return from_rows(
        spark, [[row[name] for name in columns] for row in records], SCHEMAS[table]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples with timezone-aware timestamps."""
    columns = columns or df.columns
    table = df.select(*columns).orderBy(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_dump_line(seconds: int, symbol: str = "rb1710", bid: float = 100) -> str:
    millis = int(at(seconds).timestamp()) * 1000
    return (
        f"{millis}000000 {millis} {symbol} {bid} 1 {bid + 1} 1 60000 {seconds} {bid} 1"
    )


def exact_black_price(
    sign: int, forward: float, strike: float, years: float, vol: float
) -> float:
    std_dev = vol * math.sqrt(years)
    d1 = math.log(forward / strike) / std_dev + std_dev / 2
    cdf_d1, cdf_d2 = (
        math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - std_dev)
    )
    return sign * (forward * cdf_d1 - strike * cdf_d2)
