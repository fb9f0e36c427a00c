"""Small synthetic input tables that cover edge cases.

The data is skewed toward one day and one contract, and a third of that day's ticks share a
timestamp. Timestamps are duplicated or out of order, quotes are crossed, empty or null, and `seq`
resets daily.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import DAY, at, exact_black_price
from tickframe.markets import BOND_FUTURE, CALL, CONTRACT_SPECS, INDEX_FUTURE, PUT
from tickframe.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TICKS_PER_DAY = (600, 150, 1, 120)
_NULLABLE_COLUMNS = (
    "exchange_time",
    "bp0",
    "bz0",
    "ap0",
    "az0",
    "volume",
    "turnover",
    "last",
    "lastsize",
)
_CONTRACTS = (
    ["rb1710"] * 8 + ["rb1801", "au1712", "cu1704"] * 2 + ["rb1805", "xq1712", "é", ""]
)


def write_table(output_dir: Path, name: str, records: list[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    instruments = _generate_instruments()
    specs = [
        dict(zip(["product", "multiplier", "tick_size"], spec))
        for spec in CONTRACT_SPECS
    ]
    tables = {
        "futures_ticks": _generate_ticks(rng, lambda _: _generate_futures_quote(rng)),
        "option_ticks": _generate_ticks(
            rng, lambda day: _generate_option_quote(rng, instruments, day)
        ),
        "contract_specs": specs,
        "instruments": instruments,
    }
    for name in SCHEMAS:
        write_table(output_dir, name, tables.get(name, []))


def _generate_ticks(rng: random.Random, generate_quote) -> list[dict]:
    ticks = []
    for day_offset, n_ticks in enumerate(_TICKS_PER_DAY):
        day = DAY + timedelta(day_offset)
        seconds = day_offset * 86_400
        for index in range(n_ticks):
            if not n_ticks // 3 <= index < 2 * n_ticks // 3:
                seconds += rng.choice(
                    [0, 0.5, 0.5, 1, 1, 5] * 10 + [59.5, 60, 1200, 1200.5]
                )
            lag_seconds = rng.choice([0] * 20 + [5, 400])
            row = {
                "seq": index * 7 - 50,
                "file_date": day,
                "local_time": at(seconds - lag_seconds),
                "exchange_time": at(seconds - rng.choice([0] * 20 + [0.5, 86_400])),
                "bz0": rng.randrange(4),
                "az0": rng.randrange(4),
                "volume": (index // 5 - rng.randrange(2) + 1) * 500_000 // n_ticks,
                "turnover": float(index // 2 * 1_000_000),
                "lastsize": rng.randrange(3),
                **generate_quote(day),
            }
            if rng.random() < 0.2:
                row[rng.choice(_NULLABLE_COLUMNS)] = None
            if rng.random() < 0.04:
                row[rng.choice(["bp0", "ap0"])] = 0.0
            ticks.append(row)
    rng.shuffle(ticks)
    return ticks


def _generate_futures_quote(rng: random.Random) -> dict:
    bid = 100.0 + rng.randrange(4)
    ask = bid + rng.choice([1, 1, 1, 2, 0, -3])
    return {"symbol": rng.choice(_CONTRACTS), "bp0": bid, "ap0": ask, "last": bid}


def _generate_instruments() -> list[dict]:
    terms = [(INDEX_FUTURE, None, 1), (INDEX_FUTURE, None, 90), (BOND_FUTURE, None, 30)]
    terms += [(CALL, None, 1), (CALL, 260.0, 1)]
    terms += [
        (kind, strike, days)
        for kind in (CALL, PUT)
        for strike in (255.0, 257.5, 260.0, 262.5, 265.0)
        for days in (1, 30)
    ]
    return [
        {
            "symbol": f"K{i}",
            "instrument_class": kind,
            "strike": strike,
            "expiry": DAY + timedelta(days),
        }
        for i, (kind, strike, days) in enumerate(terms)
    ]


def _generate_option_quote(rng: random.Random, instruments: list[dict], day) -> dict:
    instrument = rng.choice(
        instruments + instruments[:2] * 3 + [{"symbol": "unlisted", "strike": None}]
    )
    if instrument["strike"] is None:
        price = 260 + rng.randrange(-4, 5) * 0.05
        half_spread = rng.choice([0.025, 0.05])
    else:
        sign = 1 if instrument["instrument_class"] == CALL else -1
        years = max((instrument["expiry"] - day).days, 0.5) / 365
        vol = rng.choice([0.3, 0.31, 0.33] * 6 + [0.05, 6])
        price = round(exact_black_price(sign, 260, instrument["strike"], years, vol), 2)
        half_spread = 0.01
    symbol = instrument["symbol"]
    bid = price - half_spread
    ask = price + half_spread
    return {"symbol": symbol, "bp0": bid, "ap0": ask, "last": rng.choice([bid, ask])}
