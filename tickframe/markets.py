"""Reference data for the two markets: datasets, instrument classes and contract specifications."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

INDEX_FUTURE = "KOSPI_FUT"
CALL = "KOSPI_CALL"
PUT = "KOSPI_PUT"
BOND_FUTURE = "KOSPI_CNCFUT"

# Commodity products: code, contract multiplier (units per lot) and tick size.
CONTRACT_SPECS = (
    ("ag", 15.0, 1.0),
    ("al", 5.0, 5.0),
    ("au", 1000.0, 0.05),
    ("bu", 10.0, 2.0),
    ("cu", 5.0, 10.0),
    ("fu", 50.0, 1.0),
    ("hc", 10.0, 1.0),
    ("ni", 1.0, 10.0),
    ("pb", 5.0, 5.0),
    ("rb", 10.0, 1.0),
    ("ru", 10.0, 5.0),
    ("sn", 1.0, 10.0),
    ("wr", 10.0, 1.0),
    ("zn", 5.0, 5.0),
)

# Horizons shared by all analyses, in milliseconds relative to the observation time.
OFFSETS_MS = (
    -300000,
    -60000,
    -30000,
    -10000,
    -5000,
    -1000,
    0,
    5000,
    10000,
    30000,
    60000,
    300000,
)
PAST_OFFSETS_MS = tuple(offset for offset in OFFSETS_MS if offset < 0)
FUTURE_OFFSETS_MS = tuple(offset for offset in OFFSETS_MS if offset > 0)
MOVE_OFFSETS_MS = PAST_OFFSETS_MS + FUTURE_OFFSETS_MS


@dataclass(frozen=True)
class Dataset:
    """A tick store and the settings for ingesting a market's raw dumps into it."""

    name: str
    market: str
    zone: str
    first_date: date
    needs_metadata: bool = False
    instrument_classes: tuple[str, ...] = ()

    def starting(self, first_date: date | None) -> Dataset:
        """Return a copy of the dataset, overriding `first_date` if one is given."""
        return replace(self, first_date=first_date or self.first_date)


FUTURES = Dataset(
    "futures", "futures", "Asia/Shanghai", date(2016, 5, 1), needs_metadata=True
)
OPTIONS = Dataset(
    "options",
    "options",
    "Asia/Seoul",
    date(2017, 1, 1),
    instrument_classes=(INDEX_FUTURE, CALL, PUT),
)
BONDS = replace(OPTIONS, name="bonds", instrument_classes=(BOND_FUTURE,))
