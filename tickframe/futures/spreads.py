"""Bid-ask spread statistics by contract, weekday and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, hour, lit, weekday

from tickframe.functions.clock import to_market_time
from tickframe.functions.quotes import is_two_sided
from tickframe.futures.contracts import with_specs
from tickframe.markets import FUTURES
from tickframe.operators.rollups import roll_up_percentiles

_GROUPING_LEVELS = {
    "scope": {"contract": ["product", "symbol"], "product": ["product"], "market": []},
    "weekdays": {"each": ["weekday"], "all": []},
    "hours": {"each": ["hour"], "all": []},
}
_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99, "widest": 100}


def spread_cube(
    ticks: DataFrame, specs: DataFrame, zone: str = FUTURES.zone
) -> DataFrame:
    """Compute the spread's mean and exact percentiles by `scope`, `name`, `weekday` and `hour`.

    Spreads are rounded to whole price ticks and cover two-sided, uncrossed quotes of known
    products. `weekday` comes from the trading day (Monday is 1) and `hour` from the receive time
    in `zone`. Each is null in the subtotal rows that aggregate over it.
    """
    spread_ticks = floor((col("ap0") - col("bp0")) / col("tick_size") + 0.5)
    quotes = with_specs(
        ticks.filter(is_two_sided() & (col("ap0") >= col("bp0"))), specs
    ).select(
        "product",
        "symbol",
        (weekday("file_date") + 1).alias("weekday"),
        hour(to_market_time("local_time", zone)).alias("hour"),
        spread_ticks.alias("spread"),
    )
    return roll_up_percentiles(quotes, _GROUPING_LEVELS, "spread", _PERCENTILES).select(
        "scope",
        coalesce("symbol", "product", lit("all")).alias("name"),
        "weekday",
        "hour",
        col("count").alias("quotes"),
        col("mean").alias("mean_spread"),
        *_PERCENTILES,
    )
