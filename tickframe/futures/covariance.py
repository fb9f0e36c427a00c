"""Daily covariances of the leading contracts from asynchronous ticks (Hayashi and Yoshida, 2005).

The estimator sums the products of all pairs of returns that overlap in time. The returns that
overlap a given return are those that started before its end, minus those that ended by its start.
Two as-of lookups of running totals therefore give the sum without materializing the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, sqrt, when, zeroifnull

from tickframe.functions.clock import elapsed_micros
from tickframe.futures.contracts import (
    CONTRACT_DAY_KEY,
    PRODUCT_DAY_KEY,
    liquid_contracts,
    get_priced_ticks,
    deduplicate_messages,
)
from tickframe.futures.panels import SESSION_GAP
from tickframe.operators.asof import (
    Lookup,
    SeriesUniverse,
    asof_join,
    get_last_per_timestamp,
)
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import Scan, previous, scan, total
from tickframe.workspace import materialize_lookup, materialize

_MIN_VARIANCE = 1e-18
_SERIES_KEY = [*CONTRACT_DAY_KEY, "product"]
_RETURN_EVENT_COLUMNS = [
    "ending_return",
    "ending_count",
    "starting_return",
    "starting_count",
]


def tick_covariance(
    ticks: DataFrame, specs: DataFrame, max_span: int = SESSION_GAP
) -> DataFrame:
    """Compute overlapping return `pairs`, `covariance` and `correlation` per day and product pair.

    Returns that span more than `max_span` are excluded. The correlation may exceed 1 in absolute
    value, and is null if either series is constant.
    """
    day_stats = GroupStats.measure(ticks, ["file_date"])
    contract_stats = GroupStats.measure(
        ticks, CONTRACT_DAY_KEY, fan_out=len(_RETURN_EVENT_COLUMNS)
    )
    running_aggs = {f"all_{name}": total(name) for name in _RETURN_EVENT_COLUMNS}
    events = _compute_return_events(ticks, specs, contract_stats, max_span)
    running_totals = materialize(
        _build_time_ordered_scan(events, contract_stats)
        .running(**running_aggs)
        .rows.drop("symbol")
    )
    events = running_totals.drop(*running_aggs)

    products = events.select(*PRODUCT_DAY_KEY).distinct()
    left, right = (
        products.toDF("file_date", name) for name in ("product_a", "product_b")
    )
    product_pairs = materialize_lookup(
        left.join(right, "file_date").filter("product_a <= product_b")
    )
    joined = asof_join(
        events.withColumnRenamed("product", "product_a"),
        running_totals.withColumnRenamed("product", "product_b"),
        day_stats,
        time="local_time",
        lookups={
            name: Lookup(name, -1 if "starting" in name else 0) for name in running_aggs
        },
        roster=SeriesUniverse(product_pairs, "product_b"),
    )

    def sum_overlapping(metric: str) -> Column:
        ending_col = f"ending_{metric}"
        starting_col = f"starting_{metric}"
        started_total = zeroifnull(f"all_{starting_col}")
        ended_total = zeroifnull(f"all_{ending_col}")
        return F.sum(col(ending_col) * started_total - col(starting_col) * ended_total)

    def get_variance(product_col: str) -> Column:
        variance = when(col("product_a") == col("product_b"), col("covariance"))
        valid_variance = when(variance >= _MIN_VARIANCE, variance)
        return F.max(valid_variance).over(Window.partitionBy("file_date", product_col))

    scale = sqrt(get_variance("product_a") * get_variance("product_b"))
    return (
        joined.groupBy("file_date", "product_a", "product_b")
        .agg(
            sum_overlapping("count").alias("pairs"),
            sum_overlapping("return").alias("covariance"),
        )
        .withColumn("correlation", col("covariance") / scale)
    )


def _build_time_ordered_scan(df: DataFrame, contract_stats: GroupStats) -> Scan:
    """Build a scan per contract and day over rows already partitioned by `contract_stats.gather`."""
    df = contract_stats.share(df)
    return scan(
        df,
        CONTRACT_DAY_KEY,
        ["local_time"],
        contract_stats,
        gathered=not contract_stats.large,
    )


def _compute_return_events(
    ticks: DataFrame, specs: DataFrame, contract_stats: GroupStats, max_span: int
) -> DataFrame:
    """Compute the log returns that end and start at each timestamp of a leading contract.

    These aggregations produce nearly one row per tick, so tasks are sized by tick count.
    """
    messages = deduplicate_messages(ticks, contracts=contract_stats)
    leaders = materialize_lookup(liquid_contracts(messages).filter("is_leader"))
    priced = get_priced_ticks(ticks.join(leaders, CONTRACT_DAY_KEY, "left_semi"), specs)
    priced = contract_stats.gather(
        priced.select(*_SERIES_KEY, "local_time", "seq", "wmid")
    )
    returns = (
        _build_time_ordered_scan(
            get_last_per_timestamp(priced, [*_SERIES_KEY, "local_time"], ["wmid"]),
            contract_stats,
        )
        .running(start=previous("local_time"), before=previous("wmid"))
        .rows.filter(elapsed_micros("start", "local_time") <= max_span)
        .withColumn("change", log(col("wmid") / col("before")))
    )
    endpoints = expr(
        "stack(2, local_time, change, 1L, 0D, 0L, start, 0D, 0L, change, 1L)"
    )
    return (
        returns.select(
            *_SERIES_KEY, endpoints.alias("local_time", *_RETURN_EVENT_COLUMNS)
        )
        .groupBy(*_SERIES_KEY, "local_time")
        .agg(*(F.sum(name).alias(name) for name in _RETURN_EVENT_COLUMNS))
    )
