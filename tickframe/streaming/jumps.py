"""Streaming price jump alerts and outcomes. The feed must be ordered by `seq` within each day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import MILLISECOND, shift_time
from tickframe.functions.quotes import is_two_sided
from tickframe.futures.contracts import (
    ACTIVE_VOLUME_THRESHOLD,
    CONTRACT_DAY_KEY,
    get_priced_ticks,
    with_specs,
)
from tickframe.futures.jumps import (
    JUMP_COLUMNS,
    is_jump,
    previous_quote_columns,
    with_jump_sizes,
)
from tickframe.markets import FUTURE_OFFSETS_MS
from tickframe.operators.asof import asof_join, get_last_per_timestamp
from tickframe.operators.blocks import GroupStats
from tickframe.operators.horizons import (
    price_change,
    build_price_lookups,
    stack_offsets,
)
from tickframe.operators.scan import highest, scan
from tickframe.sources.store import (
    TableChange,
    Store,
    append,
    cluster_for_write,
    replace_days,
)
from tickframe.sources.tables import distinct_days
from tickframe.streaming.context import (
    replace_context,
    top_rows,
    union_with_context,
    union_with_stored,
)
from tickframe.streaming.sink import start_stream
from tickframe.streaming.spans import append_by_span, replace_spans, span_id

_EVENT_COLUMNS = [*CONTRACT_DAY_KEY, "event_seq", "local_time"]
_PRICE_COLUMNS = [*CONTRACT_DAY_KEY, "local_time", "seq", "wmid"]
_HORIZON = max(FUTURE_OFFSETS_MS) * MILLISECOND


def start_price_jumps(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append price jumps to the `jumps` table for contracts that are already active that day."""

    def process_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        alerts, context_change = _detect_jumps(batch_df, store, distinct_days(batch_df))
        return {"jumps": append(cluster_for_write(alerts)), "context": context_change}

    return start_stream(feed, output, process_batch, interval)


def start_jump_outcomes(
    feed: DataFrame, output: str, specs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `outcomes` table: each jump alert with its contract's move at forward offsets.

    A horizon that has not elapsed uses the latest price and is updated as more ticks arrive.
    Lateness is unbounded, so all `prices` are retained. Each batch recomputes spans starting one
    horizon before its earliest tick, and needs only the last prices (`closes`) of earlier spans.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        first_affected_span = span_id(shift_time(F.min("local_time"), -_HORIZON))
        first_span_by_day = dict(
            batch_df.groupBy("file_date").agg(first_affected_span).collect()
        )
        days = sorted(first_span_by_day)

        def get_affected_spans(table: str) -> list[tuple[date, int]]:
            return [
                (day, span)
                for day, span in store.spans(table)
                if span >= first_span_by_day.get(day, span + 1)
            ]

        alerts, context_change = _detect_jumps(batch_df, store, days)
        jumps = alerts.withColumnRenamed("seq", "event_seq").select(*_EVENT_COLUMNS)
        jumps = union_with_stored(
            jumps, store, "outcomes", get_affected_spans("outcomes")
        ).distinct()
        new_prices = _with_span(
            get_priced_ticks(batch_df, specs).select(*_PRICE_COLUMNS)
        )
        prices_with_closes = union_with_stored(new_prices, store, "closes", days)
        closes = top_rows(
            prices_with_closes, [*CONTRACT_DAY_KEY, "span"], struct("local_time", "seq")
        )
        prices = union_with_stored(
            prices_with_closes, store, "prices", get_affected_spans("prices")
        )
        outcomes = _with_span(_compute_jump_outcomes(jumps, prices, specs))
        return {
            "outcomes": replace_spans(outcomes, get_affected_spans("outcomes")),
            "prices": append_by_span(new_prices),
            "closes": replace_days(cluster_for_write(closes), days),
            "context": context_change,
        }

    return start_stream(feed, output, process_batch, interval)


def _with_span(df: DataFrame) -> DataFrame:
    return df.withColumn("span", span_id("local_time"))


def _detect_jumps(
    batch_df: DataFrame, store: Store, days: Sequence[date]
) -> tuple[DataFrame, TableChange]:
    """Return jump alerts and a context change with each contract's last quote and max volume."""
    new_ticks = batch_df.select(
        *CONTRACT_DAY_KEY, "seq", "local_time", "bp0", "ap0", "volume"
    )
    ticks = union_with_context(new_ticks, store, days)
    tick_scan = scan(ticks, CONTRACT_DAY_KEY, ["seq"]).running(
        traded=highest("volume"), **previous_quote_columns()
    )
    is_eligible = (
        col("is_new") & is_two_sided() & (col("traded") > ACTIVE_VOLUME_THRESHOLD)
    )
    alerts = (
        with_jump_sizes(tick_scan.rows.filter(is_eligible))
        .filter(is_jump())
        .select(*JUMP_COLUMNS)
    )
    quote_seq = when(is_two_sided(), col("seq"))
    return alerts, replace_context(
        top_rows(ticks, CONTRACT_DAY_KEY, quote_seq, col("volume")), days
    )


def _compute_jump_outcomes(
    jumps: DataFrame, prices: DataFrame, specs: DataFrame
) -> DataFrame:
    quotes = get_last_per_timestamp(prices, [*CONTRACT_DAY_KEY, "local_time"], ["wmid"])
    contract_stats = GroupStats.measure(prices, CONTRACT_DAY_KEY)
    jumps_with_prices = asof_join(
        contract_stats.share(jumps),
        contract_stats.share(quotes),
        contract_stats,
        time="local_time",
        lookups=build_price_lookups("wmid", FUTURE_OFFSETS_MS),
        probe_id="event_seq",
    )
    moves = {
        offset: price_change(offset) / col("tick_size") for offset in FUTURE_OFFSETS_MS
    }
    return with_specs(jumps_with_prices, specs).select(
        *_EVENT_COLUMNS, stack_offsets(moves, "move_ticks")
    )
