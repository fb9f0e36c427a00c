"""Materialised views over a streaming feed: clean ticks, bars, sessions and latest quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import floor_time
from tickframe.functions.quotes import is_two_sided
from tickframe.futures.contracts import MESSAGE_KEY, enrich_ticks, deduplicate_messages
from tickframe.futures.microstructure import build_partial_bars, merge_bars
from tickframe.futures.panels import SESSION_KEY, SESSION_GAP
from tickframe.operators.sessions import sessionize
from tickframe.sources.store import (
    TableChange,
    Store,
    append,
    cluster_for_write,
    replace_all,
    replace_days,
)
from tickframe.sources.tables import distinct_days
from tickframe.streaming.context import union_with_stored
from tickframe.streaming.sink import start_stream
from tickframe.streaming.spans import (
    append_by_span,
    replace_spans,
    span_id,
    distinct_spans,
)
from tickframe.workspace import materialize

_TICK_COLUMNS = ["seq", "file_date", "local_time", "exchange_time", "symbol"]
_CLEAN_COLUMNS = [*_TICK_COLUMNS, "product", "vwap", "wmid"]
_QUOTE_COLUMNS = ["seq", "file_date", "local_time", "bp0", "bz0", "ap0", "az0"]


def start_clean_ticks(
    feed: DataFrame, output: str, specs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated, enriched messages to the `ticks` table, keeping each first occurrence.

    The feed must be in `seq` order within each day. Days may arrive in any order, and there is no
    lateness limit. The `messages` table stores the keys seen so far, partitioned by exchange time.
    Duplicates share an exchange time, so a batch reads only the partitions that could match it.
    """
    dedup_key = struct(*MESSAGE_KEY)

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        batch_df = batch_df.withColumn("span", span_id("exchange_time"))
        new_messages = deduplicate_messages(batch_df)
        if "messages" in store.tables:
            seen_keys = store.read("messages", distinct_spans(batch_df)).select(
                dedup_key.alias("seen")
            )
            new_messages = new_messages.join(
                seen_keys, dedup_key == col("seen"), "left_anti"
            )  # Null fields compare equal
        ticks = materialize(
            enrich_ticks(new_messages, specs).select(
                *_CLEAN_COLUMNS, "turnover", "span"
            )
        )
        return {
            "ticks": append(cluster_for_write(ticks.select(*_CLEAN_COLUMNS))),
            "messages": append_by_span(ticks.select(*MESSAGE_KEY, "span")),
        }

    return start_stream(feed, output, transform_batch, interval)


def start_minute_bars(
    feed: DataFrame, output: str, specs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `bars` table. The feed may be in any order, and late ticks are never dropped.

    The stored bars are the only state: each batch is merged into the span partitions it affects.
    """

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        spans = distinct_spans(batch_df.withColumn("span", span_id("local_time")))
        bars = merge_bars(
            union_with_stored(build_partial_bars(batch_df, specs), store, "bars", spans)
        )
        return {
            "bars": replace_spans(
                bars.withColumn("span", span_id("minute_start")), spans
            )
        }

    return start_stream(feed, output, transform_batch, interval)


def start_sessions(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    max_gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the `sessions` table: market-wide sessions with no receive-time gap above `max_gap`.

    The feed may be in any order, and a late tick may merge two sessions. Sessions are recomputed
    from the `activity` table, which has one row per contract and time bucket of length `max_gap`.
    """
    activity_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("ticks").alias("ticks"),
    ]

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        days = distinct_days(batch_df)
        ticks = batch_df.select(
            "file_date",
            "symbol",
            floor_time("local_time", max_gap).alias("interval_start"),
            col("local_time").alias("first_time"),
            col("local_time").alias("last_time"),
            lit(1).cast("bigint").alias("ticks"),
        )
        activity = materialize(
            union_with_stored(ticks, store, "activity", days)
            .groupBy("file_date", "symbol", "interval_start")
            .agg(*activity_aggs)
        )
        sessions = (
            sessionize(
                activity, ["file_date"], "first_time", max_gap, end_time="last_time"
            )
            .groupBy(*SESSION_KEY)
            .agg(*activity_aggs, count_distinct("symbol").alias("symbols"))
            .drop("session")
        )
        return {
            "activity": replace_days(cluster_for_write(activity), days),
            "sessions": replace_days(cluster_for_write(sessions), days),
        }

    return start_stream(feed, output, transform_batch, interval)


def start_latest_quotes(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each instrument's latest two-sided quote and quote count into the `quotes` table.

    The feed must have a `market` column and may be in any order.
    """
    key_columns = ["market", "symbol"]
    latest_quote = max_by(struct(*_QUOTE_COLUMNS), struct("local_time", "seq"))

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        new_quotes = batch_df.filter(is_two_sided()).select(
            *key_columns, *_QUOTE_COLUMNS, lit(1).alias("quotes")
        )
        upserted = (
            union_with_stored(new_quotes, store, "quotes")
            .groupBy(*key_columns)
            .agg(latest_quote.alias("latest"), F.sum("quotes").alias("quotes"))
            .select(*key_columns, "latest.*", "quotes")
        )
        return {"quotes": replace_all(upserted, ())}

    return start_stream(feed, output, transform_batch, interval)
