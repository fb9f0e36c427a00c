"""Track active and stopped contracts using Spark's state store and event-time timeouts.

The state for each contract and day is its current activity session (spell). Every tick extends a
timeout, measured against the latest receive time of the whole feed. On timeout, the session is
emitted as stopped and its state is removed. State size therefore scales with the number of active
contracts, the table is written only when a contract starts or stops, and a contract is reported
even if no further ticks arrive for its day.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.functions.clock import MILLISECOND, floor_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY
from tickframe.futures.panels import SESSION_GAP
from tickframe.operators.intervals import Span, merge_spans
from tickframe.sources.store import TableChange, Store, cluster_for_write, replace_days
from tickframe.sources.tables import distinct_days
from tickframe.streaming.context import union_with_stored
from tickframe.streaming.sink import start_stream
from tickframe.workspace import materialize

_SESSION_SPAN = Span("first_time", "last_time")
_STATE_SCHEMA = "first long, last long"
_HEARTBEAT_SCHEMA = f"file_date date, symbol string, {_STATE_SCHEMA}"


def start_trading_spells(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    patience: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the `spells` table: per-contract activity sessions with no gap above `patience`.

    A session stops once the watermark is more than `patience` past its end, at millisecond
    precision. The feed may be in any order, and late ticks are never dropped: they may extend,
    merge or reopen sessions.
    """
    session_updates = (
        _heartbeats(feed, patience)
        .groupBy(*CONTRACT_DAY_KEY)
        .applyInPandasWithState(
            partial(_update_session_state, patience=patience),
            f"{_HEARTBEAT_SCHEMA}, stopped boolean",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            *CONTRACT_DAY_KEY,
            timestamp_micros("first"),
            timestamp_micros("last"),
            "stopped",
        )
        .toDF(*CONTRACT_DAY_KEY, *_SESSION_SPAN, "stopped")
    )
    stopped_agg = F.max(struct(_SESSION_SPAN.end, "stopped"))["stopped"].alias(
        "stopped"
    )

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        batch_df = materialize(
            batch_df
        )  # The stateful operator must run only once per batch
        days = distinct_days(batch_df)
        if store.tables and not days:
            return {}
        partial_sessions = union_with_stored(batch_df, store, "spells", days)
        sessions = merge_spans(
            partial_sessions,
            CONTRACT_DAY_KEY,
            _SESSION_SPAN,
            stopped_agg,
            max_gap=patience,
        )
        return {"spells": replace_days(cluster_for_write(sessions), days)}

    return start_stream(session_updates, output, transform_batch, interval)


def read_activity_sessions(store: Store) -> DataFrame:
    """Read each session's `started_at` and `stopped_at` (null while the session is active)."""
    return store.read("spells").select(
        *CONTRACT_DAY_KEY,
        col(_SESSION_SPAN.start).alias("started_at"),
        when(col("stopped"), col(_SESSION_SPAN.end)).alias("stopped_at"),
    )


def _heartbeats(feed: DataFrame, patience: int) -> DataFrame:
    """Pre-aggregate each contract's `first` and `last` time per time bucket, before any shuffle.

    Spark drops rows that are behind the watermark, so each heartbeat is duplicated. One copy
    advances the watermark and is then filtered out. The other has a null event time, so it is never
    dropped as late.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(
                [*CONTRACT_DAY_KEY, "interval"], use_threads=False
            )
            bounds = grouped.aggregate([("at", "min"), ("at", "max")]).drop_columns(
                "interval"
            )
            yield from bounds.rename_columns(
                {"at_min": "first", "at_max": "last"}
            ).to_batches()

    interval = unix_micros(floor_time("local_time", patience)).alias("interval")
    return (
        feed.select(*CONTRACT_DAY_KEY, interval, unix_micros("local_time").alias("at"))
        .mapInArrow(pre_aggregate, _HEARTBEAT_SCHEMA)
        .withColumn("event_time", explode(array(timestamp_micros("last"), lit(None))))
        .withWatermark("event_time", "0 seconds")
        .where(col("event_time").isNull())
    )


def _update_session_state(
    key: tuple, batches: Iterable[pd.DataFrame], state: GroupState, patience: int
) -> Iterator[pd.DataFrame]:
    """Merge a contract's heartbeats (none on timeout) into its state and emit session updates."""
    stored_sessions = [tuple(state.get)] if state.exists else []
    heartbeats = [
        heartbeat
        for batch in batches
        for heartbeat in zip(batch["first"], batch["last"])
    ]
    sessions: list[list[int]] = []
    for start, end in sorted(stored_sessions + heartbeats):
        if sessions and start - sessions[-1][1] <= patience:
            sessions[-1][1] = max(sessions[-1][1], end)
        else:
            sessions.append([start, end])

    start, end = sessions[-1]
    deadline_ms = (end + patience) // MILLISECOND
    updates = [(*key, *session, True) for session in sessions]
    if deadline_ms < state.getCurrentWatermarkMs():
        state.remove()
    else:
        state.update((start, end))
        state.setTimeoutTimestamp(max(deadline_ms, 1))
        already_emitted = stored_sessions and stored_sessions[0][0] == start
        updates[-1:] = [] if already_emitted else [(*key, start, end, False)]
    if updates:
        yield pd.DataFrame(
            updates, columns=[*CONTRACT_DAY_KEY, "first", "last", "stopped"]
        )
