"""Streaming alerts for contracts that stop ticking while the rest of that day's feed continues.

Time is measured by a per-day clock: the running maximum of the receive time, in file order. Late
ticks cannot move it backwards, and alerts do not depend on batch boundaries or on backfills of
other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import MINUTE, floor_time, shift_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY
from tickframe.operators.asof import Lookup, asof_join
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import highest, highest_before, scan
from tickframe.sources.store import TableChange, Store, append, cluster_for_write
from tickframe.sources.tables import distinct_days
from tickframe.streaming.context import (
    replace_context,
    union_with_context,
    union_with_stored,
)
from tickframe.streaming.sink import start_stream
from tickframe.streaming.spans import replace_spans, span_id, distinct_spans
from tickframe.workspace import materialize

_SILENCE_COLUMNS = ["last_seq", *CONTRACT_DAY_KEY, "silent_since"]
_RAISED = ["alert_seq", "alert_time"]
_RESUMED = ["resumed_seq", "resumed_time"]
ALERT_COLUMNS = [*_SILENCE_COLUMNS, *_RAISED, *_RESUMED]


def start_silence_alerts(
    feed: DataFrame, output: str, interval: str | None = None, patience: int = MINUTE
) -> StreamingQuery:
    """Maintain the `alerts` table, with one row per silence of at least `patience` microseconds.

    An alert is raised by the first tick of any contract that advances the clock to the timeout, and
    closed by the silent contract's next tick. Late ticks (behind the clock) are processed normally
    and also written with all their columns to the `late` table. The feed must be in `seq` order
    within each day.
    """

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        days = distinct_days(batch_df)
        new_ticks = batch_df.select(
            *CONTRACT_DAY_KEY, "seq", "local_time", struct("*").alias("tick")
        )
        ticks = union_with_context(new_ticks, store, days)
        day_stats = GroupStats.measure(ticks, ["file_date"])
        ticks_with_clock = materialize(_with_clock(ticks, day_stats))
        silences = materialize(
            _with_alerts(
                _find_silences(ticks_with_clock, patience), ticks_with_clock, day_stats
            )
        )

        updates = silences.filter(coalesce("alert_seq", "resumed_seq").isNotNull())
        updates = updates.select(*ALERT_COLUMNS, span_id("silent_since").alias("span"))
        spans = distinct_spans(updates)
        merge_aggs = (F.max(name).alias(name) for name in [*_RAISED, *_RESUMED])
        alerts = (
            union_with_stored(updates, store, "alerts", spans)
            .groupBy(*_SILENCE_COLUMNS, "span")
            .agg(*merge_aggs)
        )

        # Save each contract's last tick as context for the next batch, using its clock as the receive time.
        null_tick = lit(None).cast(batch_df.schema.toNullable())
        last_ticks = silences.filter(col("resumed_seq").isNull())
        last_ticks = last_ticks.select(
            *CONTRACT_DAY_KEY, "last_seq", "silent_since", null_tick
        ).toDF(*new_ticks.columns)
        late_ticks = ticks_with_clock.filter(col("tick").isNotNull()).select(
            "tick.*", "clock"
        )
        return {
            "alerts": replace_spans(alerts, spans),
            "late": append(cluster_for_write(late_ticks)),
            "context": replace_context(last_ticks, days),
        }

    return start_stream(feed, output, transform_batch, interval)


def _with_clock(ticks: DataFrame, day_stats: GroupStats) -> DataFrame:
    """Add `clock` and `clock_before` to each tick, keeping the `tick` struct only for late ticks."""
    return (
        scan(ticks, ["file_date"], ["seq"], day_stats)
        .running(clock=highest("local_time"), clock_before=highest_before("local_time"))
        .rows.withColumn("tick", when(col("local_time") < col("clock"), col("tick")))
    )


def _find_silences(ticks_with_clock: DataFrame, patience: int) -> DataFrame:
    """Find ticks whose contract has not ticked again, or did so only at or after the `due` time.

    Only a contract's last tick in each time bucket of length `patience` can qualify.
    """
    contract_window = Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("last_seq")
    return (
        ticks_with_clock.groupBy(*CONTRACT_DAY_KEY, floor_time("clock", patience))
        .agg(
            F.max("seq").alias("last_seq"),
            F.max("clock").alias("silent_since"),
            F.min("seq").alias("resumed_seq"),
            F.min("clock").alias("resumed_time"),
        )
        .select(
            *_SILENCE_COLUMNS,
            *(lead(name).over(contract_window).alias(name) for name in _RESUMED),
        )
        .withColumn("due", shift_time("silent_since", patience))
        .filter(col("resumed_time").isNull() | (col("resumed_time") >= col("due")))
    )


def _with_alerts(
    silences: DataFrame, ticks_with_clock: DataFrame, day_stats: GroupStats
) -> DataFrame:
    """Join each silence to the tick in this batch, if any, that advances the clock to its `due` time."""
    clock_advances = ticks_with_clock.filter(
        col("is_new") & (col("clock") > col("clock_before"))
    ).select("file_date", shift_time("clock_before", 1).alias("due"), "seq", "clock")
    lookups = {"alert_seq": Lookup("seq"), "alert_time": Lookup("clock")}
    candidates = asof_join(
        day_stats.share(silences),
        clock_advances,
        day_stats,
        time="due",
        lookups=lookups,
        probe_id="last_seq",
    )
    is_due = col("alert_time") >= col("due")
    return candidates.withColumns({name: when(is_due, col(name)) for name in _RAISED})
