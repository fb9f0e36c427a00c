"""Recovery of missing ticks from a backup recorder's capture.

Overwriting the whole day would replace the primary's gaps with the backup's, and a plain union
would mix two receive clocks throughout the day. The primary capture therefore takes precedence
wherever it has coverage, and the backup is used only to fill its gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.types import StructType

from tickframe.functions.clock import floor_time, shift_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY, MESSAGE_KEY
from tickframe.futures.jumps import MAX_QUOTE_GAP
from tickframe.operators.intervals import Span, merge_spans, point_join, subtract_spans
from tickframe.operators.scan import highest, position, scan
from tickframe.sources.store import (
    DAY_PARTITION_COLUMNS,
    DailyTable,
    Store,
    cluster_for_write,
    replace_all,
)
from tickframe.sources.tables import SCHEMAS
from tickframe.workspace import (
    materialize_daily_lookup,
    materialize_lookup,
    materialize,
)

PRIMARY, BACKUP = "primary", "backup"

_SPAN = Span("start", "end")


def fill_gaps(
    primary: DataFrame, backup: DataFrame, min_gap: int = MAX_QUOTE_GAP
) -> DataFrame:
    """Merge the `primary` futures ticks with their `missed_ticks`, adding `origin` and `source_seq`.

    Primary file order is preserved, and each recovered tick is inserted before the first primary
    tick received after it. Days with recovered ticks have `seq` renumbered from 1; other days pass
    through without a shuffle.
    """
    columns = StructType.fromDDL(SCHEMAS["futures_ticks"]).names
    primary, backup = (
        ticks.select(*columns, lit(origin).alias("origin")).withColumnRenamed(
            "seq", "source_seq"
        )
        for ticks, origin in ((primary, PRIMARY), (backup, BACKUP))
    )
    recovered = materialize(missed_ticks(primary, backup, min_gap))
    affected_days = materialize_daily_lookup(
        recovered.select(*DAY_PARTITION_COLUMNS).distinct()
    )

    # Double the timestamps so that recovered ticks can sort after primary ticks with the same time.
    sort_key = unix_micros("local_time") * 2
    primary_scan = scan(
        primary.join(affected_days, "file_date", "left_semi"),
        DAY_PARTITION_COLUMNS,
        ["source_seq"],
    )
    keyed_primary = primary_scan.running(place=highest(sort_key)).rows
    merged = materialize(
        keyed_primary.unionByName(recovered.withColumn("place", sort_key + 1))
    )
    filled = (
        scan(merged, DAY_PARTITION_COLUMNS, ["place", "source_seq"])
        .running(seq=position())
        .rows
    )
    unchanged = primary.join(affected_days, "file_date", "left_anti").withColumn(
        "seq", col("source_seq")
    )
    return (
        filled.drop("place")
        .unionByName(unchanged)
        .select(*columns, "origin", "source_seq")
    )


def missed_ticks(
    primary: DataFrame, backup: DataFrame, min_gap: int = MAX_QUOTE_GAP
) -> DataFrame:
    """Return backup ticks outside the primary's coverage whose message key is not in the primary.

    Coverage consists of runs of a contract's ticks less than `min_gap` microseconds apart, so a late
    start, early end, missing contract or missing day all count as gaps. Both captures are aggregated
    to spans before any shuffle, and message keys are compared only for ticks inside a gap.
    """
    bucket_spans = materialize(_time_bounds(primary, floor_time("local_time", min_gap)))
    runs = merge_spans(bucket_spans, CONTRACT_DAY_KEY, _SPAN, max_gap=min_gap - 1)
    backup_spans, primary_spans = (
        materialize(spans.withColumn(_SPAN.end, shift_time(_SPAN.end, 1)))
        for spans in (_time_bounds(backup), runs)
    )
    gaps = materialize(
        subtract_spans(backup_spans, primary_spans, CONTRACT_DAY_KEY, _SPAN, _SPAN)
    )

    message_key = struct(*MESSAGE_KEY).alias(
        "_message"
    )  # a struct key makes joins null-safe
    candidates = point_join(backup, gaps, CONTRACT_DAY_KEY, "local_time", _SPAN)
    candidates = materialize(candidates.select(*backup.columns, message_key))
    candidate_keys = materialize_lookup(candidates.select("_message").distinct())
    existing_keys = (
        primary.select(message_key)
        .join(candidate_keys, "_message", "left_semi")
        .distinct()
    )
    return candidates.join(
        materialize_lookup(existing_keys), "_message", "left_anti"
    ).select(*backup.columns)


def write_filled_ticks(
    spark: SparkSession, primary: str, backup: str, output: str
) -> Store:
    """Write the `primary` futures ticks to a store, with gaps filled from `backup`.

    Each input may be a store or a plain table. A rerun overwrites all days in a single commit.
    """
    captures = [DailyTable.open(spark, path, "ticks") for path in (primary, backup)]
    ticks = replace_all(
        cluster_for_write(fill_gaps(*(capture.rows for capture in captures)))
    )
    days = {day for capture in captures for day in capture.versions}
    return Store(spark, output).commit({"ticks": ticks}, finished=days, afresh=True)


def _time_bounds(ticks: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the first and last receive time per contract, day and any `extra_keys`."""
    bounds = F.min("local_time").alias(_SPAN.start), F.max("local_time").alias(
        _SPAN.end
    )
    return (
        ticks.groupBy(*CONTRACT_DAY_KEY, *extra_keys)
        .agg(*bounds)
        .select(*CONTRACT_DAY_KEY, *_SPAN)
    )
