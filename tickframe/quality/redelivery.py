"""Reconciliation of a futures tick table against a redelivered version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from tickframe.functions.clock import HOUR, floor_time
from tickframe.futures.contracts import MESSAGE_KEY
from tickframe.operators.reconcile import ADDED, REMOVED, REVISED, UNCHANGED, reconcile
from tickframe.sources.store import DailyTable
from tickframe.sources.tables import SCHEMAS


def tick_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify ticks as added, removed, revised or unchanged between two versions of a table.

    A tick is revised if its message key matches but its values differ. Renumbering does not count
    as a change, but an extra duplicate does. `seq` comes from the old tick, falling back to the new
    one. Columns added by a store are ignored, and hours identical in both versions are not shuffled.
    """
    columns = StructType.fromDDL(SCHEMAS["futures_ticks"]).names
    bucket_keys = ["file_date", floor_time("exchange_time", HOUR).alias("hour")]
    tick = coalesce("old", "new")
    return reconcile(old.select(*columns), new, MESSAGE_KEY, bucket_keys).select(
        tick.content.file_date.alias("file_date"),
        "change",
        tick.place.alias("seq"),
        col("new.place").alias("new_seq"),
        tick.content.symbol.alias("symbol"),
        "changed_columns",
    )


def write_tick_diff(spark: SparkSession, old: str, new: str, output: str) -> DataFrame:
    """Write the diff of two tick stores or tables and return daily counts by change type."""
    diff = tick_diff(
        *(DailyTable.open(spark, path, "ticks").rows for path in (old, new))
    )
    diff.write.parquet(str(output), partitionBy="change", compression="zstd")
    by_day = spark.read.schema(diff.schema).parquet(str(output)).groupBy("file_date")
    return (
        by_day.pivot("change", [UNCHANGED, REVISED, REMOVED, ADDED]).count().fillna(0)
    )
