"""End-to-end entry points that run each job on a folder of input tables.

Each job writes to a new directory in the shared workspace, then reads back and returns its main table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    substring_index,
    when,
    zeroifnull,
)

from tickframe.futures import jumps, microstructure
from tickframe.markets import BONDS, FUTURES, OPTIONS, Dataset
from tickframe.options.market import OptionMarket
from tickframe.plans import ingest, maintenance, schedule
from tickframe.quality.recovery import write_filled_ticks
from tickframe.quality.redelivery import tick_diff
from tickframe.sources.archive import restore_source
from tickframe.sources.store import Store, replace_all
from tickframe.sources.tables import read_table, read_tables, table_path
from tickframe.workspace import materialize_daily_lookup, new_temp_path

_TICK_COLUMNS = [
    "file_date",
    "seq",
    "local_time_ns",
    "local_time",
    "exchange_time",
    "symbol",
]
_BOOK_COLUMNS = ["bp0", "bz0", "ap0", "az0", "volume"]
LOADED_FUTURES_COLUMNS = [
    *_TICK_COLUMNS,
    *_BOOK_COLUMNS,
    "turnover",
    "last",
    "lastsize",
]
LOADED_OPTIONS_COLUMNS = [
    *_TICK_COLUMNS,
    "instrument_class",
    *_BOOK_COLUMNS,
    "last",
    "lastsize",
]

_NUM_APPENDS = 3


def pending_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's available days with their status: due, finished or ineligible."""
    return schedule.day_status(
        _read_finished_days(spark, folder),
        *(
            schedule.capture_days(_read_dump_files(spark, folder, d), d)
            for d in (FUTURES, OPTIONS, BONDS)
        ),
        schedule.stored_days(read_table(spark, folder, "futures_ticks"), "jump_report"),
        schedule.stored_days(
            read_table(spark, folder, "option_ticks"), "option_analytics"
        ),
    )


def quarantine_bad_days(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return the validation result for each dump."""
    files_df, lines_df = read_tables(spark, folder, "dump_files", "dump_lines")
    return ingest.validate_dumps(
        files_df, lines_df, new_temp_path(spark, "quarantine")
    ).read("dumps")


def ingest_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new days of futures data and return the stored ticks."""
    source = restore_source(spark, folder, FUTURES)
    output_path = new_temp_path(spark, "ticks")
    store = ingest.ingest_futures(
        spark, source, output_path, finished=_read_finished_days(spark, folder)
    )
    return store.read("ticks").select(*LOADED_FUTURES_COLUMNS)


def ingest_options(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new days of index futures, calls and puts and return the stored ticks."""
    return _ingest_options_market(spark, folder, "index")


def ingest_bond_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new days of bond futures data and return the stored ticks."""
    return _ingest_options_market(spark, folder, "bond")


def reload_futures_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite date partitions from redelivered and new dumps and return the stored futures ticks."""
    output_path = new_temp_path(spark, "ticks")
    ingest.import_ticks(read_table(spark, folder, "futures_ticks"), output_path)
    store = ingest.reload_futures(
        spark, restore_source(spark, folder, FUTURES), output_path
    )
    return (
        store.read("ticks")
        .select(*LOADED_FUTURES_COLUMNS, "origin")
        .drop("local_time_ns")
    )


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify ticks as added, removed, revised or unchanged by the redelivered and new dumps."""
    return tick_diff(
        read_table(spark, folder, "futures_ticks"), reload_futures_days(spark, folder)
    )


def fill_capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored futures ticks with capture gaps backfilled from the dumps."""
    source = restore_source(spark, folder, FUTURES)
    primary_path = table_path(folder, "futures_ticks")
    backup_store = ingest.reload_futures(spark, source, new_temp_path(spark, "ticks"))
    store = write_filled_ticks(
        spark, primary_path, backup_store.root, new_temp_path(spark, "filled")
    )
    return store.read("ticks")


def ingest_flat_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest futures flat files, repair receive timestamps and return the stored ticks."""
    metadata_path = new_temp_path(spark, "metadata")
    output_path = new_temp_path(spark, "ticks")
    source = restore_source(spark, folder, FUTURES, metadata_path)
    finished = _read_finished_days(spark, folder)
    store = ingest.ingest_futures(
        spark,
        source,
        output_path,
        finished=finished,
        metadata=metadata_path,
        repair_times=True,
    )
    return store.read("ticks").select(
        *LOADED_FUTURES_COLUMNS[:4], "shift_us", *LOADED_FUTURES_COLUMNS[4:]
    )


def compact_tick_store(spark: SparkSession, folder: str) -> DataFrame:
    """Append to, reload and compact a store, then return daily stats from a direct Parquet read."""
    ticks_df = read_table(spark, folder, "futures_ticks")
    output_path = new_temp_path(spark, "ticks")
    for bucket in range(_NUM_APPENDS):
        batch_df = ticks_df.filter(pmod(F.hash("seq"), lit(_NUM_APPENDS)) == bucket)
        ingest.import_ticks(batch_df, output_path, add=True)
    store = ingest.reload_futures(
        spark, restore_source(spark, folder, FUTURES), output_path
    )

    def count_files_per_day(alias: str) -> DataFrame:
        day = (
            substring_index("folder", "file_date=", -1).cast("date").alias("file_date")
        )
        counts_df = (
            maintenance.data_file_stats(store, "ticks")
            .groupBy(day)
            .agg(F.sum("files").alias(alias))
        )
        return materialize_daily_lookup(counts_df)

    files_before_df = count_files_per_day("files_before")
    store = maintenance.maintain_store(spark, store.root)
    compacted_df = spark.read.schema(store.read("ticks").schema).parquet(
        store.folder / "ticks"
    )
    stats_df = compacted_df.groupBy("file_date").agg(
        count("*").alias("ticks"),
        count_distinct("symbol").alias("symbols"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        zeroifnull(F.sum("lastsize")).alias("lots"),
    )
    return stats_df.join(files_before_df, "file_date").join(
        count_files_per_day("files_after"), "file_date"
    )


def _with_backfill_action(
    counts_df: DataFrame, ticks: Store, stored_days: list[date]
) -> DataFrame:
    """Label each day with its backfill action. Only days loaded from a dump appear in `ticks.sources`."""
    day = col("file_date")
    is_reloaded = day.isin(list(ticks.sources))
    action = (
        when(is_reloaded & day.isin(stored_days), "replaced")
        .when(is_reloaded, "added")
        .when(day.isin(stored_days[:1]), "redone")
        .otherwise("kept")
    )
    return counts_df.select(day, action.alias("action"), *counts_df.columns[1:])


def _read_dump_files(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    return read_table(spark, folder, "dump_files").filter(
        col("market") == dataset.market
    )


def _read_finished_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "finished_days")


def _ingest_options_market(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    store = ingest.ingest_options(
        spark,
        restore_source(spark, folder, OPTIONS),
        new_temp_path(spark, "ticks"),
        read_table(spark, folder, "instruments"),
        mode,
        finished=_read_finished_days(spark, folder),
    )
    return store.read("ticks").select(*LOADED_OPTIONS_COLUMNS)


def _run_futures_job(
    job: Callable[..., Store], spark: SparkSession, folder: str
) -> Store:
    ticks_path = table_path(folder, "futures_ticks")
    specs_df = read_table(spark, folder, "contract_specs")
    return job(spark, ticks_path, new_temp_path(spark, "futures"), specs_df)


def _extract_band(
    job: Callable[..., Store], spark: SparkSession, folder: str, lo: float, hi: float
) -> DataFrame:
    """Write the enriched `front` table, the extract job's only input, then extract the band."""
    enriched_store = Store(spark, new_temp_path(spark, "option-analytics"))
    enriched_store.commit(
        {"front": replace_all(OptionMarket.read(spark, folder).enriched)}
    )
    return job(spark, enriched_store.root, new_temp_path(spark, "bands"), lo, hi).read(
        "ticks"
    )
