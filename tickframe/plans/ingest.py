"""Ingestion of captures into tick stores.

Each day is loaded into the `ticks` table atomically. A single invalid line rejects the day: the
reason is recorded in `rejected`, the invalid lines in `bad_lines`, and the next run retries it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickframe.functions.clock import to_market_time, to_epoch_nanos
from tickframe.markets import BONDS, FUTURES, OPTIONS, Dataset
from tickframe.operators.blocks import plan_blocks
from tickframe.operators.scan import position, scan
from tickframe.plans.stages import find_stale_days, split_commit_batches
from tickframe.quality.audit import with_repaired_time
from tickframe.sources.captures import Capture, Dumps, list_captures, read_dumps
from tickframe.sources.dumps import (
    has_text,
    line_counts,
    parse_ticks,
    with_dump_status,
    with_validation_error,
    with_header_layout,
)
from tickframe.sources.store import (
    TableChange,
    Store,
    append,
    replace_all,
    replace_days,
)
from tickframe.sources.tables import distinct_days, from_rows
from tickframe.workspace import scratch_folder

log = logging.getLogger(__name__)

OPTION_MODES = {"index": OPTIONS, "bond": BONDS}


def ingest_futures(
    spark: SparkSession,
    source: str,
    output: str,
    first_date: date | None = None,
    finished: DataFrame | None = None,
    *,
    metadata: str | None = None,
    **options,
) -> Store:
    """Incrementally load commodity futures days from `source` into the store `<output>/futures`.

    `finished` (`dataset`, `file_date`) lists days to skip in addition to those in the store's log.
    `metadata` is the path to the daily marker files, if not `source`. See `ingest` for `options`.
    """
    dataset = FUTURES.starting(first_date)
    captures = list_captures(spark, source, None, metadata)
    return ingest(
        tick_store(spark, output, dataset), dataset, captures, None, finished, **options
    )


def ingest_options(
    spark: SparkSession,
    source: str,
    output: str,
    instruments: DataFrame,
    mode: Literal["index", "bond"] = "index",
    first_date: date | None = None,
    finished: DataFrame | None = None,
    **options,
) -> Store:
    """Incrementally load options-market days from `source`.

    Index futures, calls and puts go to `<output>/options`; in bond mode, bond futures go to
    `<output>/bonds`. The two stores keep separate logs. See `ingest` for `options`.
    """
    dataset = OPTION_MODES[mode].starting(first_date)
    store = tick_store(spark, output, dataset)
    return ingest(
        store, dataset, list_captures(spark, source), instruments, finished, **options
    )


def reload_futures(
    spark: SparkSession, source: str, output: str, first_date: date | None = None
) -> Store:
    """Reload every eligible day from `source`, overwriting its data in `<output>/futures`.

    If a day's new dump is rejected, its existing rows are retained.
    """
    return ingest_futures(spark, source, output, first_date, reload="all")


def import_ticks(
    ticks: DataFrame,
    output: str,
    dataset: Dataset = FUTURES,
    instruments: DataFrame | None = None,
    *,
    add: bool = False,
) -> Store:
    """Copy an existing typed tick table into a tick store, setting `origin` to "store".

    Days present in `ticks` are overwritten, or appended to if `add` is true.
    """
    df = _filter_instrument_classes(ticks, dataset, instruments).withColumns(
        {
            "local_time_ns": to_epoch_nanos("local_time"),
            "market_time": to_market_time("local_time", dataset.zone),
            "exchange_time_raw": lit(None).cast("string"),
            "extras": lit(None).cast("map<string,string>"),
            "shift_us": lit(0).cast("bigint"),
            "origin": lit("store"),
        }
    )
    df = plan_blocks(ticks, ["file_date"], ["seq"]).arrange(df, "seq")
    days = distinct_days(ticks)
    store = tick_store(ticks.sparkSession, output, dataset)
    return store.commit(
        {"ticks": append(df) if add else replace_days(df, days)}, finished=days
    )


def validate_dumps(files: DataFrame, lines: DataFrame, output: str) -> Store:
    """Validate archived dumps supplied in the `dump_files` and `dump_lines` schemas.

    Writes each dump's status to `dumps` and each invalid line, with its position and reason, to
    `bad_lines`, so that it can be fixed and redelivered.
    """
    layouts = with_header_layout(files).select("file_id", "layout")
    is_invalid = col("fault").isNotNull()
    validated = with_validation_error(
        lines.filter(has_text()).join(layouts, "file_id")
    ).select(
        "file_id",
        "line_id",
        "fault",
        when(is_invalid, col("line_text")).alias("line_text"),
    )
    validated = scan(validated, ["file_id"], ["line_id"]).running(seq=position()).rows
    report = with_dump_status(
        files, validated.groupBy("file_id").agg(*line_counts("seq"))
    ).select(
        "market", "folder", "status", "line_count", "bad_line_count", "first_bad_line"
    )
    bad_lines = _bad_lines(validated.join(files, "file_id"), "market", "folder")
    return Store(files.sparkSession, output).commit(
        {"dumps": replace_all(report, ()), "bad_lines": replace_all(bad_lines, ())}
    )


def tick_store(spark: SparkSession, output: str, dataset: Dataset) -> Store:
    return Store(spark, f"{output}/{dataset.name}")


def ingest(
    store: Store,
    dataset: Dataset,
    captures: Sequence[Capture],
    instruments: DataFrame | None = None,
    finished: DataFrame | None = None,
    *,
    reload: Literal["none", "changed", "all"] = "none",
    repair_times: bool = False,
) -> Store:
    """Load eligible `captures` missing from the store, and warn about undated capture folders.

    `reload` also overwrites stored days: those whose dump has `changed` since it was loaded, or
    `all` that were not loaded from the current dump. `repair_times` makes `local_time` strictly
    increasing within each day; `shift_us` records the adjustment and `local_time_ns` stays raw.
    """
    eligible = _eligible_captures(captures, dataset, finished)
    signatures = {
        day: f"{capture.signature} {repair_times}" for day, capture in eligible.items()
    }
    loaded_days = store.finished_days - store.lost_days()
    skip_days = {
        "none": loaded_days,
        "changed": loaded_days.difference(store.sources),
        "all": set(),
    }[reload]
    pending_days = [
        day for day in find_stale_days(store, signatures) if day not in skip_days
    ]
    if pending_days or not store.tables:
        for batch in split_commit_batches(pending_days):
            with scratch_folder(store.spark, "dump-text") as scratch:
                dumps = read_dumps(
                    store.spark, [eligible[day] for day in batch], scratch
                )
                changes, accepted = _build_changes(
                    dumps, dataset, instruments, repair_times
                )
                store.commit(
                    changes, finished={day: signatures[day] for day in accepted}
                )
    return store


def _eligible_captures(
    captures: Sequence[Capture], dataset: Dataset, finished: DataFrame | None
) -> dict[date, Capture]:
    if undated := [capture.folder for capture in captures if not capture.day]:
        log.warning(
            "%s: not named by a day, so not loaded: %s",
            dataset.name,
            ", ".join(undated),
        )
    matches_dataset = col("dataset") == dataset.name
    finished_days = (
        set()
        if finished is None
        else set(distinct_days(finished.filter(matches_dataset)))
    )
    return {
        capture.day: capture
        for capture in captures
        if capture.day
        and capture.day >= dataset.first_date
        and capture.day not in finished_days
        if capture.has_metadata or not dataset.needs_metadata
    }


def _build_changes(
    dumps: Dumps, dataset: Dataset, instruments: DataFrame | None, repair_times: bool
) -> tuple[dict[str, TableChange], list[date]]:
    """Return the table changes and the accepted days for a batch of dumps."""
    report_rows = dumps.report.collect()  # one row per day in the commit batch
    accepted = [row.file_date for row in report_rows if row.reason == "ok"]
    rejected = {row.file_date: row for row in report_rows if row.reason != "ok"}
    for row in rejected.values():
        log.warning("%s: rejected %s (%s)", dataset.name, row.file_date, row.reason)

    ticks = _filter_instrument_classes(
        parse_ticks(dumps.lines_of(accepted), dataset.zone), dataset, instruments
    )
    ticks = ticks.withColumns(
        {"shift_us": lit(0).cast("bigint"), "origin": lit("dump")}
    )
    if repair_times:
        repaired = col("repaired_time")
        time_cols = {
            "local_time": repaired,
            "market_time": to_market_time(repaired, dataset.zone),
        }
        ticks = (
            with_repaired_time(ticks, ["file_date"])
            .withColumns(time_cols)
            .drop("repaired_time")
        )
    report = from_rows(ticks.sparkSession, rejected.values(), dumps.report.schema)
    attempted_days = [*accepted, *rejected]
    bad_lines = _bad_lines(with_validation_error(dumps.lines_of(rejected)), "file_date")
    changes = {
        "ticks": replace_days(ticks, accepted),
        "rejected": replace_days(report, attempted_days),
        "bad_lines": replace_days(bad_lines, attempted_days),
    }
    return changes, accepted


def _filter_instrument_classes(
    ticks: DataFrame, dataset: Dataset, instruments: DataFrame | None
) -> DataFrame:
    """If the dataset specifies instrument classes, filter to them and add `instrument_class`."""
    if not dataset.instrument_classes:
        return ticks
    if instruments is None:
        raise ValueError(f"the dataset {dataset.name!r} needs a table of instruments")
    selected = instruments.filter(
        col("instrument_class").isin(*dataset.instrument_classes)
    )
    return ticks.join(selected, "symbol").select(*ticks.columns, "instrument_class")


def _bad_lines(validated: DataFrame, *key_cols: str) -> DataFrame:
    return validated.filter(col("fault").isNotNull()).select(
        *key_cols,
        col("seq").alias("position"),
        col("fault").alias("reason"),
        "line_text",
    )
