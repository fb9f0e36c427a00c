"""Incremental processing of new and stale days, shared by all derived stores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickframe.plans.terms import Terms
from tickframe.sources.store import (
    DAY_PARTITION_COLUMNS,
    DailyTable,
    Store,
    replace_days,
)

log = logging.getLogger(__name__)

# Long backfills commit in batches of this many days. This limits the work lost to an interruption
# and keeps tables with one row per day or minute small enough to broadcast.
DAYS_PER_COMMIT = 250


def split_commit_batches(days: Sequence) -> list[Sequence]:
    """Split `days` into batches of at most `DAYS_PER_COMMIT`. Empty input gives one empty batch."""
    starts = range(0, max(len(days), 1), DAYS_PER_COMMIT)
    return [days[start : start + DAYS_PER_COMMIT] for start in starts]


def find_stale_days(
    store: Store, sources: Mapping[date, str], redo: Iterable[date] = ()
) -> list[date]:
    """Return the days in `sources` that are new, changed, missing from `store` or in `redo`."""
    recorded = store.sources
    forced = store.lost_days().union(redo)
    return sorted(
        day for day in sources if recorded.get(day) != sources[day] or day in forced
    )


def update_store(
    store: Store,
    source: DailyTable,
    transform: Callable[[DataFrame], Mapping[str, DataFrame]],
    *,
    settings: Sequence = (),
    terms: Terms | None = None,
    redo: Iterable[date] = (),
    rebuild: bool = False,
    partition_by: Sequence[str] = DAY_PARTITION_COLUMNS,
) -> Store:
    """Recompute the days from `find_stale_days` with `transform` and overwrite their partitions.

    Each day is marked finished in the same commit as its last write, even if it produced no rows.
    The log records its input version, the `settings` that `transform` depends on, and the `terms`
    of the contracts with ticks that day. A change to any of these makes the day stale. With
    `rebuild`, all days are recomputed and the entire store is overwritten in a single commit.
    """
    sources = {
        day: f"{version} {list(settings)}" for day, version in source.versions.items()
    }
    if terms:
        sources = _add_terms_digests(store, source, sources, terms)
    stale_days = sorted(sources) if rebuild else find_stale_days(store, sources, redo)
    log.info("%s: %d days to process", store.root, len(stale_days))
    if store.tables and not stale_days and not rebuild:
        return store
    for days in [stale_days] if rebuild else split_commit_batches(stale_days):
        tables = transform(source.on(days))
        changes = {
            name: replace_days(df, days, partition_by) for name, df in tables.items()
        }
        store.commit(
            changes, finished={day: sources[day] for day in days}, afresh=rebuild
        )
    return store


def _add_terms_digests(
    store: Store, ticks: DailyTable, sources: Mapping[date, str], terms: Terms
) -> dict[date, str]:
    """Append two digests to each day's source version: the terms it uses, and the full terms table.

    The full digest lets a nightly run avoid scanning history: symbols of past days are looked up
    only when the terms table has changed. Unaffected days get a metadata-only commit.
    """
    full_digest = terms.digest()
    recorded = {day: text.split(" | ") for day, text in store.sources.items()}
    days_to_check = {
        day
        for day in sources
        if recorded.get(day, [])[::2] != [sources[day], full_digest]
    }
    daily_digests = (
        terms.digests_by_day(ticks.on(days_to_check)) if days_to_check else {}
    )
    current = {
        day: [sources[day], daily_digests.get(day, ""), full_digest]
        for day in days_to_check
    }
    fingerprints = {
        day: " | ".join(current.get(day) or recorded[day]) for day in sources
    }
    if unchanged := [
        day for day in days_to_check if recorded.get(day, [])[:2] == current[day][:2]
    ]:
        store.commit({}, finished={day: fingerprints[day] for day in unchanged})
    return fingerprints
