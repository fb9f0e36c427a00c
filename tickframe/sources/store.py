"""Output stores: date-partitioned Parquet tables with a commit log.

    <root>/<table>/write=<id>/file_date=<day>/part-*.parquet
    <root>/_log/<number>.json

A job writes its tables to new `write=` folders, then appends a manifest to the log listing the
active folders (parts) and the finished days. Readers use the latest manifest, so a job that fails
midway has no visible effect and commits are atomic across tables.

The manifest also records which write last changed each day of each table, and the source version
of each finished day. Downstream jobs compare the two to find their stale days.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickframe.sources.files import HadoopFolder
from tickframe.sources.tables import distinct_days, from_rows

DAY_PARTITION_COLUMNS = ("file_date",)
# Streaming tables subpartition days into numbered time spans to limit the data each batch touches.
SPAN_PARTITION_COLUMNS = ("file_date", "span")

# A whole day, or one span of a day.
Period = date | tuple[date, int]

_LOG_FOLDER = "_log"
_WRITE_PREFIX = "write="
_BATCH_MARKER = "-batch"
_EMPTY_MANIFEST = {
    "number": 0,
    "tables": {},
    "finished": [],
    "sources": {},
    "batch": -1,
}
# Prices and timestamps have high cardinality and only repeat in nearby rows. The compression codec
# handles those repeats far more cheaply than Parquet dictionary encoding.
_NO_DICTIONARY_TYPES = {"double", "bigint", "timestamp", "timestamp_ntz"}


@dataclass(frozen=True)
class TableChange:
    """New rows for a table and the stored periods they overwrite; None overwrites the table."""

    rows: DataFrame
    replaces: frozenset[Period] | None
    partition_by: Sequence[str] = DAY_PARTITION_COLUMNS


def append(
    df: DataFrame, partition_by: Sequence[str] = DAY_PARTITION_COLUMNS
) -> TableChange:
    """Build a change that appends rows to their partitions."""
    return TableChange(df, frozenset(), partition_by)


def replace_days(
    df: DataFrame,
    periods: Iterable[Period],
    partition_by: Sequence[str] = DAY_PARTITION_COLUMNS,
) -> TableChange:
    """Build a change that overwrites the given days or spans, clearing any with no new rows."""
    return TableChange(df, frozenset(periods), partition_by)


def replace_all(
    df: DataFrame, partition_by: Sequence[str] = DAY_PARTITION_COLUMNS
) -> TableChange:
    """Build a change that overwrites the entire table."""
    return TableChange(df, None, partition_by)


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str] = DAY_PARTITION_COLUMNS
) -> DataFrame:
    """Rebalance by partition to avoid small files; large partitions still use multiple tasks."""
    return df.hint("rebalance", *partition_by)


class Store:
    """A job's output tables under `root`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self.root = self.folder.path
        self._entry = _EMPTY_MANIFEST
        if log_files := self.folder.names(_LOG_FOLDER):
            self._entry = _EMPTY_MANIFEST | json.loads(
                self.folder.read_text(f"{_LOG_FOLDER}/{log_files[-1]}")
            )

    @property
    def tables(self) -> list[str]:
        return sorted(self._entry["tables"])

    @property
    def finished_days(self) -> set[date]:
        return set(map(date.fromisoformat, self._entry["finished"]))

    @property
    def sources(self) -> dict[date, str]:
        """The source version of each finished day, if its job recorded one."""
        return _parse_date_keys(self._entry["sources"])

    @property
    def commits(self) -> int:
        return self._entry["number"]

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._entry["batch"]

    def days(self, table: str) -> list[date]:
        """Return the days for which `table` has rows."""
        return sorted({day for day in map(day_of, self.parts(table)) if day})

    def versions(self, table: str) -> dict[date, str]:
        """Map each stored or finished day to a version that changes whenever its rows do."""
        default_versions = dict.fromkeys([*self.finished_days, *self.days(table)], "")
        return default_versions | _parse_date_keys(
            self._table(table).get("versions", {})
        )

    def parts(self, table: str) -> list[str]:
        """Return the active data folders, relative to the table root."""
        return self._table(table).get("parts", [])

    def lost_days(self) -> set[date]:
        """Return the days with a committed folder that is missing from storage."""
        missing_days = set()
        for table in self.tables:
            existing_parts = self.folder.matching(
                table, _part_pattern("*", self._layout(table))
            )
            missing_days.update(
                map(day_of, set(self.parts(table)).difference(existing_parts))
            )
        return missing_days - {None}

    def read(self, table: str, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the committed rows of `table`, optionally limited to the given days or spans."""
        if table not in self._entry["tables"]:
            raise FileNotFoundError(
                f"no table {table!r} has been committed to {self.root}"
            )
        parts = self.parts(table)
        if periods is not None:
            requested_periods = frozenset(periods)
            parts = [part for part in parts if _is_in_periods(part, requested_periods)]
        return self._read_parts(table, parts)

    def spans(self, table: str) -> set[tuple[date, int]]:
        """Return the non-empty spans of a span-partitioned table."""
        return set(map(_period_of, self.parts(table)))

    def commit(
        self,
        changes: Mapping[str, TableChange],
        *,
        finished: Iterable[date] | Mapping[date, str | None] = (),
        batch: int | None = None,
        afresh: bool = False,
    ) -> Store:
        """Write the tables concurrently, then atomically publish them and the `finished` days.

        If `finished` is a mapping, its values are recorded as the days' `sources`. With `afresh`,
        the commit starts from an empty manifest, superseding all existing data in the store.
        """
        batch = self.last_batch if batch is None else batch
        base_manifest = _EMPTY_MANIFEST if afresh else self._entry
        write_id = self._next_write_id(batch)

        @inheritable_thread_target(self.spark)
        def write_table(table: str) -> dict:
            change = changes[table]
            old_metadata = (
                {}
                if change.replaces is None
                else base_manifest["tables"].get(table, {})
            )
            retained_parts = [
                part
                for part in old_metadata.get("parts", [])
                if not _is_in_periods(part, change.replaces)
            ]
            parts = retained_parts + self._write(
                table, write_id, change.rows, change.partition_by
            )
            changed_days = set(
                map(
                    day_of,
                    set(parts).symmetric_difference(old_metadata.get("parts", [])),
                )
            )
            versions = {str(day): write_id for day in changed_days if day}
            return {
                "schema": change.rows.schema.jsonValue(),
                "layout": list(change.partition_by),
                "parts": parts,
                "versions": old_metadata.get("versions", {}) | versions,
            }

        with ThreadPoolExecutor() as pool:
            updated_tables = dict(zip(changes, pool.map(write_table, changes)))
        finished = (
            finished if isinstance(finished, Mapping) else dict.fromkeys(finished)
        )
        sources = base_manifest["sources"] | {
            str(day): source for day, source in finished.items()
        }
        return self._publish(
            tables=base_manifest["tables"] | updated_tables,
            finished=sorted({*base_manifest["finished"], *map(str, finished)}),
            sources={
                day: source for day, source in sources.items() if source is not None
            },
            batch=batch,
        )

    def rewrite(
        self,
        table: str,
        parts: Iterable[str],
        repartition: Callable[[DataFrame], DataFrame],
    ) -> Store:
        """Rewrite the given parts using `repartition`, leaving their days' versions unchanged."""
        old_parts = set(parts)
        if not old_parts:
            return self
        df = repartition(self._read_parts(table, sorted(old_parts)))
        new_parts = self._write(
            table, self._next_write_id(self.last_batch), df, self._layout(table)
        )
        metadata_update = {
            "parts": [part for part in self.parts(table) if part not in old_parts]
            + new_parts
        }
        return self._publish(
            tables=self._entry["tables"] | {table: self._table(table) | metadata_update}
        )

    def compact(self, table: str, since_batch: int = -1) -> Store:
        """Merge the parts appended to each period from micro-batch `since_batch` onward."""
        recent_parts = [
            part for part in self.parts(table) if _parse_batch_id(part) >= since_batch
        ]
        part_counts = Counter(map(_period_of, recent_parts))
        parts_to_compact = (
            part for part in recent_parts if part_counts[_period_of(part)] > 1
        )
        return self.rewrite(
            table,
            parts_to_compact,
            lambda df: cluster_for_write(df, self._layout(table)),
        )

    def unused(self) -> list[str]:
        """List superseded or uncommitted folders. Only call this while no job is writing."""
        unused_paths = []
        for table in self.folder.names():
            active_parts = set(self.parts(table))
            for write_id in self.folder.names(table):
                if write_id.startswith(_WRITE_PREFIX):
                    written_parts = self.folder.matching(
                        table, _part_pattern(write_id, self._layout(table))
                    )
                    unused_parts = (
                        [write_id]
                        if active_parts.isdisjoint(written_parts)
                        else sorted(set(written_parts) - active_parts)
                    )
                    unused_paths += [
                        self.folder / f"{table}/{part}" for part in unused_parts
                    ]
        return unused_paths

    def _table(self, table: str) -> dict:
        return self._entry["tables"].get(table, {})

    def _layout(self, table: str) -> Sequence[str]:
        is_day_partitioned = all(map(day_of, self.parts(table)[:1]))
        return self._table(table).get(
            "layout", DAY_PARTITION_COLUMNS if is_day_partitioned else ()
        )

    def _next_write_id(self, batch: int) -> str:
        write_id = f"{_WRITE_PREFIX}{self.commits + 1:06d}-{uuid.uuid4().hex[:8]}"
        return f"{write_id}{_BATCH_MARKER}{batch}" if batch >= 0 else write_id

    def _read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._table(table)["schema"])
        if not parts:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder / table)
        df = reader.parquet(*(self.folder / f"{table}/{part}" for part in parts))
        return df.selectExpr(*(_quote_identifier(name) for name in schema.names))

    def _write(
        self, table: str, write_id: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        path = self.folder / f"{table}/{write_id}"
        no_dictionary_cols = (
            name for name, dtype in df.dtypes if dtype in _NO_DICTIONARY_TYPES
        )
        write_options = {
            f"parquet.enable.dictionary#{name}": False for name in no_dictionary_cols
        }
        df.write.options(**write_options).parquet(
            path, partitionBy=list(partition_by), compression="zstd"
        )
        return self.folder.matching(table, _part_pattern(write_id, partition_by))

    def _publish(self, **updates) -> Store:
        manifest = self._entry | updates | {"number": self.commits + 1}
        self.folder.create_text(
            f"{_LOG_FOLDER}/{manifest['number']:012d}.json", json.dumps(manifest)
        )
        self._entry = manifest
        return self


@dataclass(frozen=True)
class DailyTable:
    """A job's input: a store table, or any plain Parquet table with a `file_date` column.

    `versions` maps each day to its version. Only stores track changes, so the versions of a plain
    Parquet table are constant.
    """

    rows: DataFrame
    versions: Mapping[date, str]

    @classmethod
    def open(cls, spark: SparkSession, path: str, table: str) -> DailyTable:
        """Open `table` in the store at `path`, falling back to reading `path` as plain Parquet."""
        store = Store(spark, path)
        if store.tables:
            return cls(store.read(table), store.versions(table))
        df = spark.read.parquet(str(path))
        return cls(df, dict.fromkeys(distinct_days(df), ""))

    def on(self, days: Iterable[date]) -> DataFrame:
        """Return the rows for the given days."""
        days = frozenset(days)
        if days.issuperset(self.versions):
            return self.rows
        return self.rows.filter(col("file_date").isin(sorted(days)))


def day_of(path: str) -> date | None:
    """Parse the `file_date` partition value from a path, or return None if it has none."""
    day = _partition_value(path, "file_date")
    return date.fromisoformat(day) if day else None


def _period_of(part: str) -> Period | None:
    span = _partition_value(part, "span")
    return (day_of(part), int(span)) if span else day_of(part)


def _is_in_periods(part: str, periods: frozenset[Period]) -> bool:
    return day_of(part) in periods or _period_of(part) in periods


def _parse_batch_id(part: str) -> int:
    return int(_partition_value(part, "write").partition(_BATCH_MARKER)[2] or -1)


def _partition_value(path: str, column: str) -> str:
    return f"/{path}".partition(f"/{column}=")[2].partition("/")[0]


def _part_pattern(write_id: str, partition_by: Sequence[str]) -> str:
    """Build the glob for a write's parts: its span or day partitions, or else the write folder."""
    segments = [
        f"{column}=*"
        for column, period_col in zip(partition_by, SPAN_PARTITION_COLUMNS)
        if column == period_col
    ]
    return "/".join([write_id, *segments])


def _parse_date_keys(values_by_day: Mapping[str, str]) -> dict[date, str]:
    return {date.fromisoformat(day): value for day, value in values_by_day.items()}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
