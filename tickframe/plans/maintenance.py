"""Store compaction and cleanup, so that readers that bypass the commit log see only current rows.

Run only while no other job is using the store. Nothing is deleted: superseded directories are moved
to the sibling directory `<store>.retired`, where your own retention policy applies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, regexp_extract

from tickframe.sources.files import HadoopFolder
from tickframe.sources.store import Store, day_of
from tickframe.sources.tables import from_rows

TARGET_FILE_BYTES = 256 << 20


def maintain_store(
    spark: SparkSession, store: str, file_bytes: int = TARGET_FILE_BYTES
) -> Store:
    """Compact each day's small files to about `file_bytes` each and archive superseded data.

    Days that need no compaction are skipped. Compacted files are committed before the old ones are
    moved, so an interrupted run loses no rows and the next run completes the work. Downstream
    stages do not see compacted days as changed.
    """
    target_store = Store(spark, store)
    if not target_store.tables:
        raise FileNotFoundError(f"there is no store at {store}")
    for table in target_store.tables:
        _compact_small_files(target_store, table, file_bytes)
    retired_dir = HadoopFolder(spark, f"{target_store.root}.retired")
    for path in target_store.unused():
        # Use a unique name per path, since partitions of one write may be moved at different times.
        table, _, part = path.removeprefix(f"{target_store.root}/").partition("/")
        retired_dir.move_in(path, f"{table}/{part.replace('/', ',')}")
    return target_store


def data_file_stats(store: Store, table: str) -> DataFrame:
    """Return the file count and total bytes per table directory, including superseded ones."""
    listing = store.spark.read.load(
        store.folder / table,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    folder = regexp_extract("path", r".*/(write=.*)/[^/]+$", 1).alias("folder")
    return listing.groupBy(folder).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _compact_small_files(store: Store, table: str, file_bytes: int) -> None:
    targets = _target_file_counts(store, table, file_bytes)

    def repartition(df: DataFrame) -> DataFrame:
        id_ranges = zip(
            targets, accumulate(targets.values(), initial=0), targets.values()
        )
        id_ranges = from_rows(
            store.spark, id_ranges, "file_date date, _first int, _files int"
        )
        hash_columns = (
            df[f"`{name}`"] for name, dtype in df.dtypes if "map<" not in dtype
        )
        partition_id = col("_first") + pmod(F.hash(*hash_columns), col("_files"))
        joined = df.join(
            broadcast(id_ranges), "file_date"
        )  # small lookup: one row per day
        return joined.repartitionById(sum(targets.values()), partition_id).drop(
            "_first", "_files"
        )

    store.rewrite(
        table,
        (part for part in store.parts(table) if day_of(part) in targets),
        repartition,
    )
    if any(num_files > 1 for num_files in targets.values()):
        _compact_small_files(
            store, table, file_bytes
        )  # recheck: compaction reduces total size


def _target_file_counts(store: Store, table: str, file_bytes: int) -> dict[date, int]:
    """Return the target files per partition for days where a partition has at least twice that."""
    live_parts = set(store.parts(table))
    partition_stats = defaultdict(list)
    for folder, num_files, size in data_file_stats(
        store, table
    ).collect():  # bounded by log size
        segments = folder.split("/")
        if any("/".join(segments[:depth]) in live_parts for depth in (2, 3)):
            partition_stats["/".join(segments[1:])].append((num_files, size))
    actual, targets = Counter(), Counter()
    for folder, write_stats in partition_stats.items():
        day, (num_files, size) = day_of(folder), map(sum, zip(*write_stats))
        actual[day], targets[day] = max(actual[day], num_files), max(
            targets[day], -(-size // file_bytes)
        )
    return {
        day: num_files
        for day, num_files in targets.items()
        if actual[day] >= 2 * num_files
    }
