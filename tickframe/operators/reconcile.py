"""A row-level diff of two versions of a table that accounts for duplicate rows.

`exceptAll` and `intersectAll` would shuffle both versions in full, and could not match old rows to
their revisions. Instead, both versions are first reduced to one order-independent checksum per
bucket. Rows in matching buckets are emitted straight from the scan, and only the rest are shuffled
and paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    equal_null,
    first,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tickframe.functions.columns import ColumnLike
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import position, scan
from tickframe.workspace import broadcast_if_small, materialize

UNCHANGED = "unchanged"
REVISED = "revised"
REMOVED = "removed"
ADDED = "added"

# The hash comes first because Spark reuses a partitioning only on keys that contain no doubles.
_JOIN_KEYS = ["hash", "key"]


def reconcile(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    bucket: Sequence[ColumnLike],
    order: str = "seq",
) -> DataFrame:
    """Return `change`, `old`, `new` and `changed_columns` for each matched pair or unmatched row.

    A row's content is all columns of `old` except the numeric `order`, which is unique per `key`.
    Rows with equal content are paired in that order as `unchanged`, then the rest within each key
    as `revised`. Unmatched rows are `removed` or `added`. Comparisons are null-safe.

    The `old` and `new` columns are structs of a row's `content` and its `order` value, `place`.
    `bucket` must be a function of the key, and only affects performance: changes should fall into
    few buckets. Any number of rows may have the same key or content.
    """
    content_cols = [name for name in old.columns if name != order]
    old_rows, new_rows = (
        df.select(
            struct(*bucket).alias("bucket"),
            xxhash64(*key).alias("hash"),
            struct(*key).alias("key"),
            struct(*content_cols).alias("content"),
            col(order).alias("place"),
            lit(is_new).alias("is_new"),
        )
        for df, is_new in ((old, False), (new.to(old.schema.toNullable()), True))
    )
    all_rows = old_rows.union(new_rows)
    mismatched, group_stats = _find_mismatched_buckets(all_rows)
    unchanged = old_rows.join(mismatched, "bucket", "left_anti").select(
        _row_struct(), _row_struct()
    )

    content_pairs = materialize(
        _pair_by_occurrence(
            all_rows.join(mismatched, "bucket", "left_semi"), group_stats, "content"
        )
    )
    is_matched = col("old").isNotNull() & col("new").isNotNull()
    non_null_side = coalesce("old", "new")
    unmatched = content_pairs.filter(~is_matched).select(
        *_JOIN_KEYS,
        *(non_null_side[name].alias(name) for name in ("content", "place")),
        col("old").isNull().alias("is_new"),
    )
    pairs = (
        content_pairs.filter(is_matched)
        .union(_pair_by_occurrence(unmatched, group_stats))
        .select("old", "new")
    )

    def name_if_changed(name: str) -> Column:
        values = (col(side)["content"][name] for side in ("old", "new"))
        return when(is_matched & ~equal_null(*values), name)

    change_type = (
        when(col("old").isNull(), ADDED)
        .when(col("new").isNull(), REMOVED)
        .when(size("changed_columns") > 0, REVISED)
        .otherwise(UNCHANGED)
    )
    return (
        pairs.union(unchanged)
        .withColumn(
            "changed_columns",
            array_compact(array(*map(name_if_changed, sorted(content_cols)))),
        )
        .select(change_type.alias("change"), "*")
    )


def _find_mismatched_buckets(df: DataFrame) -> tuple[DataFrame, GroupStats]:
    """Return the buckets whose checksums differ, and an upper bound on their rows per key.

    The 64-bit hashes of new rows are added and those of old rows subtracted, in 32-bit halves to
    avoid overflow. Spark's hash skips nulls, so each column's null flag is hashed too.
    """
    null_flags = (
        col("content")[name].isNull() for name in df.schema["content"].dataType.names
    )
    digest = col("digest")
    sign = when(col("is_new"), 1).otherwise(-1)
    halves = {
        "high": shiftright(digest, 32),
        "low": shiftright(shiftleft(digest, 32), 32),
    }
    checksum_diffs = (F.sum(sign * half).alias(name) for name, half in halves.items())
    mismatched = materialize(
        df.withColumn("digest", xxhash64("place", "content", *null_flags))
        .groupBy("bucket")
        .agg(count("*").alias("rows"), *checksum_diffs)
        .filter("high != 0 OR low != 0")
    )
    num_buckets, max_rows, total_rows = mismatched.agg(
        count("*"), F.max("rows"), F.sum("rows")
    ).first()
    group_stats = GroupStats.of_size(
        df.sparkSession, ["hash"], max_rows or 0, total_rows or 0
    )
    return broadcast_if_small(mismatched.select("bucket"), num_buckets), group_stats


def _pair_by_occurrence(
    df: DataFrame, group_stats: GroupStats, *extra_keys: str
) -> DataFrame:
    """Pair the n-th old row with the n-th new row that has the same key and `extra_keys`."""
    match_keys = [*_JOIN_KEYS, *extra_keys]
    partitioned = group_stats.share(group_stats.gather(df.drop("bucket")))
    ordered = scan(
        partitioned,
        [*match_keys, "is_new"],
        ["place"],
        group_stats,
        gathered=not group_stats.large,
    )
    numbered = ordered.running(copy=position())
    sides = (
        first(when(col("is_new") == is_new, _row_struct()), ignorenulls=True).alias(
            side
        )
        for side, is_new in (("old", False), ("new", True))
    )
    return (
        numbered.rows.groupBy(*match_keys, "copy")
        .agg(*sides)
        .select(*_JOIN_KEYS, "old", "new")
    )


def _row_struct() -> Column:
    return struct("content", "place")
