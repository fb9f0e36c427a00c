"""Consecutive row positions ordered by an integer key, computed with bitmaps instead of a sort.

Each group's keys are the set bits of a sparse bitmap that stores only non-empty 64-bit words. Tasks
build partial bitmaps, which are merged with a bitwise OR. A rank directory then stores the number
of rows before each word, and a row's position is that offset plus a popcount (Jacobson, 1989).

The directory is hierarchical, and no window partition holds more than 65,536 of its entries, so
groups can be of any size and their keys can be dense or sparse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from tickframe.workspace import materialize

_WORD_BITS = 6
_LEVEL_BITS = 16


def with_position(
    df: DataFrame, group: Column, key: str, *tiebreakers: str
) -> DataFrame:
    """Add a zero-based `position` within each `group`, ordered by the long `key`, nulls first.

    A bitmap cannot represent duplicate or null keys, so rows in the affected words fall back to a
    sort by the key and then by `tiebreakers`. `df` is read twice and should be checkpointed.
    """

    def shift_to_key(bits: int) -> Column:
        bit_offset = pmod(key, lit(1 << _WORD_BITS)).cast("int")
        return call_function("shiftleft", lit(bits).cast("long"), bit_offset)

    # Null struct fields compare as equal, which makes this join key null-safe.
    word_key = struct(group.alias("group"), shiftright(key, _WORD_BITS).alias("number"))
    keyed = df.withColumn("_word", word_key)
    words = materialize(
        keyed.groupBy("_word").agg(
            bit_or(shift_to_key(1)).alias("_bits"), count("*").alias("_size")
        )
    )
    needs_sort = ~bit_count("_bits").eqNullSafe(col("_size"))
    min_word, max_word, any_needs_sort = words.agg(
        F.min("_word.number"), F.max("_word.number"), bool_or(needs_sort)
    ).first()
    differing_bits = (
        ((min_word or 0) ^ (max_word or 0)) % (1 << 64 - _WORD_BITS)
    ).bit_length()

    joined = keyed.join(materialize(_with_prefix_sum(words, differing_bits)), "_word")
    rank = col("_before") + bit_count(
        col("_bits").bitwiseAND(bitwise_not(shift_to_key(-1)))
    )
    bitmap_ranked = joined.filter(~needs_sort).select(
        *df.columns, rank.alias("position")
    )
    if not any_needs_sort:
        return bitmap_ranked
    row_struct = struct(*df.columns, "_word", "_before").alias("_row")
    order_cols = (f"_row.{name}" for name in (key, *tiebreakers))
    sort_ranked = with_sorted_position(
        joined.filter(needs_sort).select(row_struct), col("_row._word"), *order_cols
    )
    columns = (f"_row.{name}" for name in df.columns)
    return bitmap_ranked.union(
        sort_ranked.select(*columns, col("_row._before") + col("position"))
    )


def with_sorted_position(df: DataFrame, group: Column, *order_cols: str) -> DataFrame:
    """Add `position` like `with_position`, ordered by any columns. Ties are broken arbitrarily.

    A range-partitioned sort assigns increasing IDs with gaps, and bitmap ranking removes the gaps.
    """
    # A unique row ID lets the sort split many equal rows across partitions, avoiding skew.
    with_row_ids = materialize(df).withColumn("_key", monotonically_increasing_id())
    keyed = with_row_ids.orderBy(*order_cols, "_key").withColumn(
        "_key", monotonically_increasing_id()
    )
    return with_position(materialize(keyed), group, "_key").drop("_key")


def _with_prefix_sum(entries: DataFrame, differing_bits: int) -> DataFrame:
    """Add `_before`, the exclusive prefix sum of `_size` per group, ordered by word number."""
    word_number = col("_word.number")
    is_top_level = differing_bits <= _LEVEL_BITS
    parent_number = lit(0) if is_top_level else shiftright(word_number, _LEVEL_BITS)
    entries = entries.withColumn(
        "_parent", struct("_word.group", parent_number.alias("number"))
    )
    parent_window = Window.partitionBy("_parent").orderBy(word_number)
    local_sums = entries.withColumn(
        "_before", F.sum("_size").over(parent_window) - col("_size")
    )
    if is_top_level:
        return local_sums.drop("_parent")
    parents = entries.groupBy(col("_parent").alias("_word")).agg(
        F.sum("_size").alias("_size")
    )
    offsets = _with_prefix_sum(materialize(parents), differing_bits - _LEVEL_BITS)
    offsets = offsets.select(
        col("_word").alias("_parent"), col("_before").alias("_offset")
    )
    return (
        local_sums.join(offsets, "_parent")
        .withColumn("_before", col("_before") + col("_offset"))
        .drop("_parent", "_offset")
    )
