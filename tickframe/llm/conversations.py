"""Repair conversation structure by streaming over secondary-sorted rows.

A single shuffle partitions rows by conversation, and each task sorts them by turn. Window functions
flag faults. A forward pass then searches for minimum-cost edits, carrying state across batches.

The optimal edits are only known at the end of a conversation, and a very large one cannot be kept
in memory until then. The forward pass therefore emits bounded-size parts, with one byte of
backpointers per row. Spark's external sorter, which spills to disk if needed, returns the parts in
reverse order for the backward pass. Nothing else is written, so failed tasks are safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    get,
    greatest,
    lag,
    least,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickframe.llm.text import sanitize_text
from tickframe.llm.turn_edits import (
    ROLE_INITIALS,
    INITIAL_FRONTIER,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    EditSearch,
    apply_edits,
)

FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")

_MAX_LONG = 2**63 - 1
_CONTENT_SCHEMA = "conv_id string, part long, faults array<long>, roles array<string>, texts array<string>"
_SPILL_SCHEMA = f"{_CONTENT_SCHEMA}, kinds binary, pointers binary, end_state int"
_TRACEBACK_SCHEMA = f"{_CONTENT_SCHEMA}, cost long, audit string, picks array<struct<row int, role string>>"
_PICKS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_CONTINUED = -1


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Repair (`conv_id`, `turn`, `role`, `text`) rows, usually returning one row per conversation.

    A conversation exceeding `part_rows` or `part_chars` produces consecutive rows in one partition,
    ordered by `part`. Sum their counts and concatenate `audit` and `turns` for the full result.

    Each row counts as at most one of `blank` (only ASCII whitespace), `duplicate` (same role and
    text as an earlier row) or `truncated` (not ending in `.`, `!` or `?`). `gaps` counts missing
    turn numbers, capped at the maximum long value. `illegal` counts adjacent turns whose role
    initials are not su, ua or au.

    `audit` is the minimum-cost edit sequence that makes the role initials match `(s?(ua)+)?`, with
    ties broken by ASCII order. The edits are Keep, Rerole, Delete (required for blank and duplicate
    rows) and Insert (an empty turn). `cost` is their total cost.

    Rows are sorted by `turn`, nulls first, with ties broken by role and text. Null roles and texts
    are treated as empty, and rows with a null ID form one conversation. Repeated rows count as
    duplicates, and a turn's text is never split or truncated. Other columns are ignored, and empty
    input returns an empty result.
    """
    search = EditSearch(costs)
    run_forward_pass = partial(
        _forward_pass, search=search, part_rows=part_rows, part_chars=part_chars
    )
    edits_df = (
        _flag_faults(conversations)
        .mapInPandas(run_forward_pass, _SPILL_SCHEMA)
        .sortWithinPartitions("conv_id", desc("part"))
        .mapInArrow(partial(_backtrack, search=search), _TRACEBACK_SCHEMA)
    )

    def build_turn(turn_ref: Column) -> Column:
        role = coalesce(turn_ref.role, get("roles", turn_ref.row))
        text = coalesce(get("texts", turn_ref.row), lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return edits_df.select(
        col("conv_id").cast(conversations.schema["conv_id"].dataType),
        "part",
        *(col("faults")[i].alias(name) for i, name in enumerate(FAULT_TYPES)),
        "cost",
        "audit",
        transform("picks", build_turn).alias("turns"),
    ).sortWithinPartitions("conv_id", "part")


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output to its input format, renumbering turns from 0."""
    part_window = Window.partitionBy("conv_id").orderBy("part")
    repairs = repairs.withColumn(
        "first", F.sum(size("turns")).over(part_window) - size("turns")
    )
    exploded_df = repairs.select(
        "conv_id", "first", posexplode("turns").alias("place", "row")
    )
    return exploded_df.select(
        "conv_id", (col("first") + col("place")).alias("turn"), "row.*"
    )


def _flag_faults(conversations: DataFrame) -> DataFrame:
    """Sort rows and add `kind`, fault counts and `opens` (true for a conversation's first row).

    Duplicates are detected by a second sort in the same task to avoid an unbounded set of texts.
    """
    role = col("role")
    text = col("text")
    turn = col("turn").cast("decimal(20,0)")
    turns_df = conversations.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).repartition("conv_id")
    duplicate_window = Window.partitionBy("conv_id", role, text).orderBy("turn")
    turn_window = Window.partitionBy("conv_id").orderBy("turn", role, text, "copy")

    last_char = right(rtrim(text, lit(" \t\n\v\f\r")), lit(1))
    is_blank = col("last_sign") == ""
    is_duplicate = col("copy") > 1
    is_truncated = ~is_blank & ~is_duplicate & ~col("last_sign").isin(".", "!", "?")
    role_initial = left(role, lit(1))
    fault_code = (
        when(is_blank | is_duplicate, UNUSABLE)
        .when(is_truncated, TRUNCATED)
        .otherwise(0)
    )
    gap_size = greatest(turn - lag(turn).over(turn_window) - 1, lit(0))
    faults = {
        "gaps": least(gap_size, lit(_MAX_LONG)),
        "blank": is_blank,
        "duplicate": ~is_blank & is_duplicate,
        "truncated": is_truncated,
        "illegal": ~concat(lag(role_initial).over(turn_window), role_initial).isin(
            "su", "ua", "au"
        ),
    }
    return (
        turns_df.withColumns(
            {"copy": row_number().over(duplicate_window), "last_sign": last_char}
        )
        .withColumns(
            {name: zeroifnull(count.cast("long")) for name, count in faults.items()}
        )
        .withColumn("opens", lag("copy").over(turn_window).isNull())
        .sortWithinPartitions("conv_id", "turn", role, text, "copy")
        .select(
            col("conv_id").cast(
                "string"
            ),  # pandas converts longs with nulls to lossy doubles
            "opens",
            role,
            text,
            (array_position(lit(list(ROLE_INITIALS)), role_initial) + fault_code).alias(
                "kind"
            ),
            *FAULT_TYPES,
        )
    )


@dataclass
class _ConversationChunk:
    conv_id: str | None
    part: int = 0
    faults: list[int] = field(default_factory=lambda: [0] * len(FAULT_TYPES))
    roles: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    kinds: bytearray = field(default_factory=bytearray)
    pointers: bytearray = field(default_factory=bytearray)
    end_state: int = _CONTINUED


def _forward_pass(
    batches: Iterator[pd.DataFrame], search: EditSearch, part_rows: int, part_chars: int
) -> Iterator[pd.DataFrame]:
    """Run the forward edit search and yield conversation parts with backpointers.

    Only the search frontier and one incomplete part are retained between batches.
    """
    advance = lru_cache(1 << 16)(search.advance)
    chunk, frontier, n_chars = None, INITIAL_FRONTIER, 0
    for batch in batches:
        completed_chunks = []
        for conv_id, is_first, role, text, kind, *faults in batch.itertuples(
            index=False, name=None
        ):
            if is_first:
                if chunk:
                    chunk.end_state = search.best_end(frontier)
                    completed_chunks.append(chunk)
                chunk, frontier, n_chars = (
                    _ConversationChunk(conv_id),
                    INITIAL_FRONTIER,
                    0,
                )
            elif len(chunk.texts) >= part_rows or n_chars >= part_chars:
                completed_chunks.append(chunk)
                chunk, n_chars = _ConversationChunk(conv_id, chunk.part + 1), 0
            frontier, backpointers = advance(frontier, kind)
            chunk.kinds.append(kind)
            chunk.pointers.append(backpointers)
            chunk.roles.append(role)
            chunk.texts.append(text)
            n_chars += len(role) + len(text)
            if any(faults):
                chunk.faults = [
                    min(a + b, _MAX_LONG) for a, b in zip(chunk.faults, faults)
                ]
        if completed_chunks:
            yield pd.DataFrame(map(vars, completed_chunks))
    if chunk:
        chunk.end_state = search.best_end(frontier)
        yield pd.DataFrame([vars(chunk)])


def _backtrack(
    batches: Iterator[pa.RecordBatch], search: EditSearch
) -> Iterator[pa.RecordBatch]:
    """Follow backpointers through each conversation's parts, which arrive in reverse order."""
    state = None
    trace_cols = ["kinds", "pointers", "end_state"]
    for batch in batches:
        costs, audits, turn_refs = [], [], []
        for kinds, backpointers, end_state in zip(
            *(batch[name].to_pylist() for name in trace_cols)
        ):
            closing_cost, closing_edits = (
                (0, "") if end_state == _CONTINUED else search.ending(end_state)
            )
            exit_state = state if end_state == _CONTINUED else end_state
            state, cost, edits = search.trace(kinds, backpointers, exit_state)
            costs.append(cost + closing_cost)
            audits.append(edits + closing_edits)
            turn_refs.append(list(apply_edits(edits + closing_edits, kinds, state)))
        yield (
            batch.drop_columns(trace_cols)
            .append_column("cost", pa.array(costs, pa.int64()))
            .append_column("audit", pa.array(audits, pa.string()))
            .append_column("picks", pa.array(turn_refs, _PICKS_TYPE))
        )
