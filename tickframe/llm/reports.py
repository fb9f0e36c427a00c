"""Summarize manifests, formatted chats and repairs as counts and digests for comparing runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe.llm.chat_grammar import TAGGED_TEMPLATE, ChatTemplate
from tickframe.llm.chats import format_chats, parse_formatted_chat
from tickframe.llm.conversations import FAULT_TYPES, repair_conversations
from tickframe.llm.manifest import build_manifest, proof_digest

_BATCH_ROWS = 4096


def manifest_report(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each row of `replica` against the manifest of `docs` and add a digest of its proof."""
    return (
        build_manifest(docs)
        .verify(replica)
        .withColumn("proof_sha256", proof_digest(col("proof")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def chat_report(
    conversations: DataFrame, template: ChatTemplate = TAGGED_TEMPLATE, **options
) -> DataFrame:
    """Format each conversation, parse it back, and return counts and digests of the result.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes the text selected by the loss mask. `options` are passed to `format_chats`.
    """
    parts = format_chats(conversations, template, **options)
    # Unless a conversation was split, the partitioning already matches and Spark skips this shuffle.
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    parsed = parts.withColumn(
        "read", parse_formatted_chat(col("text"), col("loss_mask"), template)
    )
    newline = lit("\n")
    lines = transform(
        "read.turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    metrics = parsed.select(
        "conv_id",
        size("read.turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns_sha256"),
        length("read.loss_text").cast("long").alias("loss_chars"),
        col("read.loss_text").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "n_escaped",
    )
    return _aggregate_by_conversation(metrics, hashed=["turns_sha256", "loss_sha256"])


def repair_report(conversations: DataFrame, **options) -> DataFrame:
    """Return each conversation's faults, repair `cost` and `audit`, and `repaired_sha256`.

    The digest covers one `role:text` line per repaired turn. `options` are passed to
    `repair_conversations`.
    """

    def format_turn(turn: Column) -> Column:
        return concat_ws(":", turn.role, turn.text)

    lines = when(size("turns") > 0, array_join(transform("turns", format_turn), "\n"))
    parts = repair_conversations(conversations, **options)
    metrics = parts.select(
        "conv_id", *FAULT_TYPES, "cost", "audit", lines.alias("repaired_sha256")
    )
    return _aggregate_by_conversation(
        metrics, hashed=["repaired_sha256"], separator="\n"
    )


def _aggregate_by_conversation(
    parts: DataFrame, hashed: Sequence[str], separator: str = ""
) -> DataFrame:
    """Merge consecutive rows with the same `conv_id`, summing numbers and concatenating strings.

    Each `hashed` column becomes the SHA-256 of its non-null values joined by `separator`. Values
    are hashed incrementally, so a conversation's full text is never held in memory.
    """
    schema = to_arrow_schema(parts.schema)
    additive_cols = [name for name in parts.columns if name not in ("conv_id", *hashed)]

    def aggregate_group(rows: Iterator[dict]) -> dict:
        totals, digests = {}, {}
        for row in rows:
            for name in additive_cols:
                totals[name] = totals[name] + row[name] if name in totals else row[name]
            for name in hashed:
                if row[name] is not None:
                    prefix = separator if name in digests else ""
                    digests.setdefault(name, hashlib.sha256()).update(
                        (prefix + row[name]).encode()
                    )
        return totals | {
            name: digests.get(name, hashlib.sha256()).hexdigest() for name in hashed
        }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("conv_id"))
        aggregated = (
            {"conv_id": conv_id, **aggregate_group(group)} for conv_id, group in groups
        )
        while batch_rows := list(islice(aggregated, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return parts.mapInArrow(aggregate_partition, parts.schema)
