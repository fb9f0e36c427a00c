"""Exact substring deduplication: remove long byte sequences that occur in an earlier document.

An index of the full corpus does not fit in one task, so the run-length index is sharded by content:

1. Documents are hash-partitioned into blocks by id. Each block counts its window anchors and gets
   back those that occur more than once in the corpus. Only their windows can be duplicates.
2. Each block extracts the passages with those anchors and deduplicates identical ones locally.
3. Unresolved passages from all blocks are shuffled into shards by anchor. Each shard indexes
   earlier passages, queries the index with later ones, and marks the long matches.
4. The marks are sent back to their source blocks, which drop the covered bytes.

The text is shuffled once, and steps 1, 2 and 4 reuse that shuffle. Duplicates do not cause skew: a
block forwards only one of each set of identical passages, and blocks are merged in a tree. Neither
does a common phrase in varying contexts: windows of a hot anchor are partitioned by full content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, pmod, xxhash64

from tickframe.llm.arrays import changes, mix64, sum_by_sorted_key
from tickframe.llm.parcels import PACKET_SCHEMA, ShuffleRouter, split_by_range
from tickframe.llm.passages import Anchors, PassageLayout, full_masks, iter_set_bits
from tickframe.llm.text import text_bytes
from tickframe.operators.batches import to_list_array, as_numpy

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 << 20,
    fan_in: int = 16_384,
    hot_anchor: int | None = None,
    max_tasks: int = 65_536,
    fan_out: int = 65_536,
    parcels_per_block: int = 256,
    max_bundle: int = 16,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte spans and the `kept` bytes for each input row.

    A byte is removed if it is in a `min_length`-byte window that also occurs in a document with a
    smaller id. Matches are computed on the original input and never cross document boundaries.
    Spans are maximal and may split a UTF-8 character. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Other columns are
    ignored, and empty input returns no rows.

    The remaining arguments affect only the execution plan. A block holds about `block_bytes` of
    text, or a single longer document, and needs up to twenty times that much memory. `fan_in`
    blocks are merged at a time. Anchors with more than `hot_anchor` occurrences are treated as hot
    keys and partitioned by window content.

    To pack a block's records into about `parcels_per_block` shuffle rows at any scale, each task
    processes a bundle of up to `max_bundle` blocks, using extra memory of about four times their
    text size. With more than `max_tasks` bundles, a task processes several sequentially. With more
    than `fan_out` bundles, records are routed through relays, so each task sends to only
    sqrt(bundles) targets.
    """
    if fan_in < 2:
        raise ValueError("at least two blocks must be merged at a time")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(n_cores, -(-total_bytes // block_bytes))
    router = ShuffleRouter.plan(
        n_blocks, parcels_per_block, min(max_bundle, n_blocks // n_cores), fan_out
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min(router.n_bundles, max_tasks), shuffle_partitions)
    layout = PassageLayout(min_length, key_bits=min(64, total_bytes.bit_length() + 4))
    stages = _DedupStages(
        layout, router, hot_anchor or max(2048, 4 * min(n_blocks, fan_in))
    )

    def get_bundle_id(col_name: str) -> Column:
        return floor(col(col_name) / router.bundle)

    def group_by_target(df: DataFrame, target: Column) -> GroupedData:
        df = df.withColumn("target", target.cast("int"))
        return df.repartitionById(n_partitions, "target").groupBy("target")

    def shuffle_packets(packets: DataFrame) -> GroupedData:
        if router.lanes > 1:
            # A range has one relay per bundle, so each relay receives about one bundle of data.
            relay_id = get_bundle_id("target") + pmod(
                F.hash("records"), lit(router.lanes)
            )
            packets = group_by_target(packets, relay_id).applyInArrow(
                lambda received: router.relay(received), PACKET_SCHEMA
            )
        return group_by_target(packets, get_bundle_id("target"))

    def apply_to_shards(
        packets: DataFrame, stage: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return shuffle_packets(packets).applyInArrow(
            lambda received: router.pool(
                map(stage, split_by_range(router.hand_out(received), "target"))
            ),
            PACKET_SCHEMA,
        )

    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    blocks = group_by_target(
        texts.withColumn("block", block_id), get_bundle_id("block")
    )

    def apply_to_blocks(
        packets: DataFrame, stage: Callable, combine: Callable, schema: str
    ) -> DataFrame:
        return blocks.cogroup(shuffle_packets(packets)).applyInArrow(
            lambda rows, received: combine(
                starmap(
                    stage, _pair_blocks_with_packets(rows, router.hand_out(received))
                )
            ),
            schema,
        )

    anchor_counts = blocks.applyInArrow(
        lambda rows: router.pool(map(stages.count_anchors, _iter_blocks(rows))),
        PACKET_SCHEMA,
    )
    shared_anchors = apply_to_shards(anchor_counts, stages.select_shared)
    reach = fan_in
    pending = apply_to_blocks(
        shared_anchors,
        partial(stages.match_in_block, reach=reach),
        router.pool,
        PACKET_SCHEMA,
    )
    while reach < n_blocks:
        reach *= fan_in
        pending = apply_to_shards(pending, partial(stages.match_in_shard, reach=reach))
    marks = apply_to_shards(pending, partial(stages.match_in_shard, reach=None))
    return apply_to_blocks(marks, stages.drop_marked, pa.concat_tables, _RESULT_SCHEMA)


def _iter_blocks(rows: pa.Table) -> Iterator[_Block]:
    return map(_Block, split_by_range(rows, "block"))


def _pair_blocks_with_packets(
    rows: pa.Table, packets: pa.Table
) -> Iterator[tuple[_Block, pa.Table]]:
    """Yield each block in a bundle with the packets addressed to it."""
    for block in _iter_blocks(rows):
        yield block, packets.filter(pc.equal(packets["target"], block.number))


class _Block:
    """A block's documents, concatenated in a deterministic order regardless of input order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.ids = docs["doc_id"].combine_chunks()
        self.data = np.frombuffer(b"".join(docs["text"].to_pylist()), np.uint8)
        self.bounds = np.cumsum(
            np.append(0, pc.binary_length(docs["text"])), dtype=np.int64
        )

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def ids_at(self, offsets: np.ndarray) -> np.ndarray:
        return as_numpy(self.ids.fill_null(np.iinfo(np.int64).max))[
            self.rows_at(offsets)
        ]


class _DedupStages:
    """Per-block and per-shard logic for each deduplication stage.

    A `mark` record flags the masked windows starting at `offset` as duplicates. An `echo` record is
    a reference: its windows are duplicates if and only if those starting at `source` are. This
    avoids shuffling copies of a passage within the same document.
    """

    def __init__(self, layout: PassageLayout, router: ShuffleRouter, hot_anchor: int):
        self._layout = layout
        self._n_targets = router.n_targets
        self._hot_anchor = hot_anchor
        mark_fields = [("offset", "u4"), ("mask", "u4"), ("block", "u4")]
        self._counts = router.parcel(
            "count", [("key", "u8"), ("count", "u8"), ("block", "u4")]
        )
        self._passages = router.parcel("passage", layout.dtype)
        self._marks = router.parcel("mark", mark_fields)
        self._echoes = router.parcel("echo", [*mark_fields, ("source", "u4")])

    def count_anchors(self, block: _Block) -> pa.Table:
        anchors = self._layout.anchors(block.data, block.bounds)
        counts = self._counts.of(
            *np.unique(anchors.keys, return_counts=True), block.number
        )
        return self._counts.send(
            counts, self._layout.key_ranges(counts["key"], self._n_targets)
        )

    def select_shared(self, packets: pa.Table) -> pa.Table:
        counts = self._counts.receive(packets)
        counts = counts.take(np.argsort(counts["key"], kind="stable"))
        _, totals = sum_by_sorted_key(counts["key"], counts["count"])
        counts["count"] = totals[np.cumsum(changes(counts["key"])) - 1]
        shared = counts.compress(counts["count"] > 1)
        return self._counts.send(shared, shared["block"])

    def match_in_block(self, block: _Block, packets: pa.Table, reach: int) -> pa.Table:
        shared = self._counts.receive(packets)
        hot_keys = shared["key"][shared["count"] > self._hot_anchor]

        def extract_passages(anchors: Anchors) -> np.ndarray:
            doc_ids = block.ids_at(anchors.offsets)
            return self._layout.cut(block.data, anchors, doc_ids, block.number)

        anchors = self._layout.anchors(block.data, block.bounds)
        is_shared = as_numpy(pc.is_in(anchors.keys, pa.array(shared["key"])))
        passages, unresolved_masks, resolved = self._settle(
            extract_passages(anchors[is_shared]), only_equal=True
        )

        is_hot = np.isin(passages["key"], hot_keys)
        starts = passages["offset"][is_hot].astype(np.int64)
        starts = np.concatenate(
            [
                starts[rows] + bit
                for bit, rows in iter_set_bits(unresolved_masks[is_hot])
            ]
        )
        windows = extract_passages(
            Anchors(np.zeros_like(starts), starts, np.ones_like(starts))
        )
        self._layout.rekey_by_content(windows)
        windows, _, resolved_hot = self._settle(windows, only_equal=True)
        forwarded = self._send_on(
            np.concatenate([passages.compress(~is_hot), windows]), reach
        )
        return pa.concat_tables([forwarded, *resolved, *resolved_hot])

    def match_in_shard(self, packets: pa.Table, reach: int | None) -> pa.Table:
        """Match a shard's passages, forwarding unresolved ones to a `reach`-block merge if set."""
        passages, _, resolved = self._settle(self._passages.receive(packets))
        for packet_type in (self._marks, self._echoes):
            resolved.append(packets.filter(pc.equal(packets["kind"], packet_type.kind)))
        forwarded = [self._send_on(passages, reach)] if reach else []
        return pa.concat_tables([*resolved, *forwarded])

    def drop_marked(self, block: _Block, packets: pa.Table) -> pa.Table:
        starts, ends = self._covered_spans(
            block, self._repeated_windows(block, packets)
        )
        rows = block.rows_at(starts)
        segment_lengths = np.diff(
            [0, *np.column_stack([starts, ends]).ravel(), len(block.data)]
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_before = np.append(0, np.cumsum(ends - starts))
        kept_bounds = (
            block.bounds - removed_before[np.searchsorted(starts, block.bounds)]
        )
        buffers = [
            None,
            pa.py_buffer(kept_bounds.astype(np.int32)),
            pa.py_buffer(kept_bytes),
        ]
        spans = [starts - block.bounds[rows], ends - block.bounds[rows]]
        n_spans = np.bincount(rows, minlength=len(block.ids))
        columns = {
            "doc_id": block.ids,
            "n_bytes": np.diff(block.bounds),
            "removed": to_list_array(
                n_spans, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
            "kept": pa.Array.from_buffers(pa.binary(), len(block.ids), buffers),
        }
        return pa.table(columns)

    def _settle(
        self, passages: np.ndarray, only_equal: bool = False
    ) -> tuple[np.ndarray, np.ndarray, list[pa.Table]]:
        """Return unresolved passages, their window masks, and mark/echo packets for the rest."""
        masks, representatives = self._layout.find_repeats(passages, only_equal)
        offsets = passages["offset"]
        blocks = passages["block"]
        unresolved_masks = full_masks(passages) & ~masks
        is_unresolved = unresolved_masks > 0
        is_representative = representatives == np.arange(len(passages))
        marks = self._marks.of(offsets, masks, blocks).compress(masks > 0)
        refs = self._echoes.of(
            offsets, unresolved_masks, blocks, offsets[representatives]
        )
        refs = refs.compress(is_unresolved & ~is_representative)
        packets = [
            self._marks.send(marks, marks["block"]),
            self._echoes.send(refs, refs["block"]),
        ]
        return (
            passages.compress(is_unresolved & is_representative),
            unresolved_masks[is_unresolved & is_representative],
            packets,
        )

    def _send_on(self, passages: np.ndarray, reach: int) -> pa.Table:
        shard_offsets = (
            mix64(passages["block"].astype(np.uint64) // reach) % self._n_targets
        )
        shards = (
            self._layout.key_ranges(passages["key"], self._n_targets) + shard_offsets
        )
        return self._passages.send(passages, shards % self._n_targets)

    def _repeated_windows(self, block: _Block, packets: pa.Table) -> np.ndarray:
        is_duplicate = np.zeros(len(block.data) + 1, bool)
        marks = self._marks.receive(packets)
        refs = self._echoes.receive(packets)
        for bit, rows in iter_set_bits(marks["mask"]):
            is_duplicate[marks["offset"][rows] + bit] = True
        for _ in range(
            2
        ):  # A referenced passage's windows may themselves be references
            for bit, rows in iter_set_bits(refs["mask"]):
                duplicate_rows = rows[is_duplicate[refs["source"][rows] + bit]]
                is_duplicate[refs["offset"][duplicate_rows] + bit] = True
        return is_duplicate

    def _covered_spans(
        self, block: _Block, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        starts = edges[::2]
        ends = edges[1::2] - 1 + self._layout.window
        is_new_span = changes(block.rows_at(starts))
        is_new_span[1:] |= starts[1:] > ends[:-1]
        return starts[is_new_span], ends[np.roll(is_new_span, -1)]
