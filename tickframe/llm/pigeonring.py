"""Hamming distance similarity search over 64-bit fingerprints, using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a segment from which every chain of l consecutive segments has at most l * d / m differing bits
(Qin and Xiao, 2018). With m = d + k, such a chain has k matching segments near its start, in one of
a few patterns. These segments form the blocking key. Candidate pairs are pruned by the chain's
prefix thresholds, and only the remainder get the full Hamming check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tickframe.llm.arrays import expand_group_indices
from tickframe.llm.components import EDGE_SCHEMA, compact_edges
from tickframe.operators.batches import as_numpy
from tickframe.workspace import materialize_lookup, materialize

_KEYS_PER_TASK = 1_000_000
# Shuffling one key takes about as long as pruning this many candidates.
_CANDIDATES_PER_KEY = 200


class Ring:
    """Bitmasks for the blocking key and the prefixes of each chain in a ring."""

    def __init__(self, max_distance: int, key_segments: int = 3):
        n_segments = max_distance + key_segments
        if max_distance < 0 or key_segments < 1 or n_segments > 64:
            raise ValueError("the ring needs between max_distance + 1 and 64 segments")
        bounds = [1 << 64 * i // n_segments for i in range(n_segments + 1)]

        def build_mask(start: int, steps: tuple[int, ...] | range) -> int:
            segments = [(start + step) % n_segments for step in steps]
            return sum(bounds[segment + 1] - bounds[segment] for segment in segments)

        # A chain has `step - i` mismatched segments before its i-th matching segment.
        patterns = [
            steps
            for steps in combinations(range(n_segments), key_segments)
            if all(
                step - i <= step * max_distance // n_segments
                for i, step in enumerate(steps)
            )
        ]
        chains = [(start, steps) for start in range(n_segments) for steps in patterns]
        lengths = range(
            n_segments - 1, 1, -1
        )  # The longest prefix prunes the most, so it goes first
        self.max_distance = max_distance
        self.keys = np.array([build_mask(*chain) for chain in chains], np.uint64)
        self._budgets = [length * max_distance // n_segments for length in lengths]
        self._prefixes = np.array(
            [
                [build_mask(start, range(length)) for start, _ in chains]
                for length in lengths
            ],
            np.uint64,
        )

    def viable(self, diff_bits: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """Return the indices of rows within the distance threshold on every prefix of their chain."""
        rows = np.arange(len(diff_bits))
        for prefixes, threshold in zip(self._prefixes, self._budgets):
            rows = rows[
                np.bitwise_count(diff_bits[rows] & prefixes[chains[rows]]) <= threshold
            ]
        return rows

    def close_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's pairs within `max_distance`, comparing members at increasing offsets."""
        members = as_numpy(tiles["members"].flatten())
        sizes = as_numpy(tiles["members"].value_lengths())
        tile_idx, position = expand_group_indices(sizes)
        chains = as_numpy(tiles["chain"])[tile_idx]
        n_remaining = sizes[tile_idx] - position - 1
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[n_remaining[left] >= offset]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            rows = self.viable(diff_bits, chains[left])
            matches = left[rows[np.bitwise_count(diff_bits[rows]) <= self.max_distance]]
            yield members[matches], members[matches + offset]


def choose_cheapest_ring(max_distance: int, n_fingerprints: int) -> Ring:
    """Return the ring with the lowest estimated cost.

    Wider keys produce fewer false positives, but there are more of them to shuffle.
    """

    def estimate_cost(ring: Ring) -> float:
        expected_collisions = n_fingerprints / 2.0 ** np.bitwise_count(
            ring.keys
        ).astype(int)
        return float(np.sum(_CANDIDATES_PER_KEY + expected_collisions / 2))

    return min(
        (Ring(max_distance, segments) for segments in range(2, 6)), key=estimate_cost
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return (`node`, `root`) edges that connect distinct `fingerprint`s within `max_distance`.

    Buckets larger than `tile_size` are hash-partitioned and each pair of parts forms a tile, so no
    task holds an entire large bucket. Tasks emit spanning stars instead of every pair in a clique,
    which gives the same connected components.

    The stars a task emits depend on input row order, so the edges are checkpointed. Otherwise, after
    an executor loss, a shuffle could mix the output of two task attempts and split a component.
    """
    n_fingerprints = fingerprints.count()
    ring = choose_cheapest_ring(max_distance, n_fingerprints)
    fingerprint = col("fingerprint")
    keys = array(
        *(fingerprint.bitwiseAND(lit(int(mask))) for mask in ring.keys.view(np.int64))
    )
    # Adaptive execution would size these partitions by the input rows, not by the exploded keys.
    n_partitions = n_fingerprints * len(ring.keys) // _KEYS_PER_TASK + 1
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    keyed = repartitioned.select("fingerprint", posexplode(keys).alias("chain", "key"))
    n_parts = ceil(count("*") / tile_size).alias("parts")
    large_buckets = materialize_lookup(
        keyed.groupBy("chain", "key").agg(n_parts).filter("parts > 1")
    )

    part = coalesce(pmod(xxhash64("fingerprint"), col("parts")), lit(0))
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), part)
    paired = keyed.join(large_buckets, ["chain", "key"], "left")
    paired = paired.withColumn("other", explode_outer(other_parts))
    tile_coords = {"low": least(part, "other"), "high": greatest(part, "other")}
    tile_keys = ["chain", "key", *tile_coords]
    members = collect_list("fingerprint").alias("members")
    tiles = (
        paired.withColumns(tile_coords)
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(members)
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compact_edges(
            pair for batch in batches for pair in ring.close_pairs(batch)
        )

    candidate_tiles = tiles.filter(size("members") > 1).select("chain", "members")
    return materialize(candidate_tiles.mapInArrow(build_edges, EDGE_SCHEMA))
