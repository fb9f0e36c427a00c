"""A Bloom filter over 64-bit hashes, built with a distributed aggregation, to prefilter joins.

All bits for a hash are in one 64-bit slot, so a lookup needs a single memory access. The size is
fixed up front. Overfilling raises the false positive rate but never causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tickframe.operators.batches import as_numpy

_BITS_PER_HASH = 4


@dataclass(frozen=True)
class BloomFilter:
    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, n_bytes: int) -> BloomFilter:
        """Build a filter from a column of uniformly distributed, non-null longs.

        Only the aggregated slots are collected to the driver.
        """
        n_slots = max(1, n_bytes // 8)

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot_indices, masks = _compute_slots_and_masks(
                    as_numpy(batch[column]), n_slots
                )
                yield pa.record_batch({"slot": slot_indices, "bits": masks})

        masks_df = df.select(column).mapInArrow(assign_slots, "slot long, bits long")
        slot_table = (
            masks_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_table["slot"].to_numpy()] = slot_table["bits"].to_numpy()
        return cls(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot_indices, masks = _compute_slots_and_masks(hashes, len(self.slots))
        return self.slots[slot_indices] & masks == masks


def _compute_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bitmask for each hash.

    Each mask bit is selected by six low-order hash bits. The remaining bits select the slot.
    """
    hashes, masks = hashes.view(np.int64), np.zeros(len(hashes), np.int64)
    for i in range(_BITS_PER_HASH):
        masks |= 1 << (hashes >> 6 * i & 63)
    return (hashes >> 6 * _BITS_PER_HASH) % n_slots, masks
