"""Send NumPy records through a Spark shuffle as one compressed row (packet) per target.

The records are only a few bytes each and outnumber the words in the corpus, so one row per record
would take several times their size on disk. With very many targets, packets would shrink to a
single record and have the same overhead. `ShuffleRouter` keeps packets large by assigning each task
a bundle of senders and targets whose records share a packet. Once bundles reach their maximum size,
records are repacked in an intermediate relay stage.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tickframe.llm.arrays import changes

PACKET_SCHEMA = "target int, kind string, records binary"


class PacketCodec:
    """Codec for one record kind. All fields but a trailing `text` are split into byte planes."""

    def __init__(self, kind: str, dtype: np.dtype | list):
        self.kind, self.dtype = kind, np.dtype(dtype)
        self._header = self.dtype.fields.get("text", (None, self.dtype.itemsize))[1]

    def of(self, *fields: np.ndarray | int) -> np.ndarray:
        """Build a structured array from field values. The first field must be an array."""
        records = np.empty(len(fields[0]), self.dtype)
        for name, values in zip(self.dtype.names, fields, strict=True):
            records[name] = values
        return records

    def send(self, records: np.ndarray, targets: np.ndarray) -> pa.Table:
        """Encode records as `PACKET_SCHEMA` rows."""
        return self.pack(records, targets, 1)

    def pack(self, records: np.ndarray, targets: np.ndarray, width: int) -> pa.Table:
        """Encode one packet per range of `width` targets, addressed to the range's first target."""
        targets = targets // width
        targets = targets.astype(
            np.min_scalar_type(targets.max(initial=0))
        )  # Narrow dtypes sort much faster
        order = np.argsort(targets, kind="stable")
        starts = np.flatnonzero(changes(targets[order]))
        raw = records.view(np.uint8).reshape(len(records), self.dtype.itemsize)
        compressor = zstandard.ZstdCompressor(level=1)
        frames = [
            self._frame(raw.take(order[start:stop], axis=0), compressor)
            for start, stop in pairwise([*starts, len(order)])
        ]
        columns = {
            "target": targets[order[starts]].astype(np.int32) * width,
            "kind": pa.repeat(self.kind, len(frames)),
            "records": pa.array(frames, pa.binary()),
        }
        return pa.table(columns)

    def receive(self, packets: pa.Table) -> np.ndarray:
        """Decode all records of this kind from `PACKET_SCHEMA` rows.

        Output order is independent of input row order, so task retries are deterministic.
        """
        frames = sorted(
            packets["records"].filter(pc.equal(packets["kind"], self.kind)).to_pylist()
        )
        counts = [
            zstandard.frame_content_size(frame) // self.dtype.itemsize
            for frame in frames
        ]
        raw = np.empty((sum(counts), self.dtype.itemsize), np.uint8)
        decompress = zstandard.ZstdDecompressor().decompress
        for frame, (start, stop) in zip(frames, pairwise(np.cumsum([0, *counts]))):
            data = np.frombuffer(decompress(frame), np.uint8)
            count = stop - start
            raw[start:stop, : self._header] = (
                data[: count * self._header].reshape(-1, count).T
            )
            raw[start:stop, self._header :] = data[count * self._header :].reshape(
                count, -1
            )
        return raw.reshape(-1).view(self.dtype)

    def _frame(self, rows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
        """Compress rows into a zstd frame.

        A block is flushed after each byte plane so that high-entropy key bytes do not hurt the
        compression of the other planes.
        """
        stream = compressor.compressobj(rows.size)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        planes = rows[:, : self._header].T
        header = b"".join(
            stream.compress(plane.tobytes()) + stream.flush(flush_mode)
            for plane in planes
        )
        return (
            header + stream.compress(rows[:, self._header :].tobytes()) + stream.flush()
        )


class RelayPacketCodec(PacketCodec):
    """Codec that stores each record's target, so a packet can cover a range of `width` targets."""

    def __init__(self, kind: str, dtype: np.dtype | list, width: int):
        super().__init__(kind, dtype)
        self._width, self._addressed = width, PacketCodec(
            kind, [("target", "u4"), *self.dtype.descr]
        )

    def send(self, records: np.ndarray, targets: np.ndarray) -> pa.Table:
        addressed = self._addressed.of(
            targets, *(records[name] for name in self.dtype.names)
        )
        return self._addressed.pack(addressed, addressed["target"], self._width)

    def relay(self, packets: pa.Table, width: int = 1) -> pa.Table:
        """Merge the records of this kind and repack them into ranges of `width` targets."""
        addressed = self._addressed.receive(packets)
        return self._addressed.pack(addressed, addressed["target"], width)

    def receive(self, packets: pa.Table) -> np.ndarray:
        addressed = self._addressed.receive(packets)
        return self.of(*(addressed[name] for name in self.dtype.names))


class ShuffleRouter:
    """Routes records from `n_targets` senders to the same number of targets.

    Each task handles `bundle` consecutive senders or targets, which increases packet size by a
    factor of `bundle` squared without an extra shuffle. Records are buffered in compressed form,
    and only about one sender's output is decompressed at a time. If `lanes` is greater than one,
    packets first go through a relay task that serves that many bundles.
    """

    def __init__(self, n_targets: int, bundle: int = 1, lanes: int = 1):
        self.n_targets = n_targets
        self.bundle = bundle
        self.lanes = lanes
        self._hop = bundle * lanes
        self._waiting = self._hop * math.ceil(n_targets / self._hop / bundle)
        self._kinds: list[RelayPacketCodec] = []

    @classmethod
    def plan(
        cls, n_targets: int, packets_per_sender: int, max_bundle_size: int, fan_out: int
    ) -> ShuffleRouter:
        """Choose the smallest bundle size that meets `packets_per_sender`, up to `max_bundle_size`.

        A relay stage is added if there would be more than `fan_out` tasks.
        """
        bundle_size = min(
            math.ceil(math.sqrt(n_targets / packets_per_sender)), max_bundle_size
        )
        n_tasks = math.ceil(n_targets / bundle_size)
        return cls(
            n_targets, bundle_size, math.isqrt(n_tasks) + 1 if n_tasks > fan_out else 1
        )

    @property
    def n_bundles(self) -> int:
        return math.ceil(self.n_targets / self.bundle)

    def parcel(self, kind: str, dtype: np.dtype | list) -> PacketCodec:
        """Register a record kind with this router and return its codec."""
        if self._hop == 1:
            return PacketCodec(kind, dtype)
        self._kinds.append(RelayPacketCodec(kind, dtype, self._waiting))
        return self._kinds[-1]

    def pool(self, sender_outputs: Iterable[pa.Table]) -> pa.Table:
        """Merge the outputs of a bundle's senders into one packet per kind and next hop."""
        packets = pa.concat_tables(sender_outputs)
        if self._hop == 1 or not len(packets):
            return packets
        return self._repack(split_by_range(packets, "target", self._waiting), self._hop)

    def relay(self, packets: pa.Table) -> pa.Table:
        """Repack a relay task's input into one packet per kind and bundle."""
        width = self.bundle * math.ceil(self.lanes / self.bundle)
        presorted = self._repack(self._shares(packets), width)
        return self._repack(split_by_range(presorted, "target", width), self.bundle)

    def hand_out(self, packets: pa.Table) -> pa.Table:
        """Repack a bundle's input into single-target packets."""
        if self._hop == 1 or not len(packets):
            return packets
        return self._repack(self._shares(packets), 1)

    def _shares(self, packets: pa.Table) -> Iterator[pa.Table]:
        """Split packets into evenly sized chunks, independent of arrival order."""
        sort_keys = [("kind", "ascending"), ("records", "ascending")]
        order = pc.sort_indices(packets, sort_keys=sort_keys).to_numpy()
        return (
            packets.take(order[offset :: self.bundle]) for offset in range(self.bundle)
        )

    def _repack(self, chunks: Iterable[pa.Table], width: int) -> pa.Table:
        return pa.concat_tables(
            codec.relay(chunk, width) for chunk in chunks for codec in self._kinds
        )


def split_by_range(table: pa.Table, column: str, width: int = 1) -> Iterator[pa.Table]:
    """Lazily partition `table` by `column` into ranges of `width` values."""
    range_ids = table[column].to_numpy() // width
    unique_ids = np.unique(range_ids)
    return (
        table if len(unique_ids) == 1 else table.filter(range_ids == range_id)
        for range_id in unique_ids
    )
