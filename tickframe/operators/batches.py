"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array; null doubles become NaN."""
    return values.to_numpy(zero_copy_only=False)


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays of doubles to a matrix."""
    return as_numpy(lists.flatten()).reshape(len(lists), len(lists[0]))


def to_list_array(sizes: np.ndarray, items: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `items` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), items
    )


def iter_group_slices(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into slices of at most `max_rows` rows that share the same non-null `keys`."""
    for batch in batches:
        key_arrays = [as_numpy(batch[key]) for key in keys]
        key_changed = np.any(
            [values[1:] != values[:-1] for values in key_arrays], axis=0
        )
        starts = np.union1d(
            np.flatnonzero(key_changed) + 1, np.arange(0, len(batch), max_rows)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(values[start] for values in key_arrays), batch[start:stop]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table whenever they reach `min_rows`; the last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def split_by_label(
    table: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct label with its rows, preserving row order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    table = table.combine_chunks()
    for label, row_indices in zip(unique_labels.tolist(), np.split(order, starts[1:])):
        yield label, table.take(row_indices)


def pack(table: pa.Table) -> bytes:
    """Serialize a table into a shuffle packet. Columnar data compresses far better than Spark rows."""
    sink = pa.BufferOutputStream()
    with (
        pa.CompressedOutputStream(sink, "zstd") as compressed,
        pa.ipc.new_stream(compressed, table.schema) as writer,
    ):
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_packets(packets: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize and concatenate one or more packets with the same schema."""
    streams = (
        pa.input_stream(packet.as_buffer(), compression="zstd") for packet in packets
    )
    return pa.concat_tables(pa.ipc.open_stream(stream).read_all() for stream in streams)
