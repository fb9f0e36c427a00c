"""Byte-level BPE that encodes long texts in parallel as overlapping chunks.

Adjacent chunks share `overlap` characters. The later chunk is pre-tokenised without left context,
possibly starting mid-word, but the split pattern quickly resynchronises. The split point is the
last stable pre-token boundary that this scan finds in the overlap. If the earlier chunk has a
boundary at the same offset, the chunks are aligned and each encodes the pre-tokens on its side.
Otherwise (e.g. for a word longer than the overlap), the text from that chunk onwards is re-encoded
in one pass. In both cases the token IDs match those from encoding the whole text at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, length, sha2, struct

from tickframe.llm.arrays import iter_bounded_slices
from tickframe.llm.text import text_slices, sanitize_text
from tickframe.llm.vocabulary import SPLIT_PATTERN, BpeEncoder, BpeDecoder, PreTokenizer
from tickframe.operators.batches import as_numpy

_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_IDS = 1 << 20


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    chunk_length: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each input row, without special tokens.

    `pattern` must match every character and must not depend on text before a match. Null or empty
    text produces no IDs. Texts that fit in one chunk are encoded without a shuffle. Longer texts
    are distributed by chunk; their duplicate rows are encoded once and emitted once per occurrence.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < overlap <= chunk_length:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = _ChunkEncoder(ranks, pattern, chunk_length, overlap)
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = length("text") > chunk_length + overlap
    short_df = texts_df.filter(~is_long).mapInArrow(
        encoder.encode_whole, "doc_id long, ids array<int>"
    )
    return short_df.unionByName(_encode_in_chunks(texts_df.filter(is_long), encoder))


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token IDs to concatenated raw bytes. Return null for null or unknown IDs."""
    decoder = BpeDecoder(ranks)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(
            as_numpy(id_lists.value_lengths().fill_null(0)), _MAX_BATCH_IDS
        )
        decoded = [decoder.decode(id_lists[rows]) for rows in slices]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return arrow_udf(decode_batch, "binary")(ids)


def _encode_in_chunks(texts_df: DataFrame, encoder: _ChunkEncoder) -> DataFrame:
    key_schema = "doc_id long, digest string"
    chunks_df = (
        texts_df.withColumn("digest", sha2("text", 256))
        .mapInArrow(encoder.cut, f"{key_schema}, number int, last boolean, text string")
        .groupBy("doc_id", "digest", "number", "last", "text")
        .agg(F.count("*").alias("copies"))
    )
    encoded_df = chunks_df.mapInArrow(
        encoder.encode_chunks,
        f"{key_schema}, copies long, number int, in_step boolean, ids array<int>",
    )
    parts = collect_list(struct("number", "in_step", "ids")).alias("parts")
    grouped_df = encoded_df.groupBy("doc_id", "digest", "copies").agg(parts)
    return grouped_df.mapInArrow(encoder.join, "doc_id long, ids array<int>")


class _ChunkEncoder:
    """Executor-side steps of `encode`."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str, chunk_length: int, overlap: int
    ):
        self._merger = BpeEncoder(ranks)
        self._speller = BpeDecoder(ranks)
        self._splitter = PreTokenizer(pattern)
        self._chunk_length = chunk_length
        self._overlap = overlap

    def encode_whole(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ids = self._merge(self._split(text.as_py()) for text in batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "ids": ids}
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = self._chunk_length
        width = self._chunk_length + self._overlap
        for batch in _split_batches(batches):
            chunks = [
                (
                    row_index,
                    start // stride,
                    start + width >= len(text),
                    text[start : start + width],
                )
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text) - self._overlap, stride)
            ]
            row_indices, chunk_numbers, is_last, texts = map(pa.array, zip(*chunks))
            columns = {
                "doc_id": batch["doc_id"].take(row_indices).cast(pa.int64()),
                "digest": batch["digest"].take(row_indices),
                "number": chunk_numbers.cast(pa.int32()),
            }
            yield pa.record_batch({**columns, "last": is_last, "text": texts})

    def encode_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            chunks = batch.select(["text", "number", "last"]).to_pylist()
            pretokens, is_aligned = zip(
                *(self._between_seams(**chunk) for chunk in chunks)
            )
            columns = {
                name: batch[name] for name in ("doc_id", "digest", "copies", "number")
            }
            ids = self._merge(pretokens)
            yield pa.record_batch(
                {**columns, "in_step": pa.array(is_aligned), "ids": ids}
            )

    def join(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, parts in enumerate(batch["parts"]):
                ids = self._join_parts(parts.values.sort(by="number"))
                id_lists = pa.ListArray.from_arrays([0, len(ids)], ids)
                for _ in range(batch["copies"][i].as_py()):
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][i : i + 1], "ids": id_lists}
                    )

    def _join_parts(self, parts: pa.StructArray) -> pa.Array:
        ids = parts.field("ids")
        first_misaligned = parts.field("in_step").index(False).as_py()
        if first_misaligned < 0:
            return ids.flatten()
        remaining_text = b"".join(
            self._speller.decode(ids[first_misaligned:]).to_pylist()
        ).decode()
        reencoded = self._merge([self._split(remaining_text)])
        return pa.concat_arrays([ids[:first_misaligned].flatten(), reencoded.flatten()])

    def _between_seams(
        self, text: str, number: int, last: bool
    ) -> tuple[pa.Array, bool]:
        """Return the pre-tokens between split points and whether they align with the next chunk."""
        start = self._seam(text[: self._overlap]) if number else 0
        if last:
            return self._split(text[start:]), True
        stop = self._chunk_length + self._seam(text[self._chunk_length :])
        pretokens = self._certain_pieces(text[start:])
        boundaries = list(accumulate(map(len, pretokens), initial=start))
        count = bisect_left(boundaries, stop)
        if boundaries[count : count + 1] == [stop]:
            return pa.array(pretokens[:count], pa.string()), True
        return self._split(text[start:stop]), False

    def _seam(self, overlap_text: str) -> int:
        return sum(map(len, self._certain_pieces(overlap_text)))

    def _certain_pieces(self, text: str) -> list[str]:
        """Split truncated text, dropping the last two pre-tokens, which later text could change."""
        return self._splitter.split(text)[:-2]

    def _split(self, text: str) -> pa.Array:
        return pa.array(self._splitter.split(text), pa.string())

    def _merge(self, pretokens_by_text: Iterator[pa.Array]) -> pa.ListArray:
        pretokens = list(pretokens_by_text)
        encoded = self._merger.encode(pa.concat_arrays(pretokens))
        text_offsets = np.cumsum([0, *map(len, pretokens)])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(
        (batch[rows] for rows in text_slices(batch["text"], _MAX_BATCH_BYTES))
        for batch in batches
    )
