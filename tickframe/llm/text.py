"""Texts and spans: column expressions, and their counterparts on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickframe.llm.arrays import iter_bounded_slices
from tickframe.operators.batches import as_numpy
from tickframe.workspace import materialize_lookup

SPACE = ord(" ")


def sanitize_text(column: Column | str = "text") -> Column:
    """The text as the operators read it: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """The text's UTF-8 bytes; null is empty."""
    return coalesce(col(column), lit("")).cast("binary")


def text_digest() -> Column:
    """A `digest` of the text. It is never null, so joins infer no filter that would hash twice."""
    digest = unhex(sha2(sanitize_text(), 256)).substr(1, 16)
    return coalesce(digest, lit(b"")).alias("digest")


def drop_by_text_digest(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose `text_digest` is not among the `unwanted`."""
    rows = docs.select(struct("*").alias("row"), text_digest())
    digests = materialize_lookup(unwanted.select("digest").distinct())
    return rows.join(digests, "digest", "left_anti").select("row.*")


def text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, so that working arrays stay small."""
    sizes = as_numpy(pc.binary_length(texts))
    return iter_bounded_slices(np.maximum(sizes, -(-max_bytes // max_rows)), max_bytes)


def code_points(text: str, fold: Callable[[str], str]) -> np.ndarray:
    """The code point of `fold(character)` for each character; `fold` sees each only once."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    table[codes] = 1
    seen = np.flatnonzero(table)
    table[seen] = [ord(fold(chr(code))) for code in seen]
    return table[codes]


def scan_texts(
    scan: Callable[[str], list], gate: str, item: pa.DataType, text: Column
) -> Column:
    """The list that `scan` finds in each text.

    `gate` is an RE2 pattern that matches wherever `scan` could find anything. It runs over the
    whole batch in linear time, and spares most texts the slower look from Python.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        found: list[list] = [[]] * len(texts)
        for row in np.flatnonzero(as_numpy(pc.match_substring_regex(texts, gate))):
            found[row] = scan(texts[row].as_py())
        return pa.array(found, pa.list_(item))

    return arrow_udf(scan_batch, from_arrow_type(pa.list_(item)))(text)


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas in their given order."""
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
