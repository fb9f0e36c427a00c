"""Near-duplicate document detection with SimHash (Charikar, 2002).

Only distinct fingerprints are searched and linked, so any number of exact duplicates collapses to
one graph node, and the text itself is never shuffled to find the components.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tickframe.llm.components import connected_components
from tickframe.llm.pigeonring import find_hamming_edges
from tickframe.llm.text import text_bytes
from tickframe.workspace import materialize

SEED = 42
_BATCH_SHINGLES = 65_535  # Keeps per-batch bit counts within uint16


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null UTF-8 bytes, as a long.

    A-Z is lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text shorter than a shingle counts
    as one shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprint(data: bytes) -> np.ndarray:
        words = data.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        shingle_count = 0
        while len(batch := np.fromiter(islice(hashes, _BATCH_SHINGLES), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
            shingle_count += len(batch)
        return np.packbits(2 * bit_counts > shingle_count).view("<i8")[0]

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter((compute_fingerprint(text.as_py()) for text in texts), np.int64)
        )

    return arrow_udf(fingerprint_batch, "long")(text)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints are linked when their Hamming distance is at most `max_distance`. `component_id` is
    the smallest id in the document's connected component. Null and empty texts have fingerprint
    zero and are linked as usual. Rows with a null id are also linked, but a component containing
    only such rows has a null id. Long texts are hashed in full, and duplicate rows share a
    component. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprinted = docs.select(
        "doc_id", simhash(text_bytes(), shingle_words).alias("fingerprint")
    )
    fingerprinted = materialize(fingerprinted)
    members = _members(fingerprinted, col("doc_id"), max_distance)
    # Without this checkpoint, AQE could not split the skewed join on a very large component.
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    labelled = fingerprinted.join(members.join(component_ids, "root"), "fingerprint")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component: the one with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by content hash.
    """
    id_is_null = col("doc_id").isNull().alias("no_id")
    row_key = struct(id_is_null, "doc_id", xxhash64("text").alias("digest")).alias(
        "identity"
    )
    fingerprinted = docs.select(
        row_key, simhash(text_bytes(), shingle_words).alias("fingerprint")
    )
    members = _members(materialize(fingerprinted), col("identity"), max_distance)
    canonical_keys = members.groupBy("root").agg(F.min("first").alias("identity"))

    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    metadata_json = to_json(col("row").dropFields("text"))
    row_num = row_number().over(
        Window.partitionBy("identity").orderBy(xxhash64(metadata_json))
    )
    deduplicated = keyed_docs.withColumn("copy", row_num).filter("copy = 1")
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def _members(fingerprinted: DataFrame, label: Column, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum label (`first`) and component `root`."""
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(label).alias("first"))
    )
    roots = connected_components(find_hamming_edges(nodes, max_distance))
    joined = nodes.join(roots, col("fingerprint") == col("node"), "left")
    return joined.select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
