"""Detect benchmark passages in training documents, including passages with word substitutions.

Documents and benchmark items are joined on spaced seeds, and each candidate match is verified word
by word. A small benchmark is broadcast, so the corpus is never shuffled. A larger one is
hash-partitioned into shards, and only a size-bounded Bloom filter of its seeds is broadcast. Seeds
that pass the filter go through a shuffle join, and each text is then verified against its candidate
shards. Both strategies produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickframe.llm.arrays import mix64
from tickframe.llm.bloom import BloomFilter
from tickframe.llm.seed_table import SeedTable
from tickframe.llm.spaced_seeds import OverlapRule, TokenizedTexts
from tickframe.llm.text import (
    drop_by_text_digest,
    text_digest,
    text_slices,
    sanitize_text,
)
from tickframe.workspace import materialize_lookup, materialize

PASSAGE, QUOTE = "passage", "quote"

MAX_BROADCAST_BYTES = SHARD_BYTES = 4 << 20
MAX_FILTER_BYTES = 64 << 20
_VISITING_BYTES = 32 << 20
_BATCH_BYTES = 1 << 17
_FILTER_BYTES_PER_ITEM_BYTE = 4  # a text has about one seed per byte

_LABEL_FIELDS = {"item_id": pa.int64(), "kind": pa.string(), "leak": pa.bool_()}
_OVERLAPS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), **_LABEL_FIELDS})
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and its `overlaps` with the benchmark items (`item_id`, `text`).

    Each overlap has `start` and `end` (in code points), `item_id`, `kind` and `leak`, and overlaps
    are sorted by those fields. Every item with at least one word is searched for, ignoring case
    and punctuation. A `passage` is always a leak. A `quote` of a short item is a leak only if its
    frequency in `docs` meets the rarity threshold in `rule`, which takes an extra pass to compute.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    item rows count once. Items with identical text are reported under every ID, except short
    items, which use the smallest ID. Other columns are ignored. An empty benchmark produces no
    overlaps, and empty `docs` produce no rows.
    """
    return _OverlapSearch.of(docs, benchmark, rule, max_broadcast_bytes).report(docs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a leak, preserving all columns."""
    search = _OverlapSearch.of(docs, benchmark, rule, max_broadcast_bytes)
    if search.is_small:
        return docs.where(size(filter_leaks(search.by_broadcast())) == 0)
    return drop_by_text_digest(
        docs, search.by_shuffle(docs).where(size(filter_leaks(col("found"))) > 0)
    )


def filter_leaks(overlaps: Column) -> Column:
    return F.filter(overlaps, lambda overlap: overlap.leak)


@dataclass(frozen=True)
class _OverlapSearch:
    """Benchmark overlap search. `items` holds each item's `text` and its overlap label columns."""

    items: DataFrame
    item_bytes: int
    is_small: bool
    masks: list[str]
    rule: OverlapRule

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        benchmark: DataFrame,
        rule: OverlapRule,
        max_broadcast_bytes: int,
    ) -> _OverlapSearch:
        def compute_quote_keys(texts: pa.Array) -> pa.Array:
            tokenized = TokenizedTexts(texts.to_pylist())
            lengths = rule.quote_lengths(tokenized)
            hashes = np.zeros(len(texts), np.int64)
            hashes[lengths > 0] = rule.quote_seeds(tokenized)[0].view(np.int64)
            return pa.StructArray.from_arrays([lengths, hashes], ["length", "wording"])

        def label_items(
            df: DataFrame, id_col: str, kind: str, is_leak: Column
        ) -> DataFrame:
            return df.select("text", id_col, lit(kind), is_leak).toDF(
                "text", *_LABEL_FIELDS
            )

        items = benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        )
        quote_key = arrow_udf(compute_quote_keys, "length long, wording long")("text")
        items = items.withColumn("quote", quote_key).select(
            "item_id", "text", "quote.*"
        )
        total_bytes = zeroifnull(F.sum(octet_length("text") + 8))
        item_bytes, lengths = items.agg(total_bytes, collect_set("length")).first()
        all_items = label_items(items, "item_id", PASSAGE, lit(True))
        search = cls(
            all_items,
            item_bytes,
            item_bytes <= max_broadcast_bytes,
            rule.text_masks(lengths),
            rule,
        )
        if not any(lengths):
            return search

        min_exprs = (F.min(name).alias(name) for name in ("item_id", "text"))
        quotes = materialize(
            items.where("length > 0").groupBy("wording", "length").agg(*min_exprs)
        )
        quote_overlaps = replace(
            search, items=label_items(quotes, "wording", QUOTE, lit(True))
        ).report(docs)
        quote_hash = explode_outer(array_distinct("overlaps.item_id")).alias("wording")
        quote_counts = quotes.join(
            quote_overlaps.select(quote_hash).groupBy("wording").count(), "wording"
        )
        missing_words = rule.min_words - col("length")
        is_rare = col("count") * F.pow(lit(rule.rarity), missing_words) <= docs.count()
        passages = label_items(items.where("length = 0"), "item_id", PASSAGE, lit(True))
        labelled_items = passages.union(
            label_items(quote_counts, "item_id", QUOTE, is_rare)
        )
        return replace(search, items=materialize(labelled_items))

    def report(self, docs: DataFrame) -> DataFrame:
        if self.is_small:
            return docs.select("doc_id", self.by_broadcast().alias("overlaps"))
        joined = docs.select("doc_id", text_digest()).join(
            self.by_shuffle(docs), "digest", "left"
        )
        return joined.select("doc_id", coalesce("found", array()).alias("overlaps"))

    def by_broadcast(self) -> Column:
        """Broadcast the items and return a column of the overlaps in each row's `text`."""
        rule = self.rule
        sc = self.items.sparkSession.sparkContext
        broadcast_items = sc.broadcast(self.items.toArrow())

        def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _find_overlaps(batches, broadcast_items.value, rule)

        overlaps = arrow_udf(search_batches, from_arrow_type(_OVERLAPS_TYPE))(
            sanitize_text()
        )
        return sort_array(array_distinct(overlaps))

    def by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Return the `digest` and overlaps (`found`) of each candidate text, using a shuffle join.

        Duplicate texts are verified only once. The result is checkpointed because adaptive query
        execution could not otherwise split a join skewed by heavily duplicated texts.
        """
        rule = self.rule
        n_shards = self.item_bytes // SHARD_BYTES + 1

        def verify_candidates(shard_items: pa.Table, shard_texts: pa.Table) -> pa.Table:
            [overlaps] = _find_overlaps(
                [shard_texts["text"].combine_chunks()], shard_items, rule
            )
            return pa.table({"digest": shard_texts["digest"], "found": overlaps})

        shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
        items = materialize(self.items.distinct().withColumn("shard", shard))
        texts = docs.select(text_digest(), sanitize_text().alias("text"))
        hits = materialize(self._hit_shards(texts, items))
        candidate_texts = texts.join(
            materialize_lookup(hits.select("digest").distinct()), "digest", "left_semi"
        )
        candidates = materialize(hits.join(candidate_texts.distinct(), "digest"))

        # Salt skewed shards to spread their candidate texts across several groups.
        n_salts_expr = ceil(F.sum(octet_length("text")) / _VISITING_BYTES).alias(
            "pieces"
        )
        salt_counts = materialize_lookup(candidates.groupBy("shard").agg(n_salts_expr))
        n_salts = col("pieces")
        all_salts = explode(sequence(lit(0), n_salts - 1))
        text_salt = pmod(xxhash64("digest"), n_salts)
        item_groups, text_groups = (
            df.join(salt_counts, "shard")
            .withColumn("piece", salt)
            .groupBy("shard", "piece")
            for df, salt in ((items, all_salts), (candidates, text_salt))
        )
        schema = (
            f"digest binary, found {from_arrow_type(_OVERLAPS_TYPE).simpleString()}"
        )
        merged_overlaps = sort_array(
            array_distinct(flatten(collect_list("found")))
        ).alias("found")
        return materialize(
            item_groups.cogroup(text_groups)
            .applyInArrow(verify_candidates, schema)
            .groupBy("digest")
            .agg(merged_overlaps)
        )

    def _hit_shards(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return distinct (`digest`, `shard`) rows where the two share a seed or seed pair."""
        rule, masks = self.rule, self.masks

        def extract_item_seeds(shard_items: pa.Table) -> pa.Table:
            """Return a shard's seeds, with frequent ones rehashed into null-shard markers."""
            seed_table = SeedTable(shard_items["text"].to_pylist(), rule)
            seeds = np.concatenate(
                [mix64(seed_table.frequent), seed_table.keys()]
            ).view(np.int64)
            is_marker = np.arange(len(seeds)) < len(seed_table.frequent)
            shard_ids = pa.array(
                np.full(len(seeds), shard_items["shard"][0].as_py()), mask=is_marker
            )
            return pa.table({"seed": seeds, "shard": shard_ids})

        def extract_candidate_seeds(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            tokenized = TokenizedTexts(batch["text"].to_pylist())
            spaced_seeds, starts = tokenized.seeds(masks)
            frequent_starts = starts[bloom_filter.value.may_hold(mix64(spaced_seeds))]
            for seeds, positions in chain(
                [(spaced_seeds, starts)],
                tokenized.pairs_around(frequent_starts, rule.window),
            ):
                is_candidate = bloom_filter.value.may_hold(seeds)
                digests = batch["digest"].take(
                    tokenized.text_of(positions[is_candidate])
                )
                table = pa.table(
                    {"digest": digests, "seed": seeds[is_candidate].view(np.int64)}
                )
                yield from table.group_by(table.column_names, False).aggregate(
                    []
                ).to_batches()

        def extract_text_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"], _BATCH_BYTES):
                    yield from extract_candidate_seeds(batch[row_slice])

        items_by_shard = items.groupBy("shard")
        item_seeds = materialize(
            items_by_shard.applyInArrow(extract_item_seeds, "seed long, shard long")
        )
        filter_bytes = min(
            _FILTER_BYTES_PER_ITEM_BYTE * self.item_bytes, MAX_FILTER_BYTES
        )
        sc = texts.sparkSession.sparkContext
        bloom_filter = sc.broadcast(BloomFilter.of(item_seeds, "seed", filter_bytes))
        candidate_seeds = texts.mapInArrow(
            extract_text_seeds, "digest binary, seed long"
        )
        return (
            candidate_seeds.join(item_seeds.dropna(), "seed")
            .select("digest", "shard")
            .distinct()
        )


def _find_overlaps(
    batches: Iterable[pa.Array], items: pa.Table, rule: OverlapRule
) -> Iterator[pa.Array]:
    """Yield the overlaps with `items` for each batch of texts, tokenizing each text only once."""
    seed_table = SeedTable(items["text"].to_pylist(), rule)
    labels = list(zip(*(items[name].to_pylist() for name in _LABEL_FIELDS)))

    def search_texts(texts: list[str]) -> list[list[tuple]]:
        tokenized = TokenizedTexts(texts)
        results = [[]] * len(texts)
        overlaps = seed_table.overlaps(tokenized)
        text_indices, group_starts = np.unique(overlaps[:, 0], return_index=True)
        for text_idx, text_overlaps in zip(
            text_indices, np.split(overlaps, group_starts[1:])
        ):
            spans = tokenized.characters(
                text_idx, texts[text_idx], text_overlaps[:, 2:]
            ).tolist()
            results[text_idx] = [
                (*span, *labels[item_idx])
                for span, item_idx in zip(spans, text_overlaps[:, 1])
            ]
        return results

    for texts in batches:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in text_slices(texts, _BATCH_BYTES)
        )
        yield pa.array(
            [spans for chunk in chunks for spans in search_texts(chunk)], _OVERLAPS_TYPE
        )
