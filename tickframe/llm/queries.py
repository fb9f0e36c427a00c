"""Queries that run each corpus operator on a full table and reduce large outputs to digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    nullif,
    sha2,
    size,
    sort_array,
)

from tickframe.llm import bpe, credentials, pii, urls
from tickframe.llm.decontamination import find_contamination, filter_leaks
from tickframe.llm.language import identify_languages, learn_profiles
from tickframe.llm.licenses import find_licenses
from tickframe.llm.quality import assess_quality
from tickframe.llm.repeats import remove_repeats
from tickframe.llm.simhash import near_duplicates
from tickframe.llm.tables import read_corpus_table, read_documents
from tickframe.llm.text import count_spans_of_kind, format_spans
from tickframe.llm.vocabulary import read_ranks
from tickframe.sources.tables import from_rows

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence names and the evidence for each notice."""
    scanned = find_licenses(read_documents(spark, folder))
    license_names = array_join(sort_array(array_distinct("licenses.license")), ",")
    return scanned.select(
        "doc_id",
        (size("licenses") > 0).alias("has_license"),
        nullif(license_names, lit("")).alias("license"),
        col("licenses").alias("notices"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, using profiles trained on all but a 20% holdout."""
    docs = read_documents(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_ranks()
    return bpe.encode(read_documents(spark, folder), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to its host's link graph scores."""
    pages = read_corpus_table(spark, folder, "pages")
    return urls.filter_urls(pages, from_rows(spark, URL_RULES, urls.RULES_SCHEMA))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base kinds, plus all spans."""
    scanned = credentials.find_secrets(read_documents(spark, folder))
    return scanned.select(
        "doc_id", *_summarize_spans(col("secrets"), credentials.BASE_KINDS)
    )


def pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the base kinds, and all spans."""
    scanned = pii.find_personal_data(read_documents(spark, folder))
    max_score = array_max("personal_data.score").alias("max_score")
    return scanned.select(
        "doc_id", *_summarize_spans(col("personal_data"), pii.BASE_KINDS), max_score
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and overlap spans."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    scanned = find_contamination(read_documents(spark, folder), benchmark)
    n_items = size(array_distinct(filter_leaks(col("overlaps")).item_id)).cast("long")
    return scanned.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "overlaps",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, keep flag and line cleaning summary."""
    return assess_quality(read_documents(spark, folder)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_removed_lines", "lost_share"),
        array_join("failed_rules", ",").alias("failed_rules"),
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return near_duplicates(read_documents(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _summarize_spans(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span.kind.isin(*base_kinds))
    counts = [
        count_spans_of_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds
    ]
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*counts, digest, format_spans(spans).alias("spans")]


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
