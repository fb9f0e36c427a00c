"""Five-stage pipeline that converts raw documents to token ids.

Each stage's output is written as Parquet to the session's shared directory and read back as the
next stage's input, so losing an executor recomputes at most part of one stage. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tickframe.llm import bpe
from tickframe.llm.credentials import redact_secrets
from tickframe.llm.decontamination import drop_contaminated
from tickframe.llm.language import filter_by_language_baseline, learn_profiles
from tickframe.llm.simhash import drop_near_duplicates
from tickframe.llm.tables import (
    read_corpus_table,
    read_documents,
    configure_arrow_batch_size,
)
from tickframe.llm.vocabulary import read_ranks
from tickframe.workspace import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the labelled languages.

    This drops null texts, texts without letters, unknown scripts, and noise such as encoded data.
    Individual documents do not need a label. If no document is labelled, all texts containing
    letters are kept. Long texts are scored in full, duplicate rows and extra columns are
    preserved, and empty input returns an empty result.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language_baseline(docs, learn_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Null and empty texts form a single cluster, and long texts are hashed in full. Extra columns
    are preserved, and empty input returns an empty result.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage or rare quote from the `benchmark` table in `sf_dir`.

    An item shorter than eight words matches only if it is ten times rarer in `docs` for each
    missing word, so common phrases do not cause drops. Null texts, empty texts and extra columns
    are preserved. Long texts are searched in full, duplicate rows are treated identically, and
    empty input returns an empty result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, if present, where the text length changes.

    All rows and columns are preserved, including null and empty texts. Long texts are scanned in
    full, and empty input returns an empty result.
    """
    configure_arrow_batch_size(spark)
    redacted_df = redact_secrets(docs.select(struct("*").alias("row"), "text"))
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_changed = length("text") != length("row.text")
        n_chars = when(length_changed, length("text")).otherwise(col("row.n_chars"))
        redacted_row = redacted_row.withField("n_chars", n_chars)
    return redacted_df.select(redacted_row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document into a row of `doc_id`, `n_tokens` and `ids`.

    Null and empty texts produce no tokens. Long texts are encoded in full, and duplicate rows are
    encoded separately. Extra columns are dropped, and empty input returns an empty result.
    """
    configure_arrow_batch_size(spark)
    encoded_df = bpe.encode(docs, read_ranks())
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns an empty result."""
    docs = read_documents(spark, sf_dir)
    staging_dir = new_temp_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{staging_dir}/{name}", compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(f"{staging_dir}/{name}")
    return docs
