"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tickframe.llm.tables import SCHEMAS
from tickframe.sources.tables import from_rows

SYLLABLES = {
    "en": "th he in er an re on at en nd ing sh wh ly".split(),
    "de": "sch ein ung ver keit ä ü ß tz pf ge be zu lich".split(),
    "ru": "ов ст но ра ко ли ть ен про жи ще ый".split(),
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row identity digest target fingerprint root node first copy number last ids counts cleaning "
    "guess score kept n_words overlaps found secrets licenses host path rule verdict trust a.b "
    "leaf tree position proof part at start end turns kind blank opens _block"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for word_number in range(1, n_words + 1):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))))
        parts.append(
            ".\n" if word_number % 36 == 0 else ". " if word_number % 9 == 0 else " "
        )
    return "".join(parts[:-1]) + "."


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return from_rows(spark, rows, "doc_id long, text string")


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_rows(spark, rows, SCHEMAS["conversations"])


def load_sample_turns(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/conversations.parquet")
    return [
        *zip(*(table[name].to_pylist() for name in ("conv_id", "turn", "role", "text")))
    ]


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return sorted (turn, role, text) tuples per `conv_id`. Null roles and texts become empty."""
    turns_by_id: dict[int | None, list[tuple]] = {}
    for conv_id, turn, role, text in rows:
        turns_by_id.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        id_: sorted(turns, key=lambda t: (t[0] is not None, t))
        for id_, turns in turns_by_id.items()
    }


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_ordered_column(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, ordered by the DataFrame's first column."""
    return [row[column] for _, row in sorted(collect_by_id(df).items())]
