"""Test the invariants that all document operators must satisfy on edge-case input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import (
    make_documents_df_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tickframe.llm import bpe
from tickframe.llm.credentials import find_secrets, redact_secrets
from tickframe.llm.decontamination import drop_contaminated, find_contamination
from tickframe.llm.language import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
)
from tickframe.llm.licenses import find_licenses
from tickframe.llm.pii import find_personal_data
from tickframe.llm.quality import assess_quality
from tickframe.llm.repeats import remove_repeats
from tickframe.llm.simhash import drop_near_duplicates, near_duplicates
from tickframe.sources.tables import from_rows

PROFILES = LanguageProfiles({"en": ["n", "e", "h"]}, 3)
BYTE_RANKS = {bytes([value]): value for value in range(256)}


def items(docs_df):
    benchmark_df = from_rows(
        docs_df.sparkSession, [(1, generate_text(9, 20))], "item_id long, text string"
    )
    return with_conflicting_columns(benchmark_df)


REPORTS = {
    "licenses": find_licenses,
    "language": lambda df: identify_languages(df, PROFILES),
    "bpe": lambda df: bpe.encode(df, BYTE_RANKS, chunk_length=300),
    "secrets": find_secrets,
    "personal data": find_personal_data,
    "contamination": lambda df: find_contamination(df, items(df)),
    "shuffled contamination": lambda df: find_contamination(
        df, items(df), max_broadcast_bytes=0
    ),
    "quality": assess_quality,
    "near duplicates": near_duplicates,
    "repeats": remove_repeats,
}
FILTERS = {
    "language": lambda df: filter_by_language(df, PROFILES),
    "near duplicates": drop_near_duplicates,
    "contamination": lambda df: drop_contaminated(df, items(df)),
    "shuffled contamination": lambda df: drop_contaminated(
        df, items(df), max_broadcast_bytes=0
    ),
    "secrets": redact_secrets,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_one_result_per_row_regardless_of_extra_columns(spark, name):
    rows = [(1, generate_text(1, 90))] * 2 + [
        (2, None),
        (3, ""),
        (None, generate_text(2, 90)),
        (None, None),
    ]
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.range(4, 5).select(
        "id", unhex(lit("61FF62")).cast("string")
    )
    docs_df = make_documents_df_with_ids(spark, rows).union(invalid_utf8_df)
    expected = Counter(map(repr, REPORTS[name](docs_df).collect()))
    result = REPORTS[name](with_conflicting_columns(docs_df).repartition(3)).collect()
    assert Counter(row.doc_id for row in result) == {1: 2, 2: 1, 3: 1, 4: 1, None: 2}
    assert Counter(map(repr, result)) == expected
    assert len({repr(row) for row in result if row.doc_id == 1}) == 1


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_all_columns(spark, name):
    docs_df = with_conflicting_columns(
        make_documents_df_with_ids(
            spark, [(1, generate_text(1, 90)), (None, generate_text(2, 90))]
        )
    )
    filtered_df = FILTERS[name](docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(docs_df.collect())


@pytest.mark.parametrize(
    "operator", [*REPORTS.values(), *FILTERS.values()], ids=[*REPORTS, *FILTERS]
)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_documents_df_with_ids(spark, [])).collect() == []
