from __future__ import annotations

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tickframe.llm import bpe
from tickframe.llm.tables import SCHEMAS, read_documents
from tickframe.llm.vocabulary import read_ranks
from tickframe.sources.tables import from_rows
from tickframe.workspace import materialize

ITEM = generate_text(50, 30)
LONG = generate_text(1, 6000)
# The token in document 6 is a fake credential.
TEXTS = {
    0: (LONG, "en"),
    1: (generate_text(2, 200, "de"), "de"),
    2: (generate_text(3, 200), None),
    3: (LONG, "en"),
    4: (f"{LONG} Thehe.", "en"),
    5: (f"{generate_text(4, 100)} {ITEM}", "en"),
    6: (f"{generate_text(5, 100)} token=madeup123", "en"),
    7: (None, "en"),
    8: ("123 456", "en"),
    9: ("漢字 かな", None),
}


def write_tables(spark, folder, texts) -> str:
    rows = [
        (id_, text, lang, None, text and len(text))
        for id_, (text, lang) in texts.items()
    ]
    for name, table_rows in {
        "documents": rows + rows[1:2],
        "benchmark": [(1, ITEM)],
    }.items():
        from_rows(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    folder = write_tables(spark, tmp_path, TEXTS)
    docs_df = input_df = with_conflicting_columns(read_documents(spark, folder))
    expected_ids_by_stage = [
        [0, 1, 1, 2, 3, 4, 5, 6],
        [0, 1, 2, 5, 6],
        [0, 1, 2, 6],
        [0, 1, 2, 6],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, expected_ids_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids
    masked = collect_by_id(docs_df)[6]
    assert masked.text.endswith(". [REDACTED]") and masked.n_chars == len(masked.text)
    encoded = collect_by_id(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, folder)
    )
    assert sorted(encoded) == expected_ids_by_stage[-1]
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded.values())


def test_masks_secrets_without_n_chars_column(spark):
    masked_df = corpus_pipeline.mask_secrets(
        spark, make_documents_df(spark, [TEXTS[6][0], "", None]), ""
    )
    assert sorted(masked_df.collect()) == [
        (0, f"{generate_text(5, 100)} [REDACTED]"),
        (1, ""),
        (2, None),
    ]


def test_token_ids_decode_to_retained_texts(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, TEXTS))
    decoded_df = result.select(
        "doc_id", bpe.decode(col("ids"), read_ranks()).cast("string")
    )
    expected = {doc_id: TEXTS[doc_id][0] for doc_id in (0, 1, 2)}
    assert dict(decoded_df.collect()) == {
        **expected,
        6: f"{generate_text(5, 100)} [REDACTED]",
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, {})).collect() == []
