from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import bpe, queries
from tickframe.llm.vocabulary import SPLIT_PATTERN, BpeEncoder, PreTokenizer, read_ranks
from tickframe.sources.tables import from_rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def mergers(ranks):
    return BpeEncoder(ranks), make_reference_encoder(ranks, r"[\s\S]+")


@settings(deadline=None)
@given(
    st.lists(
        st.text(min_size=1) | st.text("aeth ", min_size=1, max_size=120), max_size=12
    )
)
def test_bpe_merges_match_tiktoken(mergers, pieces):
    encoder, reference_encode = mergers
    assert encoder.encode(pa.array(pieces, pa.string())).to_pylist() == [
        *map(reference_encode, pieces)
    ]


def test_every_token_encodes_to_its_rank(ranks, mergers):
    tokens = [token for token in ranks if token]
    assert mergers[0].encode(pa.array(tokens)).to_pylist() == [
        [ranks[token]] for token in tokens
    ]


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="byte-level"):
        BpeEncoder({b"a": 0})


@pytest.mark.parametrize(
    ("pattern", "chunk_length", "overlap"),
    [
        (SPLIT_PATTERN, 40, 16),
        (SPLIT_PATTERN, 5, 1),
        (r"\p{N}{1,3}|\p{L}+|[^\p{N}\p{L}]", 20, 20),
    ],
)
def test_chunked_encoding_matches_single_pass(
    spark, ranks, pattern, chunk_length, overlap
):
    rng = random.Random(overlap)
    fragments = [
        "'ll",
        "'s",
        "'",
        "l",
        " ",
        "  ",
        "\n",
        "the",
        "1234567",
        "é",
        "漢",
        "🙂",
        "!?",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        "a" * 500,
        " " * 333 + "x",
        "1" * 200,
        f"{generate_text(1, 30)} {'z' * 90} {generate_text(2, 30)}",
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), ranks, pattern, chunk_length, overlap
    )
    assert collect_ordered_column(encoded_df, "ids") == [
        *map(make_reference_encoder(ranks, pattern), texts)
    ]


def test_edge_case_and_long_texts_round_trip(spark, ranks):
    texts = [
        None,
        "",
        "\0",
        "<|endoftext|>",
        "a\u0085\u00a0 b",
        generate_text(1, 60_000),
        "ab" * 40_000,
    ]
    encoded_df = bpe.encode(make_documents_df(spark, texts), ranks)
    result = collect_by_id(
        encoded_df.withColumn("decoded", bpe.decode(encoded_df.ids, ranks))
    )
    reference_encode = make_reference_encoder(ranks)
    for doc_id, text in enumerate(texts):
        assert result[doc_id][1:] == (
            reference_encode(text or ""),
            (text or "").encode(),
        )


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encode_matches = make_reference_encoder(
        {bytes([value]): value for value in range(256)}, character_class
    )
    assert set(PreTokenizer(character_class).split(text)) == set(
        bytes(encode_matches(text)).decode()
    )


def test_recently_assigned_code_points_do_not_shift_token_boundaries(spark, ranks):
    texts = [
        f"{char}'s the{char}. " * count
        for char in "\u0558\U00011de0"
        for count in (1, 30)
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, texts), ranks, chunk_length=40, overlap=16
    )
    assert collect_ordered_column(encoded_df, "ids") == [
        *map(make_reference_encoder(ranks), texts)
    ]


def test_long_documents_with_duplicate_ids_are_encoded_separately(spark, ranks):
    rows = [(1, generate_text(1, 50))] * 3 + [
        (1, generate_text(2, 50)),
        (None, generate_text(1, 50)),
    ]
    encoded_rows = bpe.encode(
        make_documents_df_with_ids(spark, rows), ranks, chunk_length=64, overlap=32
    ).collect()
    reference_encode = make_reference_encoder(ranks)
    expected = [(doc_id, reference_encode(text)) for doc_id, text in rows]
    assert sorted(map(tuple, encoded_rows), key=repr) == sorted(expected, key=repr)


def test_decode_returns_raw_bytes_or_null(spark, ranks):
    id_lists = [[ranks[b"\xc3"]], [], None, [5, 999_999], [-1], [5, None]]
    ids_df = from_rows(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = collect_ordered_column(
        ids_df.withColumn("bytes", bpe.decode(ids_df.ids, ranks)), "bytes"
    )
    assert decoded == [b"\xc3", b"", None, None, None, None]


def test_sample_corpus_round_trips_and_matches_tiktoken(
    spark, tables, sample_texts, ranks
):
    result = collect_by_id(queries.bpe_round_trip(spark, tables))
    reference_encode = make_reference_encoder(ranks)
    assert result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        ids = reference_encode(text)
        digests = [
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert result[doc_id] == (
            doc_id,
            len(ids),
            *(digest.hexdigest() for digest in digests),
        )
