from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import queries
from tickframe.llm.bloom import BloomFilter
from tickframe.llm.decontamination import drop_contaminated, find_contamination
from tickframe.llm.seed_table import SeedTable
from tickframe.llm.spaced_seeds import OverlapRule, TokenizedTexts
from tickframe.sources.tables import from_rows

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [1 << 20, -1], ids=["broadcast", "shuffle"]
)


def make_benchmark_df(spark, rows):
    return from_rows(spark, rows, "item_id long, text string")


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def is_contaminated(text: str, item: str) -> bool:
    """Check for contamination by brute force over all alignments of the text and the item."""
    item_tokens = tokenize_words(item)
    diagonals = defaultdict(list)
    min_matches = min(13, len(item_tokens), max(8, -(-len(item_tokens) * 4 // 5)))
    for text_pos, text_token in enumerate(tokenize_words(text)):
        for item_pos, item_token in enumerate(item_tokens):
            if text_token == item_token:
                diagonals[text_pos - item_pos].append(text_pos)
    return any(
        b - a < 16
        for matches in diagonals.values()
        for a, b in zip(matches, matches[min_matches - 1 :])
    )


@pytest.mark.parametrize("length", range(8, 17))
def test_seed_masks_cover_all_allowed_substitution_patterns(length):
    rule = OverlapRule()
    seed_pattern = re.compile("|".join(mask.replace("0", ".") for mask in rule.masks))
    for substituted in combinations(
        range(length), length - rule.required(np.array(length))
    ):
        assert seed_pattern.search(
            "".join("0" if i in substituted else "1" for i in range(length))
        )


@PARAMETRIZE_JOIN_STRATEGIES
def test_overlaps_match_brute_force_alignment(spark, limit):
    rng = random.Random(2)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([5, 8, 10, 14, 16, 25, 40])
    ]
    texts = []
    for seed in range(100, 250):
        edit_rate, words = rng.choice([0, 0.1, 0.2, 0.35]), rng.choice(items).split()
        edited = ["other" if rng.random() < edit_rate else word for word in words]
        texts.append(
            f"{generate_text(seed, 5)} {' '.join(edited[rng.choice([0, 0, 3]) :])}"
        )
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        max_broadcast_bytes=limit,
    )
    expected = [
        {n for n, item in enumerate(items) if is_contaminated(text, item)}
        for text in texts
    ]
    assert [
        {span.item_id for span in spans}
        for spans in collect_ordered_column(result_df, "overlaps")
    ] == expected
    assert 30 < sum(map(bool, expected)) < 120


@PARAMETRIZE_JOIN_STRATEGIES
def test_span_offsets_and_edge_case_rows(spark, limit):
    item = generate_text(1, 20, "de")
    long_text = generate_text(2, 40_000)
    noisy_item = item.upper().replace(" ", "!! ")
    item_words = item.split()
    texts = [
        f"Straße 🙂 {item}",
        noisy_item,
        f"{item} {long_text} {item}",
        None,
        "",
        "?!",
    ]
    texts += [" ".join(item_words[:10]), " ".join(item_words[10:])]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")]
    )
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, max_broadcast_bytes=limit
    )
    length = len(item) - 1
    second_start = len(item) + len(long_text) + 2
    spans = [
        [(9, 9 + length)],
        [(0, len(noisy_item) - 1)],
        [(0, length), (second_start, second_start + length)],
    ]
    labels = [(item_id, "passage", True) for item_id in (None, 1)]
    expected = [
        [(*span, *label) for span in doc_spans for label in labels]
        for doc_spans in spans
    ]
    assert collect_ordered_column(result_df, "overlaps") == expected + [[]] * 5
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), benchmark_df, max_broadcast_bytes=limit
    )
    assert collect_ordered_column(clean_df, "text") == texts[3:]


@PARAMETRIZE_JOIN_STRATEGIES
def test_short_items_match_only_when_quoted_in_full(spark, limit):
    items = [
        "Thermoluminescence",
        "Define ozone",
        *(generate_text(n, n)[:-1] for n in range(3, 8)),
    ]
    prefix = generate_text(20, 30)
    suffix = generate_text(21, 30)
    texts = [f"{prefix} {item.upper()}, {suffix}" for item in items]
    texts += [" ".join([prefix, *item.split()[:-1], "other", suffix]) for item in items]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    start = len(prefix) + 1
    expected = [
        [(start, start + len(item), n, "quote", True)] for n, item in enumerate(items)
    ]
    any_quote_rule = OverlapRule(rarity=1)
    result_df = find_contamination(docs_df, benchmark_df, any_quote_rule, limit)
    assert collect_ordered_column(result_df, "overlaps") == expected + [[]] * len(items)
    clean_df = drop_contaminated(docs_df, benchmark_df, any_quote_rule, limit)
    assert collect_ordered_column(clean_df, "text") == texts[len(items) :]


@PARAMETRIZE_JOIN_STRATEGIES
def test_unsegmented_scripts_are_matched_by_character(spark, limit):
    # Synthetic benchmark questions.
    items = [
        "小明每天早上骑车去学校需要多少分钟",
        "このりんごはぜんぶでいくらですか",
        "แมวของเขาชอบอาหารอะไร",
        "哪条河流最长呢",
    ]
    texts = [f"{item[-2:]}{item}{item[:2]}" for item in items]
    texts += [items[0].replace("骑车", "走路"), items[0][:9], items[3][:-1]]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        max_broadcast_bytes=limit,
    )
    expected = [[(2, 2 + len(item), item_id)] for item_id, item in enumerate(items)]
    spans = [
        [span[:3] for span in doc_spans]
        for doc_spans in collect_ordered_column(result_df, "overlaps")
    ]
    assert spans == [*expected, [(0, len(items[0]), 0)], [], []]


@PARAMETRIZE_JOIN_STRATEGIES
def test_reports_all_quotes_but_flags_only_rare_ones_as_leaks(spark, limit):
    rare = generate_text(1, 7)
    common = generate_text(2, 7)
    texts = [
        "Yes, it is.",
        "It is 42.",
        "It is 421.",
        "He moved to the United States in 1990.",
    ]
    texts += [
        rare,
        f"{rare} and {rare}",
        *[common] * 3,
        *(generate_text(n, 20) for n in range(3, 14)),
    ]
    benchmark_df = make_benchmark_df(
        spark, enumerate(["yes", "42", "United States", rare, common, "", "YES!"])
    )
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, max_broadcast_bytes=limit
    )
    assert [
        [(s.item_id, s.leak) for s in spans]
        for spans in collect_ordered_column(result_df, "overlaps")
    ] == [
        *([(0, False)], [(1, False)], [], [(2, False)], [(3, True)], [(3, True)] * 2),
        *[[(4, False)]] * 3,
        *[[]] * 11,
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), benchmark_df, max_broadcast_bytes=limit
    )
    assert collect_ordered_column(clean_df, "text") == texts[:4] + texts[6:]


def generate_items_with_shared_stems(
    num_items: int, num_texts: int
) -> tuple[list[str], list[str]]:
    """Generate items sharing stems of varied length, some with a variable word, and perturbed texts."""
    rng = random.Random(num_items)
    stems = [
        tokenize_words(generate_text(size, size)) for size in (6, 8, 11, 12, 13, 15, 20)
    ]
    vocabulary = tokenize_words(generate_text(0, 60))

    def generate_item() -> list[str]:
        stem = list(rng.choice(stems))
        if len(stem) % 2:
            stem[4] = rng.choice(vocabulary)
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9])) for _ in "ab"
        )
        return [*prefix, *stem, *suffix, *rng.choices(vocabulary, k=2)]

    items = [generate_item() for _ in range(num_items)]
    sampled = (
        rng.choice([generate_item(), rng.choice(items)]) for _ in range(num_texts)
    )
    edited = (
        [word if rng.random() > 0.15 else "other" for word in words]
        for words in sampled
    )
    return [*map(" ".join, items)], [*map(" ".join, edited)]


def test_frequent_seed_handling_preserves_overlaps_and_spans(monkeypatch):
    items, texts = generate_items_with_shared_stems(400, 400)
    table = SeedTable(items, OverlapRule())
    monkeypatch.setattr("tickframe.llm.seed_table._MAX_POSTINGS", len(items))
    uncapped_table = SeedTable(items, OverlapRule())
    assert len(table.frequent) > 100 and not len(uncapped_table.frequent)
    assert (
        table.overlaps(TokenizedTexts(texts)).tolist()
        == uncapped_table.overlaps(TokenizedTexts(texts)).tolist()
        != []
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_shared_stem_overlaps_match_brute_force_alignment(spark, limit, monkeypatch):
    monkeypatch.setattr("tickframe.llm.decontamination.SHARD_BYTES", 15_000)
    monkeypatch.setattr("tickframe.llm.decontamination._VISITING_BYTES", 3_000)
    items, texts = generate_items_with_shared_stems(200, 100)
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        max_broadcast_bytes=limit,
    )
    expected = [
        {n for n, item in enumerate(items) if is_contaminated(text, item)}
        for text in texts
    ]
    assert [
        {span.item_id for span in spans}
        for spans in collect_ordered_column(result_df, "overlaps")
    ] == expected


@pytest.mark.parametrize("limit", [1 << 22, -1], ids=["broadcast", "shuffle"])
def test_candidate_count_stays_bounded_as_more_items_share_a_stem(
    spark, limit, monkeypatch
):
    num_candidates = spark.sparkContext.accumulator(0)
    original_verify = SeedTable._verify
    counts = []

    def count_and_verify(table, texts, text_positions, item_positions):
        num_candidates.add(len(text_positions))
        return original_verify(table, texts, text_positions, item_positions)

    monkeypatch.setattr(SeedTable, "_verify", count_and_verify)
    stem = "which of the following statements is true about"
    items = [f"{stem} {generate_text(seed, 12)}" for seed in range(10_000)]
    texts = [
        f"{generate_text(seed, 30)} {stem} {generate_text(-seed - 99, 30)}"
        for seed in range(20_000, 20_050)
    ]
    for num_items in (100, 10_000):
        benchmark_df, num_candidates.value = (
            make_benchmark_df(spark, enumerate(items[:num_items])),
            0,
        )
        clean_df = drop_contaminated(
            make_documents_df(spark, [*texts, items[0]]),
            benchmark_df,
            OverlapRule(),
            limit,
        )
        assert collect_ordered_column(clean_df, "text") == texts
        counts.append(num_candidates.value)
    assert 0 < counts[1] <= 2 * counts[0]


@PARAMETRIZE_JOIN_STRATEGIES
def test_empty_benchmark_drops_no_documents(spark, limit):
    docs_df = make_documents_df(spark, [generate_text(1, 30), None])
    assert (
        drop_contaminated(
            docs_df, make_benchmark_df(spark, []), max_broadcast_bytes=limit
        ).count()
        == 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (2, 5000)
    )
    seeds_df = from_rows(spark, [(value,) for value in members.tolist()], "seed long")
    bloom_filter = BloomFilter.of(seeds_df.repartition(3), "seed", 4 * len(members))
    assert bloom_filter.slots.nbytes == 4 * len(members)
    assert (
        bloom_filter.may_hold(members).all()
        and bloom_filter.may_hold(non_members).mean() < 0.01
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("tickframe.llm.decontamination.MAX_FILTER_BYTES", 8)
    item = generate_text(1, 30)
    docs_df = make_documents_df(
        spark, [generate_text(2, 80), *[f"{generate_text(3, 40)} {item}"] * 3]
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, item)]), max_broadcast_bytes=0
    )
    assert [*map(len, collect_ordered_column(result_df, "overlaps"))] == [0, 1, 1, 1]


def test_benchmark_overlaps_on_sample_corpus(spark, tables, sample_texts):
    result = collect_by_id(queries.benchmark_overlaps(spark, tables))
    items = dict(
        zip(*pq.read_table(f"{tables}/benchmark.parquet").to_pydict().values())
    )
    normalized_items = {
        item_id: " ".join(tokenize_words(item)) for item_id, item in items.items()
    }
    for doc_id, text in sample_texts.items():
        matched_ids, normalized_text = {
            span.item_id for span in result[doc_id].overlaps
        }, " ".join(tokenize_words(text))
        assert matched_ids >= {
            item_id
            for item_id, item in normalized_items.items()
            if item in normalized_text
        }
        assert all(is_contaminated(text, items[item_id]) for item_id in matched_ids)
        assert result[doc_id].contaminated == bool(matched_ids)
    assert any(row.contaminated for row in result.values())
