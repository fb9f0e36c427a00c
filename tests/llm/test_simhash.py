from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
)
from tickframe.llm import queries
from tickframe.llm.components import EDGE_SCHEMA, connected_components
from tickframe.llm.pigeonring import Ring, choose_cheapest_ring, find_hamming_edges
from tickframe.llm.simhash import drop_near_duplicates, near_duplicates
from tickframe.sources.tables import from_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("distance", "key_segments"),
    [(0, 3), (3, 1), (3, 2), (4, 2), (4, 3), (4, 4), (4, 5)],
)
def test_every_close_pair_has_a_viable_chain(distance, key_segments):
    ring = Ring(distance, key_segments)
    flip_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    differences = np.array(flip_masks, np.uint64)
    matched = np.zeros(len(flip_masks), bool)
    for chain, key in enumerate(ring.keys):
        candidates = np.flatnonzero(differences & key == 0)
        matched[
            candidates[
                ring.viable(differences[candidates], np.full(len(candidates), chain))
            ]
        ] = True
    assert matched.all()


def test_chains_prune_nearly_all_random_candidates():
    ring = Ring(4)
    differences = (
        np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64) & ~ring.keys[0]
    )
    assert len(ring.viable(differences, np.zeros(10_000, int))) < 10


def test_key_width_grows_with_corpus_size():
    rings = (choose_cheapest_ring(4, 10**power) for power in (3, 10, 12))
    assert [np.bitwise_count(ring.keys).min() for ring in rings] == [20, 27, 35]


@pytest.mark.parametrize("tile_size", [1024, 8])
def test_hamming_edge_components_match_brute_force(spark, tile_size):
    rng = random.Random(3)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    df = from_rows(spark, [(value,) for value in fingerprints], "fingerprint long")
    roots = dict(
        connected_components(find_hamming_edges(df, 4, tile_size=tile_size)).collect()
    )
    expected = brute_force_components({value: value for value in fingerprints})
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_edges_are_materialized_so_retries_cannot_change_them(spark, capsys):
    edges_df = find_hamming_edges(
        from_rows(spark, [(0,), (1,), (3,)], "fingerprint long"), 4
    )
    edges_df.distinct().explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert sorted(connected_components(edges_df).collect()) == [(1, 0), (3, 0)]


def test_components_are_merged_across_partitions(spark):
    path = random.Random(1).sample(range(400), 400)
    pairs = [*zip(path, path[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    edges_df = from_rows(spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        roots = connected_components(edges_df, links_per_task=100).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    star_roots = [(node, 1000) for node in [*range(1001, 1300), 2000]]
    assert sorted(roots) == [(node, 0) for node in range(1, 400)] + star_roots


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "ONE",
        "É b",
        "é b",
        "a\u00a0b c\x1cd",
        "a b c d e",
    ]
    texts += ["w " * 70_000, generate_text(1, 70_000)]
    result = collect_by_id(near_duplicates(make_documents_df(spark, texts)))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {
        id_: row.component_id for id_, row in result.items()
    } == brute_force_components(fingerprints)


def test_deduplication_keeps_one_row_per_component(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (3, f"{text_a} more"),
        (3, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
    ]
    rows += [(3, text_c), (8, None), (9, "")]
    deduplicated = drop_near_duplicates(
        make_documents_df_with_ids(spark, rows)
    ).collect()
    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (3, f"{text_a} more"),
        (None, text_b),
        (3, text_c),
        (8, None),
    }


def test_sample_corpus_groups_match_brute_force(spark, tables, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = [
        (id_, f"{fingerprints[id_]:016x}", root)
        for id_, root in brute_force_components(fingerprints).items()
    ]
    assert sorted(queries.simhash_groups(spark, tables).collect()) == sorted(expected)
