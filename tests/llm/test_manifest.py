from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tickframe.llm.bitmap_rank import with_position
from tickframe.llm.manifest import Manifest, build_manifest, compute_root_from_proof
from tickframe.llm.reports import manifest_report
from tickframe.llm.tables import SCHEMAS, read_documents
from tickframe.sources.tables import from_rows


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root of an in-memory Merkle tree and each leaf's proof (left and right siblings)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        children = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions)
        ):
            proof.append(
                (
                    "".join(children[parent][:offset]),
                    "".join(children[parent][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*siblings) for siblings in children], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def compute_expected_proofs(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Compute the expected rows of `Manifest.proofs` using an in-memory sort."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group], fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (
            doc_id,
            leaf,
            lang,
            position,
            subroot,
            root,
            (*leaf_proofs[position], *subroot_proof),
        )
        for lang, group, (subroot, leaf_proofs), subroot_proof in zip(
            langs, groups, subtrees, subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(group)
    ]


def table(spark, rows):
    return from_rows(spark, rows, SCHEMAS["documents"])


def collect_proofs(manifest: Manifest) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


def test_positions_match_sort_order(spark):
    rng = random.Random(1)
    sparse_keys = [
        rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(600)
    ]
    keys = [*range(-70, 200), *sparse_keys, -(2**63), 2**63 - 1, *[7] * 300, None, None]
    rows = [
        (rng.choice("aab") if n % 9 else None, key, n) for n, key in enumerate(keys)
    ]
    df = from_rows(spark, rows, "name string, key long, n int").repartition(5)
    result = with_position(df, col("name"), "key", "n").collect()
    assert sorted(row.n for row in result) == list(range(len(rows)))
    for name in ("a", "b", None):
        group_rows = sorted(
            (r.key is not None, r.key, r.n, r.position)
            for r in result
            if r.name == name
        )
        assert [position for *_, position in group_rows] == list(range(len(group_rows)))


def test_proofs_for_edge_case_rows_match_reference_tree(spark):
    group_sizes = {"en": 28, None: 10, "": 1, "é": 9, "\uffff": 3, "🙂": 4, "Z": 2}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    random.Random(2).shuffle(langs)
    rows = [
        (n * n - 90, generate_text(n, 5), lang, "web", n)
        for n, lang in enumerate(langs)
    ]
    rows += [(None, None, None, None, None)] * 2 + [(None, "", None, "", 0), *rows[:2]]
    rows += [
        (rows[5][0], "another", *rows[5][2:]),
        (2**62, generate_text(1, 60_000), "en", "1:-", -1),
    ]
    manifest = build_manifest(
        with_conflicting_columns(table(spark, rows)).repartition(3), fan_out=3
    )
    assert collect_proofs(manifest) == Counter(compute_expected_proofs(rows, 3))
    roots_df = manifest.proofs().select(
        compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert roots_df.distinct().collect() == [(manifest.root,)]


def test_persisted_manifest_detects_tampered_rows(spark, tmp_path):
    rows = [(n, f"Text {n}.", "en", "web", 7) for n in range(9)] + [
        (9, None, "de", None, None)
    ]
    original_manifest = build_manifest(table(spark, rows), tmp_path / "manifest")
    manifest = Manifest.load(spark, tmp_path / "manifest")
    assert manifest == original_manifest
    # Simulate tampering: each row differs in one field, and the last has an unknown ID.
    tampered = [(0, "text 0.", "en", "web", 7), (1, "Text 1.", "de", "web", 7)]
    tampered += [(2, "Text 2.", "en", "we", 7), (3, "Text 3.", "en", "web", 8)]
    tampered += [(9, "", "de", None, None), (99, *rows[4][1:])]
    result = collect_by_id(
        manifest.verify(with_conflicting_columns(table(spark, tampered + rows[4:9])))
    )
    assert {doc_id for doc_id, row in result.items() if row.verified} == {4, 5, 6, 7, 8}
    assert (result[1].group, result[1].leaf) == ("en", compute_leaf_hash(rows[1]))
    assert (result[99].proof, result[99].verified) == (None, False)


def test_audit_and_changes_report_removed_added_and_revised_rows(spark, monkeypatch):
    rows = [(n, f"Text {n}.", "en", "web", 7) for n in range(64)]
    edge_cases = [(None, None, None, None, None)] * 3 + [
        (70, "", None, "web", 0),
        (71, "b", None, "", 1),
    ]
    # Simulate tampering: one update, three deletes, one duplicate and one insert.
    tampered = [
        *rows[:20],
        (20, "Edited.", "en", "web", 7),
        *rows[21:],
        edge_cases[0],
        edge_cases[4],
        edge_cases[4],
    ]
    tampered = with_conflicting_columns(
        table(spark, [*tampered, (99, "New.", "de", "web", 4)])
    )
    old, new = (
        build_manifest(df, fan_out=2)
        for df in (table(spark, rows + edge_cases), tampered)
    )
    expected = [(20, "revised", 1, 1), (None, "removed", 2, 0), (70, "removed", 1, 0)]
    expected += [(71, "added", 0, 1), (99, "added", 0, 1)]
    assert Counter(old.audit(tampered).collect()) == Counter(expected)
    assert Counter(old.changes(new).collect()) == Counter(expected)
    assert new.audit(tampered).isEmpty() and new.changes(new).isEmpty()
    assert sum(row.n_removed for row in old.audit(tampered.limit(0)).collect()) == len(
        rows + edge_cases
    )
    with pytest.raises(ValueError, match="fan-out"):
        old.changes(replace(new, fan_out=8))

    monkeypatch.setattr(
        "tickframe.llm.manifest._differences", lambda candidates_df, _: candidates_df
    )
    compared_rows = old.changes(new).filter("tree.group = 'en'").collect()
    assert sorted(row.doc_id for row in compared_rows) == list(range(16, 24))


def test_verifies_rows_with_duplicate_ids(spark):
    docs_df = table(
        spark, [(id_, text, "en", None, 1) for id_ in (1, None) for text in "aab"]
    )
    assert [row.verified for row in manifest_report(docs_df, docs_df).collect()] == [
        True
    ] * 6


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (5, "Alone.", "en", "web", 6)
    leaf = compute_leaf_hash(row)
    docs_df = table(spark, [row])
    assert manifest_report(docs_df, docs_df).collect() == [
        (5, leaf, leaf, leaf, digest(), leaf, True)
    ]
    empty_manifest = build_manifest(docs_df.limit(0))
    assert empty_manifest.root is None and empty_manifest.proofs().collect() == []
    assert [row.verified for row in empty_manifest.verify(docs_df).collect()] == [False]
    assert (
        empty_manifest.audit(docs_df).collect() == [(5, "added", 0, 1)]
        and empty_manifest.changes(empty_manifest).isEmpty()
    )


def test_builds_sample_corpus_manifest_without_sorting_by_id(
    spark, tables, capsys, monkeypatch
):
    def wrap_with_explain(action):
        return lambda df: df.explain() or action(df)

    monkeypatch.setattr(
        DataFrame, "checkpoint", wrap_with_explain(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(wrap_with_explain(DataFrame.write.fget))
    )
    docs_df = read_documents(spark, tables)
    manifest = build_manifest(docs_df)
    assert not re.search(
        r"(?:Sort \[|rangepartitioning\()doc_id", capsys.readouterr().out
    )
    rows = pq.read_table(
        f"{tables}/documents.parquet", columns=docs_df.columns
    ).to_pylist()
    assert collect_proofs(manifest) == Counter(
        compute_expected_proofs([tuple(row.values()) for row in rows])
    )
