"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    collect_by_id,
    group_turns_by_conversation,
    generate_text,
    load_sample_turns,
    make_turns_df,
    with_conflicting_columns,
)
from tickframe.llm.conversations import repair_conversations, explode_repaired_turns
from tickframe.llm.reports import repair_report
from tickframe.llm.tables import read_corpus_table
from tickframe.llm.turn_edits import EditCosts
from tickframe.session import setting

SPEAKERS = ("user", "assistant")


def classify_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        non_space_chars = re.findall("[^\x20\x09-\x0d]", text)
        if not non_space_chars:
            faults.append("blank")
        elif (role, text) in [turn[1:] for turn in turns[:index]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_space_chars[-1] in ".!?" else "truncated")
    return faults


def enumerate_repairs(
    remaining: list, costs: EditCosts, repaired: list, cost: int, audit: str
) -> Iterator[tuple]:
    """Yield every repair that produces a well-formed chat with up to two consecutive insertions."""
    role_initials = "".join(role[:1] or "?" for role, _ in repaired)
    if not re.fullmatch("s?(ua)*u?", role_initials):
        return
    if not remaining and re.fullmatch("(s?(ua)+)?", role_initials):
        yield cost, audit, repaired
    steps = []
    # An insertion that costs more than deleting the turn it pairs with is never optimal.
    if costs.insert <= costs.delete and not audit.endswith("II"):
        steps += [("I", costs.insert, [(role, "")], remaining) for role in SPEAKERS]
    for (_, role, text), fault in remaining[:1]:
        steps.append(("D", costs.delete, [], remaining[1:]))
        if fault in (None, "truncated"):
            penalty = costs.truncated if fault else 0
            steps.append(("K", penalty, [(role, text)], remaining[1:]))
            steps += [
                ("R", penalty + costs.rerole, [(new_role, text)], remaining[1:])
                for new_role in SPEAKERS
            ]
    for edit, edit_cost, added, next_remaining in steps:
        yield from enumerate_repairs(
            next_remaining, costs, repaired + added, cost + edit_cost, audit + edit
        )


def brute_force_report(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    report = {}
    for conv_id, turns in group_turns_by_conversation(rows).items():
        faults = classify_faults(turns)
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = min(
            enumerate_repairs([*zip(turns, faults)], costs, [], 0, "")
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report[conv_id] = (
            conv_id,
            gaps,
            *fault_counts,
            illegal_transitions,
            cost,
            audit,
            digest,
        )
    return report


def generate_random_turns(n_conversations: int, longest: int) -> list[tuple]:
    rng = random.Random(3)
    roles = [*SPEAKERS * 4, "system", "system", "agent", "tool", "User", "", None]
    texts = [f"{number}{suffix}" for number in range(6) for suffix in (".", "?\n")]
    texts += ["cut", "\xa0", " \v", "", None]
    return [
        (
            conv_id,
            rng.choice([*range(-2, 9), None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(2**62, 2**62 + n_conversations)]
        for _ in range(rng.randint(1, longest))
    ]


@pytest.mark.parametrize(
    ("costs", "longest"),
    [(EditCosts(), 9), (EditCosts(2, 3, 1, 1), 4), (EditCosts(1, 1, 1, 0), 4)],
    ids=["default", "cheap insertions", "many ties"],
)
def test_repairs_minimize_cost_across_batches_and_parts(spark, costs, longest):
    rows = generate_random_turns(300, longest)
    input_df = with_conflicting_columns(make_turns_df(spark, rows)).repartition(4)
    expected = brute_force_report(rows, costs)
    assert collect_by_id(repair_report(input_df, costs=costs)) == expected
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        assert (
            collect_by_id(repair_report(input_df, costs=costs, part_rows=2)) == expected
        )
    assert any("I" in row[7] for row in expected.values()) == (costs != EditCosts())


def test_repair_renumbers_turns_and_is_idempotent(spark):
    roles = ["system", "user", "user", "user", "assistant", "user"]
    texts = ["Be brief.", "Why?", "Why?", "Because.", " ", "And then"]
    rows = [(1, 2 * turn, *row) for turn, row in enumerate(zip(roles, texts))]
    repairs_df = repair_conversations(make_turns_df(spark, rows), part_rows=2)
    assert [row.audit for row in repairs_df.collect()] == ["KK", "DR", "DD"]
    repaired_turns_df = explode_repaired_turns(repairs_df)
    assert sorted(repaired_turns_df.collect()) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Because."),
    ]
    assert repair_report(repaired_turns_df).first()[1:8] == (0, 0, 0, 0, 0, 0, "KKK")


def test_first_edit_depends_on_end_of_large_conversation(spark):
    rows = [
        (size, n, "tool", f"{n}.") for size in (30_000, 30_001) for n in range(size)
    ]
    parts = repair_conversations(make_turns_df(spark, rows), part_rows=1000).collect()
    assert max(len(part.turns) for part in parts) == 1000
    audits = [
        "".join(p.audit for p in parts if p.conv_id == size)
        for size in (30_000, 30_001)
    ]
    assert audits == ["R" * 30_000, "D" + "R" * 30_000]


def test_handles_long_texts_extreme_turn_numbers_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, -(2**63), "user", long_text),
        (1, 2**63 - 1, "assistant", long_text + " " * 500_000),
    ]
    parts = repair_conversations(make_turns_df(spark, rows)).collect()
    assert [turn for part in parts for turn in part.turns] == [row[2:] for row in rows]
    assert [(part.part, part.gaps) for part in parts] == [(0, 0), (1, 2**63 - 1)]
    assert repair_report(make_turns_df(spark, [])).collect() == []


def test_zero_insertion_cost_is_rejected():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_sample_report_matches_reference_with_one_shuffle(spark, tables, capsys):
    report_df = repair_report(read_corpus_table(spark, tables, "conversations"))
    report_df.explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
    assert collect_by_id(report_df) == brute_force_report(load_sample_turns(tables))
