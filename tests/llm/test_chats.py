"""Tests for chat formatting and parsing. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import (
    collect_by_id,
    group_turns_by_conversation,
    generate_text,
    load_sample_turns,
    make_turns_df,
    with_conflicting_columns,
)
from tickframe.llm.chat_grammar import (
    CHATML_TEMPLATE,
    HEADINGS_TEMPLATE,
    TAGGED_TEMPLATE,
    ChatSyntaxError,
    ChatTemplate,
)
from tickframe.llm.chats import format_chats
from tickframe.llm.reports import chat_report
from tickframe.llm.tables import read_corpus_table

MARKER_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</tu",
    "<|im_end|>",
    "<|endoftext|>",
    "#",
    "### ",
    ": ",
    "\n",
]
MARKER_FRAGMENTS += [
    "\\",
    "\\u{",
    "\\u{3c}",
    "\\u{d800}",
    "\\u{110000}",
    "5c}",
    "user",
    "🙂",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKER_FRAGMENTS), max_size=8).map("".join)
MARKERS = st.text("#<>", min_size=1, max_size=3)


def compute_expected_report(rows: list[tuple]) -> dict:
    """Compute the expected metrics for each conversation directly from its input rows."""
    report = {}
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        report[conv_id] = (len(turns), digests[0], len(loss_text), digests[1])
    return report


def collect_report(df) -> dict:
    return {conv_id: row[1:5] for conv_id, row in collect_by_id(df).items()}


@settings(deadline=None, max_examples=500)
@given(
    st.sampled_from([TAGGED_TEMPLATE, CHATML_TEMPLATE, HEADINGS_TEMPLATE]),
    st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)),
)
def test_adversarial_content_round_trips_without_injecting_markers(template, turns):
    chat = "".join(template.render(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in template.parse(chat)] == turns
    assert chat.count(template.opening) == chat.count(template.closing) == len(turns)
    assert not any(reserved in chat for reserved in template.reserved)


@settings(deadline=None, max_examples=500)
@given(MARKERS, MARKERS, MARKERS, st.lists(st.tuples(st.text("#<>"), st.text("#<>\\"))))
def test_templates_with_overlapping_markers_round_trip(
    opening, separator, closing, turns
):
    assume(closing not in opening and closing not in separator)
    template = ChatTemplate(opening, separator, closing, "")
    chat = "".join(template.render(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in template.parse(chat)] == turns


def test_only_conflicting_content_is_escaped():
    safe_text = "C:\\new\\\\file <b> ### 1: \\u0041\n"
    assert (
        TAGGED_TEMPLATE.render("user", safe_text)[0]
        == f"<turn>user\n{safe_text}</turn>\n"
    )
    rendered, _ = HEADINGS_TEMPLATE.render("user", r"\### x </turn> \u{41}")
    assert (
        rendered
        == "### user: " + r"\\u{23}## x \u{3c}/turn> \u{5c}u{41}" + "</turn>\n\n"
    )


@pytest.mark.parametrize(
    "chat", ["x", "<turn>user", "<turn>a\nb", "<turn>a\nb<turn>a\nb</turn>\n"]
)
def test_parser_rejects_malformed_chats(chat):
    with pytest.raises(ChatSyntaxError):
        list(TAGGED_TEMPLATE.parse(chat))


@pytest.mark.parametrize(
    "markers", [("", ":", "."), ("user", ":", "."), ("<a>", ":", ">")]
)
def test_ambiguous_templates_are_rejected(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Yes<|im_end|>"),
        (1, 1, "user", "🙂?"),
        (1, 3, "assistant", None),
    ]
    [chat] = format_chats(make_turns_df(spark, rows), CHATML_TEMPLATE).collect()
    assert chat.text == (
        "<|im_start|>user\n🙂?<|im_end|>\n"
        "<|im_start|>assistant\nYes\\u{3c}|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_mask] == [
        "Yes\\u{3c}|im_end|>",
        "",
    ]
    assert (chat.part, chat.n_turns, chat.n_escaped) == (0, 3, 1)


def test_edge_case_rows_round_trip(spark, whole_or_cut):
    roles = ["user", "assistant"]
    conv_ids = [2**62 + 1, None]
    rows = [
        (conv_id, n // 2, roles[n % 2], generate_text(n, 9))
        for conv_id in conv_ids
        for n in range(150)
    ]
    rows += [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "b."),
        (1, 0, "user", "b"),
    ]
    rows += [
        (2, -5, "assistant", generate_text(1, 60_000)),
        (2, 9, "a\nb", "</turn>" * 20_000),
    ]
    input_df = with_conflicting_columns(make_turns_df(spark, rows)).repartition(4)
    assert collect_report(
        chat_report(input_df, part_chars=500)
    ) == compute_expected_report(rows)
    assert chat_report(input_df.limit(0)).collect() == []


def test_large_conversation_is_split_across_tasks_into_bounded_parts(spark, cut_groups):
    rows = [(1, n, "assistant", f"Turn {n}.") for n in range(3000)]
    parts = (
        format_chats(make_turns_df(spark, rows), part_chars=100)
        .orderBy("part")
        .collect()
    )
    assert len({part.part >> 32 for part in parts}) > 100
    assert max(len(part.text) for part in parts) < 140
    assert "".join(part.text for part in parts) == "".join(
        TAGGED_TEMPLATE.render(*r[2:])[0] for r in rows
    )


def test_invalid_utf8_is_replaced(spark):
    input_df = make_turns_df(spark, [(1, 0, "user", "")])
    [chat] = format_chats(
        input_df.withColumn("text", unhex(lit("61FF")).cast("string"))
    ).collect()
    assert chat.text == "<turn>user\na\ufffd</turn>\n"


def test_sample_report_matches_reference_with_one_shuffle(spark, tables, capsys):
    report_df = chat_report(read_corpus_table(spark, tables, "conversations"))
    report_df.explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
    assert collect_report(report_df) == compute_expected_report(
        load_sample_turns(tables)
    )
