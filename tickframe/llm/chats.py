"""Format conversation turns as training text with a loss mask, and parse the text back.

Each turn is rendered map-side, reparsed and escaped until it matches its source. The parser never
looks past the end of a turn, so turns that round-trip individually also round-trip when
concatenated. A single shuffle then groups them into conversations.

A conversation too long for one row is emitted in multiple parts. One too large for a single task
is range-partitioned by turn number and assembled in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickframe.llm.chat_grammar import TAGGED_TEMPLATE, ChatTemplate, unescape
from tickframe.llm.text import sanitize_text
from tickframe.operators.blocks import BLOCK, plan_blocks

MAX_PART_CHARS = 1 << 20

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_RENDERED_TURN_TYPE = pa.struct(
    {"text": pa.string(), **_SPAN_FIELDS, "escaped": pa.bool_()}
)
_PARSED_CHAT_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
_MIN_TURN_SENTINEL = -(2.0**64)


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows, usually into one row per conversation.

    The output has `conv_id`, `part`, the formatted `text`, `n_turns`, `n_escaped` (the number of
    turns that needed escaping) and `loss_mask` (code point spans of the text from `loss_roles`).
    A new part starts at the first turn after every `part_chars` characters, and at each block
    boundary of an oversized conversation. Each part is a valid chat, and concatenating them in
    `part` order gives the full conversation.

    Turns are sorted by `turn`, nulls first, with ties broken by role and rendered text. Null roles
    and texts are treated as empty, and rows with a null ID form one conversation. Duplicate rows
    are kept as repeated turns, and a turn's text is never split or truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    sort_key = coalesce(col("turn").cast("double"), lit(_MIN_TURN_SENTINEL))
    input_df = conversations.select(
        "conv_id", "turn", sanitize_text("role").alias("role"), "text"
    )
    blocks = plan_blocks(input_df, ["conv_id"], [sort_key])
    rendered_df = input_df.withColumn(
        "written", _render_turn_column(template, col("role"), sanitize_text())
    )
    turns_df = blocks.assign(
        rendered_df.select("conv_id", "turn", "role", "written.*"), sort_key
    )

    content = substring("text", col("start") + 1, col("end") - col("start"))
    turn_window = Window.partitionBy(*blocks.keys).orderBy("turn", "role", content)
    length = F.length("text")
    turn_offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    block_id = col(BLOCK).cast("long") if blocks.split else lit(0).cast("long")
    part_id = shiftleft(block_id, 32) + floor(col("at") / part_chars)

    turn_struct = struct(
        "at", "text", "start", "end", col("role").isin(*loss_roles).alias("learned")
    )
    parts_df = (
        turns_df.withColumn("at", turn_offset)
        .groupBy(*blocks.keys, part_id.alias("part"))
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            count_if("escaped").alias("n"),
        )
    )

    def build_loss_span(turn: Column) -> Column:
        offset = turn.at - col("turns")[0].at
        return struct(
            *((offset + turn[name]).cast("int").alias(name) for name in _SPAN_FIELDS)
        )

    return parts_df.select(
        "conv_id",
        "part",
        array_join("turns.text", "").alias("text"),
        transform(F.filter("turns", lambda turn: turn.learned), build_loss_span).alias(
            "loss_mask"
        ),
        size("turns").cast("long").alias("n_turns"),
        col("n").alias("n_escaped"),
    )


def parse_formatted_chat(
    text: Column, loss_mask: Column, template: ChatTemplate = TAGGED_TEMPLATE
) -> Column:
    """Parse formatted text into `turns` and the unescaped `loss_text` selected by `loss_mask`.

    Text that does not match the template fails the job with a `ChatSyntaxError`.
    """

    def parse_chat(chat: str, mask: list[dict]) -> tuple:
        loss_texts = (unescape(chat[span["start"] : span["end"]]) for span in mask)
        return [turn[:2] for turn in template.parse(chat)], "".join(loss_texts)

    def parse_batch(chats: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_chat, chats.to_pylist(), masks.to_pylist())),
            _PARSED_CHAT_TYPE,
        )

    return arrow_udf(parse_batch, from_arrow_type(_PARSED_CHAT_TYPE))(text, loss_mask)


def _render_turn_column(template: ChatTemplate, role: Column, text: Column) -> Column:
    markup_length = len(template.render("", "")[0])

    def render(role: str, text: str) -> tuple:
        rendered, turn = template.render(role, text)
        return (
            rendered,
            turn.start,
            turn.end,
            len(rendered) > markup_length + len(role) + len(text),
        )

    def render_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(render, roles.to_pylist(), texts.to_pylist())), _RENDERED_TURN_TYPE
        )

    return arrow_udf(render_batch, from_arrow_type(_RENDERED_TURN_TYPE))(role, text)
