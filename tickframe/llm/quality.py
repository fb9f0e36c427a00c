"""Quality filters that clean each document line by line, then decide whether to keep it.

All rules are row-level built-in expressions with no shuffle or Python UDF, so neither a hot source
nor a large group of duplicates causes skew. A word is a run of characters other than the six ASCII
whitespace characters, which is how the JVM defines `\\S`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickframe.llm.text import sanitize_text

SYMBOL = "[#*$%&|<>]"
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|[:;]\s*$"""
MENU_SEPARATOR = r"[|>»›·•](?<=\s.)(?=\s)"

# Link captions and legal or technical notices that surround the content of web pages.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    Phrase rules apply only to short lines, since a valid paragraph may contain the same phrases.
    Symbol and menu separator shares are relative to the line length; the share of removed text is
    relative to the total length of all lines.
    """

    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    caption_length: int = 40
    notice_length: int = 200
    max_separator_share: float = 0.03
    max_symbol_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, quality metrics, cleaned text and a keep flag for each input row.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    duplicates of an earlier line) and `n_repeat_words` (words in a trigram that occurs more than
    once). `base_failed` is true if the text has too few words or too many repeated words.

    Cleaning results: `clean_text` with failed lines removed, `n_removed_lines`, the sorted
    `failed_rules`, and `lost_share`. `kept` is true if the base checks pass and `lost_share` is
    within the limit.

    Blank lines are preserved but not counted. Null text is treated as empty, so it has zero counts
    and is not kept. Duplicate rows get identical results. For long texts, sorting the words
    dominates the cost. Other columns are ignored, and empty input returns an empty result.
    """
    metrics = docs.select(
        "doc_id",
        _bind(sanitize_text(), _text_counts).alias("counts"),
        _bind(_evaluate_lines(sanitize_text(), rules), _summarize_cleaning).alias(
            "cleaning"
        ),
    ).select("doc_id", "counts.*", "cleaning.*")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    should_keep = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them.

    `boilerplate`: a short notice. `navigation`: a link caption or a row of menu entries.
    `punctuation`: no terminal punctuation. `symbols`: too many symbols. `shouting`: a long
    all-caps line.
    """
    length = F.length(line)

    def is_short_with_phrase(phrases: Sequence[str], max_length: int) -> Column:
        alternation = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return (length <= max_length) & line.rlike(rf"(?iu)\b(?:{alternation})\b")

    def exceeds_density(pattern: str, max_share: float) -> Column:
        return regexp_count(line, lit(pattern)) > greatest(max_share * length, lit(1))

    is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
    return (
        when(~line.rlike(r"\S"), None)
        .when(
            is_short_with_phrase(rules.boilerplate_phrases, rules.notice_length),
            "boilerplate",
        )
        .when(
            is_short_with_phrase(rules.navigation_phrases, rules.caption_length),
            "navigation",
        )
        .when(exceeds_density(MENU_SEPARATOR, rules.max_separator_share), "navigation")
        .when(~line.rlike(SENTENCE_END), "punctuation")
        .when(exceeds_density(SYMBOL, rules.max_symbol_share), "symbols")
        .when((length > rules.caption_length) & is_all_caps, "shouting")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    return transform(split(text, "\n"), evaluate_line)


def _summarize_cleaning(lines: Column) -> Column:
    passed = F.filter(lines, lambda line: line.rule.isNull())
    failed = F.filter(lines, lambda line: line.rule.isNotNull())
    lost_share = try_divide(
        _total_length(failed.text), _total_length(_drop_blank_lines(lines.text))
    )
    return struct(
        array_join(passed.text, "\n").alias("clean_text"),
        size(failed).cast("long").alias("n_removed_lines"),
        sort_array(array_distinct(failed.rule)).alias("failed_rules"),
        coalesce(lost_share, lit(0.0)).alias("lost_share"),
    )


def _text_counts(text: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": _bind(
                _drop_blank_lines(split(text, "\n")), count_duplicates
            ),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _bind(regexp_extract_all(text, lit(r"\S+"), 0), build_counts)


def _repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, tagged by position and sorted so duplicates are adjacent.

    Sorting integers is much cheaper, so only trigrams that share a hash are built as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def hash_trigram(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 32) + pos

    def format_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return concat_ws(" ", *get_trigram(pos), pos)

    def get_word_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return sequence(start, start + 2)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_shared_prefix(
        lambda entry: shiftright(entry, 32), transform(first_words, hash_trigram)
    )
    repeated = _filter_shared_prefix(
        lambda text: substring_index(text, " ", 3),
        transform(candidates, format_trigram),
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_shared_prefix(
    get_prefix: Callable[[Column], Column], entries: Column
) -> Column:
    """Return the entries that share a prefix with at least one other entry."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, pos: Column) -> Column:
            return get_prefix(entry).isin(
                *(get_prefix(get(sorted_entries, pos + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_entries, matches_neighbour)

    return _bind(sort_array(entries), filter_sorted)


def _drop_blank_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.rlike(r"\S"))


def _total_length(strings: Column) -> Column:
    return F.length(concat_ws("", strings))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; a lambda would recompute it per element."""
    return transform(array(value), func)[0]
