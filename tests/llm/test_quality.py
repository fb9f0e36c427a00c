from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import queries
from tickframe.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    assess_quality,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


def compute_expected_metrics(text: str) -> list:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, n_dup_lines = sum(char in "#*$%&|<>" for char in text), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    ]


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "a",
        "b",
        "A",
        "1",
        "\x01",
        "🙂",
        "#",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(200)]
    texts += [
        None,
        "",
        "a b",
        "a a a",
        "a a a a",
        " \n \n",
        generate_text(1, 80_000),
        "x " * 50_000,
    ]
    result = collect_by_id(assess_quality(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            result[doc_id][name] for name in METRIC_COLUMNS
        ] == compute_expected_metrics(text or "")


def test_each_rule_removes_matching_lines(spark):
    cases = {
        "This site uses cookies.": ["boilerplate"],
        "Home | News | Sport | Weather.": ["navigation"],
        "Read more...": ["navigation"],
        "a heading without an end": ["punctuation"],
        "buy### now$$$ cheap%%%.": ["symbols"],
        "THIS OFFER WILL NEVER EVER COME BACK AGAIN, FRIENDS!": ["shouting"],
        'She said "it costs $5."': [],
        "One sentence ends. The next is cut": [],
        "これは文です。": [],
        f"The privacy policy matters here. {generate_text(1, 35)}": [],
        " ": [],
    }
    body = generate_text(2, 100)
    result = collect_by_id(
        assess_quality(make_documents_df(spark, [f"{line}\n{body}" for line in cases]))
    )
    for doc_id, (line, expected_rules) in enumerate(cases.items()):
        assert result[doc_id].failed_rules == expected_rules
        assert result[doc_id].clean_text == (
            body if expected_rules else f"{line}\n{body}"
        )
        assert result[doc_id].kept


def broken_rule(line: str) -> str | None:
    """Return the first quality rule the line violates, or None (pure Python reference)."""
    words = WORD_PATTERN.findall(line)
    padded = (
        " "
        + "".join(char if char.isalnum() else f" {char} " for char in line.lower())
        + " "
    )

    def contains_any(phrases: tuple[str, ...]) -> bool:
        return any(f" {phrase.replace(' ', '   ')} " in padded for phrase in phrases)

    n_separators = sum(
        line[i : i + 3] in (" | ", " > ", " » ") for i in range(len(line))
    )
    has_sentence_end = any(
        word.rstrip('")»').endswith((".", "!", "?")) for word in words
    )
    rules = {
        "boilerplate": len(line) <= 200 and contains_any(BOILERPLATE_PHRASES),
        "navigation": (len(line) <= 40 and contains_any(NAVIGATION_PHRASES))
        or n_separators > max(1, 0.03 * len(line)),
        "punctuation": not has_sentence_end and not line.rstrip().endswith((":", ";")),
        "symbols": sum(char in "#*$%&|<>" for char in line) > max(1, 0.1 * len(line)),
        "shouting": len(line) > 40 and line.isupper(),
    }
    return next((name for name, violated in rules.items() if violated and words), None)


def test_cleaning_matches_line_by_line_reference(spark):
    rng = random.Random(2)
    fragments = [
        "plain",
        "Done.",
        'so?")',
        "v1.2",
        "see:",
        "|",
        "|",
        "»",
        "$$#",
        "",
        "LOUD AND CLEAR",
    ]
    fragments += [
        "NOW, EVERYBODY!",
        "Log in",
        "catalog in",
        "terms of use",
        "terms of users",
    ]

    def generate_line() -> str:
        return " ".join(
            rng.choices(rng.sample(fragments, 3), k=rng.choice([0, 2, 5, 30]))
        )

    texts = [[generate_line() for _ in range(rng.randint(1, 6))] for _ in range(500)]
    result = collect_by_id(
        assess_quality(make_documents_df(spark, map("\n".join, texts)))
    )
    seen_rules = set()
    for doc_id, lines in enumerate(texts):
        row = result[doc_id]
        failed_lines = [line for line in lines if broken_rule(line)]
        removed_ratio = len("".join(failed_lines)) / max(
            1, len("".join(filter(WORD_PATTERN.search, lines)))
        )
        assert row.clean_text == "\n".join(
            line for line in lines if not broken_rule(line)
        )
        assert row.failed_rules == sorted(set(map(broken_rule, failed_lines)))
        assert (row.n_removed_lines, row.lost_share) == (
            len(failed_lines),
            removed_ratio,
        )
        assert row.kept == (not row.base_failed and removed_ratio <= 0.4)
        seen_rules.update(row.failed_rules)
    assert len(seen_rules) == 5


def test_documents_are_rejected_just_past_each_threshold(spark):
    def make_unique_words(count: int) -> str:
        return " ".join(f"w{i:03}" for i in range(count)) + "."

    body = make_unique_words(60)
    repeated = " ".join(f"e{i}" for i in range(30))
    texts = [
        make_unique_words(50),
        make_unique_words(49),
        f"{body}\n{'x' * 200}",
        f"{body}\n{'x' * 201}",
    ]
    texts += [
        f"{repeated} {repeated} {body}",
        f"{repeated} {repeated} {make_unique_words(59)}",
    ]
    assert (
        collect_ordered_column(assess_quality(make_documents_df(spark, texts)), "kept")
        == [True, False] * 3
    )


def test_plan_has_no_python_udf_or_shuffle(spark, tables, capsys):
    queries.quality_verdicts(spark, tables).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_sample_corpus_matches_reference_metrics_and_labels(
    spark, tables, sample_texts
):
    result = collect_by_id(queries.quality_verdicts(spark, tables))
    for doc_id, text in sample_texts.items():
        assert [
            result[doc_id][name] for name in METRIC_COLUMNS
        ] == compute_expected_metrics(text)
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    labeled_rows = [(result[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row.kept == bool(quality) for row, quality in labeled_rows if row.n_words >= 50
    ]
    assert sum(matches) >= 0.98 * len(matches)
