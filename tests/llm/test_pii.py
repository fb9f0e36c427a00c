"""Test PII detection. All names and numbers are synthetic or well-known test values."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpus import collect_by_id, make_documents_df, collect_ordered_column
from tickframe.llm import queries
from tickframe.llm.pii import DETECTORS, NEGATIVE_CONTEXT_WORDS, find_personal_data


def is_card(value: str) -> bool:
    digits = re.sub("[ -]", "", value)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_detectors_match_reference_on_fuzzed_text(spark):
    rng = random.Random(6)
    fragments = [
        "4242",
        "42424242",
        "1.",
        "0255.",
        "256",
        "+1",
        "a@b.c",
        "@",
        "_",
        " ",
        "-",
        "(",
        "٣🙂",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=80)) for _ in range(500))]
    spans_per_doc = collect_ordered_column(
        find_personal_data(make_documents_df(spark, texts)), "personal_data"
    )
    base_spans = [
        [span[:3] for span in spans if span.kind in BASE_DETECTORS]
        for spans in spans_per_doc
    ]
    assert base_spans == [find_base_spans(text or "") for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == BASE_DETECTORS.keys()


def test_non_base_detectors_validate_checksums_and_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
        "Amex 3782 822463 10006": [],
        "lot 3782 822463 10005": [],
        "IMEI: 490154203237518": [("imei", "490154203237518")],
        "078-05-1120": [("ssn", "078-05-1120")],
        "order 078-05-1120": [],
        "ssn 666-05-1120": [],
        "routing 123456780": [("routing", "123456780")],
        "routing 123456781": [],
        "patient 943 476 5919": [("nhs", "943 476 5919")],
        "12345678Z or 12345678A": [("dni", "12345678Z")],
        "call (202) 555-0142": [("local_phone", "(202) 555-0142")],
        "recall (202) 555-0142": [],
        "born 1990-02-03": [("birth_date", "1990-02-03")],
        "on 1990-02-03": [],
    }
    spans_per_doc = collect_ordered_column(
        find_personal_data(make_documents_df(spark, cases)), "personal_data"
    )
    matches = [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(cases, spans_per_doc)
    ]
    assert dict(zip(cases, matches)) == cases


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    texts = ["1.2.3.4", "server 1.2.3.4", "version 1.2.3.4", "1.2.3.4 host"]
    texts += [f"host{' ' * gap}1.2.3.4" for gap in (36, 37)]
    spans_per_doc = collect_ordered_column(
        find_personal_data(make_documents_df(spark, texts)), "personal_data"
    )
    assert [span.score for [span] in spans_per_doc] == [0.55, 0.9, 0.3, 0.9, 0.9, 0.55]


def test_scores_match_brute_force_context_search(spark):
    rng = random.Random(7)
    detectors = {detector.kind: detector for detector in DETECTORS}
    kind_by_value = {
        "1.2.3.4": "ip",
        "078-05-1120": "ssn",
        "123456780": "routing",
        "a@b.cc": "email",
    }
    words = [
        "Server",
        "SSN",
        "aba",
        "mail",
        "order",
        "reorder",
        "hosts",
        "plain",
        "überall",
        "_",
    ]
    texts = [
        ", ".join(rng.choices([*kind_by_value, *words * 2], k=20)) for _ in range(300)
    ]
    result_df = find_personal_data(make_documents_df(spark, texts), context_length=15)
    for text, spans in zip(texts, collect_ordered_column(result_df, "personal_data")):
        expected = []
        for match in re.finditer("|".join(map(re.escape, kind_by_value)), text):
            (start, end), detector = match.span(), detectors[kind_by_value[match[0]]]
            context_words = {
                word[0].lower()
                for word in re.finditer(r"[^\W\d_]+", text)
                if start - 15 <= word.start() < start or end < word.end() <= end + 15
            }
            positive_hits = context_words & {*detector.context.split()}
            negative_hits = context_words & NEGATIVE_CONTEXT_WORDS
            score = round(
                min(
                    1,
                    detector.prior
                    + 0.35 * bool(positive_hits)
                    - 0.25 * bool(negative_hits),
                ),
                2,
            )
            if detector.base or score >= 0.5:
                expected.append((detector.kind, start, end, score))
        assert sorted(spans) == sorted(expected)


def test_scans_long_character_runs_in_linear_time(spark):
    runs = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, f"{'9' * 499_994}.1.1.1"]
    result_df = find_personal_data(
        make_documents_df(spark, [f"{run} me@example.com" for run in runs])
    )
    spans = [span[:3] for [span] in collect_ordered_column(result_df, "personal_data")]
    assert spans == [("email", 500_001, 500_015)] * 4


def test_pii_scan_on_sample_corpus(spark, tables, sample_texts):
    result = collect_by_id(queries.pii_scan(spark, tables))
    for doc_id, text in sample_texts.items():
        spans = find_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS]
        assert result[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert result[doc_id].spans.startswith(serialized_spans)
