"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    collect_ordered_column,
    generate_text,
)
from tickframe.llm import credentials, queries
from tickframe.llm.credentials import BASE_KINDS, find_secrets, redact_secrets

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "mAdeUp7Qz/K4vX9bLr2TnWc8yHs5JfG1oPi3EuD6"
ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_high_confidence_spans(text: str) -> list[tuple]:
    matches = [
        (m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(matches)]


def extract_secret_matches(
    spark, texts: list[str], **options
) -> list[list[tuple[str, str]]]:
    findings = collect_ordered_column(
        find_secrets(make_documents_df(spark, texts), **options), "secrets"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, findings)
    ]


def test_detects_high_confidence_patterns_in_edge_case_texts(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "abcde",
        "AKIA",
        "0" * 8,
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "a" * 23,
        "a" * 24,
        ACCESS_ID[:-1],
        f"{'z' * 1_000_000} secret=abcdef",
    ]
    findings = collect_ordered_column(
        find_secrets(make_documents_df(spark, texts)), "secrets"
    )
    high_confidence_spans = [
        [span[:3] for span in spans if span.kind in BASE_KINDS] for spans in findings
    ]
    assert high_confidence_spans == [
        find_high_confidence_spans(text or "") for text in texts
    ]


def test_low_confidence_candidates_are_reported_only_when_paired(spark):
    cases = {
        f"see {RANDOM_KEY}": [],
        "user: alice and host: db.example.com": [],
        "pwd=hunter!2": [],
        f"user=alice\n\n{RANDOM_KEY}": [],
        "[one]\nuser=alice\n[two]\npwd=hunter!2\n": [],
        f"pass: at https://example.com/{RANDOM_KEY}": [],
        "user=alice password=${PASSWORD}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": [("access", ACCESS_ID), ("key", RANDOM_KEY)],
        "login: bob token=abcdef": [("user", "bob"), ("assign", "token=abcdef")],
        "Server=db.example.com;Uid=bob;Pwd=p!4x": [
            ("endpoint", "db.example.com"),
            ("user", "bob"),
            ("password", "p!4x"),
        ],
        "postgres://bob:p!4x@db.example.com:5432/shop": [
            ("user", "bob"),
            ("password", "p!4x"),
            ("endpoint", "db.example.com:5432/shop"),
        ],
    }
    assert dict(zip(cases, extract_secret_matches(spark, [*cases]))) == cases


def test_max_distance_is_inclusive_and_nearest_partner_is_reported(spark):
    texts = [f"{ACCESS_ID}{' ' * gap}{RANDOM_KEY}" for gap in (10, 11)]
    assert [len(spans) for spans in extract_secret_matches(spark, texts, reach=10)] == [
        2,
        1,
    ]
    texts = [f"{ACCESS_ID}{' ' * gap}{RANDOM_KEY}  {ACCESS_ID}" for gap in (2, 3)]
    findings = collect_ordered_column(
        find_secrets(make_documents_df(spark, texts)), "secrets"
    )
    assert [spans[1].partner_start for spans in findings] == [0, 65]


def brute_force_secrets(text: str, reach: int) -> list[tuple]:
    """Compute the expected `find_secrets` output by comparing all pairs of candidates."""
    candidates = sorted(credentials._find_candidates(text))

    def find_partner_start(span, others) -> int | None:
        partners = [
            (max(other.start - span.end, span.start - other.end), other.start)
            for other in others
            if other.shape.role in span.shape.needs
            and "\n\n"
            not in text[min(span.start, other.start) : max(span.start, other.start)]
        ]
        return min(
            (partner for partner in partners if 0 <= partner[0] <= reach),
            default=(0, None),
        )[1]

    secrets = [span for span in candidates if span.shape.role == "secret"]
    reported = {span: None for span in candidates if span.shape.kind in BASE_KINDS}
    for span in secrets:
        is_contained = any(other < span and other.end >= span.end for other in secrets)
        if not is_contained and (
            not span.shape.needs or find_partner_start(span, candidates) is not None
        ):
            reported[span] = find_partner_start(span, candidates)
    context_links = {
        span: find_partner_start(span, reported)
        for span in candidates
        if span not in secrets
    }
    reported |= {
        span: start for span, start in context_links.items() if start is not None
    }
    return [
        (s.shape.kind, s.start, s.end, s.shape.role, reported[s])
        for s in sorted(reported)
    ]


def test_candidate_linking_matches_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        ACCESS_ID,
        RANDOM_KEY,
        "user=bob",
        "pwd=p!4x",
        "host: db.example.com",
        "token=abcdef",
    ]
    fragments += [
        "ftp://bob:p!4x@example.com",
        "pass='a b'",
        "\n\n",
        *["some plain words"] * 9,
    ]
    texts = [" ".join(rng.choices(fragments, k=14)) for _ in range(400)]
    findings = collect_ordered_column(
        find_secrets(make_documents_df(spark, texts), reach=20), "secrets"
    )
    assert findings == [brute_force_secrets(text, 20) for text in texts]
    linked_kinds = {
        span.kind
        for spans in findings
        for span in spans
        if span.partner_start is not None
    }
    assert linked_kinds == {"key", "password", "user", "endpoint"}


def test_secret_values_and_private_keys_are_fully_redacted(spark):
    pem_header, pem_footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    body = "TWFkZSB1cCBmb3IgdGhlIHRlc3Qu" * 2
    long_text = generate_text(1, 100_000)
    cases = {
        "password = 'madeup12!Xy#tail' end": "[REDACTED]' end",
        "password = 'ab!madeup12345'": "password = '[REDACTED]'",
        '{"api_key": "made \\"up\\" words", "n": 1}': '{"api_key": "[REDACTED]", "n": 1}',
        "PASSWD=madeup12!Xy#tail, token: ab!12345": "[REDACTED], token: [REDACTED]",
        "user=bob pwd='made up;12'": "user=[REDACTED] pwd='[REDACTED]'",
        f"key:\n{pem_header}\nProc-Type: 4\n\n{body}\nab==\n{pem_footer}\nrest": "key:\n[REDACTED]\nrest",
        f"{pem_header}\n{body}\n{body} and it is cut off": "[REDACTED] and it is cut off",
        f"{long_text} secret=madeup!1 {long_text}": f"{long_text} [REDACTED] {long_text}",
    }
    safe_texts = [
        'password = "${PASSWORD}"',
        "token: <your token 1>",
        f"It starts with {pem_header}.",
    ]
    redacted_df = redact_secrets(make_documents_df(spark, [*cases, *safe_texts]))
    assert collect_ordered_column(redacted_df, "text") == [*cases.values(), *safe_texts]


def test_handles_text_with_many_candidates(spark):
    [spans] = extract_secret_matches(spark, ["user=bob pwd=p!4x " * 20_000])
    assert spans == [("user", "bob"), ("password", "p!4x")] * 20_000


def test_no_secrets_are_detected_after_redaction(spark):
    safe_text = generate_text(1, 60)
    texts = [
        f'é token = "{"ab12" * 8}" end',
        f"{ACCESS_ID} {RANDOM_KEY}",
        safe_text,
        None,
        "",
    ]
    redacted_df = redact_secrets(make_documents_df(spark, texts))
    assert collect_ordered_column(redacted_df, "text") == [
        'é [REDACTED]" end',
        "[REDACTED] [REDACTED]",
        *texts[2:],
    ]
    assert collect_ordered_column(find_secrets(redacted_df), "secrets") == [[]] * 5


def test_sample_corpus_scan_matches_reference(spark, tables, sample_texts):
    result = collect_by_id(queries.secret_scan(spark, tables))
    for doc_id, text in sample_texts.items():
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert result[doc_id] == (doc_id, *counts, digest, serialized_spans)
