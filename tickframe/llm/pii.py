"""PII detection: match candidate spans by regex, validate them, and score them by context."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickframe.llm import checksums
from tickframe.llm.text import scan_texts, sanitize_text

SUPPORT, DOUBT = 0.35, 0.25

# Words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku tracking version".split()
)


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    `gate` is a cheap RE2 pattern that every text with a valid match has. A confirmed span starts
    at `prior`; one of the `context` words nearby raises it and a doubtful word lowers it. Spans of
    a `base` kind are reported whatever their score. A `grouped` pattern may run on into the next
    word, so a failed match is tried again without its last groups.
    """

    kind: str
    pattern: str
    gate: str
    confirms: Callable[[str], bool]
    prior: float
    context: str
    base: bool = False
    grouped: bool = False


def _with_boundaries(pattern: str) -> str:
    """Wrap `pattern` so that it does not match inside a longer word or number."""
    return rf"(?<![\w+]|\d[ .-])(?:{pattern})(?!\w|[ .-]\d)"


_CARD_WORDS = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax mobile móvil phone portable tel telefon telephone teléfono téléphone"
)
_LOCAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ ./-]?\d){7,9}"
_DATE = r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"

# The lookbehinds in the first two patterns keep the search linear without affecting the matches.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]+\.",
        bool,
        0.85,
        "contact correo courriel email kontakt mail write",
        base=True,
    ),
    Detector(
        "ip",
        r"(?<!\d)\d++(?:\.\d++){3}",
        r"\d\.\d+\.\d+\.\d",
        checksums.ipv4,
        0.55,
        "address adresse client dirección host ip server",
        base=True,
    ),
    Detector(
        "card",
        r"\d(?:[ -]?\d){15,}+",
        r"\d([ -]?\d){15}",
        partial(checksums.luhn, shortest=16, longest=19),
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Detector(
        "phone",
        r"\+\d[ ().0-9-]+\d",
        r"\+\d",
        lambda value: 8 <= len(checksums.extract_digits(value)) <= 15,
        0.65,
        _PHONE_WORDS,
        base=True,
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        checksums.iban,
        0.8,
        "account bank banque compte cuenta iban konto transfer",
        grouped=True,
    ),
    Detector(
        "short_card",
        _with_boundaries(r"[3-6](?:[ -]?\d){12,14}"),
        r"\d([ -]?\d){12}",
        partial(checksums.luhn, shortest=13, longest=15),
        0.4,
        _CARD_WORDS,
    ),
    Detector(
        "imei",
        _with_boundaries(r"\d(?:[ -]?\d){14}"),
        r"\d([ -]?\d){14}",
        partial(checksums.luhn, shortest=15, longest=15),
        0.3,
        "device handset imei",
    ),
    Detector(
        "ssn",
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        r"\d-\d\d-\d{4}",
        checksums.social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Detector(
        "routing",
        _with_boundaries(r"\d{9}"),
        r"\d{9}",
        checksums.routing_number,
        0.3,
        "aba routing",
    ),
    Detector(
        "nhs",
        _with_boundaries(r"\d{3}[ -]?\d{3}[ -]?\d{4}"),
        r"\d{3}[ -]?\d{4}",
        checksums.nhs_number,
        0.3,
        "nhs patient",
    ),
    Detector(
        "dni",
        _with_boundaries(r"\d{8}-?[A-Z]"),
        r"\d{8}",
        checksums.dni,
        0.55,
        "dni documento nif",
    ),
    Detector(
        "local_phone",
        _with_boundaries(_LOCAL_PHONE),
        _LOCAL_PHONE,
        bool,
        0.3,
        _PHONE_WORDS,
    ),
    Detector(
        "birth_date",
        _with_boundaries(_DATE),
        _DATE,
        bool,
        0.2,
        "birth birthday born dob geboren geburtsdatum nacimiento naissance né née",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = 0.5,
    context_length: int = 40,
) -> DataFrame:
    """Return each input row's `doc_id` and `personal_data` spans, ordered by detector, then start.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `score` from 0 to 1 that
    accounts for the words within `context_length` characters. Spans from non-base detectors are
    dropped if they score below `min_score` or overlap a span from an earlier detector.

    Null and empty texts have no spans. Long texts are scanned in full in linear time, and duplicate
    rows get identical results. Other columns are ignored, and empty input gives an empty result.
    No shuffle is required.
    """
    patterns = [regex.compile(detector.pattern, regex.ASCII) for detector in detectors]

    def find_spans(text: str) -> list[tuple]:
        spans, covered = [], bytearray(len(text))
        for detector, pattern in zip(detectors, patterns):
            for start, end in _confirmed(text, pattern, detector):
                score = _score(
                    detector, _get_context_words(text, start, end, context_length)
                )
                if detector.base or (
                    score >= min_score and covered.find(1, start, end) < 0
                ):
                    spans.append((detector.kind, start, end, score))
                    covered[start:end] = b"\x01" * (end - start)
        return spans

    prefilter = "|".join(detector.gate for detector in detectors)
    return docs.select(
        "doc_id",
        scan_texts(find_spans, prefilter, _SPAN_TYPE, sanitize_text()).alias(
            "personal_data"
        ),
    )


def _confirmed(
    text: str, pattern: regex.Pattern, detector: Detector
) -> Iterator[tuple[int, int]]:
    position = 0
    while match := pattern.search(text, position):
        value = match[0]
        while value and not detector.confirms(value):
            value = value.rpartition(" ")[0] if detector.grouped else ""
        position = match.start() + len(value) if value else match.end()
        if value:
            yield match.start(), position


def _get_context_words(text: str, start: int, end: int, length: int) -> set[str]:
    """Return the whole words within `length` characters of a span."""
    before = text[start - length - 1 : start] if start > length else f" {text[:start]}"
    after = text[end : end + length + 1].ljust(length + 1)
    return set(re.findall(r"(?<=[\W\d_])[^\W\d_]++(?!\Z)", f"{before} {after}".lower()))


def _score(detector: Detector, context_words: set[str]) -> float:
    has_positive = not context_words.isdisjoint(detector.context.split())
    has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            1.0,
            max(0.0, detector.prior + SUPPORT * has_positive - DOUBT * has_negative),
        ),
        2,
    )
