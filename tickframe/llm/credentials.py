"""Detect and redact secrets, including weak credential matches confirmed by nearby matches.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are reported on their own. Weak matches (a username, a high-entropy string or a server address) are
only reported if a complementary match is nearby in the same scope: a paragraph, or a `[section]` of
a configuration file. This interval join is local to each document, so it needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickframe.llm.text import scan_texts, sanitize_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 300


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for a credential component.

    If `needs` is set, a match is only reported near a match with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    group: int = 0
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[A-Z]", "[a-z]", "[0-9]")
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.7


def _is_likely_secret(match: re.Match) -> bool:
    """Check that an unquoted value is long enough and either starts like a token or has a digit."""
    value = match[1]
    return len(value) >= 6 and bool(re.match(r"[A-Za-z0-9+/_.=-]{6}|\D*+\d", value))


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*"""
_ASSIGNMENT_PREFIX = rf"""{_ASSIGNMENT_OPERATOR}["']?"""
# Match values up to the closing quote or whitespace, excluding placeholders such as ${NAME}.
_QUOTED_VALUE = r"""(["'])(?![$%][{(]|\{\{|<[\w -]*+>|\*{3})((?:\\.|(?!\1).)++)"""
_UNQUOTED_VALUE = r"""(?![$%][{(]|[<{(\[])([^\s"'](?:\S*[^\s"',;)\]}])?)"""
_PEM_LABEL = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BODY = (
    rf"(?:[^-]++|-(?!----))*+-----END {_PEM_LABEL}|(?:(?:\s|\\[nr])++[\w+/=]{{16,}}+)++"
)
_STRONG_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_NAMES = (
    rf"{_STRONG_NAMES}|passphrase|pass|pwd|(?:access|account|auth|secret)[_-]?key"
)
_USER_NAMES = (
    r"user(?:[_ -]?(?:name|id))?|login|uid|(?:client|app|key|account)[_-]?(?:s?id|name)"
)
_HOST_NAMES = r"host(?:name)?|server|endpoint|data source"
_VALUE = r"""([^\s"';,&<$({*][^\s"';,&]{2,})"""
_URL_CREDENTIALS = r"://([^\s:/@]+):([^\s/@]+)@"
_URL = r"""\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]+@)?([^\s"'<>;,]+)"""

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)({_STRONG_NAMES}){_ASSIGNMENT_PREFIX}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}"),
    # Capture the full value when `assign` matches only a prefix or misses it entirely.
    CredentialPattern(
        "value",
        SECRET,
        rf"(?i)(?:{_STRONG_NAMES}){_ASSIGNMENT_OPERATOR}{_QUOTED_VALUE}",
        group=2,
        accepts=lambda match: len(match[2]) >= 6,
    ),
    CredentialPattern(
        "value",
        SECRET,
        rf"(?i)(?:{_STRONG_NAMES}){_ASSIGNMENT_OPERATOR}{_UNQUOTED_VALUE}",
        (),
        1,
        _is_likely_secret,
    ),
    CredentialPattern(
        "private_key", SECRET, rf"-----BEGIN {_PEM_LABEL}(?:{_PEM_BODY})"
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i)(?<![a-z])(?:{_WEAK_NAMES}){_ASSIGNMENT_OPERATOR}{_QUOTED_VALUE}",
        (IDENTIFIER, ENDPOINT),
        group=2,
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i)(?<![a-z])(?:{_WEAK_NAMES}){_ASSIGNMENT_PREFIX}{_VALUE}",
        (IDENTIFIER, ENDPOINT),
        group=1,
    ),
    CredentialPattern("password", SECRET, _URL_CREDENTIALS, (IDENTIFIER,), group=2),
    CredentialPattern(
        "key",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        (IDENTIFIER,),
        accepts=_has_high_entropy,
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_USER_NAMES}){_ASSIGNMENT_PREFIX}{_VALUE}",
        (SECRET,),
        1,
    ),
    CredentialPattern("user", IDENTIFIER, _URL_CREDENTIALS, (SECRET,), group=1),
    CredentialPattern("endpoint", ENDPOINT, _URL, (SECRET,), group=1),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:{_HOST_NAMES}){_ASSIGNMENT_PREFIX}([a-z0-9.-]{{3,}}+(?::\d+)?)(?!://)",
        (SECRET,),
        group=1,
    ),
)

# These kinds are reported even when contained in another secret's span.
BASE_KINDS = ("assign", "access", "hex")

# Every finding requires a strong pattern, a named secret, an identifier or credentials in a URL.
_PREFILTER = (
    rf"""(?i:{_WEAK_NAMES}|{_USER_NAMES})["']?\x20*[:=]"""
    rf"|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|PRIVATE KEY|{_URL_CREDENTIALS}"
)
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n|---)")
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "role": pa.string(),
        "partner_start": pa.int32(),
    }
)


class _Candidate(NamedTuple):
    start: int
    order: int
    end: int
    scope: int
    shape: CredentialPattern


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return `doc_id` and the detected `secrets` for each input row.

    Findings are sorted by start offset, then by `CREDENTIAL_PATTERNS` order. Each has a `kind`,
    `start` and `end` in code points, and a `role`. For weak matches, `partner_start` is the offset
    of the nearest complementary match within `reach` characters, preferring the earlier on a tie.

    Null and empty texts have no findings. Long texts are scanned in full in O(n log n) time, and
    duplicate rows are scanned independently. Other columns are ignored, and empty input returns an
    empty result.
    """
    secrets = scan_texts(
        partial(_scan, reach=reach), _PREFILTER, _FINDING_TYPE, sanitize_text()
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Replace each span of `text` reported by `find_secrets` with `mask`.

    Values are masked in full, and overlapping spans are merged into one mask. Null and empty texts
    are unchanged, and long texts are redacted in full. Duplicate rows and all other columns are
    preserved, and empty input returns an empty result.
    """

    def redact(text: str) -> str:
        segments, pos = [], 0
        for _, start, end, *_ in _scan(text, reach):
            if start >= pos:
                segments.append(text[pos:start])
            pos = max(pos, end)
        return mask.join([*segments, text[pos:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        needs_scan = pc.match_substring_regex(texts, _PREFILTER).fill_null(False)
        redacted = [redact(text.as_py()) for text in texts.filter(needs_scan)]
        return pc.replace_with_mask(texts, needs_scan, pa.array(redacted, texts.type))

    return docs.withColumn(
        "text", arrow_udf(redact_batch, "string")(make_valid_utf8("text"))
    )


def _scan(text: str, reach: int) -> list[tuple]:
    candidates = sorted(_find_candidates(text))
    secrets = list(_drop_contained(c for c in candidates if c.shape.role == SECRET))
    findings = {c: None for c in candidates if c.shape.kind in BASE_KINDS}
    findings |= {c: None for c in secrets if not c.shape.needs}
    findings |= _pair_weak_candidates(
        [c for c in secrets if c.shape.needs], candidates, reach
    )
    # Only report usernames and endpoints near a secret that is itself reported.
    findings |= _pair_weak_candidates(
        [c for c in candidates if SECRET in c.shape.needs], findings, reach
    )
    return [
        (
            finding.shape.kind,
            finding.start,
            finding.end,
            finding.shape.role,
            findings[finding],
        )
        for finding in sorted(findings)
    ]


def _find_candidates(text: str) -> Iterator[_Candidate]:
    scope_boundaries = [match.start() for match in _SCOPE_BOUNDARY.finditer(text)]
    for rule_index, rule in enumerate(CREDENTIAL_PATTERNS):
        for match in filter(rule.accepts, re.finditer(rule.pattern, text, re.ASCII)):
            start, end = match.span(rule.group)
            yield _Candidate(
                start, rule_index, end, bisect_right(scope_boundaries, start), rule
            )


def _drop_contained(candidates: Iterable[_Candidate]) -> Iterator[_Candidate]:
    """Drop candidates fully contained in an earlier one. The input must be sorted."""
    max_end = 0
    for candidate in candidates:
        if candidate.end > max_end:
            max_end = candidate.end
            yield candidate


def _pair_weak_candidates(
    weak_candidates: list[_Candidate], partners: Iterable[_Candidate], reach: int
) -> dict[_Candidate, int]:
    """Map each weak candidate to the start offset of its nearest complementary match.

    Uses a sort-based interval join. Unmatched candidates are omitted.
    """
    nearest: dict[_Candidate, tuple[int, int]] = {}
    for role in (IDENTIFIER, SECRET, ENDPOINT):
        by_start = sorted(partner for partner in partners if partner.shape.role == role)
        by_end = sorted(by_start, key=lambda partner: partner.end)
        for candidate in (c for c in weak_candidates if role in c.shape.needs):
            before = bisect_right(
                by_end, candidate.start, key=lambda partner: partner.end
            )
            after = bisect_left(
                by_start, candidate.end, key=lambda partner: partner.start
            )
            for partner in (
                by_end[max(before - 1, 0) : before] + by_start[after : after + 1]
            ):
                distance_key = (
                    max(partner.start - candidate.end, candidate.start - partner.end),
                    partner.start,
                )
                if distance_key[0] <= reach and partner.scope == candidate.scope:
                    nearest[candidate] = min(
                        distance_key, nearest.get(candidate, distance_key)
                    )
    return {candidate: start for candidate, (_, start) in nearest.items()}
