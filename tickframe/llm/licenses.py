"""Licence detection by conditional compression.

The text around each licence keyword forms a candidate block. The block is compressed without a
dictionary, then with each template as a raw Zstandard dictionary. The more bytes a template saves,
the more of the block it matches, regardless of line wrapping or comment markers. Ranking by bytes
saved distinguishes a full licence from its title, and a three-clause from a two-clause variant.

Compression cannot distinguish "version 2" from "version 3" or detect an inserted "not", so the
top-ranked template is verified token by token, falling back to the next one if it fails.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tickframe.llm.license_templates import TEMPLATES, Template
from tickframe.llm.text import scan_texts, sanitize_text

# Every template contains at least one of these keywords. The pattern works in both RE2 and Python.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|permission|redistribut|public\W+domain|creative\W+commons"
    r"|reserved|réservés|reservados|vorbehalten|\b(?:[al]?gpl|bsd\b|cc\W?(?:by|0))"
)

# Adding, removing or replacing any of these words changes the licence or negates it.
DECISIVE_WORDS = frozenset(
    "affero commercial lesser nc nd neither never no noderivatives non noncommercial nor not only "
    "prohibited sa sharealike without".split()
)
_NEGATION = re.compile(r"(?i)cannot|neither|never|no|nor|not|\w+n['’]t")
_SENTENCE_END = re.compile(r"(?i)(?<!\bv)[.!?]\s")
_NAME_CONTINUATION = re.compile(r"(?i)-(?!only\b|or-later\b|licen[sc]e)\w")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
_TOKEN_PATTERN = re.compile(
    r"(?i)\d+(?:\.\d+)*|non-commercial|share[ -]alike|no[ -]deriv\w+|[al]?gpl(?=v\d)|[^\W\d_]+"
)
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "license": pa.string(),
        "category": pa.string(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "differences": pa.list_(pa.string()),
    }
)


class _Token(NamedTuple):
    text: str
    start: int
    end: int


class _TemplateMatch(NamedTuple):
    """A block's token range [`first`, `stop`) that matches a template apart from `differences`."""

    first: int
    stop: int
    similarity: float
    differences: list[str]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    *,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each row's `doc_id` and its detected `licenses`, in order of appearance.

    Each finding has `start` and `end` (in code points), `license`, `category`, `saved_bytes`,
    `similarity` and token `differences` (`-missing`, `+added`). A template matches if its token
    similarity is at least `min_similarity` and no decisive word differs. A short notice must also
    fall within one sentence and not end partway through a longer name. The match that saves the
    most bytes is reported unless it is negated, with ties broken by template order.

    Null and empty texts have no findings. Long texts are scanned in full, in blocks of bounded
    size. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    No shuffle is required.
    """
    scanner = _LicenseScanner(templates, cues, min_similarity)
    findings = scan_texts(scanner.scan, cues, _FINDING_TYPE, sanitize_text())
    return docs.select("doc_id", findings.alias("licenses"))


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], cues: str, min_similarity: float):
        self._templates = list(templates)
        self._cues = re.compile(cues)
        self._min_similarity = min_similarity
        for template in templates:
            if not self._cues.search(template.text):
                raise ValueError(
                    f"no cue would ever lead to the template {template.text[:60]!r}"
                )
        self._wordings = [
            [token.text for token in _tokenize(template.text)] for template in templates
        ]
        # Maximum span of a template in characters, allowing for comment markers and indentation.
        self._reach = (
            max((3 * len(template.text) // 2 for template in templates), default=0) + 40
        )

    def scan(self, text: str) -> list[tuple]:
        findings, last_end = [], 0
        for keyword in self._cues.finditer(text):
            if keyword.start() < last_end:
                continue
            block = _tokenize(
                text,
                max(last_end, keyword.start() - self._reach),
                keyword.start() + self._reach,
            )
            keyword_idx = bisect_right(
                block, keyword.start(), key=lambda word: word.end
            )
            if best_match := next(self._confirmed(text, block, keyword_idx), None):
                start, last_end = best_match[:2]
                findings += [] if _is_negated(text, start) else [best_match]
        return findings

    def _confirmed(
        self, text: str, block: list[_Token], keyword_idx: int
    ) -> Iterator[tuple]:
        """Yield verified matches covering token `keyword_idx`, by descending bytes saved."""
        tokens = [token.text for token in block]
        for saved_bytes, template_idx in (
            self._ranking(tokens, keyword_idx) if keyword_idx < len(block) else ()
        ):
            template, template_tokens = (
                self._templates[template_idx],
                self._wordings[template_idx],
            )
            for offset in (
                i
                for i, token in enumerate(template_tokens)
                if token == tokens[keyword_idx]
            ):
                match = self._compare(template_tokens, tokens, keyword_idx - offset)
                if match and match.first <= keyword_idx < match.stop:
                    start = block[match.first].start
                    end = block[match.stop - 1].end
                    if self._slack(template_tokens) > 1 or _is_standalone_notice(
                        template, text, start, end
                    ):
                        match_details = saved_bytes, match.similarity, match.differences
                        yield start, end, template.license, template.category, *match_details

    def _ranking(self, tokens: list[str], keyword_idx: int) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for every template, by descending bytes saved.

        Each template is scored only on the token window it could span around `keyword_idx`. In a
        longer block, noise from the surrounding text would mask the few bytes a short notice saves.
        """
        savings = []
        for max_span, template_indices in self._by_reach.items():
            data = _serialize_tokens(
                tokens[max(0, keyword_idx - max_span + 1) : keyword_idx + max_span]
            )
            baseline_size = len(self._plain.compress(data))
            savings += [
                (baseline_size - len(self._primed[i].compress(data)), i)
                for i in template_indices
            ]
        return sorted(savings, key=lambda entry: (-entry[0], entry[1]))

    def _compare(
        self, template_tokens: list[str], tokens: list[str], start: int
    ) -> _TemplateMatch | None:
        """Return the best valid alignment of a template with `tokens` near `start`, or None.

        Matching tokens at either end are trimmed if they are too distant to be part of the notice.
        """
        window_start = max(0, start - self._slack(template_tokens))
        window = tokens[
            window_start : start + len(template_tokens) + self._slack(template_tokens)
        ]
        if sum(
            token in window for token in template_tokens
        ) < self._min_similarity * len(template_tokens):
            return None
        runs = SequenceMatcher(
            None, template_tokens, window, False
        ).get_matching_blocks()
        matches = []
        for begin, end in combinations(range(len(runs)), 2):
            alignment = {
                a + n: window_start + b + n
                for a, b, size in runs[begin:end]
                for n in range(size)
            }
            first, stop, matched_indices = (
                min(alignment.values()),
                max(alignment.values()) + 1,
                set(alignment.values()),
            )
            missing = [
                token for i, token in enumerate(template_tokens) if i not in alignment
            ]
            added = [tokens[i] for i in range(first, stop) if i not in matched_indices]
            similarity = len(alignment) / (len(template_tokens) + len(added))
            changes_meaning = DECISIVE_WORDS.intersection(missing + added) or any(
                map(_is_number, missing)
            )
            if not changes_meaning and similarity >= self._min_similarity:
                differences = [f"-{token}" for token in missing] + [
                    f"+{token}" for token in added
                ]
                matches.append(_TemplateMatch(first, stop, similarity, differences))
        return max(matches, key=lambda match: match.similarity, default=None)

    def _slack(self, template_tokens: list[str]) -> int:
        """Return the alignment tolerance, in tokens, allowed for insertions and deletions."""
        return int(len(template_tokens) * (1 - self._min_similarity) * 2)

    @cached_property
    def _by_reach(self) -> dict[int, list[int]]:
        indices_by_span: dict[int, list[int]] = {}
        for template_idx, tokens in enumerate(self._wordings):
            indices_by_span.setdefault(len(tokens) + self._slack(tokens), []).append(
                template_idx
            )
        return indices_by_span

    @cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _compressor(b"")

    @cached_property
    def _primed(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(_serialize_tokens(tokens)) for tokens in self._wordings]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=raw_dict)


def _tokenize(text: str, start: int = 0, end: int | None = None) -> list[_Token]:
    """Split text into words and version numbers, normalizing case, spelling and version format."""
    tokens = []
    for match in _TOKEN_PATTERN.finditer(
        text, start, len(text) if end is None else end
    ):
        word = match[0].lower().replace("-", "").replace(" ", "").removesuffix(".0")
        if word not in ("v", "version"):
            tokens.append(_Token(_CANONICAL_SPELLINGS.get(word, word), *match.span()))
    return tokens


def _serialize_tokens(tokens: list[str]) -> bytes:
    return f" {' '.join(tokens)} ".encode()


def _is_number(word: str) -> bool:
    return word[0].isdigit()


def _is_standalone_notice(template: Template, text: str, start: int, end: int) -> bool:
    """Return whether a short notice is within one sentence and is not a prefix of another name."""
    ends_with_name = template.text.endswith(template.license)
    is_partial_name = ends_with_name and _NAME_CONTINUATION.match(text, end)
    return not is_partial_name and not _SENTENCE_END.search(text, start, end)


def _is_negated(text: str, start: int) -> bool:
    """Return whether a negation appears shortly before `start` in the same clause."""
    clause = re.split(r"[.,;:!?\n]", text[max(0, start - 60) : start])[-1]
    return any(map(_NEGATION.fullmatch, clause.split()[-5:]))
