r"""Grammar, parser and round-trip-validated renderer for formatted chats.

    chat  = { turn }
    turn  = opening field separator field closing joiner        (the role, then the text)
    field = { escape | any character at which no marker starts }

An escape sequence such as `\u{3c}` represents one character; any other backslash is literal.
Markers in content have their first character escaped. The marker string then no longer appears in
the content, so even a tokenizer unaware of escapes cannot mistake content for a special token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Matches any code point in hex, excluding surrogates.
_ESCAPE_PATTERN = re.compile(
    r"\\u\{(?!0?d[89a-f][0-9a-f]{2}\})([0-9a-f]{1,5}|10[0-9a-f]{4})\}"
)
_ESCAPE_CHARS = frozenset("\\u{}0123456789abcdef")


class ChatSyntaxError(ValueError):
    """Raised when a chat does not match its template."""


class Turn(NamedTuple):
    """A parsed turn. `start` and `end` are the code point offsets of its text in the chat."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn. `reserved` lists additional strings to escape in content."""

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    joiner: str = "\n"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        other_markers = [self.opening, self.separator, *self.reserved]
        if any(
            not marker or marker[0] in _ESCAPE_CHARS
            for marker in [self.closing, *other_markers]
        ):
            raise ValueError(
                "a marker must not be empty or start with a character of an escape"
            )
        # Prevent a marker from starting in one turn's content and extending into the next turn.
        if any(self.closing in marker for marker in other_markers):
            raise ValueError("no other marker may contain the closing one")

    def parse(self, chat: str) -> Iterator[Turn]:
        """Parse a chat into turns in a single left-to-right pass."""
        pos = 0
        while pos < len(chat):
            if not chat.startswith(self.opening, pos):
                raise ChatSyntaxError(f"expected {self.opening!r} at {pos}")
            pos += len(self.opening)
            role_end = _find_field_end(chat, pos, self._role_stops, self.separator)
            start = role_end + len(self.separator)
            end = _find_field_end(chat, start, self._text_stops, self._ending)
            yield Turn(
                unescape(chat[pos:role_end]), unescape(chat[start:end]), start, end
            )
            pos = end + len(self._ending)

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Render one turn and return the formatted string with its parsed `Turn`.

        The first attempt is unescaped. Content that the parser treats as syntax is then escaped
        until the turn round-trips. Each attempt leaves fewer unescaped characters, so the loop
        terminates.
        """
        attempts = self._attempts(role, text)
        while True:
            rendered = next(attempts)
            try:
                parsed_turns = list(self.parse(rendered))
            except ChatSyntaxError:
                continue
            if [turn[:2] for turn in parsed_turns] == [(role, text)]:
                return rendered, parsed_turns[0]

    def _attempts(self, role: str, text: str) -> Iterator[str]:
        yield f"{self.opening}{role}{self.separator}{text}{self._ending}"
        role, text = (
            _escape_markers(field, "", _ESCAPE_PATTERN) for field in (role, text)
        )
        while True:
            text = _escape_markers(text, self._ending, self._text_stops)
            suffix = f"{self.separator}{text}{self._ending}"
            role = _escape_markers(role, suffix, self._role_stops)
            yield f"{self.opening}{role}{suffix}"

    @cached_property
    def _ending(self) -> str:
        return self.closing + self.joiner

    @cached_property
    def _text_stops(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, [self.opening, self.closing, *self.reserved]))
        )

    @cached_property
    def _role_stops(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.separator)}|{self._text_stops.pattern}")


TAGGED_TEMPLATE = ChatTemplate()
CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>", reserved=("<|endoftext|>",)
)
HEADINGS_TEMPLATE = ChatTemplate("### ", ": ", "</turn>", "\n\n")


def unescape(field: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), field)


def _find_field_end(
    chat: str, start: int, marker_pattern: re.Pattern, expected: str
) -> int:
    match = marker_pattern.search(chat, start)
    if not match or not chat.startswith(expected, match.start()):
        raise ChatSyntaxError(f"expected {expected!r} after {start}")
    return match.start()


def _escape_markers(field: str, suffix: str, pattern: re.Pattern) -> str:
    """Escape the first character of each match starting in `field`, even if it ends in `suffix`."""
    segments, pos = [], 0
    for match in pattern.finditer(field + suffix):
        if match.start() >= len(field):
            break
        segments += [field[pos : match.start()], f"\\u{{{ord(match[0][0]):x}}}"]
        pos = match.start() + 1
    return "".join([*segments, field[pos:]])
