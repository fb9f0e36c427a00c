"""Spaced seeds over words (Ma, Tromp and Li, 2002).

A seed hashes the words under the ones of a mask and ignores those under its zeros, so it still
hits where a few words were replaced. Words are runs of letters and digits, case-folded. In writing
systems without spaces, each character is a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex

from tickframe.llm.arrays import make_hash_multipliers, mix64, expand_group_indices
from tickframe.llm.text import SPACE, code_points

_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Bopomofo}\p{Yi}"
    r"\p{Line_Break=Complex_Context}]"  # Thai, Lao, Khmer, Burmese and their kin
)


@dataclass(frozen=True)
class OverlapRule:
    """A text overlaps an item where, within `window` aligned words, `min_matches` are equal.

    For a short item `min_percent` of its words are enough, but never fewer than `min_words`. The
    default masks hit every overlap that the default rule accepts.

    An item with fewer words than that must be quoted whole. Ordinary text is full of "yes" and
    "United States", so such a quote is a leak only if it is `rarity` times rarer for each missing
    word: seven words in at most a tenth of the documents, two words in a millionth.
    """

    masks: Sequence[str] = ("111111", "11011011", "11100111", "110101011", "1101001011")
    window: int = 16
    min_matches: int = 13
    min_percent: int = 80
    min_words: int = 8
    rarity: float = 10.0

    def __post_init__(self) -> None:
        if not 2 <= self.min_words <= self.min_matches <= self.window:
            raise ValueError(
                "min_words, min_matches and window must ascend from at least 2"
            )

    def required(self, item_words: np.ndarray) -> np.ndarray:
        share = -(-item_words * self.min_percent // 100)
        return np.minimum(item_words, np.clip(share, self.min_words, self.min_matches))

    def quote_lengths(self, items: TokenizedTexts) -> np.ndarray:
        """The words of each item that must be quoted whole, and 0 for the others."""
        counts = np.diff(items.bounds)
        return np.where(counts < self.min_words, counts, 0)

    def text_masks(self, quote_lengths: Iterable[int]) -> list[str]:
        """The masks to lay over a text: the spaced ones, and a solid one per length of quote."""
        solid = ("1" * length for length in sorted(set(quote_lengths)) if length > 0)
        return list(dict.fromkeys([*self.masks, *solid]))

    def quote_seeds(self, items: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """The hash and first word of the one seed of each item that must be quoted whole."""
        lengths = self.quote_lengths(items)
        firsts, (item, place) = items.bounds[:-1][lengths > 0], expand_group_indices(
            lengths[lengths > 0]
        )
        terms = (
            items.hashes[firsts[item] + place]
            * make_hash_multipliers(self.min_words)[place]
        )
        return np.add.reduceat(terms, np.flatnonzero(place == 0)), firsts


class TokenizedTexts:
    """The words of some texts, end to end: their `hashes`, and each text's `bounds`."""

    def __init__(self, texts: Sequence[str]):
        folded = [text.casefold() for text in texts]
        codes = code_points(
            f" {' '.join(folded)} ", lambda sign: sign if sign.isalnum() else " "
        )
        in_word = codes != SPACE
        joins = in_word & ~_is_unspaced_script(codes)
        breaks = ~(joins[:-1] & joins[1:])
        self._starts = np.flatnonzero(breaks & in_word[1:])
        self._ends = np.flatnonzero(breaks & in_word[:-1])
        self._offsets = np.cumsum([0, *(len(text) + 1 for text in folded)])
        self.bounds = np.searchsorted(self._starts, self._offsets)
        sizes = self._ends - self._starts
        letters = codes[in_word]
        firsts = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(firsts, sizes)
        terms = letters * make_hash_multipliers(sizes.max(initial=0))[place]
        self.hashes = mix64(np.add.reduceat(terms, firsts))

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, "right") - 1

    def seeds(self, masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hash and first word of every placement of every mask that stays within one text."""
        count = len(self.hashes)
        span = max(map(len, masks))
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(count)
        padded = np.pad(self.hashes, (0, span))
        terms = [
            padded[at : at + count] * factor
            for at, factor in enumerate(make_hash_multipliers(span))
        ]
        found = []
        for mask in masks:
            fits = np.flatnonzero(room >= len(mask))
            found.append(
                (sum(term for term, bit in zip(terms, mask) if bit == "1")[fits], fits)
            )
        return tuple(map(np.concatenate, zip(*found)))

    def pair_seeds(self, firsts: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """The hashes under masks of two ones, which lie `gaps` words apart."""
        return (
            mix64(self.hashes[firsts] + gaps.astype(np.uint64))
            + self.hashes[firsts + gaps]
        )

    def pairs_around(
        self, words: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Gap by gap, the hash and first word of all pairs that share a window with `words`."""
        nearby = self.near(words, window - 1, window - 1)
        for gap in range(1, window) if len(words) else ():
            firsts = nearby[nearby + gap < len(self.hashes)]
            yield self.pair_seeds(firsts, np.full(len(firsts), gap)), firsts

    def near(self, words: np.ndarray, before: int, after: int) -> np.ndarray:
        """The words from `before` places before any of the given ones to `after` places after."""
        marked = np.zeros(before + len(self.hashes) + after, bool)
        for step in range(before + after + 1) if len(words) else ():
            marked[words + step] = True
        return np.flatnonzero(marked[before : before + len(self.hashes)])

    def characters(self, number: int, text: str, spans: np.ndarray) -> np.ndarray:
        """Spans of words (first, last) as spans of code points in the original `text`."""
        starts = self._starts[spans[:, 0]] - self._offsets[number]
        ends = self._ends[spans[:, 1]] - self._offsets[number]
        if self._offsets[number + 1] - self._offsets[number] != len(text) + 1:
            reached = np.cumsum(
                [len(sign.casefold()) for sign in text]
            )  # as "ß" became "ss"
            starts = reached.searchsorted(starts, "right")
            ends = reached.searchsorted(ends) + 1
        return np.column_stack([starts, ends])


def _is_unspaced_script(codes: np.ndarray) -> np.ndarray:
    """Whether each code point belongs to a writing system without spaces."""
    seen = np.unique(codes[codes > 127])
    return np.isin(
        codes, [code for code in seen if _UNSPACED_SCRIPT_PATTERN.match(chr(code))]
    )
