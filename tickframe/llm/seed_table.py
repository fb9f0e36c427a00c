"""The build side of a hash join on spaced seeds, and verification of its candidate matches.

Benchmarks share boilerplate such as "which of the following is true". A seed inside such a phrase
would match every text containing it to every item. These frequent seeds stay in the index but do
not map to items. Instead, each window around one is indexed by the pairs of its rarest words
(seeds of weight two). With two more anchor words than the allowed mismatches, at least one pair
always matches. Pair seeds are generated for a text only where it hits a frequent seed.

If a pair is also frequent, the items share nearly the whole window. That shared template is
verified once, and expanded to its items only if it counts as an overlap by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tickframe.llm.arrays import changes, make_hash_multipliers, mix64
from tickframe.llm.postings import Postings, frequencies
from tickframe.llm.spaced_seeds import OverlapRule, TokenizedTexts

# A seed is frequent if it occurs more than this many times across the items.
_MAX_POSTINGS = 8
_FREQUENT = -1


class SeedTable:
    """Seed index over benchmark items. Seeds in `frequent` fall back to word-pair lookups."""

    def __init__(self, items: Sequence[str], rule: OverlapRule):
        self._rule = rule
        self._items = TokenizedTexts(items)
        self._masks = rule.text_masks(rule.quote_lengths(self._items))
        is_boilerplate = np.zeros(len(self._items.hashes), bool)
        mask_seeds = []
        for mask in rule.masks:
            seeds, positions = self._items.seeds([mask])
            offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
            is_boilerplate[
                positions[frequencies(seeds) > _MAX_POSTINGS, None] + offsets
            ] = True
            mask_seeds.append((seeds, positions, offsets))
        direct_postings = [rule.quote_seeds(self._items)]
        frequent_postings = []
        for seeds, positions, offsets in mask_seeds:
            # A seed that is mostly boilerplate is barely more selective than one entirely so.
            is_frequent = 2 * sum(
                is_boilerplate[positions + offset] for offset in offsets
            ) > len(offsets)
            direct_postings.append((seeds[~is_frequent], positions[~is_frequent]))
            frequent_postings.append((seeds[is_frequent], positions[is_frequent]))
        seeds, starts = map(np.concatenate, zip(*frequent_postings))
        self.frequent, self._stems = np.unique(seeds), _FrequentSeedIndex(
            self._items, rule, starts, is_boilerplate
        )
        direct_postings += [
            self._stems.rare_pairs,
            (self.frequent, np.full(len(self.frequent), _FREQUENT)),
        ]
        self._seeds = Postings(*map(np.concatenate, zip(*direct_postings)))

    def keys(self) -> np.ndarray:
        """Return the seed and pair join keys. A text must contain one to overlap any item."""
        direct_keys = self._seeds.keys[self._seeds.values != _FREQUENT]
        return np.union1d(direct_keys, self._stems.shared_pairs.keys)

    def overlaps(self, texts: TokenizedTexts) -> np.ndarray:
        """Return verified overlaps as merged, sorted (text, item, first word, last word) rows."""
        batches = [np.empty((0, 4), np.int64)]
        merged_count = 0
        for text_positions, item_positions in self._hits(texts):
            batches.append(self._verify(texts, text_positions, item_positions))
            if sum(map(len, batches)) > 2 * merged_count:
                batches = [_merge(np.concatenate(batches))]
                merged_count = len(batches[0])
        return _merge(np.concatenate(batches))

    def _hits(self, texts: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (seeds, positions), frequent_hits = texts.seeds(self._masks), [
            np.empty(0, np.int64)
        ]
        for rows, item_positions in self._seeds.find(seeds):
            frequent_hits.append(positions[rows[item_positions == _FREQUENT]])
            yield positions[rows[item_positions != _FREQUENT]], item_positions[
                item_positions != _FREQUENT
            ]
        for pairs, positions in texts.pairs_around(
            np.concatenate(frequent_hits), self._rule.window
        ):
            yield from (
                (positions[rows], item_positions)
                for rows, item_positions in self._seeds.find(pairs)
            )
            yield from self._stems.common_hits(texts, pairs, positions)

    def _verify(
        self,
        texts: TokenizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Compare the words around each hit and test every window that contains it."""
        window = self._rule.window
        offsets = np.arange(1 - window, window)

        def get_context(
            tokenized: TokenizedTexts, hits: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            ids = tokenized.text_of(hits)
            positions = hits[:, None] + offsets
            starts = tokenized.bounds[ids, None]
            ends = tokenized.bounds[ids + 1, None]
            return (
                ids,
                tokenized.hashes.take(positions, mode="clip"),
                (starts <= positions) & (positions < ends),
            )

        text_ids, text_words, within_text = get_context(texts, text_positions)
        item_ids, item_words, within_item = get_context(self._items, item_positions)
        matches = (text_words == item_words) & within_text & within_item
        prefix_sums = np.pad(np.cumsum(matches, axis=1), ((0, 0), (1, 0)))
        required = self._rule.required(
            self._items.bounds[item_ids + 1] - self._items.bounds[item_ids]
        )
        is_overlap = (
            prefix_sums[:, window:] - prefix_sums[:, :-window] >= required[:, None]
        )

        columns = np.arange(len(offsets))
        matches &= columns >= is_overlap.argmax(axis=1)[:, None]
        matches &= columns < len(offsets) - is_overlap[:, ::-1].argmax(axis=1)[:, None]
        first = text_positions + offsets[matches.argmax(axis=1)]
        last = text_positions - offsets[matches[:, ::-1].argmax(axis=1)]
        return np.column_stack([text_ids, item_ids, first, last])[
            is_overlap.any(axis=1)
        ]


class _FrequentSeedIndex:
    """Index of the windows where a frequent seed starts, keyed by pairs of their rarest words."""

    def __init__(
        self,
        items: TokenizedTexts,
        rule: OverlapRule,
        seed_starts: np.ndarray,
        is_boilerplate: np.ndarray,
    ):
        self._window = window = rule.window
        starts = items.near(seed_starts, window - 1, 0)
        item_ids = items.text_of(starts)
        lengths = np.diff(items.bounds)[item_ids]
        remaining = items.bounds[item_ids + 1] - starts
        is_valid = (lengths >= rule.min_words) & (
            remaining >= np.minimum(lengths, window)
        )
        starts = starts[is_valid]
        required = rule.required(lengths[is_valid])
        positions = starts[:, None] + np.arange(window)
        word_mask = np.arange(window) < remaining[is_valid, None]

        frequency_scores = (
            frequencies(items.hashes) + len(is_boilerplate) * is_boilerplate
        )
        ranked = np.where(
            word_mask, frequency_scores.take(positions, mode="clip"), np.inf
        ).argsort(stable=True)
        anchor_counts = word_mask.sum(axis=1) - required + 2
        rank_pairs = np.array(np.triu_indices(anchor_counts.max(initial=0), 1))
        rows, pair_indices = np.nonzero(rank_pairs[1] < anchor_counts[:, None])
        left, right = np.sort(ranked[rows, rank_pairs[:, pair_indices]], axis=0)
        pair_codes, inverse = np.unique(
            (starts[rows] + left) * window + right - left, return_inverse=True
        )
        keys = items.pair_seeds(*np.divmod(pair_codes, window))
        is_frequent = frequencies(keys) > _MAX_POSTINGS
        self.rare_pairs = keys[~is_frequent], pair_codes[~is_frequent] // window

        # Anchors with only rare pairs are matched through those pairs, so the template omits them.
        is_shared = is_frequent[inverse]
        word_mask[rows, left] = word_mask[rows, right] = False
        rows = rows[is_shared]
        left = left[is_shared]
        right = right[is_shared]
        keys = keys[inverse[is_shared]]
        word_mask[rows, left] = word_mask[rows, right] = True
        members, rows = np.unique(rows, return_inverse=True)
        templates = (
            items.hashes.take(positions[members], mode="clip") * word_mask[members]
        )
        template_hashes = mix64(
            templates @ make_hash_multipliers(window)
            + required[members].astype(np.uint64)
        )
        self._names, first_indices, template_ids = np.unique(
            template_hashes, return_index=True, return_inverse=True
        )
        self._wordings = templates[first_indices]
        self._required = required[members[first_indices]]
        self._members = Postings(template_hashes, starts[members])
        entries = template_ids[rows] * window + left
        _, unique_indices = np.unique(entries * window + right, return_index=True)
        self.shared_pairs = Postings(keys[unique_indices], entries[unique_indices])

    def common_hits(
        self, texts: TokenizedTexts, pairs: np.ndarray, pair_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hits for all items whose shared template overlaps a text around one of `pairs`."""
        for rows, entries in self.shared_pairs.find(pairs):
            template_ids, offsets = np.divmod(entries, self._window)
            positions = (pair_starts[rows] - offsets)[:, None] + np.arange(self._window)
            matches = (
                texts.hashes.take(positions, mode="clip")
                == self._wordings[template_ids]
            )
            _, candidates = np.unique(
                positions[:, 0] * len(self._names) + template_ids, return_index=True
            )
            candidates = candidates[
                matches[candidates].sum(axis=1)
                >= self._required[template_ids[candidates]]
            ]
            for hits, window_starts in self._members.find(
                self._names[template_ids[candidates]]
            ):
                yield pair_starts[rows[candidates[hits]]], window_starts + offsets[
                    candidates[hits]
                ]


def _merge(overlaps: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans for each (text, item) pair."""
    text_ids, item_ids, first, last = overlaps[np.lexsort(overlaps.T[::-1])].T
    group_offsets = np.cumsum(changes(text_ids, item_ids)) << 32
    running_max = np.maximum.accumulate(group_offsets + last)
    run_starts = np.flatnonzero(
        group_offsets + first > np.append(0, running_max[:-1]) + 1
    )
    last = np.maximum.reduceat(last, run_starts)
    return np.column_stack(
        [text_ids[run_starts], item_ids[run_starts], first[run_starts], last]
    )
