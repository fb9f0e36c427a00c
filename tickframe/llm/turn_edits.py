"""Row-by-row search for the minimum-cost edits that make a conversation's roles alternate.

A well-formed conversation is either empty or has an optional system turn followed by user/assistant
pairs. A four-state automaton accepts this, so the Viterbi search carries four costs between rows
and stores four backpointers per row, packed into one byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# A row's kind is the 1-based index of its role's initial (0 if unknown) plus its defect flag.
ROLE_INITIALS = "sua"
TRUNCATED, UNUSABLE = 4, 8
_KINDS = range(12)

# The state is the role of the last turn in the conversation repaired so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
_TRANSITIONS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_EXPECTED_ROLE = (USER, USER, ASSISTANT, USER)
_MISSING_AT_END = (0, 2, 1, 0)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# Reachable states with costs relative to the minimum, in ASCII order of their edits so far.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((NOTHING, 0),)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, and the penalty for retaining a truncated row. `KEEP` itself is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class EditSearch:
    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = [
            [self._best_moves(state, kind) for kind in _KINDS] for state in STATES
        ]

    def advance(self, frontier: Frontier, kind: int) -> tuple[Frontier, int]:
        """Consume one row and return the new frontier and a byte of packed backpointers.

        No surviving path's edits are a prefix of another's, so their order breaks all later ties.
        """
        best: dict[int, tuple] = {}
        for rank, (state, cost) in enumerate(frontier):
            for target, (step_cost, edits) in self._moves[state][kind].items():
                candidate = cost + step_cost, rank, edits, state
                best[target] = min(candidate, best.get(target, candidate))
        min_cost = min(best.values())[0]
        ranked = sorted(best, key=lambda target: best[target][1:])
        backpointers = sum(
            candidate[3] << 2 * target for target, candidate in best.items()
        )
        return (
            tuple((target, best[target][0] - min_cost) for target in ranked),
            backpointers,
        )

    def best_end(self, frontier: Frontier) -> int:
        """Return the final state with the lowest total cost, including trailing insertions."""
        return min(frontier, key=lambda entry: entry[1] + self.ending(entry[0])[0])[0]

    def ending(self, state: int) -> tuple[int, str]:
        """Return the cost and edits of the insertions that complete a conversation from `state`."""
        return (
            self._costs.insert * _MISSING_AT_END[state],
            INSERT * _MISSING_AT_END[state],
        )

    def trace(
        self, kinds: bytes, backpointers: bytes, state: int
    ) -> tuple[int, int, str]:
        """Backtrack from the rows' end `state` and return their start state, cost and edits."""
        total_cost, reversed_edits = 0, []
        for kind, packed in zip(reversed(kinds), reversed(backpointers)):
            prev_state = packed >> 2 * state & 3
            cost, edits = self._moves[prev_state][kind][state]
            total_cost, state = total_cost + cost, prev_state
            reversed_edits.append(edits)
        return state, total_cost, "".join(reversed(reversed_edits))

    def _best_moves(self, state: int, kind: int) -> dict[int, tuple[int, str]]:
        """Return the minimum cost and its edits for each state reachable by consuming one row.

        Consecutive insertions never help, and an insertion costs the same before or after a
        deletion, so neither combination is considered.
        """
        costs = self._costs
        role_initial = f" {ROLE_INITIALS}"[kind % TRUNCATED]
        candidates = [(costs.delete, DELETE, state)]
        if kind < UNUSABLE:
            penalty = costs.truncated if kind & TRUNCATED else 0
            for cost, edits, source in (
                (0, "", state),
                (costs.insert, INSERT, _EXPECTED_ROLE[state]),
            ):
                candidates.append(
                    (
                        cost + penalty + costs.rerole,
                        edits + REROLE,
                        _EXPECTED_ROLE[source],
                    )
                )
                if role_initial in _TRANSITIONS[source]:
                    candidates.append(
                        (
                            cost + penalty,
                            edits + KEEP,
                            _TRANSITIONS[source][role_initial],
                        )
                    )
        return {
            target: (cost, edits)
            for cost, edits, target in sorted(candidates, reverse=True)
        }


def apply_edits(
    edits: str, kinds: bytes, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's row index (None if inserted) and new role (None if kept)."""
    row_indices = iter(range(len(kinds)))
    for edit in edits:
        row_index = None if edit == INSERT else next(row_indices)
        if edit == KEEP:
            state = _TRANSITIONS[state][ROLE_INITIALS[kinds[row_index] % TRUNCATED - 1]]
            yield row_index, None
        elif edit != DELETE:
            state = _EXPECTED_ROLE[state]
            yield row_index, _ROLES[state]
