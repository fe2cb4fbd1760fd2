"""Minimum-cost repair of conversation role sequences, using a word graph with shared suffixes.

Valid sequences of role initials match ``(s?(ua)+)?``. The repair cost depends only on a
conversation's *signature*, which has one symbol per row:

====== =========================================================
s u a  a row whose role has that initial; ``o`` for any other
S U A  the same, and ``O``, with a truncated text
x      a row that must be deleted
====== =========================================================

A *word* is a signature followed by a sink: ``END``, or the digit of the grammar state in which a
segment of a longer conversation must end. The words form a directed acyclic graph in which equal
suffixes share one node, identified by its symbol and its child. The cost-to-go and the best
remaining edit script (audit) are computed once per node and grammar state, from those of the child.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DOOMED, END = "x", "$"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# The state after an insert or role change. Each state accepts exactly one of user and assistant.
_EXPECTED_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# The cost-to-go and remaining edit script for each grammar state. Tuples compare by cost and then
# by edit script, so the minimum is the preferred repair.
Solution = tuple[tuple[float, str], ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (Keep is free), and the penalty for retaining a ``truncated`` row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated row at least 0"
            )


class SuffixGraph:
    """Solves words sorted by their reversed form, so that words sharing a suffix are adjacent.

    As in the incremental construction of Daciuk et al. (2000), a node not shared with the next word
    is never revisited, so only the path from the sink to the latest word is kept in memory.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self.costs, self.nodes = costs, 0
        self._backwards, self._path = "", []

    def solve(self, word: str) -> Solution:
        """Return the solution at the word's first node. ``nodes`` counts nodes evaluated so far."""
        reversed_word = word[::-1]
        del self._path[len(commonprefix([reversed_word, self._backwards])) :]
        for symbol in reversed_word[len(self._path) :]:
            solution = (
                self._node(symbol, self._path[-1]) if self._path else self._sink(symbol)
            )
            self._path.append(solution)
            self.nodes += 1
        self._backwards = reversed_word
        return self._path[-1]

    def _sink(self, symbol: str) -> Solution:
        accepting_states = (START, AFTER_ASSISTANT) if symbol == END else (int(symbol),)
        base_solution = tuple(
            (0 if state in accepting_states else math.inf, "") for state in STATES
        )
        # A turn inserted between two segments belongs to the second segment.
        return self._with_inserts(base_solution) if symbol == END else base_solution

    def _node(self, symbol: str, child: Solution) -> Solution:
        penalty = self.costs.truncated * symbol.isupper()

        def generate_edits(state: int) -> Iterator[tuple[float, str]]:
            yield _prepend_edit("D", self.costs.delete, child[state])
            if symbol != DOOMED:
                yield _prepend_edit(
                    "R", self.costs.rerole + penalty, child[_EXPECTED_NEXT_STATE[state]]
                )
            if (state, symbol.lower()) in _TRANSITIONS:
                yield _prepend_edit(
                    "K", penalty, child[_TRANSITIONS[state, symbol.lower()]]
                )

        return self._with_inserts(tuple(min(generate_edits(state)) for state in STATES))

    def _with_inserts(self, best: Solution) -> Solution:
        """Try up to two consecutive inserts. A third would reach the same state as the first."""
        for _ in range(2):
            candidates = [
                _prepend_edit("I", self.costs.insert, best[next_state])
                for next_state in _EXPECTED_NEXT_STATE
            ]
            best = tuple(map(min, best, candidates))
        return best


def _prepend_edit(edit: str, cost: int, suffix: tuple[float, str]) -> tuple[float, str]:
    return cost + suffix[0], edit + suffix[1]


def find_best_repair[T](
    segments: Iterable[tuple[T, dict[str, Solution]]],
) -> Iterator[tuple[T, int, str]]:
    """Yield (segment, cost, edit script) for a conversation's best repair, in forward order.

    ``segments`` must be in reverse order, each paired with its solutions keyed by sink. Every edit
    script of an inner segment ends with the edit of its last row, so none is a prefix of another
    and they can be used to break ties.
    """
    best_by_sink = {END: (0, None)}
    for segment, solutions in segments:
        best_by_entry_state = {}
        for state in STATES:
            total_cost, edit_script, sink = min(
                (solution[state][0] + best_by_sink[sink][0], solution[state][1], sink)
                for sink, solution in solutions.items()
            )
            step = segment, solutions[sink][state][0], edit_script
            best_by_entry_state[str(state)] = total_cost, (step, best_by_sink[sink][1])
        best_by_sink = best_by_entry_state
    link = best_by_sink[str(START)][1]
    while link:
        step, link = link
        yield step
