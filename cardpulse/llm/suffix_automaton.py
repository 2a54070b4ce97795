"""A generalised suffix automaton over sequences of word IDs, for n-gram matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class SuffixAutomaton(NamedTuple):
    """An automaton that recognises every n-gram of several sequences, with at most two states per word.

    A state represents the n-grams with the same end positions, and ``longest`` holds their maximum length. ``moves``
    holds the transitions and ``links`` the suffix links. ``marks`` maps a state and width to the IDs of the sequences
    containing that window. ``nearest_mark`` is the first marked state on the suffix link path, or the root.
    """

    moves: list[dict[int, int]]
    links: list[int]
    longest: list[int]
    marks: dict[int, dict[int, set[int]]]
    nearest_mark: list[int]

    @classmethod
    def build(
        cls, sequences: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> SuffixAutomaton:
        """Build an automaton over all sequences, marking windows of ``widths[i]`` words in sequence ``i``."""
        automaton = cls([{}], [-1], [0], {}, [])
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = automaton._extend(state, word)
        for sequence_id, (sequence, width) in enumerate(zip(sequences, widths)):
            automaton._mark(sequence_id, sequence, width)

        nearest = automaton.nearest_mark
        nearest.extend([_ROOT] * len(automaton.moves))
        for state in sorted(range(1, len(nearest)), key=automaton.longest.__getitem__):
            nearest[state] = (
                state if state in automaton.marks else nearest[automaton.links[state]]
            )
        return automaton

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition target for ``word``, cloning it unless it is exactly one word longer than ``state``."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= _ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, _ROOT, self.longest[state] + 1)
        while state >= _ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= _ROOT:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _mark(self, sequence_id: int, sequence: Sequence[int], width: int) -> None:
        state = _ROOT
        for prefix_length, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.longest[self.links[state]] >= width:
                state = self.links[state]
            if prefix_length >= width:
                self.marks.setdefault(state, {}).setdefault(width, set()).add(
                    sequence_id
                )

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Stream words while tracking the longest match; yield ``(end, width, state)`` for each matching window."""
        transitions, links, max_lengths, marks, nearest_mark = self
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state, match_length = transitions[state][word], match_length + 1
            marked_state = nearest_mark[state]
            while marked_state != _ROOT:
                yield from (
                    (end, width, marked_state)
                    for width in marks[marked_state]
                    if width <= match_length
                )
                marked_state = nearest_mark[links[marked_state]]
