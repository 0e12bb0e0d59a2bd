"""A word-level suffix automaton over multiple passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Index of every word sequence in a set of passages and the first document that contains it.

    Passages must be added in ascending document id order. The automaton has fewer than two states
    per word.
    """

    def __init__(self) -> None:
        self._moves: list[dict] = [{}]
        self._fallback = [-1]
        self._longest = [0]
        self._first_owner = [0]
        self._last = 0

    def add(self, words: Iterable[Hashable], doc_id: int) -> None:
        transitions = self._moves
        suffix_links = self._fallback
        max_lengths = self._longest
        # None is a separator that never occurs in text, so matches cannot cross passages.
        for word in (*words, None):
            state = self._last
            self._last = new_state = self._state({}, 0, max_lengths[state] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[new_state] = transitions[state][word]
            if max_lengths[target] > max_lengths[state] + 1:
                length = max_lengths[state] + 1
                first_doc_id = self._first_owner[target]
                clone = self._state(
                    dict(transitions[target]),
                    suffix_links[target],
                    length,
                    first_doc_id,
                )
                suffix_links[new_state] = suffix_links[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]

    def _state(
        self, transitions: dict, suffix_link: int, max_length: int, doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._fallback.append(suffix_link)
        self._longest.append(max_length)
        self._first_owner.append(doc_id)
        return len(self._moves) - 1

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id below ``before_doc_id`` are matched.
        """
        transitions = self._moves
        first_doc_ids = self._first_owner
        state, length, lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = self._fallback[state]
                length = self._longest[state]
            lengths.append(length)
        return lengths
