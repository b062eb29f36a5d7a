"""A generalised suffix automaton over the words of benchmark items, stored in flat arrays."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class _Builder:
    """Online suffix automaton construction, restarted at the root for each item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.lengths = array("i", [0])
        self.links = array("i", [-1])

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(suffix_link)
        return len(self.moves) - 1

    def _follow(self, state: int, word: int) -> int:
        """Follow the transition on ``word``, cloning the target if it has longer phrases too."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._follow(state, word)
        new_state = self._add_state(self.lengths[state] + 1, ROOT, {})
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._follow(state, word)
        return new_state


class SuffixAutomaton:
    """Matches any phrase of the items and maps each *window* to the items that contain it.

    Items are sequences of word ids, and the windows of item i are its n-grams of ``windows[i]``
    words. The automaton's size is linear in the total number of words.
    """

    def __init__(self, items: Sequence[Sequence[int]], windows: Sequence[int]):
        builder = _Builder()
        for item in items:
            state = ROOT
            for word in item:
                state = builder.extend(state, word)
        self.lengths = builder.lengths
        self.links = builder.links
        self.first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self.move_words = array("i")
        self.move_targets = array("i")
        for transitions in builder.moves:
            for word, target in sorted(transitions.items()):
                self.move_words.append(word)
                self.move_targets.append(target)
            transitions.clear()
        self._mark_windows(items, windows)

    def _mark_windows(
        self, items: Sequence[Sequence[int]], windows: Sequence[int]
    ) -> None:
        """Index windows by state, and link each state to its nearest suffix state with a window."""
        marks = set()
        for item_index, (item, window) in enumerate(zip(items, windows)):
            state = ROOT
            for n_read, word in enumerate(item, 1):
                state = self._move(state, word)
                if n_read >= window:
                    while self.lengths[self.links[state]] >= window:
                        state = self.links[state]
                    marks.add((state, window, item_index))
        sorted_marks = sorted(marks)
        states, self.mark_lengths, self.mark_items = (
            array("i", (mark[field] for mark in sorted_marks)) for field in range(3)
        )
        n_states = len(self.lengths)
        self.first_mark = array(
            "i", (bisect_left(states, state) for state in range(n_states + 1))
        )
        self.marked = array("i", [ROOT]) * n_states
        for state in sorted(range(1, n_states), key=self.lengths.__getitem__):
            has_marks = self.first_mark[state] < self.first_mark[state + 1]
            self.marked[state] = state if has_marks else self.marked[self.links[state]]

    def _move(self, state: int, word: int) -> int:
        """Return the next state, or ``ROOT`` if there is no transition on ``word``."""
        stop = self.first_move[state + 1]
        index = bisect_left(self.move_words, word, self.first_move[state], stop)
        return (
            self.move_targets[index]
            if index < stop and self.move_words[index] == word
            else ROOT
        )

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, range]]:
        """Stream words through the automaton and yield a match wherever a window ends.

        Each tuple holds the number of words read, the length of the longest match ending there,
        the window length, and the index range of the matching items in ``mark_items``.
        """
        state, match_len = ROOT, 0
        for n_read, word in enumerate(words, 1):
            while (target := self._move(state, word)) == ROOT and state != ROOT:
                state = self.links[state]
                match_len = self.lengths[state]
            state = target
            match_len = 0 if target == ROOT else match_len + 1

            suffix = self.marked[state]
            while suffix != ROOT:
                start = self.first_mark[suffix]
                stop = bisect_right(
                    self.mark_lengths, match_len, start, self.first_mark[suffix + 1]
                )
                if start < stop:
                    yield n_read, match_len, self.mark_lengths[stop - 1], range(
                        start, stop
                    )
                suffix = self.marked[self.links[suffix]]
