"""A generalised suffix automaton (Blumer et al., 1987) for matching benchmark item n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class ItemAutomaton:
    """Accepts every contiguous word sequence in any item, using at most two states per word.

    An item's windows are its n-grams of ``window`` words; a shorter item is a single window. Each
    window is identified by its end state, and ``items_of[state, size]`` holds the indices of the
    items that contain it.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        self._window = window
        self.shortest = min([window, *(len(item) for item in items if item)])
        self.items_of: dict[tuple[int, int], set[int]] = defaultdict(set)
        for index, item in enumerate(items):
            if 0 < len(item) < window:
                *_, (_, state, _) = self.matches(item)
                self.items_of[state, len(item)].add(index)

        # Follow suffix links to precompute each state's trailing window and nearest short item.
        self._last_window = list(range(len(self._link)))
        self._short_item = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            if self._longest[link] >= window:
                self._last_window[state] = self._last_window[link]
            is_short_item = (state, self._longest[state]) in self.items_of
            self._short_item[state] = state if is_short_item else self._short_item[link]
        for index, item in enumerate(items):
            for _, state, length in self.matches(item):
                if length >= window:
                    self.items_of[self._last_window[state], window].add(index)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for the longest match ending at each word.

        Matches shorter than the smallest window are skipped.
        """
        edges = self._edges
        link = self._link
        max_lengths = self._longest
        min_length = self.shortest
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                length = max_lengths[state]
            state = edges[state].get(word, _ROOT)
            length = length + 1 if state else 0
            if length >= min_length:
                yield end, state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(state, size)`` for every window that is a suffix of the match."""
        if length >= self._window:
            yield self._last_window[state], self._window
        state = self._short_item[state]
        while state:
            if self._longest[state] <= length:
                yield state, self._longest[state]
            state = self._short_item[self._link[state]]

    def _extend(self, state: int, word: int) -> int:
        if word in self._edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists.
        """
        target = self._edges[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, max_length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1
