"""A suffix automaton over sequences of word codes, with occurrence counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Every run of consecutive codes of the given sequences, and how often it occurs.

    ``sequences`` holds (codes, times) pairs; a sequence counts ``times`` times.
    """

    def __init__(self, sequences: Iterable[tuple[Sequence[int], int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.times = [0]
        for codes, times in sequences:
            last = 0
            for code in codes:
                last = self._extend(last, code)
                self.times[last] += times
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True)
        for state in order:
            self.times[self.link[state]] += self.times[state]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.link) - 1

    def _split(self, state: int, code: int) -> int:
        """The state for ``state``'s longest run with ``code`` behind it."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def repeated(self, codes: Sequence[int], size: int) -> list[int]:
        """Starts of the runs of ``size`` codes that occur more than once in the sequences.

        Streams ``codes`` through the automaton, keeping the longest suffix that it knows
        (the matching statistics).
        """
        after, link, length, times = self.next, self.link, self.length, self.times
        state = known = 0
        found = []
        for i, code in enumerate(codes):
            while state and code not in after[state]:
                state = link[state]
                known = length[state]
            if code in after[state]:
                state = after[state][code]
                known += 1
            while length[link[state]] >= size:
                state = link[state]
                known = length[state]
            if known >= size and times[state] > 1:
                found.append(i + 1 - size)
        return found
