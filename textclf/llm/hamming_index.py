"""Binary codes of 64 bits in four 16-bit segments, each with its own index."""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS


def _flips(count: int) -> np.ndarray:
    """All segment values with ``count`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), count)], dtype=np.uint16)


FLIPS = [_flips(n) for n in range(WIDTH + 1)]


def pack(signs: np.ndarray) -> np.ndarray:
    """One code for each row of 64 truth values."""
    return np.packbits(signs, axis=1).view(np.uint64).ravel()


class SegmentIndex:
    """For each segment, the rows of every value, so that codes near a query are found by
    looking up the values near its segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = codes.view(np.uint16).reshape(-1, SEGMENTS)
        self.rows = [np.argsort(values[:, s], kind="stable") for s in range(SEGMENTS)]
        self.starts = [np.searchsorted(values[r, s], np.arange((1 << WIDTH) + 1)) for s, r in enumerate(self.rows)]
        self.held = [np.flatnonzero(np.diff(starts)).astype(np.uint16) for starts in self.starts]  # values that occur

    def segment_ball(self, code: np.uint64, segment: int, radius: int) -> np.ndarray:
        """Rows whose segment differs from the query's in exactly ``radius`` bits."""
        return self._rows_of(segment, FLIPS[radius] ^ np.array([code]).view(np.uint16)[segment])

    def _rows_of(self, segment: int, probes: np.ndarray) -> np.ndarray:
        """Rows with any of these values in a segment."""
        first = self.starts[segment][probes]
        sizes = self.starts[segment][probes.astype(np.int64) + 1] - first
        first, sizes = first[sizes > 0], sizes[sizes > 0]
        ends = np.cumsum(sizes)
        if not len(ends):
            return self.rows[segment][:0]
        return self.rows[segment][np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows at most ``radius`` bits from ``code``, all of them.

        Of four segments that differ in ``radius`` bits together, one differs in a quarter
        of them at most.
        """
        near = np.zeros(len(self.codes), dtype=bool)
        parts = np.array([code]).view(np.uint16)
        for segment in range(SEGMENTS):
            # with 4q + e bits to spend, segments after the first e + 1 need only q - 1
            reach = radius // SEGMENTS - (segment > radius % SEGMENTS)
            values = self.held[segment]  # fewer than the values so near, most of which don't occur
            near[self._rows_of(segment, values[np.bitwise_count(values ^ parts[segment]) <= reach])] = True
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]
