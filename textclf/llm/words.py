"""Words of whole texts as numpy arrays, for a batch of documents at a time.

A word is a run of bytes other than space and ASCII 9 to 13. The functions work on the
UTF-8 buffer of an Arrow column, so no text becomes a Python string. Each word and each
run of consecutive words gets a 64-bit fingerprint; two different runs that are compared
share one with probability about 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPAN_BYTES = 1 << 18   # bytes hashed at once, which bounds temporary arrays
BATCH_BYTES = 1 << 21  # bytes of text in one slice of a batch; a longer text stands alone

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = np.array([_LOWER[b] if b > 127 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7919)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**i modulo 2**64 for i below ``length`` at least."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 12), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in order: byte bounds in ``data`` and the texts' word bounds."""

    data: np.ndarray     # uint8
    start: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    bounds: np.ndarray   # words of text i: bounds[i] to bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """One fingerprint for each word, by its bytes alone."""
        out = np.empty(len(self.start), dtype=np.uint64)
        done = 0
        while done < len(out):
            first = self.start[done]
            upto = max(done + 1, int(np.searchsorted(self.end, first + SPAN_BYTES, "right")))
            start, end = self.start[done:upto] - first, self.end[done:upto] - first
            codes = _BYTE_CODES[self.data[first:first + end[-1]]]
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(codes * _power_table(_BASE, len(codes))[:len(codes)], out=sums[1:])
            out[done:upto] = (sums[end] - sums[start]) * _power_table(_INVERSE, len(codes))[start]
            done = upto
        return mix(out)


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Words of each text of a string column; a null text has none.

    ``lower`` makes ASCII capitals small; ``letters`` also reads all other ASCII characters
    but letters as spaces.
    """
    bounds, data = text_bytes(texts)
    if lower or letters:
        data = (_LETTERS if letters else _LOWER)[data]
    inside = ~_SPACE[data]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(byte bounds of each text, all bytes) of a string column, nulls being empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return bounds - bounds[0], np.empty(0, dtype=np.uint8)
    return bounds - bounds[0], np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` words from each position on, by their order.

    Runs that cross from one text into the next are included; the caller drops them.
    """
    n = len(words)
    if n < length:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _power_table(_BASE, n)[:n], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _power_table(_INVERSE, n)[:n - length + 1])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = BATCH_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or a single row, and up to ``rows`` rows."""
    for batch in batches:
        texts = batch.column(column)
        bounds, _ = text_bytes(texts)
        first = 0
        while first < batch.num_rows:
            upto = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
            upto = min(upto, first + (rows or upto))
            yield batch.slice(first, upto - first)
            first = upto
