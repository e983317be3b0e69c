"""Two tokenizations of texts side by side, for a batch of documents at a time.

Both tokenizers always part a text between a visible character and the space after it. A text
is therefore cut there into units, equal units of a batch are encoded once, and everything
about a text is the sum over its units.

Token groups: the byte positions at which tokens of both tokenizations end cut them into groups.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from textclf.llm.words import text_bytes

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
TOGETHER = 32  # units that the second tokenizer gets as one text; it slows down on long ones
# A unit is encoded apart from the others if it doesn't end in a character that both
# tokenizers part from a following space, or holds the mark that stands for a space.
APART = re.compile(f"[^!-~À-߿]\\Z|{SPACE_MARK}")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Units:
    """What is known about each distinct unit of a batch, and the units of each text."""

    place: np.ndarray        # units of all texts in order
    bounds: np.ndarray       # units of text i: bounds[i] to bounds[i + 1]
    facts: dict[str, np.ndarray]  # per unit: n_a, n_b, n_groups, n_links
    groups: pa.Array         # per unit: its groups as text, each closed by ";"
    pair_bounds: np.ndarray  # linked pairs of unit u: pair_bounds[u] to pair_bounds[u + 1]
    pairs: np.ndarray        # first token id * 2**32 + second token id
    times: np.ndarray        # how often a pair is linked in its unit

    def sums(self, per_unit: np.ndarray) -> np.ndarray:
        """Sum over the units of each text."""
        total = np.concatenate([[0], np.cumsum(per_unit[self.place])])
        return (total[self.bounds[1:]] - total[self.bounds[:-1]]).astype(np.int64)

    def group_texts(self) -> pa.Array:
        """The groups of each text, parted by ";"."""
        bounds, data = text_bytes(self.groups.take(pa.array(self.place)))
        edges = bounds[self.bounds]
        joined = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        return pc.utf8_rtrim(joined, ";").cast(pa.string())


class TokenizerPair:
    """A byte-level vocabulary (JSON text) and a sentencepiece model (bytes)."""

    def __init__(self, byte_level: str, pieces: bytes):
        decode = byte_characters()
        vocabulary = json.loads(byte_level)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(decode[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.first_sizes[list(ranks.values())] = [len(token) for token in ranks]
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                             for i, name in enumerate(names)]
        self.second_sizes = np.array([len(b) for b in self.second_bytes], dtype=np.int64)
        self.names = pa.array([f"{i}{mark}" for count, marks in ((len(self.first_sizes), ",|"), (len(names), ",;"))
                               for i in range(count) for mark in marks], pa.large_string())

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of units in order, or None if they don't give back their text. Each unit
        starts with a space, and all but the last must not need to stand ``APART``."""
        text = "".join(units)
        first = self.first.encode_ordinary(text)
        parts = ["".join(units[i:i + TOGETHER])[1:] for i in range(0, len(units), TOGETHER)]
        second = list(chain.from_iterable(self.second.encode(parts, num_threads=1)))
        if b"".join(map(self.second_bytes.__getitem__, second)) != text.encode():
            return None
        return np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first ids, second ids, unit order) of all units that can be encoded."""
        apart = [i for i, unit in enumerate(units) if APART.search(unit)]
        lone = set(apart)
        joined = [i for i in range(len(units)) if i not in lone]
        done, order = [], []
        together = self.encode([units[i] for i in joined]) if joined else None
        if together is None:
            apart = range(len(units))
        else:
            done.append(together)
            order += joined
        for i in apart:
            if (found := self.encode([units[i]])) is not None:
                done.append(found)
                order.append(i)
        none = np.empty(0, dtype=np.int64)
        return (*(np.concatenate([none, *(d[side] for d in done)]) for side in (0, 1)), np.array(order, dtype=np.int64))

    def units(self, texts: pa.Array) -> Units:
        """Align the two tokenizations of each text. Null and empty texts, and those that either
        tokenization doesn't give back, have no units."""
        bounds, data = text_bytes(pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
        cut = np.zeros(len(data) + 1, dtype=bool)
        before, earlier = data[1:-1], data[:-2]
        visible = ((before > 32) & (before < 127)) | ((before > 127) & (earlier >= 0xC3) & (earlier <= 0xDF))
        cut[2:-1] = (data[2:] == 32) & visible
        cut[1:2] = False
        cut[bounds[1:] - 1] = False   # a single space would be no text for the second tokenizer
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        coded = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        place, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        unit_bounds = np.searchsorted(edges, bounds)
        first, second, order = self._encode_units(names)

        # units that can't be encoded, as that of an empty text, empty their texts
        known = np.zeros(len(names) + 1, dtype=np.int64)
        known[order] = 1
        lost = np.concatenate([[0], np.cumsum(1 - known[place])])
        whole = lost[unit_bounds[1:]] == lost[unit_bounds[:-1]]
        counts = np.diff(unit_bounds)
        place = place[np.repeat(whole, counts)]
        unit_bounds = np.concatenate([[0], np.cumsum(counts * whole)])

        sizes = np.array([len(name.encode()) for name in names], dtype=np.int64)
        ends = np.cumsum(sizes[order])
        end1, end2 = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        common = np.intersect1d(end1, end2, assume_unique=True)
        group1, group2 = np.searchsorted(common, end1), np.searchsorted(common, end2)
        count1, count2 = (np.bincount(g, minlength=len(common)) for g in (group1, group2))
        owner = order[np.searchsorted(ends, common)]
        facts = {name: np.bincount(owner, weights, len(names)).astype(np.int64) for name, weights in
                 {"n_a": count1, "n_b": count2, "n_groups": None, "n_links": count1 * count2}.items()}
        return Units(place, unit_bounds, facts, self._group_texts(first, second, group1, group2, count1, count2, owner, len(names)),
                     *_linked_pairs(first, second, group1, group2, owner, len(common), len(names)))

    def _group_texts(self, first, second, group1, group2, count1, count2, owner, units: int) -> pa.Array:
        """``a1,a2|b1;`` of each group, joined for each unit."""
        until1, until2 = np.cumsum(count1), np.cumsum(count2)
        named = np.empty(len(first) + len(second), dtype=np.int64)
        place1, place2 = np.arange(len(first)), np.arange(len(second))
        named[place1 + (until2 - count2)[group1]] = 2 * first + (place1 == until1[group1] - 1)
        named[place2 + until1[group2]] = 2 * (len(self.first_sizes) + second) + (place2 == until2[group2] - 1)
        bounds, data = text_bytes(self.names.take(pa.array(named)))
        last = np.flatnonzero(np.diff(owner, append=-1))   # last group of each unit, in the order of encoding
        edges = np.concatenate([[0], bounds[(until1 + until2)[last]]])
        texts = pa.LargeStringArray.from_buffers(len(last), pa.py_buffer(edges), pa.py_buffer(data))
        at = np.full(units, -1)
        at[owner[last]] = np.arange(len(last))
        return texts.take(pa.array(at, mask=at < 0))


def _linked_pairs(first, second, group1, group2, owner, groups: int, units: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bounds by unit, pairs, times). Tokens that repeat in a group are counted, not expanded."""
    once1, times1 = np.unique((group1 << 32) + first, return_counts=True)
    once2, times2 = np.unique((group2 << 32) + second, return_counts=True)
    partners = np.bincount(once2 >> 32, minlength=groups)
    start = np.cumsum(partners) - partners
    repeat = partners[once1 >> 32]
    offset = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    other = np.repeat(start[once1 >> 32], repeat) + offset
    unit = np.repeat(owner[once1 >> 32], repeat)
    pairs = (np.repeat(once1 & 0xFFFFFFFF, repeat) << 32) + (once2[other] & 0xFFFFFFFF)
    by_unit = np.argsort(unit, kind="stable")
    return (np.searchsorted(unit[by_unit], np.arange(units + 1)), pairs[by_unit], (np.repeat(times1, repeat) * times2[other])[by_unit])


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """One pair for each worker process."""
    return TokenizerPair(byte_level, pieces)
