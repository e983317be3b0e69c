"""Alignment of two tokenizers over a corpus: which tokens stand for the same text, and in how
many documents they do.

A first pass over the documents counts linked token pairs for each task. The distinct pairs get
numbers from a minimal perfect hash, so that counts become plain vectors, which are added up in
a tree. A second pass aligns the documents again and looks the counts up; a pair is checked
against the one that was counted under its number.

Vectors and hash go to every task. They hold ``PART_PAIRS`` pairs at most: if there are more,
the first tokenizer's ids are dealt into parts, and the documents are aligned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.llm.perfect_hash import PerfectHash
from textclf.llm.tables import stored
from textclf.llm.token_units import Units, tokenizer_pair
from textclf.llm.words import slices

PART_PAIRS = 4_000_000
CHUNK = 1 << 17   # counts in one row of a vector
FAN_IN = 16       # vectors added up by one task
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
SUMS = ["n_best", "count_sum"]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _document_counts(units: Units) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, texts that hold each linked)."""
    names = len(units.pair_bounds) - 1
    text = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))
    text, unit = np.divmod(np.unique(text * names + units.place), names) if names else (text, text)
    pairs, number = np.unique(units.pairs, return_inverse=True)
    length = np.diff(units.pair_bounds)[unit]
    at = np.repeat(units.pair_bounds[unit] - np.cumsum(length) + length, length) + np.arange(length.sum())
    held = np.unique(np.repeat(text, length) * max(1, len(pairs)) + number[at])
    return pairs, np.bincount(held % max(1, len(pairs)), minlength=len(pairs))


def pair_counts(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """(pair, documents) of each task; a pair is a first token id * 2**32 + a second one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_level, pieces)
        pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for part in slices(batches):
            found = _document_counts(both.units(part.column("text")))
            pairs, counts = _merged([pairs, found[0]], [counts, found[1]])
        for at in range(0, len(pairs), CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[at:at + CHUNK]), pa.array(counts[at:at + CHUNK])], ["pair", "documents"])

    return docs.select("text").mapInArrow(run, "pair long, documents long")


def summed_vector(counts: DataFrame, numbers: PerfectHash, length: int) -> np.ndarray:
    """Documents of each pair by its number: one vector a task, added up ``FAN_IN`` at a time."""
    shared = counts.sparkSession.sparkContext.broadcast(numbers)

    def vector(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length, dtype=np.int64)
        for batch in batches:
            np.add.at(total, shared.value.numbers(batch["pair"].to_numpy()), batch["documents"].to_numpy())
        for chunk, at in enumerate(range(0, length, CHUNK)):
            part = total[at:at + CHUNK]
            if part.any():
                yield pd.DataFrame({"chunk": [chunk], "node": [TaskContext.get().partitionId()], "counts": [part.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, dtype=np.int64) for part in group["counts"])
        return pd.DataFrame({"chunk": group["chunk"].iloc[:1], "node": group["node"].iloc[:1] // FAN_IN, "counts": [total.tobytes()]})

    kind = "chunk long, node long, counts binary"
    level, nodes = counts.mapInPandas(vector, kind), counts.rdd.getNumPartitions()
    while nodes > 1:
        level = level.groupBy("chunk", F.floor(F.col("node") / FAN_IN)).applyInPandas(add, kind)
        nodes = -(-nodes // FAN_IN)
    total = np.zeros(length, dtype=np.int64)
    for row in level.toLocalIterator():
        part = np.frombuffer(row["counts"], dtype=np.int64)
        total[row["chunk"] * CHUNK:][:len(part)] += part
    return total


def _looked_up(docs: DataFrame, key: str, byte_level: str, pieces: bytes, pairs: np.ndarray, numbers: PerfectHash,
               counts: np.ndarray, part: int, parts: int) -> DataFrame:
    """Align the documents again and sum what is known of their pairs in one part."""
    best = np.zeros(int(pairs.max(initial=0) >> 32) + 1, dtype=np.int64)
    np.maximum.at(best, pairs >> 32, counts)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, numbers, counts, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_level, pieces)
        known, numbers, counts, best = shared.value
        for batch in slices(batches):
            units = both.units(batch.column("text"))
            mine = np.flatnonzero((units.pairs >> 32) % parts == part)
            wanted, place = np.unique(units.pairs[mine], return_inverse=True)
            number = numbers.numbers(wanted)
            if (number < 0).any() or (known[number] != wanted).any():
                raise ValueError("a linked pair of tokens was not counted: the documents have changed between two passes")
            count, times = counts[number], units.times[mine]
            unit = np.repeat(np.arange(len(units.pair_bounds) - 1), np.diff(units.pair_bounds))[mine]
            leads = count == best[wanted >> 32]
            total = lambda weights, unit=unit, units=units: units.sums(np.bincount(unit, weights, len(units.pair_bounds) - 1).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *(pa.array(units.sums(units.facts[name])) for name in COUNTS),
                 pa.array(total(times * leads[place])), pa.array(total(times * count[place])), units.group_texts()],
                [key, *COUNTS, *SUMS, "groups"])

    kinds = ", ".join(f"{name} long" for name in COUNTS + SUMS)
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, {kinds}, groups string")


def align(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id") -> DataFrame:
    """Align the tokens of each document's ``text``; one row (key and results) for each row.

    ``byte_level`` is the JSON text of a byte-level vocabulary (tokenizer A), ``pieces`` a
    sentencepiece model (tokenizer B). The byte positions where tokens of both end cut them into
    groups; all tokens of A in a group are linked with all of B in it. Columns: n_a, n_b,
    n_groups, n_links; count_sum, over links, of the documents that hold the same pair linked;
    n_best, the links for which no other partner of the A token is in more documents; groups,
    as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer doesn't give back byte by byte, has
    no tokens: zeros and an empty ``groups``. Every row counts as a document of its own. Other
    columns are ignored.
    """
    tasks = stored(pair_counts(docs, byte_level, pieces), "pair_counts")
    distinct = stored(tasks.select("pair").distinct(), "pairs")
    parts = max(1, -(-distinct.count() // PART_PAIRS))
    if parts > 1:  # results of a row are added up, so rows need a number that stays
        docs = stored(docs.select(F.monotonically_increasing_id().alias("row_"), F.col(key).alias("key_"), "text"), "rows")
    found = None
    for part in range(parts):
        own = F.pmod(F.shiftright("pair", 32), F.lit(parts)) == part
        pairs = distinct.where(own).toPandas()["pair"].to_numpy(dtype=np.int64)
        numbers = PerfectHash(pairs)
        in_place = np.empty_like(pairs)
        in_place[numbers.numbers(pairs)] = pairs
        counts = summed_vector(tasks.where(own), numbers, len(pairs))
        some = _looked_up(docs, "row_" if parts > 1 else key, byte_level, pieces, in_place, numbers, counts, part, parts)
        found = some if found is None else found.unionByName(some.withColumn("groups", F.lit(None).cast("string")))
    if parts == 1:
        return found
    total = found.groupBy("row_").agg(*[F.max(c).alias(c) for c in COUNTS], *[F.sum(c).alias(c) for c in SUMS], F.max("groups").alias("groups"))
    return docs.select("row_", F.col("key_").alias(key)).join(total, "row_").drop("row_")
