"""Removal of passages that occur more than once in a corpus.

A window is ``size`` consecutive words. A suffix automaton of reference text tells for
every window of a document whether it occurs there. As each document is reference text
for all others, comparing every document with every reference shard would grow with the
square of the corpus. Windows therefore choose their shard:

1. The anchor of a window is its smallest 8-word fingerprint. Equal windows have equal
   anchors, and neighbouring windows mostly share one, so a text has about one anchor
   for every 14 words. Anchors that occur once in the corpus end here.
2. The words around each other anchor (the windows that chose it) go to the shard of that
   anchor, equal ones once with their number. A suffix automaton of the anchor's reference
   text then finds the windows that occur more than once.

An anchor with very many different surroundings, such as the end of a widely shared passage,
would make one large automaton. Its windows are counted one by one instead, across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.llm.suffix_automaton import SuffixAutomaton
from textclf.llm.tables import TEXT_ROWS, stored, with_keys
from textclf.llm.words import mix, run_hashes, slices, split_words

ANCHOR_WORDS = 8
SHARD_CONTEXTS = 20_000       # contexts that one task reads at a time
AUTOMATON_CONTEXTS = 500      # different contexts in one automaton, at most
MARKS_A_BUCKET = 1_000_000    # anchors or windows that one task counts at a time
BROADCAST_BYTES = 64_000_000
SLICE_BYTES = 1 << 20         # of text that a task splits into words at once


def window_anchors(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: the anchor's fingerprint, the text's row,
    the first window's word in that text, and the number of windows. Also all word codes
    (32 bits) and the texts' bounds in them.

    Runs end where the anchor's place changes, so equal windows are never in one run.
    """
    words = split_words(texts)
    hashes = words.hashes()
    codes, bounds = (hashes >> np.uint64(32)).astype(np.uint32), words.bounds
    gram = min(ANCHOR_WORDS, size)
    least = run_hashes(hashes, gram)
    place = np.arange(len(least))
    reach, goal = 1, size - gram + 1
    while reach < goal:  # the smallest of ``reach`` neighbours, the first one of equals
        step = min(reach, goal - reach)
        if len(least) <= step:
            least, place = least[:0], place[:0]
            break
        left = least[:-step] <= least[step:]
        least, place = np.where(left, least[:-step], least[step:]), np.where(left, place[:-step], place[step:])
        reach += step
    row = np.repeat(np.arange(len(words.counts)), words.counts)[:len(least)]
    whole = np.arange(len(least)) + size <= bounds[1:][row]
    start = np.flatnonzero(whole)
    anchor, place, row = least[start], place[start], row[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(start)))
    return anchor[first], row[first], start[first] - bounds[row[first]], windows, codes, bounds


def _anchor_marks(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    anchors, row, *_ = window_anchors(batch.column("text"), size)
    return anchors, row, np.ones(len(row))


def _deal(batches: Iterator[pa.RecordBatch], marks_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
          buckets: int) -> Iterator[pa.RecordBatch]:
    """Marks (64 bits) of each batch by bucket, each once. One that the batch has twice is known
    to be shared and is sent only to tell others.

    ``marks_of`` gives the marks of a batch, the row of each and how often that row counts."""
    part = TaskContext.get().partitionId()
    edges = (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64)
    for number, batch in enumerate(batches):
        marks, row, counts = marks_of(batch)
        values, index, where = np.unique(marks, return_index=True, return_inverse=True)
        often = np.bincount(where, counts, len(values)) > 1
        owner = np.where(often, -1, index).astype(np.int32)
        known = np.packbits(often[where]).tobytes()
        keys = batch.column("key").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
        runs = np.bincount(row, minlength=batch.num_rows).astype(np.int32).tobytes()
        cuts = [0, *np.searchsorted(values, edges), len(values)]
        home = (part * 7919 + number) % buckets
        rows = [(b, values[x:y].tobytes(), owner[x:y].tobytes(), *((keys, runs, known) if b == home else (None,) * 3))
                for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if y > x or b == home]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([(part << 32) + number] * len(rows), pa.int64()),
             *[pa.array([r[i] for r in rows], pa.binary()) for i in range(1, 6)]],
            ["bucket", "slice", "marks", "owners", "keys", "runs", "known"])


def _shared_marks(bucket: pd.DataFrame) -> pd.DataFrame:
    marks = [np.frombuffer(x, dtype=np.uint64) for x in bucket["marks"]]
    cuts = np.cumsum([0, *map(len, marks)])
    _, where, times = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    shared = times[where] > 1
    hits = []
    for owners, a, b in zip(bucket["owners"], cuts[:-1], cuts[1:]):
        own = np.frombuffer(owners, dtype=np.int32)[shared[a:b]]
        hits.append(own[own >= 0].tobytes())
    return bucket[["slice", "keys", "runs", "known"]].assign(hits=hits)


def _by_row(part: pd.DataFrame) -> pd.DataFrame:
    """(key, bits): which of a row's marks are shared, if any is."""
    facts = part.dropna(subset=["keys"]).iloc[0]
    keys, runs = np.frombuffer(facts["keys"], dtype=np.int64), np.frombuffer(facts["runs"], dtype=np.int32)
    bits = np.unpackbits(np.frombuffer(facts["known"], dtype=np.uint8))[:runs.sum()]
    for hits in part["hits"]:
        bits[np.frombuffer(hits, dtype=np.int32)] = 1
    ends = np.cumsum(runs)
    rows = [(k, np.packbits(own).tobytes()) for k, a, b in zip(keys, ends - runs, ends) if (own := bits[a:b]).any()]
    return pd.DataFrame(rows, columns=["key", "bits"])


def shared_marks(rows: DataFrame, marks_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], buckets: int,
                 cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """(key, bits): which marks of each row occur more than once in all ``rows``, for rows that have
    such marks. ``cut`` makes smaller batches. Marks travel packed, so a row costs no more
    rows however many marks it has."""
    return (rows.mapInArrow(lambda x: _deal(cut(x), marks_of, buckets),
                            "bucket int, slice long, marks binary, owners binary, keys binary, runs binary, known binary")
            .groupBy("bucket").applyInPandas(_shared_marks, "slice long, keys binary, runs binary, known binary, hits binary")
            .groupBy("slice").applyInPandas(_by_row, "key long, bits binary"))


def _contexts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words around each shared anchor."""
    for batch in slices(batches, most=SLICE_BYTES):
        anchors, row, start, windows, codes, bounds = window_anchors(batch.column("text"), size)
        runs = np.bincount(row, minlength=batch.num_rows)
        wanted = [np.unpackbits(np.frombuffer(b, dtype=np.uint8))[:n] for b, n in zip(batch.column("bits").to_pylist(), runs)]
        chosen = np.flatnonzero(np.concatenate(wanted)) if wanted else []
        first = bounds[row[chosen]] + start[chosen]
        text = [codes[a:b].tobytes() for a, b in zip(first, first + windows[chosen] + size - 1)]
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[chosen].view(np.int64)), pa.array(keys[row[chosen]], pa.int64()),
             pa.array(start[chosen], pa.int64()), pa.array(text, pa.binary())], ["anchor", "key", "start", "words"])


def _repeated_windows(shard: pd.DataFrame, size: int) -> pd.DataFrame:
    """Spans of words (from, to) of each context that repeated windows cover."""
    out = []
    for _, group in shard.groupby("anchor", sort=False):
        texts = [np.frombuffer(x, dtype=np.uint32).tolist() for x in group["words"]]
        times = group["times"].tolist()
        if len(texts) == 1:  # windows of one context all differ
            if times[0] > 1:
                out.append((group["context"].iloc[0], [0, len(texts[0])]))
            continue
        automaton = SuffixAutomaton(zip(texts, times))
        for context, text, n in zip(group["context"], texts, times):
            starts = range(len(text) - size + 1) if n > 1 else automaton.repeated(text, size)
            spans: list[int] = []
            for start in starts:
                if spans and start <= spans[-1]:
                    spans[-1] = start + size
                else:
                    spans += [start, start + size]
            if spans:
                out.append((context, spans))
    return pd.DataFrame(out, columns=["context", "spans"])


def _window_marks(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """Fingerprint of each window of each context, the context's row and how often it occurs."""
    texts = [np.frombuffer(x, dtype=np.uint32) for x in batch.column("words").to_pylist()]
    row = np.repeat(np.arange(len(texts)), [len(x) - size + 1 for x in texts])
    marks = [run_hashes(mix(x.astype(np.uint64)), size) for x in texts]
    return np.concatenate([np.empty(0, dtype=np.uint64), *marks]), row, batch.column("times").to_numpy()[row]


def _window_spans(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Spans that the windows marked in ``bits`` cover."""
    for batch in batches:
        starts = [np.flatnonzero(np.unpackbits(np.frombuffer(b, dtype=np.uint8))) for b in batch["bits"]]
        yield pd.DataFrame({"context": batch["key"], "spans": [joined(x, x + size) for x in starts]})


def counted_windows(contexts: DataFrame, size: int) -> DataFrame:
    """(context, spans) like ``_repeated_windows``, by counting each window's fingerprint."""
    windows = contexts.agg(F.sum(F.octet_length("words") / 4 - (size - 1))).first()[0] or 0
    return (shared_marks(contexts.select(F.col("context").alias("key"), "times", "words"), lambda x: _window_marks(x, size),
                         int(windows // MARKS_A_BUCKET) + 1)
            .mapInPandas(lambda x: _window_spans(x, size), "context long, spans array<int>"))


def joined(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans (from, to, from, to ...) in order, with those that touch or overlap made one."""
    start, end = np.sort(start), np.sort(end)  # overlaps stay the same with both sorted
    apart = np.flatnonzero(start[1:] > end[:-1]) + 1
    return np.column_stack([start[np.append(0, apart)], end[np.append(apart - 1, len(end) - 1)]]).ravel()


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the spans of each document that touch or overlap."""
    for batch in batches:
        yield pd.DataFrame({"key": batch["key"], "spans": [joined(x[::2], x[1::2]) for x in batch["spans"]]})


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """(key, spans): word spans of each document that windows covered which occur elsewhere."""
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-volume // (80 * MARKS_A_BUCKET)))  # a text has an anchor for every 80 bytes or more
    flags = stored(shared_marks(texts, lambda x: _anchor_marks(x, size), buckets,
                                lambda x: slices(x, most=SLICE_BYTES)), "anchors", TEXT_ROWS)
    contexts = stored(texts.join(_sized(flags, "bits"), "key").mapInArrow(
        lambda x: _contexts(x, size), "anchor long, key long, start long, words binary")
        .withColumn("context", F.xxhash64("anchor", "words")), "contexts", TEXT_ROWS)
    distinct = stored(contexts.groupBy("context").agg(F.first("anchor").alias("anchor"), F.first("words").alias("words"),
                                                      F.count(F.lit(1)).alias("times")), "distinct_contexts")
    crowded = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > AUTOMATON_CONTEXTS)
                     .select("anchor"), "crowded")
    shards = max(1, -(-distinct.count() // SHARD_CONTEXTS))
    by_automaton = (with_keys(distinct, crowded, "anchor", without=True).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
                    .applyInPandas(lambda x: _repeated_windows(x, size), "context long, spans array<int>"))
    found = stored(by_automaton.unionByName(counted_windows(with_keys(distinct, crowded, "anchor"), size)), "windows")
    return (contexts.select("context", "key", "start").join(found, "context")
            .groupBy("key").agg(F.flatten(F.collect_list(F.transform("spans", lambda x: x + F.col("start")))).alias("spans"))
            .mapInPandas(_merged, "key long, spans array<long>"))


def _sized(df: DataFrame, column: str) -> DataFrame:
    """``df`` (a stored table), sent to every task if its measured size allows it."""
    rows, held = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(column) if df.schema[column].dataType.typeName() == "binary"
                                                 else 8 * F.size(column))).first()
    return F.broadcast(df) if 40 * rows + (held or 0) <= BROADCAST_BYTES else df


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE_BYTES):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            words = (text or b"").split()
            total.append(len(words))
            if spans:
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(gone, spans[::2], 1)
                np.add.at(gone, spans[1::2], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["key", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, size: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_removed`` and ``kept``, its other words
    joined by single spaces.

    A word goes if it is in a window of ``size`` words that also starts anywhere else in
    the corpus, in the same document too; every occurrence goes. Windows are judged on the
    input. A null text has no words. Keys must be unique and not null. Other columns are
    not read. ``docs`` should be a stored table: it is read four times.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spans = stored(repeated_spans(texts, size), "spans")
    return (texts.join(_sized(spans, "spans"), "key", "left")
            .mapInArrow(_cut, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key))
