"""Packing tokenised documents into sequences with a fixed mixture of sources.

Every source is a queue of tokens. Each window of ``size`` tokens takes from each queue by
deficit round-robin: a source earns its share of the window, is served whole tokens, and
carries the difference into the next window. With shares in proportion to the queues, all
queues end together and only the last window is short.

The places of all cuts follow from the lengths of the queues alone. The driver runs the
rounds over blocks of windows, so that each task can start at any block with the deficits
carried so far; tasks then cut their own documents, and no token moves between tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from textclf.llm.tables import TEXT_ROWS, stored
from textclf.llm.words import slices, text_bytes

END = 1
BLOCKS = 2048        # blocks of windows, at most, in the plan that every task gets
CACHED_WORDS = 1 << 20
CACHED_WINDOWS = 1 << 18
MARKS = ".,;:!?"
MARK = re.compile(f"([{MARKS}])")
PLAIN = re.compile(f"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[{MARKS}]?")  # Latin letters that stay letters in lower case
PLAIN_WORDS = 1000   # encoded as one text


def serve(share: np.ndarray, credit: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """One round: tokens that each queue gives to ``room`` places. Updates ``credit``, the
    deficits carried to the next round."""
    open_share = np.where(left > 0, share, 0)
    if open_share.sum() <= 0:
        open_share = (left > 0).astype(float)
    credit += room * open_share / max(open_share.sum(), 1e-300)
    taken = np.clip(np.floor(credit), 0, left).astype(np.int64)
    while (over := taken.sum() - min(room, left.sum())) != 0:
        if over > 0:
            order = np.argsort(np.where(taken > 0, credit - taken, np.inf), kind="stable")
            taken[order[:min(over, (taken > 0).sum())]] -= 1
        else:
            free = np.where(left > taken, open_share, 0)
            more = np.floor(-over * free / max(free.sum(), 1e-300)).astype(np.int64)
            if not more.any():
                order = np.argsort(np.where(left > taken, taken - credit, np.inf), kind="stable")
                more[order[:min(-over, (left > taken).sum())]] = 1
            taken = np.minimum(taken + more, left)
    credit -= taken
    return taken


def rounds(lengths: np.ndarray, room: int, share: np.ndarray | None = None) -> np.ndarray:
    """Places in each queue (columns) where each round (rows) starts, and the queues' ends."""
    share = lengths / max(1, lengths.sum()) if share is None else share
    credit, place = np.zeros(len(lengths)), np.zeros(len(lengths), dtype=np.int64)
    places = [place]
    while (left := lengths - place).any():
        place = place + serve(share, credit, left, room)
        places.append(place)
    return np.array(places)


class WordTokenizer:
    """Token ids of texts, with the ids of frequent words kept.

    The vocabulary must not join across spaces or line ends, which holds for tokenizers that
    drop white space. Then a text's ids are its words' ids in order.

    A tokenizer that also lowers words, splits off the mark behind them and marks their last
    token takes plain words many at a time, in small letters: ``ends`` tells them apart.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "\n"
        self.ends = np.zeros(1 + max(self.tokenizer.get_vocab().values()), dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        words = [f"{word}{mark}" for word in ("Word", "ÉTÉ", "Œuvrexqz") for mark in ("", *MARKS)]
        self.has_plain = self._plain_ids(words) == self._ids(words)

    def _ids(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, dtype=self.type).tobytes()
                for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each of several plain words; none if their ends can't be told."""
        texts = [MARK.sub(r" \1", " ".join(words[i:i + PLAIN_WORDS]).lower()) for i in range(0, len(words), PLAIN_WORDS)]
        found = [np.array(e.ids, dtype=self.type) for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([*found, np.empty(0, dtype=self.type)])
        ends = np.flatnonzero(self.ends[ids]) + 1
        last = np.cumsum([1 + (word[-1] in MARKS) for word in words], dtype=np.int64) - 1
        if len(words) == 0 or len(ends) != last[-1] + 1:
            return []
        upto, data = (ends[last] * self.type.itemsize).tolist(), ids.tobytes()
        return [data[i:j] for i, j in zip([0, *upto], upto)]

    def _learn(self, new: set[str]) -> None:
        """Keep the ids of words."""
        plain = [word for word in new if PLAIN.fullmatch(word)] if self.has_plain else []
        self.known.update(zip(plain, self._plain_ids(plain), strict=True))
        others = list(new.difference(plain))
        self.known.update(zip(others, self._ids(others), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {"": b""}
            new = set().union(*split).difference(self.known)
        self._learn(new)
        end = np.array([END], dtype=self.type).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) + end for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which later tasks use again with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str, key: str, text: str, source: str) -> DataFrame:
    """key, source, ids (packed, with the end id), their number, and the place of the
    document in the queue that its task has for its source."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        part, ends = TaskContext.get().partitionId(), {}
        for batch in slices(batches, most=1 << 19):
            ids = tokenizer.encode(batch.column("text").to_pylist())
            counts = [len(x) // tokenizer.type.itemsize for x in ids]
            places = []
            for name, n in zip(batch.column("source").to_pylist(), counts):
                places.append(ends.get(name, 0))
                ends[name] = places[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(places, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["key", "source", "part", "place", "tokens", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, source string, part int, place long, tokens long, ids binary")


class Cuts:
    """Where queues are cut into windows: ``blocks`` holds their places at every ``windows``-th one."""

    def __init__(self, blocks: np.ndarray, windows: int, size: int):
        self.blocks, self.windows, self.size = np.asfortranarray(blocks), windows, size  # searched by queue
        self.block = lru_cache(maxsize=max(4, CACHED_WINDOWS // windows))(self._block)

    def _block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of a block starts in each queue, and each queue's offset in the window."""
        places = rounds(self.blocks[block + 1] - self.blocks[block], self.size)
        taken = np.diff(places, axis=0)
        return np.asfortranarray(places + self.blocks[block]), np.cumsum(taken, axis=1) - taken

    def pieces(self, queue: int, first: int, upto: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(start in the queue, window, offset in the window) of the pieces of one document, by block."""
        done = first
        while done < upto:
            block = int(np.searchsorted(self.blocks[:, queue], done, "right")) - 1
            places, offsets = self.block(block)
            own = places[:, queue]
            low, high = np.searchsorted(own, done, "right") - 1, np.searchsorted(own, upto, "left")
            window = np.arange(low, min(high, len(offsets)))
            window = window[own[window + 1] > own[window]]
            start = np.maximum(own[window], done)
            yield start, block * self.windows + window, offsets[window, queue] + start - own[window]
            done = min(upto, int(own[-1]))


def pack(docs: DataFrame, definition: str, size: int = 2048, weights: dict[str | None, float] | None = None,
         key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Pack every token of every document; one row for each piece of a document.

    key, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (32-bit
    little-endian), ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence. ``definition`` is the JSON text of a tokenizer. Id 1 ends each document; a
    null text has only that. ``weights`` sets other shares than the sources' own sizes: when
    a source is used up, the others share its part. A null source is one like others.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, definition, key, text, source), "tokens", TEXT_ROWS)
    parts = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    parts = stored(parts.withColumn("first", F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")), "queues")
    queues = sorted(map(tuple, parts.groupBy("source").agg(F.sum("n")).collect()))
    names = {name: i for i, (name, _) in enumerate(queues)}
    lengths = np.array([n for _, n in queues], dtype=np.int64)
    share = None
    if weights is not None:
        own = {"" if k is None else f"={k}": v for k, v in weights.items()}
        share = np.array([own.get(n, 0.0) for n in names], dtype=float)
    windows = max(1, -(-int(lengths.sum()) // (size * BLOCKS)))
    plan = spark.sparkContext.broadcast(rounds(lengths, windows * size, share))
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = Cuts(plan.value, windows, size)
        for batch in slices(batches, "ids"):
            _, data = text_bytes(batch.column("ids"))
            ids = data.view(f"<u{width}").astype("<u4")
            tokens = batch.column("tokens").to_numpy()
            first = batch.column("first").to_numpy() + batch.column("place").to_numpy()
            found, rows = [], []
            for row, source in enumerate(batch.column("source").to_pylist()):
                for piece in cuts.pieces(names[source], int(first[row]), int(first[row] + tokens[row])):
                    found.append(piece)
                    rows.append(np.full(len(piece[0]), row))
            row = np.concatenate(rows)
            start, sequence, offset = map(np.concatenate, zip(*found))
            start -= first[row]
            bounds = np.append(start + (np.cumsum(tokens) - tokens)[row], len(ids))  # pieces follow each other in ids
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * i:4 * j]) for i, j in pairwise(bounds.tolist())]
            pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(start), pa.array(np.diff(bounds)), pieces,
                 pa.array(crc, pa.int64()), pa.array(tokens[row]), pa.array(sequence), pa.array(offset)],
                ["key", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"key {key_type}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (tokens.join(parts.select("source", "part", "first"), ["source", "part"])
            .mapInArrow(cut, schema).withColumnRenamed("key", key))
