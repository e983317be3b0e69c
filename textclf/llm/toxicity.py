"""Toxicity by a classifier chain.

One linear model for each category, in order. Later models also read the probabilities of
the earlier categories; in training these are out-of-fold predictions, so that a model
learns from probabilities as good as those it will get.

The features are the words that a text holds, hashed, each weighted by the log-ratio of its
frequency in texts with and without the category; a logistic regression learns from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.llm.tables import distinct_sample
from textclf.llm.words import slices, split_words

BUCKETS = 1 << 18
SAMPLE = 12_000  # labelled texts that the chain is fitted on, at most


def word_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct words of each text as buckets; ASCII other than letters divides words."""
    words = split_words(texts, letters=True)
    buckets = (words.hashes() % np.uint64(BUCKETS)).astype(np.uint32)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        yield np.unique(buckets[first:last])


def chance(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


@dataclass
class LinearModel:
    weights: np.ndarray               # by bucket
    earlier: np.ndarray               # by earlier category
    bias: float = 0.0

    def predict(self, words: np.ndarray, before: list[float]) -> float:
        return chance(self.weights[words].sum() + np.dot(self.earlier, before) + self.bias)


def fit_linear(texts: list[np.ndarray], before: np.ndarray, truth: np.ndarray, seed: int, epochs: int = 8, seen: int = 3) -> LinearModel:
    """Words in fewer than ``seen`` of the texts get no weight."""
    yes, no = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words, own in zip(texts, truth):
        (yes if own else no)[words] += 1
    ratio = np.log((yes + 1) / (truth.sum() + 2)) - np.log((no + 1) / ((~truth).sum() + 2))
    ratio[yes + no < seen] = 0
    scale, earlier, bias = np.full(BUCKETS, 0.3), np.zeros(before.shape[1]), 0.0
    spread = np.ones(BUCKETS)
    dice = np.random.default_rng(seed)
    for epoch in range(epochs):
        for i in dice.permutation(len(texts)):
            words = texts[i]
            slope = chance((scale[words] * ratio[words]).sum() + earlier @ before[i] + bias) - truth[i]
            step = slope * ratio[words]
            spread[words] += step**2
            scale[words] -= 0.1 * step / np.sqrt(spread[words])
            earlier -= 0.05 / (1 + epoch) * slope * before[i]
            bias -= 0.05 / (1 + epoch) * slope
    return LinearModel((scale * ratio).astype(np.float32), earlier, bias)


@dataclass
class ClassifierChain:
    categories: list[str]
    models: list[LinearModel] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)  # probability from which a text counts

    def predict(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """key, and for each category its probability and whether the text counts as such.
        A null or empty text is judged by the share of the category alone."""
        chain = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = []
                for words in word_sets(batch.column("text")):
                    found: list[float] = []
                    for model in chain.models:
                        found.append(model.predict(words, found))
                    rows.append(found)
                columns = np.array(rows).reshape(-1, len(chain.categories)).T
                flags = [c >= limit for c, limit in zip(columns, chain.limits)]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, columns), *map(pa.array, flags)], names)

        names = ["key", *[f"{c}_probability" for c in self.categories], *[f"is_{c}" for c in self.categories]]
        kinds = [docs.schema[key].dataType.simpleString(), *["double"] * len(self.categories), *["boolean"] * len(self.categories)]
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        return rows.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))).withColumnRenamed("key", key)


def train_chain(labelled: DataFrame, categories: list[str], text: str = "text", sample: int = SAMPLE, folds: int = 4,
                seed: int = 23) -> ClassifierChain:
    """Fit a chain on ``sample`` distinct texts at most, chosen by a seeded hash. Each category column
    holds 0 and 1; rows with a null label or text are left out. A text counts as of a
    category from the probability that gives the best F1 on out-of-fold predictions."""
    rows = labelled.select(F.col(text).alias("text"), F.concat_ws("", *[F.col(c).cast("int").cast("string") for c in categories]).alias("label"))
    rows = distinct_sample(rows.where(F.col("text").isNotNull() & (F.length("label") == len(categories))), sample, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([w.tobytes() for w in word_sets(batch.column("text"))], pa.binary())],
                                             ["labels", "words"])

    got = sorted((r["labels"], bytes(r["words"])) for r in rows.mapInArrow(run, "labels string, words binary").collect())
    texts = [np.frombuffer(w, dtype=np.uint32) for _, w in got]
    part = np.random.default_rng(seed).permutation(len(got)) % folds
    before = np.zeros((len(got), 0))
    chain = ClassifierChain(categories)
    for i in range(len(categories)):
        truth = np.array([labels[i] == "1" for labels, _ in got], dtype=bool)
        held = np.zeros(len(got))
        for fold in range(folds):
            inside = np.flatnonzero(part != fold)
            model = fit_linear([texts[j] for j in inside], before[inside], truth[inside], seed)
            for j in np.flatnonzero(part == fold):
                held[j] = model.predict(texts[j], before[j])
        chain.models.append(fit_linear(texts, before, truth, seed))
        order = np.argsort(-held, kind="stable")
        hits = np.cumsum(truth[order])
        f1 = 2 * hits / (np.arange(1, len(got) + 1) + max(1, truth.sum()))
        best = int(f1.argmax()) if truth.any() else -1
        following = held[order[best + 1]] if 0 <= best < len(got) - 1 else 0.0
        chain.limits.append(float((held[order[best]] + following) / 2) if best >= 0 else 1.1)
        before = np.column_stack([before, held])
    return chain
