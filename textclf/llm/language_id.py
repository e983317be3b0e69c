"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its subwords (2 to 4 bytes of a lower-case word,
word ends included), hashed to ``BUCKETS`` rows. Embeddings and output layer are trained
together by stochastic gradient descent on a bounded sample. As the output is linear in
the mean, a trained model is one table of scores by bucket and language, and prediction is
a histogram of subwords times that table.

The softmax only says which known language is nearest, and is as sure of texts in unknown
ones. What rejects those is how usual a text's subwords are in the language it was given;
the limit is calibrated on texts judged as if their own language were unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.llm.tables import distinct_sample
from textclf.llm.words import slices, text_bytes

BUCKETS = 1 << 15
SAMPLE_A_LANGUAGE = 1000  # training texts of each language, at most
UNKNOWN = "und"
PRIOR_SUBWORDS = 30  # short texts count as usual, as if they held so many usual subwords more
_BREAK = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_CODES = np.random.Generator(np.random.PCG64(104729)).integers(1, 2**32, (4, 256), dtype=np.uint32)


def subwords(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bucket of every subword of each text."""
    bounds, data = text_bytes(texts)
    data = np.where(_BREAK[data], np.uint8(32), data)
    breaks = np.concatenate([[0], np.cumsum(data == 32, dtype=np.int32)])
    for first, last in zip(bounds[:-1], bounds[1:]):
        own, inner = data[first:last], breaks[first:last + 1]
        found = []
        sums = _CODES[0][own]
        for size in (2, 3, 4):
            if len(own) < size:
                break
            sums = sums[:-1] + _CODES[size - 1][own[size - 1:]]
            inside = inner[size - 1:-1] - inner[1:len(inner) - size + 1] == 0  # no break but at the ends
            mixed = sums[inside] * np.uint32(0x9E3779B1)
            found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(17))
        yield np.concatenate(found) if found else np.empty(0, dtype=np.uint32)


def _prepared(text: str) -> F.Column:
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Scores by bucket and language. ``usage`` holds the log frequency of each bucket in each
    language, less that of a usual text; a text whose mean is under ``least`` is rejected."""

    languages: list[str]
    table: np.ndarray
    sharpness: float
    usage: np.ndarray
    least: float

    def predict(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """key, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every whole text.

        A text that is null or has no letter is ``und`` with score 0 and rejected. Where
        the model knows no language, all are. Others are rejected if their subwords are too
        unusual in the predicted language.
        """
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                names, scores, rejected = [], [], []
                letters = batch.column("letters").to_pylist()
                for own, has in zip(subwords(batch.column("text")), letters):
                    if not has or not model.languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        rejected.append(True)
                        continue
                    shares = histogram(own)
                    chances = softmax(model.sharpness * (shares @ model.table))
                    best = int(chances.argmax())
                    names.append(model.languages[best])
                    scores.append(float(chances[best]))
                    rejected.append(bool(usualness(shares @ model.usage[best], len(own)) < model.least))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                    ["key", "lang_pred", "score", "rejected"])

        rows = docs.select(F.col(key).alias("key"), _prepared(text).alias("text"),
                           F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
        kind = docs.schema[key].dataType.simpleString()
        return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)


def histogram(buckets: np.ndarray) -> np.ndarray:
    return (np.bincount(buckets, minlength=BUCKETS) / max(1, len(buckets))).astype(np.float32)


def usualness(mean: np.ndarray | float, size: np.ndarray | int) -> np.ndarray | float:
    """``mean`` of a text's ``size`` subwords, drawn towards 0 (usual) where they are few."""
    return mean * size / (size + PRIOR_SUBWORDS)


def bucket_usage(texts: list[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray, truth: np.ndarray, languages: int) -> np.ndarray:
    """Log frequency of each bucket by language, where texts weigh alike and half an
    occurrence is added to each bucket."""
    counts = np.full((languages, BUCKETS), 0.5)
    for (buckets, share), own in zip(texts, truth):
        counts[own, buckets] += share * sizes.mean()
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def rejection_limit(means: np.ndarray, sizes: np.ndarray, truth: np.ndarray, lost: float, found: float = 0.99) -> float:
    """A limit that rejects a share ``found`` of texts in unknown languages, or less where that
    would lose more than a share ``lost`` of the others. Where both kinds are apart, it lies
    halfway between them.

    ``means`` has a column for each language. A text's own column tells how usual it looks;
    the best of the other columns, how usual it would look if its language were unknown.
    Without a second language nothing is known about other ones, and nothing is rejected.
    """
    if means.shape[1] < 2 or not len(means):
        return float("-inf")
    rows = np.arange(len(means))
    own = usualness(means[rows, truth], sizes)
    others = means.copy()
    others[rows, truth] = -np.inf
    known, unknown = np.quantile(own, lost), np.quantile(usualness(others.max(axis=1), sizes), found)
    return float(min(known, (known + unknown) / 2))


def train(docs: DataFrame, text: str = "text", label: str = "lang", sample: int = SAMPLE_A_LANGUAGE,
          width: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 11, lost: float = 0.002) -> LanguageModel:
    """Fit a model on ``sample`` distinct texts of each language at most, chosen by a seeded hash.

    A fifth of them is held out: it sets the sharpness of the scores and the limit of
    rejection, which loses a share ``lost`` of texts in known languages at most. Rows with a
    null text or label are left out.
    """
    labelled = docs.select(F.col(label).alias("label"), F.col(text).alias("text")).where("label is not null and text is not null")
    rows = distinct_sample(labelled, sample, seed, each_label=True).select("label", _prepared("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(x, return_counts=True) for x in subwords(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([x.astype("<u4").tobytes() for x, _ in found], pa.binary()),
                 pa.array([n.astype("<f4").tobytes() for _, n in found], pa.binary())], ["label", "buckets", "counts"])

    got = sorted((r["label"], bytes(r["buckets"]), bytes(r["counts"]))
                 for r in rows.mapInArrow(count, "label string, buckets binary, counts binary").collect())
    languages = sorted({r[0] for r in got})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), 1.0, np.zeros((0, BUCKETS), dtype=np.float32), 0.0)
    texts = [(np.frombuffer(b, "<u4"), np.frombuffer(n, "<f4")) for _, b, n in got]
    sizes = np.array([n.sum() for _, n in texts])
    texts = [(b, n / max(1, n.sum())) for b, n in texts]
    truth = np.searchsorted(languages, [r[0] for r in got])
    dice = np.random.default_rng(seed)
    mixed = dice.permutation(len(texts))
    held, fitted = mixed[:len(mixed) // 5], mixed[len(mixed) // 5:]
    embedding = dice.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    output = dice.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in dice.permutation(fitted):
            buckets, share = texts[i]
            mean = share @ embedding[buckets]
            slope = softmax(mean @ output)
            slope[truth[i]] -= 1
            back = output @ slope
            output -= step * np.outer(mean, slope)
            embedding[buckets] -= step * 20 * share[:, None] * back
    table = embedding @ output
    scores = np.array([n @ table[b] for b, n in (texts[i] for i in held)]).reshape(-1, len(languages))
    sharpness = min((0.5, 1, 2, 4, 8), key=lambda s: -np.log(softmax(s * scores)[np.arange(len(held)), truth[held]] + 1e-9).sum())
    usage = bucket_usage([texts[i] for i in fitted], sizes[fitted], truth[fitted], len(languages))
    means = np.array([usage[:, b] @ n for b, n in (texts[i] for i in held)]).reshape(-1, len(languages))
    if len(held):
        usual = np.float32(np.median(means[np.arange(len(held)), truth[held]]))
        usage, means = usage - usual, means - usual
    return LanguageModel(languages, table, float(sharpness), usage, rejection_limit(means, sizes[held], truth[held], lost))
