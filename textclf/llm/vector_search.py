"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors get codes of 64 bits: signs after a rotation that is learned such that signs lose
little (iterative quantisation). Inner products are turned into angles first, by one more
component that gives all indexed vectors the same length. The index finds every code within
a Hamming radius of the query's, and the exact inner product ranks those.

The rotation and the radius are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.llm.hamming_index import BITS, SegmentIndex, pack

SAMPLE = 10_000
SHARD_VECTORS = 25_000
QUERY_BLOCK = 20_000


@dataclass
class CodeBook:
    """Turns vectors into codes. ``radius`` holds the share ``wanted`` of true neighbours."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = BITS

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        gap = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return pack((np.column_stack([vectors, gap]) - self.mean) @ self.rotation > 0)


def fit_codes(sample: np.ndarray, neighbours: int, longest: float, wanted: float = 0.97, rounds: int = 30, seed: int = 5) -> CodeBook:
    """Learn the rotation, and the radius on queries from the sample (whose neighbours in
    the sample are no nearer than those in all vectors). ``longest`` is the greatest length
    of all indexed vectors."""
    dice = np.random.default_rng(seed)
    raised = np.column_stack([sample, np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))])
    mean = raised.mean(axis=0)
    _, axes = np.linalg.eigh((raised - mean).T @ (raised - mean))
    axes = axes[:, ::-1][:, :BITS]
    axes = np.pad(axes, ((0, 0), (0, BITS - axes.shape[1])))
    flat = (raised - mean) @ axes
    turn = np.linalg.qr(dice.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    book = CodeBook(longest, mean, axes @ turn)
    tried = dice.choice(len(sample), min(len(sample), 300), replace=False)
    near = sample[tried] @ sample.T
    near[np.arange(len(tried)), tried] = -np.inf
    best = np.argsort(-near, axis=1)[:, :min(neighbours, max(1, len(sample) - 1))]
    apart = np.bitwise_count(book.codes(sample)[best] ^ book.codes(sample[tried], query=True)[:, None])
    book.radius = int(np.quantile(apart, wanted, method="higher")) if len(sample) > 10 * neighbours else BITS
    return book


def usable(vector: str) -> F.Column:
    """Neither null nor zero, and all components finite."""
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & F.exists(F.col(vector), lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``score`` (inner product in
    double precision) of the ``count`` nearest found for each query, itself excluded.

    Where a query finds fewer than ``count`` codes in the radius, the radius grows until it
    has them, or all. Equal scores rank by key. Vectors that are null, zero, or hold null or
    non-finite components take no part; all must have the same number of components.
    Queries go to all shards of the index in blocks of ``QUERY_BLOCK``.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    index = vectors.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    asked = queries.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    rows, blocks = index.count(), -(-asked.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], result)
    if rows and blocks:
        sample = index.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
        longest = index.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0]
        book = fit_codes(np.stack(sample["v"]).astype(float), count, float(np.sqrt(longest)))
        shards = index.repartition(-(-rows // SHARD_VECTORS), "id")
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values("id")
            if len(part):
                shared = spark.sparkContext.broadcast((book, part["id"].to_numpy(), np.stack(part["v"]).astype(float)))
                found = found.unionByName(shards.mapInPandas(lambda x, s=shared: _search(x, *s.value, count), result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("vec_id").alias(key), "score"))


def _search(batches: Iterator[pd.DataFrame], book: CodeBook, asked: np.ndarray, queries: np.ndarray, count: int) -> Iterator[pd.DataFrame]:
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    shard = pd.concat(parts)
    keys, vectors = shard["id"].to_numpy(), np.stack(shard["v"]).astype(float)
    index, short = SegmentIndex(book.codes(vectors)), vectors.astype(np.float32)
    found = []
    for query, code, vector in zip(asked, book.codes(queries, query=True), queries):
        radius = book.radius
        near = index.within(code, radius)
        while len(near) <= count and radius < BITS:
            radius = min(BITS, radius + 4)
            near = index.within(code, radius)
        near = near[keys[near] != query]
        if len(near) > 4 * count:  # single precision is enough to set most aside
            rough = short[near] @ vector.astype(np.float32)
            edge = np.partition(rough, -count)[-count]
            near = near[rough >= edge - 1e-4 * np.linalg.norm(vector) * book.longest]
        scores = vectors[near] @ vector
        best = np.lexsort((keys[near], -scores))[:count]
        found.append((np.full(len(best), query), keys[near[best]], scores[best]))
    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
