"""Exact nearest binary codes by incremental multi-index hashing.

The search looks at codes whose segments differ from the query's in 0 bits, then 1, and so
on. After segment j has been searched to r bits, every code within 4 * r + j bits has been
seen; the search ends when that covers the distance of the last neighbour found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.llm.hamming_index import BITS, SEGMENTS, WIDTH, SegmentIndex

SHARD_CODES = 25_000
QUERY_BLOCK = 200_000


def closest(index: SegmentIndex, keys: np.ndarray, code: np.uint64, query: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, distances) of the ``count`` nearest codes but the query's own, ties by key."""
    seen = np.zeros(len(keys), dtype=bool)
    seen[keys == query] = True
    rows, apart = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for covered in range(SEGMENTS * (WIDTH + 1)):
        new = index.segment_ball(code, covered % SEGMENTS, covered // SEGMENTS)
        new = new[~seen[new]]
        seen[new] = True
        rows = np.concatenate([rows, new])
        apart = np.concatenate([apart, np.bitwise_count(index.codes[new] ^ code).astype(np.int64)])
        if len(rows) >= count and np.partition(apart, count - 1)[count - 1] <= covered:
            break
    best = np.lexsort((keys[rows], apart))[:count]
    return rows[best], apart[best]


def sign_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 3) -> DataFrame:
    """(key, code): the sides of 64 random planes on which each vector lies. A vector that is
    null or has null, infinite or NaN components has no code and is left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                planes = np.random.default_rng(seed).normal(size=(size, BITS))
                signs = np.stack(part["v"]).astype(float).reshape(-1, size) @ planes > 0
                yield pd.DataFrame({"id": part["id"], "code": np.packbits(signs, axis=1).view(np.int64).ravel()})

    rows = vectors.where(F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    return rows.mapInPandas(run, "id long, code long").withColumnsRenamed({"id": key})


def nearest_codes(codes: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's key and ``distance`` in bits, for the
    ``count`` nearest codes of each query but its own; ties rank by key. Null codes take no
    part. Queries go to all shards of the index in blocks."""
    spark = codes.sparkSession
    result = "query_id long, vec_id long, distance int"
    index = codes.where("code is not null").select(F.col(key).cast("long").alias("id"), "code")
    asked = queries.where("code is not null").select(F.col(key).cast("long").alias("id"), "code")
    rows, blocks = index.count(), -(-asked.count() // QUERY_BLOCK)
    shards = index.repartition(max(1, -(-rows // SHARD_CODES)), "id")
    found = spark.createDataFrame([], result)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values("id")
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(), part["code"].to_numpy().view(np.uint64)))
        found = found.unionByName(shards.mapInPandas(lambda x, s=shared: _search(x, *s.value, count), result))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("vec_id").alias(key), "distance"))


def _search(batches: Iterator[pd.DataFrame], asked: np.ndarray, queries: np.ndarray, count: int) -> Iterator[pd.DataFrame]:
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    shard = pd.concat(parts)
    keys = shard["id"].to_numpy()
    index = SegmentIndex(shard["code"].to_numpy().view(np.uint64))
    for query, code in zip(asked, queries):
        rows, apart = closest(index, keys, code, query, count)
        yield pd.DataFrame({"query_id": query, "vec_id": keys[rows], "distance": apart.astype(np.int32)})
