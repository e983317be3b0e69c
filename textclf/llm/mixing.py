"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the total by its weight, but at most ``epochs`` times its own
size; what a capped source leaves goes to the others by weight, until none is above its
cap. A target is then met by repeating the source as a whole and taking the rest from
documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float, epochs: float) -> list[float]:
    """Target of each source. Where all are capped, what is left of ``total`` is not given."""
    targets = [0.0] * len(sizes)
    open_ones = list(range(len(sizes)))
    while open_ones:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in set(open_ones))
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if unit * weights[i] >= epochs * sizes[i]]
        for i in full or open_ones:
            targets[i] = float(epochs * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        open_ones = [i for i in open_ones if i not in set(full)]
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: int = 3, seed: int = 17,
                key: str = "doc_id", text: str = "text", source: str = "source",
                also: Sequence[str] = ()) -> DataFrame:
    """One row per document: key, ``size`` (words), ``source_size``, ``target`` of its source,
    ``copies`` (how often the mix repeats it) and ``taken`` words, then the columns ``also``.

    ``weights`` go to the sources in code-point order, null last, repeating. The mix has as
    many words as the input. A null text has no words. Reruns choose the same documents: they
    are drawn by key, those without one by their text.
    The list of sources, but no list of documents, passes through the driver.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(F.col(text), F.lit(seed)).alias("text_draw"), *also)
                   .withColumn("draw", F.when(F.col("key").isNull(), F.col("text_draw")).otherwise(F.xxhash64("key", F.lit(seed))))
                   .withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))), "sizes")
    groups = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = sorted(((r["source"], r["words"]) for r in groups.groupBy("source").agg(F.sum("words").alias("words")).collect()),
                     key=lambda x: (x[0] is None, x[0] or ""))
    sizes = [n for _, n in sources]
    shares = [float(weights[i % len(weights)]) for i in range(len(sources))]
    targets = water_fill(sizes, shares, sum(sizes), epochs)
    rows = []
    for (name, words), target in zip(sources, targets):
        whole = min(epochs, int(target // words)) if words else 0
        rows.append((name, words, target, whole, round(target - whole * words) if whole < epochs else 0))
    plan = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double, whole int, rest long")
    filled = (groups.join(plan.select(F.col("source").alias("name"), "source_size", "target", "whole", "rest"),
                          F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
              .withColumnsRenamed({"source": "name", "bucket": "part"}))
    placed = sized.join(F.broadcast(filled) if len(sources) <= 100 else filled,
                        F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part")))
    crossing = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "key", "size", "text_draw").rowsBetween(Window.unboundedPreceding, 0)
    closest = 2 * (F.col("before") + F.sum("size").over(inside)) - F.col("size") <= 2 * F.col("rest")
    whole_buckets = placed.where(~crossing).withColumn("extra", F.col("before") + F.col("words") <= F.col("rest"))
    chosen = whole_buckets.unionByName(placed.where(crossing).withColumn("extra", closest))
    copies = F.col("whole") + (F.col("extra") & (F.col("rest") > 0)).cast("int")
    return chosen.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"), *also)
