"""Reproducible shuffle into shards, computed row by row.

Rows are numbered densely, and a keyed permutation of the numbers gives each row its place
in the shuffled order: shard and slot follow by division. The permutation is a Feistel
network over pairs (number // b, number % b); numbers that fall outside the table walk on
along their cycle until they are inside. All of it is column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
GROUP_ROWS = 100_000  # rows that are numbered together


def feistel(number: Column, rows: int, seed: int) -> Column:
    """A permutation of 0 to ``a * b`` - 1, where a * b is ``rows`` or slightly more."""
    a = max(1, math.isqrt(max(0, rows - 1)) + 1)
    b = max(1, -(-rows // a))

    def one(pair: Column, i: Column) -> Column:
        left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], i, F.lit(seed)), F.lit(a)), F.lit(a))
        right = F.pmod(pair["right"] + F.pmod(F.xxhash64(left, i, F.lit(~seed)), F.lit(b)), F.lit(b))
        return F.struct(left.alias("left"), right.alias("right"))

    start = F.struct(F.floor(number / F.lit(b)).cast("long").alias("left"), F.pmod(number, F.lit(b)).cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one, lambda p: p["left"] * F.lit(b) + p["right"])


def shuffled_place(number: Column, rows: int, seed: int) -> Column:
    """A permutation of 0 to ``rows`` - 1.

    Fewer than a numbers lie outside, so a walk ends within a steps. Nearly every number is
    inside at once, and the rest of the walk is then not evaluated.
    """
    outside = math.isqrt(max(0, rows - 1)) + 1
    place = feistel(number, rows, seed)
    for steps in (4, outside):
        place = F.transform(F.array(place), lambda p, n=steps: F.when(p < rows, p).otherwise(
            F.aggregate(F.sequence(F.lit(1), F.lit(n)), p, lambda x, _: F.when(x < rows, x).otherwise(feistel(x, rows, seed)))))[0]
    return place


def number_rows(df: DataFrame, by: list[str], rows: int) -> DataFrame:
    """``own``, a struct of the columns of ``df``, and ``row``, a dense number from 0 that
    depends only on the values in ``by``.

    Rows are numbered within groups of a hash, and groups start where the ones before end.
    """
    groups = max(1, rows // GROUP_ROWS)
    df = df.select(F.struct("*").alias("own"), F.pmod(F.xxhash64(*by), F.lit(groups)).alias("part"))
    starts = df.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*[F.col("own")[c] for c in by]))
    return df.withColumn("inside", inside).join(starts, "part").select("own", (F.col("start") + F.col("inside") - 1).alias("row"))


def shuffle_into_shards(df: DataFrame, by: list[str], shards: int, seed: int = 29) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard), in place
    of columns of these names.

    Shard sizes differ by one row at most. The same rows, seed and number of shards give the
    same result, however the table is partitioned; rows equal in ``by`` are interchangeable.
    Nulls in ``by`` are values like others.
    """
    rows = df.count()
    placed = number_rows(df, by, rows).select("own", shuffled_place(F.col("row"), rows, seed).alias("place"))
    kept = [F.col("own")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))
