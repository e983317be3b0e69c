"""Shared steps of the corpus operators: stored intermediate tables, key filters, samples of
distinct texts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.session import work_dir

BROADCAST_ROWS = 2_000_000  # keys of 8 bytes each
TEXT_ROWS = 2000            # whole texts that a Python function gets at a time
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor costs no earlier step.
    ``batch_rows``: how many rows Python functions get at a time while it is written. Both
    the executor and its Python worker hold such a batch, so wide rows need smaller ones.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, fresh=True)
    before = spark.conf.get(BATCH_ROWS)
    if batch_rows:
        spark.conf.set(BATCH_ROWS, batch_rows)
    try:
        df.write.parquet(path)
    finally:
        if batch_rows:
            spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, key: str, without: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is (or with ``without``, isn't) in ``keys``, a stored table
    of that one column.

    Up to ``BROADCAST_ROWS`` keys go to every task, so that wide rows stay where they are;
    more keys than that are joined by a shuffle.
    """
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return df.join(keys, key, "left_anti" if without else "left_semi")


def distinct_sample(labelled: DataFrame, most: int, seed: int, each_label: bool = False) -> DataFrame:
    """``most`` distinct rows (label, text) at most, chosen by a seeded hash of the text; with
    ``each_label``, so many of each label.

    However often a text occurs, it counts once. Hashes are chosen first, so only chosen
    texts are shuffled.
    """
    drawn = labelled.select("label", "text", F.xxhash64("text", F.lit(seed)).alias("draw"))

    def first(df: DataFrame, *order: str) -> DataFrame:
        if not each_label:
            return df.orderBy(*order).limit(most)
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        return df.withColumn("place", place).where(F.col("place") <= most).drop("place")

    chosen = first(drawn.select("label", "draw").distinct(), "draw", "label")
    found = drawn.join(F.broadcast(chosen), ["label", "draw"], "left_semi").distinct()
    return first(found, "draw", "label", "text").select("label", "text")


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, most: int, seed: int) -> DataFrame:
    """``text`` with the other columns of ``labels``, for ``most`` distinct pairs of them at most,
    chosen by a seeded hash of the text. Rows with a null text or label are left out.

    Only keys and hashes are shuffled to choose; the chosen texts are then picked out where
    they lie. Other columns of ``docs`` are not read.
    """
    named = [c for c in labels.columns if c != key]
    texts = docs.select(F.col(key).alias("key_"), F.col(text).alias("text_"), F.xxhash64(text, F.lit(seed)).alias("draw_")).where("text_ is not null")
    marks = labels.dropna(subset=named).withColumnRenamed(key, "key_")
    chosen = (texts.select("key_", "draw_").join(marks, "key_").groupBy("draw_", *named).agg(F.min("key_").alias("key_"))
              .orderBy("draw_", *named).limit(most))
    return texts.join(F.broadcast(chosen), ["key_", "draw_"]).select(F.col("text_").alias(text), *named)


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is
    named by its smallest node.

    Alternates two star steps, each of which points nodes at smaller ones, until nothing
    changes: O(log^2 n) passes, with partial aggregation, so a node with very many edges
    costs one partial row in each task.
    """
    pointed = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(*pointed).distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, name)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
