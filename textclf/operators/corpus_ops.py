"""Document-level operations on the scanned corpus (one row per file and category)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.operators.ordering import global_position


def dedup_articles(scan: DataFrame) -> DataFrame:
    """One text per doc_id: the row with the greatest category (code-point order); on a
    tie (the same document in both splits) 'training' wins, then the greatest path."""
    order = Window.partitionBy("doc_id").orderBy(
        F.col("category").desc(), (F.col("split") == F.lit("training")).desc(),
        F.col("path").desc())
    return (scan.withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).select("doc_id", "text"))


def _category_lists(scan: DataFrame) -> DataFrame:
    """(doc_id, categories) with repeats kept, sorted by code point.

    Copies are first counted per (doc_id, category), combining map-side, so the lists
    are built from distinct pairs and expanded by their counts at the end.
    """
    pairs = scan.groupBy("doc_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    runs = F.array_sort(F.collect_list(F.struct("category", "_n")))
    return pairs.groupBy("doc_id").agg(
        F.flatten(F.transform(runs, lambda r: F.array_repeat(r["category"], r["_n"].cast("int"))))
        .alias("categories"))


def collect_categories(scan: DataFrame) -> DataFrame:
    """The category index: every category a doc_id was filed under, repeats kept,
    sorted by code point."""
    return _category_lists(scan).withColumn("n_categories", F.size("categories").cast("int"))


def attach_categories(articles: DataFrame, index: DataFrame) -> DataFrame:
    """Left join of articles with the category index; unknown ids get an empty list."""
    return (articles.join(index.select("doc_id", "categories"), "doc_id", "left")
            .select("doc_id", "text",
                    F.coalesce(F.col("categories"), F.array().cast("array<string>"))
                    .alias("categories")))


def articles_with_categories(scan: DataFrame) -> DataFrame:
    """``attach_categories(dedup_articles(scan), collect_categories(scan))`` from one
    read of the scan: rows are first reduced per (doc_id, category) to a count and the
    best copy (training first, then greatest path), then per doc_id to the greatest
    category's copy and the category list. Every scanned id has categories."""
    best_copy = F.struct((F.col("split") == F.lit("training")).alias("_t"), F.col("path"), F.col("text"))
    pairs = scan.groupBy("doc_id", "category").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.max(best_copy).alias("_copy"))
    runs = F.array_sort(F.collect_list(F.struct("category", "_n")))
    per_doc = pairs.groupBy("doc_id").agg(
        F.max(F.struct("category", "_copy")).alias("_pick"),
        F.flatten(F.transform(runs, lambda r: F.array_repeat(r["category"], r["_n"].cast("int"))))
        .alias("categories"))
    return per_doc.select("doc_id", F.col("_pick._copy.text").alias("text"), "categories")


def sorted_articles(articles_with_categories: DataFrame) -> DataFrame:
    """Distinct articles numbered by ascending 64-bit doc_id."""
    numbered = global_position(articles_with_categories, ["doc_id"])
    return numbered.select("position", "doc_id", "categories", "text")


def union_splits(scan: DataFrame) -> DataFrame:
    """Training rows followed by test rows, duplicates kept."""
    cols = ["split", "category", "doc_id", "text"]
    training = scan.where(F.col("split") == F.lit("training")).select(*cols)
    test = scan.where(F.col("split") == F.lit("test")).select(*cols)
    return training.unionByName(test)
