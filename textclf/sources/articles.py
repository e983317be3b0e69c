"""The labelled article export: reading, merging revisions, and the labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textclf.functions.text import trim_ascii_whitespace
from textclf.sources.tables import read_current, write_next_snapshot

ARTICLES_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLES_SCHEMA.fields]


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read an article export with its fixed schema."""
    return spark.read.schema(ARTICLES_SCHEMA).parquet(path)


def latest_revisions(articles: DataFrame) -> DataFrame:
    """One row per doc_id: the latest revision.

    Newest updated_at wins; among rows sharing it, the greatest text, then the greatest
    title (nulls lowest), then the remaining columns, so the choice never depends on
    row order. Exact repeats collapse. One shuffle keyed by doc_id.
    """
    order = Window.partitionBy("doc_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("text").desc_nulls_last(),
        F.col("title").desc_nulls_last(), F.col("published").desc_nulls_last(),
        F.col("split").desc_nulls_last(), F.col("categories").desc_nulls_last())
    return (articles.withColumn("_rev", F.row_number().over(order))
            .where(F.col("_rev") == 1).select(*ARTICLE_COLUMNS))


def merge_articles(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by doc_id, newest revision winning.

    Merging the same rows again, any subset of them, or the rows in any order gives
    the same table.
    """
    rows = incoming.select(*ARTICLE_COLUMNS)
    if current is not None:
        rows = current.select(*ARTICLE_COLUMNS).unionByName(rows)
    return latest_revisions(rows)


def merge_into_table(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge an export into the current-articles table stored under ``table_dir``.

    The merged table is written as the next snapshot and returned as read back.
    """
    current = read_current(spark, table_dir, ARTICLES_SCHEMA)
    merged = merge_articles(current, incoming)
    target = write_next_snapshot(merged, table_dir)
    return spark.read.schema(ARTICLES_SCHEMA).parquet(target)


def labelled_rows(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (doc_id, class) of the current articles, with split, text and the
    columns in ``keep``.

    Categories are trimmed of ASCII whitespace and lower-cased; empty and null entries
    are dropped and repeats within a document count once. Null text becomes ''.
    """
    cleaned = F.transform(F.coalesce(F.col("categories"), F.array().cast("array<string>")),
                          lambda c: F.lower(trim_ascii_whitespace(c)))
    usable = F.array_distinct(F.filter(cleaned, lambda c: c.isNotNull() & (c != F.lit(""))))
    return current.select(
        "doc_id", F.explode(usable).alias("class"), "split",
        F.coalesce(F.col("text"), F.lit("")).alias("text"), *keep)
