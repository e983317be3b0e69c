"""Article merge: newest revision wins, and merging is idempotent and order-free."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from textclf.sources import articles


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_laws(spark, tiny):
    export = articles.read_articles(spark, f"{tiny}/articles.parquet")
    current = articles.merge_articles(None, export)
    assert current.count() == export.select("doc_id").distinct().count()
    assert _rows(articles.merge_articles(current, export)) == _rows(current)
    assert _rows(articles.merge_articles(current, export.where(F.col("doc_id") % 2 == 0))) == _rows(current)
    shuffled = export.orderBy(F.rand(7)).repartition(3)
    assert _rows(articles.merge_articles(None, shuffled)) == _rows(current)


def test_newest_revision_and_tie_breaks(spark):
    t0 = dt.datetime(2026, 5, 1)
    # made-up revisions of two articles
    rows = [
        (1, "training", ["a"], "old", "first", t0, t0),
        (1, "training", ["a"], "new", "second", t0, t0 + dt.timedelta(days=1)),
        (2, "test", ["b"], "t", None, t0, t0),
        (2, "test", ["b"], "t", "text wins over null", t0, t0),
    ]
    df = spark.createDataFrame(rows, articles.ARTICLES_SCHEMA)
    got = {r["doc_id"]: r["text"] for r in articles.merge_articles(None, df).collect()}
    assert got == {1: "second", 2: "text wins over null"}


def test_merge_into_table_is_idempotent(spark, tiny):
    table_dir = tempfile.mkdtemp(prefix="articles-") + "/current"
    export = articles.read_articles(spark, f"{tiny}/articles.parquet")
    first = _rows(articles.merge_into_table(spark, export, table_dir))
    second = _rows(articles.merge_into_table(spark, export, table_dir))
    assert first == second
