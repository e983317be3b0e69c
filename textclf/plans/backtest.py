"""Backtest by month: Naive Bayes fitted on everything published before a month, scored on
that month's articles.

The training sets are nested, so the rows are counted once by month, feature, term count and
label; a month's training counts are the sums over earlier months. What is fitted anew for
each month (document frequencies, selection, ranges, probabilities) follows from these counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.operators import features, naive_bayes, text_ops
from textclf.operators.selection import SET
from textclf.plans import modeling as m
from textclf.plans.article_jobs import KEYS
from textclf.session import work_dir
from textclf.sources import articles as asrc

DAY_MICROS = 86_400_000_000


def utc_month(time: str) -> F.Column:
    """First day of the month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def backtest(labelled: DataFrame, work: str, min_doc_freq: int = features.MIN_DOC_FREQ) -> DataFrame:
    """(month, n_train, n_test, correct, accuracy) for each month with rows and earlier rows.

    ``labelled`` has doc_id, class, text and published. Labels are indexed over all rows;
    rows without a publication time take no other part.
    """
    k, smoothing = m.PRESETS["NB"]["num_features"], m.PRESETS["NB"]["smoothing"]
    labelled = m.written(labelled, f"{work}/labelled")
    indexer = features.label_indexer().fit(labelled.select("class"))
    dated = indexer.transform(labelled.where(F.col("published").isNotNull()).withColumn("month", utc_month("published")))
    months = sorted(r["month"] for r in dated.select("month").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, months)), F.col("month")) - 1 if months else F.lit(0)
    stages = Pipeline(stages=[text_ops.tokenizer("text", "tokens_raw"), text_ops.default_stopword_remover("tokens_raw", "tokens"),
                              features.hashing_tf("tokens", "tf")])
    rows = dated.withColumn(SET, number.cast("int"))
    rows = m.written(stages.fit(rows).transform(rows).select(*KEYS, "month", "label", SET, "tf"), f"{work}/counted")

    def of_later_months(counts: DataFrame, by: list[str]) -> DataFrame:
        later = F.explode(F.filter(F.sequence(F.lit(0), F.lit(max(0, len(months) - 1))), lambda i: i > F.col(SET)))
        return counts.select(later.alias("_later"), *by, "n").groupBy(F.col("_later").alias(SET), *by).agg(F.sum("n").alias("n"))

    entries = features.sparse_entries(rows, "tf", ["label", SET], value_col="tf")
    counts = m.written(of_later_months(entries.groupBy(SET, "feature", "tf", "label").agg(F.count(F.lit(1)).alias("n")),
                                       ["feature", "tf", "label"]), f"{work}/counts")
    sizes = m.written(of_later_months(rows.groupBy(SET, "label").agg(F.count(F.lit(1)).alias("n")), ["label"]), f"{work}/sizes")
    totals = sizes.groupBy(SET).agg(F.sum("n").alias("n_train"))
    idf = (counts.groupBy(SET, "feature").agg(F.sum("n").alias("df")).where(F.col("df") >= min_doc_freq)
           .join(F.broadcast(totals), SET)
           .select(SET, "feature", F.log((F.col("n_train") + 1.0) / (F.col("df") + 1.0)).alias("idf")).where("idf <> 0"))
    idf = m.written(idf, f"{work}/idf")
    cells = m.written(counts.join(idf, [SET, "feature"]).select(SET, "feature", (F.col("tf") * F.col("idf")).alias("value"), "label", "n"),
                      f"{work}/cells")
    stats = m.ranked_stats(cells, sizes, k, work)
    fitted = naive_bayes.fit(stats.cells, stats.sizes, stats.ranks, stats.ranges, [k])
    terms, consts = naive_bayes.scoring_tables_from_fit(fitted, [smoothing], len(indexer.labels))
    # (tf * idf - min) / span is (tf - min / idf) / (span / idf): rows keep their plain counts
    terms = terms.join(idf, [SET, "feature"]).withColumns({"min": F.col("min") / F.col("idf"), "span": F.col("span") / F.col("idf")}).drop("idf")
    scored = naive_bayes.score_rows(rows, "tf", [*KEYS, "month", "label"], m.written(terms, f"{work}/terms"), consts, len(indexer.labels))
    return (scored.groupBy(SET, "month").agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.expr("prediction = label")).alias("correct"))
            .join(F.broadcast(totals), SET)
            .select("month", "n_train", "n_test", "correct", (F.col("correct") / F.col("n_test")).alias("accuracy")))


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How accurate Naive Bayes is on each month's articles after learning from all earlier ones."""
    current = asrc.latest_revisions(asrc.read_articles(spark, f"{tables_dir}/articles.parquet"))
    work = work_dir(spark, "monthly_backtest", fresh=True)
    return m.written(backtest(asrc.labelled_rows(current, keep=["published"]), work), f"{work}/result")
