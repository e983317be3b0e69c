"""Audits of features, predictions and filing: what the models rely on, which documents
they get wrong, and which documents were filed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.functions.stats import chi2_upper_tail
from textclf.operators import features, text_ops
from textclf.operators.selection import SET
from textclf.plans import modeling as m
from textclf.plans.article_jobs import KEYS, featurized_corpus, labelled
from textclf.plans.report_jobs import with_predicted_class
from textclf.session import work_dir
from textclf.sources import articles as asrc
from textclf.sources import corpus as csrc
from textclf.sources import predictions as psrc


def _kept_tokens(rows: DataFrame) -> DataFrame:
    return text_ops.remove_default_stopwords(text_ops.tokenize(rows, KEYS), KEYS)


def document_frequencies(rows: DataFrame, min_doc_freq: int = features.MIN_DOC_FREQ) -> DataFrame:
    """(feature, df, idf, removed) of each hashed feature that ``rows`` hold.

    Each row is a document, those without tokens too. A feature in fewer than
    ``min_doc_freq`` rows is removed: its IDF is 0.
    """
    held = features.hashed_counts(_kept_tokens(rows), KEYS)
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    removed = F.col("df") < min_doc_freq
    return (held.groupBy("feature").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(total))
            .select("feature", "df",
                    F.when(removed, F.lit(0.0)).otherwise(F.log((F.col("_n") + 1.0) / (F.col("df") + 1.0))).alias("idf"),
                    removed.alias("removed")))


def feature_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of each hashed feature over training rows, to see what
    the minimum document frequency removes."""
    training = labelled(spark, tables_dir).where(F.col("split") == "training")
    work = work_dir(spark, "feature_document_frequency", fresh=True)
    return document_frequencies(m.written(training, f"{work}/training"))


def terms_of_features(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """(term, feature, rank, rows): every distinct token of ``rows`` whose bucket is one of
    the ``chosen`` features (feature, rank), with the number of rows that hold it."""
    terms = (_kept_tokens(rows).select(F.explode(F.array_distinct("tokens")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("rows")))
    hashed = features.hashed_counts(terms.withColumn("tokens", F.array("term")), ["term", "rows"])
    return hashed.join(F.broadcast(chosen), "feature").select("term", "feature", "rank", "rows")


def selected_feature_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms behind each hashed feature that the Naive Bayes preset selects."""
    corpus = featurized_corpus(spark, tables_dir)
    stats = m.training_stats(corpus, corpus.rows("training"), m.PRESETS["NB"]["num_features"])
    return terms_of_features(corpus.texts().where(F.col("split") == "training"),
                             stats.ranks.where(F.col(SET) == 0).select("feature", "rank"))


def duplicate_texts(scanned: DataFrame, work: str) -> DataFrame:
    """(path, doc_id, group_path) of scanned files whose text another document id has too.

    Texts are compared by SHA-256. A group is known by its smallest path; groups are found
    by partial aggregation, so a text with very many paths costs one row in each task.
    """
    slim = m.written(scanned.select("path", "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")),
                     f"{work}/texts")
    groups = (slim.groupBy("text_sha256")
              .agg(F.min("path").alias("group_path"), F.min("doc_id").alias("_least"), F.max("doc_id").alias("_greatest"))
              .where("_least < _greatest").select("text_sha256", "group_path"))
    return slim.join(groups, "text_sha256").select("path", "doc_id", "group_path")


def corpus_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths of the landed files and the later feed that carry one text under several ids."""
    files = csrc.read_corpus_listing(spark, f"{tables_dir}/corpus_files.parquet")
    later = csrc.read_corpus_listing(spark, f"{tables_dir}/corpus_batches.parquet")
    return duplicate_texts(csrc.corpus_scan(files.unionByName(later)), work_dir(spark, "corpus_duplicate_texts", fresh=True))


def never_right(preds: DataFrame, current: DataFrame) -> DataFrame:
    """Documents none of whose out-of-fold predictions is one of their own labels, with the
    title of the current article, their classes and the classes predicted instead."""
    decoded = with_predicted_class(preds).where(F.col("fold").isNotNull())
    documents = decoded.groupBy("doc_id").agg(
        F.collect_set("label").alias("_labels"), F.collect_set("prediction").alias("_predicted"),
        F.sort_array(F.collect_set("class")).alias("classes"),
        F.sort_array(F.collect_set("predicted_class")).alias("predicted_classes"))
    return (documents.where(~F.arrays_overlap("_labels", "_predicted"))
            .join(current.select("doc_id", "title"), "doc_id", "left")
            .select("doc_id", "title", "classes", "predicted_classes"))


def misclassified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose topics no classifier predicts out of fold, for an editor to review."""
    return never_right(psrc.read_predictions(spark, f"{tables_dir}/predictions.parquet"),
                       asrc.latest_revisions(asrc.read_articles(spark, f"{tables_dir}/articles.parquet")))


def mcnemar(preds: DataFrame) -> DataFrame:
    """McNemar's test of each two classifiers on the (doc_id, class) cases that both judge.

    A classifier is right on a case if all its rows for it are. ``chi2`` has no continuity
    correction; it and ``p_value`` are null where the two never differ.
    """
    judged = preds.groupBy("doc_id", "class", "classifier").agg(F.bool_and(F.col("prediction") == F.col("label")).alias("hit"))
    judges = judged.groupBy("doc_id", "class").agg(F.collect_list(F.struct("classifier", "hit")).alias("j"))

    def later(x: F.Column) -> F.Column:
        return F.transform(F.filter("j", lambda y: y["classifier"] > x["classifier"]), lambda y: F.struct(
            x["classifier"].alias("a"), y["classifier"].alias("b"), x["hit"].alias("a_hit"), y["hit"].alias("b_hit")))

    pairs = judges.select(F.explode(F.flatten(F.transform("j", later))).alias("p")).select("p.*")
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.expr("a_hit and not b_hit")).alias("only_a"),
                                         F.count_if(F.expr("b_hit and not a_hit")).alias("only_b"))
    apart = (F.col("only_a") - F.col("only_b")).cast("double")
    return (counts.withColumn("chi2", F.try_divide(apart * apart, (F.col("only_a") + F.col("only_b")).cast("double")))
            .withColumn("p_value", chi2_upper_tail(F.col("chi2"), F.lit(1))))


def paired_classifier_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether two classifiers differ on the same hold-out cases."""
    return mcnemar(psrc.read_predictions(spark, f"{tables_dir}/predictions.parquet").where(F.col("fold").isNull()))
