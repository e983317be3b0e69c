"""Model jobs that start from landed files or from the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.functions.text import seeded_fold
from textclf.operators import metrics
from textclf.operators.features import sparse_entries
from textclf.operators.folds import SEED
from textclf.plans import modeling as m
from textclf.plans.article_jobs import evaluate_holdout
from textclf.plans.corpus_jobs import ingest_corpus
from textclf.session import work_dir
from textclf.sources import corpus as csrc

CORPUS_KEYS = ["path", "doc_id"]


def featurize_corpus_files(files: DataFrame, work: str) -> m.FeaturizedCorpus:
    """Ingest landed files (corpus and rejects tables), label each valid file by its
    category folder, and featurise training and test files; IDF on training files."""
    spark = files.sparkSession
    table, _rejected, _both = ingest_corpus(files, f"{work}/ingest")
    labelled = table.select("path", "doc_id", F.col("category").alias("class"), "split", "text")
    return m.featurize(spark, labelled, CORPUS_KEYS, work)


def corpus_featurize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job from landed files to (path, feature) tf_idf rows."""
    files = csrc.read_corpus_listing(spark, f"{tables_dir}/corpus_files.parquet")
    corpus = featurize_corpus_files(files, work_dir(spark, "corpus_featurize", fresh=True))
    entries = sparse_entries(corpus.table, "tf_idf", ["path", "doc_id", "class", "split", "label"])
    return entries.select(
        "path", "doc_id", "class", "split", "label", "feature", F.col("value").alias("tf_idf"))


def corpus_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job from landed files to hold-out accuracy of NB, DT and RF presets."""
    files = csrc.read_corpus_listing(spark, f"{tables_dir}/corpus_files.parquet")
    work = work_dir(spark, "corpus_holdout_evaluation", fresh=True)
    corpus = featurize_corpus_files(files, work)
    return evaluate_holdout(corpus, work).select("classifier", "n_test", "correct", "accuracy")


def documents_by_language(documents: DataFrame, test_fold: int = 0, num_folds: int = 5,
                          seed: int = SEED) -> DataFrame:
    """Labelled rows of a documents table: class = lang, test rows are one seeded fold."""
    fold = seeded_fold(F.col("doc_id"), num_folds, seed)
    return (documents.where(F.col("lang").isNotNull()).repartition("doc_id")
            .select("doc_id", F.col("lang").alias("class"),
                    F.when(fold == test_fold, F.lit("test")).otherwise(F.lit("training")).alias("split"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text")))


def language_report(documents: DataFrame, work: str) -> DataFrame:
    """How well the Naive Bayes preset predicts each language on the held-out fold."""
    spark = documents.sparkSession
    corpus = m.featurize(spark, documents_by_language(documents), ["doc_id", "class"], work)
    unit = m.fit_preset(corpus, corpus.rows("training"), "NB")
    test = corpus.rows("test")
    preds = unit.predict(corpus, test)
    report = metrics.class_report(preds, [])
    return report.select("class", "label", "precision", "recall", "f1", "support")


def language_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language precision, recall, F1 and support of Naive Bayes on documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return language_report(documents, work_dir(spark, "language_class_report", fresh=True))
