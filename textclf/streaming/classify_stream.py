"""Topics of corpus files as they land, by models that an earlier run fitted and saved.

One run fits the featuriser and the Naive Bayes unit on labelled articles and saves both.
Scoring runs load them and fit nothing. Files are read by the ingest stream, which resumes
from its checkpoint; the newest version of each path is what gets a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.operators.features import Featurizer
from textclf.plans import modeling as m
from textclf.plans.article_jobs import featurized_corpus
from textclf.session import work_dir
from textclf.sources.tables import path_exists, stream_path
from textclf.streaming.corpus_stream import publish, start_corpus_stream


def save_topic_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Fit featuriser and Naive Bayes preset on the training articles and save both."""
    corpus = featurized_corpus(spark, tables_dir)
    corpus.featurizer.save(f"{model_dir}/featurizer")
    m.fit_preset(corpus, corpus.rows("training"), "NB").save(f"{model_dir}/NB")


def classify(files: DataFrame, model_dir: str, work: str) -> DataFrame:
    """(path, doc_id, prediction, predicted_class) of scanned files, by the saved models.
    Raises where none are saved."""
    spark = files.sparkSession
    if not path_exists(spark, f"{model_dir}/featurizer") or not path_exists(spark, f"{model_dir}/NB"):
        raise FileNotFoundError(f"no saved topic model at {model_dir}")
    featurizer = Featurizer.load(f"{model_dir}/featurizer")
    unit = m.NaiveBayesUnit.load(spark, f"{model_dir}/NB")
    rows = featurizer.vectors(files, ["path", "doc_id"]).withColumn("label", F.lit(None).cast("double"))
    preds = unit.predict(m.FeaturizedCorpus(featurizer, rows, ["path", "doc_id"], work), rows)
    names = F.array(*map(F.lit, featurizer.labels))
    return preds.select("path", "doc_id", "prediction", F.get(names, F.col("prediction").cast("int")).alias("predicted_class"))


def classify_landed(spark: SparkSession, landing: str, model_dir: str, state_dir: str) -> DataFrame | None:
    """Take in what landed since the last call and return the topic of every valid path, or
    None before the first file."""
    start_corpus_stream(spark, landing, state_dir, f"{state_dir}/checkpoint").awaitTermination()
    table = publish(spark, state_dir)
    return None if table is None else classify(table, model_dir, state_dir)


def stream_classify_files(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """Fit and save the topic model on articles, then predict the landed files by it."""
    root = work_dir(spark, "stream_classify_files", fresh=True)
    save_topic_model(spark, tables_dir, f"{root}/models")
    return classify_landed(spark, stream_path(f"{tables_dir}/corpus_files.parquet"), f"{root}/models", f"{root}/state")
