"""Reporting jobs over stored predictions and the event table: metrics per classifier
and fold, ANOVA and Tukey tests, label decoding and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textclf.operators import metrics, stats
from textclf.session import work_dir
from textclf.sources import predictions as psrc

GROUP = ["classifier", "fold"]
FOLD_METRICS = ["accuracy", "f1_weighted", "f1_macro"]


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return psrc.read_predictions(spark, f"{tables_dir}/predictions.parquet")


def predictions_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prediction rows, read with the fixed schema."""
    return _predictions(spark, tables_dir)


def accuracy_table(preds: DataFrame) -> DataFrame:
    return metrics.accuracy(preds, GROUP).select(*GROUP, "rows", "correct", "accuracy")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per classifier and fold, hold-out (null fold) included."""
    return accuracy_table(_predictions(spark, tables_dir))


def class_report_table(preds: DataFrame) -> DataFrame:
    holdout = preds.where(F.col("fold").isNull())
    return metrics.class_report(holdout, ["classifier"]).select(
        "classifier", "position", "label", "class", "precision", "recall", "f1", "support")


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of each classifier's hold-out predictions."""
    return class_report_table(_predictions(spark, tables_dir))


def f1_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and weighted F1 per classifier and fold, hold-out included."""
    return metrics.f1_averages(_predictions(spark, tables_dir), GROUP).select(
        *GROUP, "f1_macro", "f1_weighted")


def summary_table(preds: DataFrame) -> DataFrame:
    holdout = preds.where(F.col("fold").isNull())
    return metrics.summary(holdout, ["classifier"]).select("classifier", "accuracy", "f1_macro", "f1_weighted")


def classifier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy, macro F1 and weighted F1 per classifier."""
    return summary_table(_predictions(spark, tables_dir))


def fold_metrics_table(preds: DataFrame) -> DataFrame:
    folds = preds.where(F.col("fold").isNotNull())
    return metrics.summary(folds, GROUP).select(*GROUP, *FOLD_METRICS)


def fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, weighted and macro F1 of every classifier and fold, stacked."""
    return fold_metrics_table(_predictions(spark, tables_dir))


def fold_metrics_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` fold-metric rows by classifier then fold."""
    head = fold_metrics_table(_predictions(spark, tables_dir)).orderBy("classifier", "fold").limit(n)
    order = Window.orderBy("classifier", "fold")
    return head.select(F.row_number().over(order).cast("int").alias("position"), *GROUP, *FOLD_METRICS)


def _metric_long(fold_table: DataFrame) -> DataFrame:
    return fold_table.unpivot(GROUP, FOLD_METRICS, "metric", "value")


def anova_table(fold_table: DataFrame) -> DataFrame:
    moments = stats.group_moments(_metric_long(fold_table), ["metric"], "classifier", "value")
    return stats.anova(moments, ["metric"]).select(*stats.ANOVA_COLUMNS)


def tukey_table(fold_table: DataFrame) -> DataFrame:
    moments = stats.group_moments(_metric_long(fold_table), ["metric"], "classifier", "value")
    return stats.tukey_hsd(moments, ["metric"], "classifier").select(*stats.TUKEY_COLUMNS)


def anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of each fold metric between classifiers."""
    return anova_table(fold_metrics_table(_predictions(spark, tables_dir)))


def tukey_hsd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey-Kramer comparison of classifiers for each fold metric."""
    return tukey_table(fold_metrics_table(_predictions(spark, tables_dir)))


def _event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = spark.read.parquet(f"{tables_dir}/events.parquet").select("event_type", "value")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs(F.col("value")) < float("inf"))
    return (events.where(F.col("event_type").isNotNull() & finite)
            .withColumn("metric", F.lit("value")))


def anova_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of event value between event types."""
    moments = stats.group_moments(_event_values(spark, tables_dir), ["metric"], "event_type", "value")
    return stats.anova(moments, ["metric"]).select(*stats.ANOVA_COLUMNS)


def tukey_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey-Kramer comparison of event value between every pair of event types."""
    moments = stats.group_moments(_event_values(spark, tables_dir), ["metric"], "event_type", "value")
    return stats.tukey_hsd(moments, ["metric"], "event_type").select(*stats.TUKEY_COLUMNS)


def compare_classifiers(preds: DataFrame, out_dir: str) -> DataFrame:
    """Write per-class reports, the summary, fold metrics and Tukey tables; return ANOVA."""
    preds = preds.persist()
    class_report_table(preds).write.mode("overwrite").parquet(f"{out_dir}/class_report")
    summary_table(preds).write.mode("overwrite").parquet(f"{out_dir}/classifier_summary")
    fold_metrics_table(preds).write.mode("overwrite").parquet(f"{out_dir}/fold_metrics")
    spark = preds.sparkSession
    folds = spark.read.parquet(f"{out_dir}/fold_metrics")
    tukey_table(folds).write.mode("overwrite").parquet(f"{out_dir}/tukey")
    anova_table(folds).write.mode("overwrite").parquet(f"{out_dir}/anova")
    preds.unpersist()
    return spark.read.parquet(f"{out_dir}/anova").select(*stats.ANOVA_COLUMNS)


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole reporting job from stored predictions to the ANOVA of fold metrics."""
    return compare_classifiers(_predictions(spark, tables_dir), work_dir(spark, "classifier_comparison", fresh=True))


def class_dictionary_table(preds: DataFrame) -> DataFrame:
    return preds.groupBy("classifier", "class", "label").agg(F.count(F.lit(1)).alias("rows"))


def class_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (classifier, class, label) pairs with their row counts."""
    return class_dictionary_table(_predictions(spark, tables_dir))


def with_predicted_class(preds: DataFrame) -> DataFrame:
    """Each prediction row with the class name of its predicted label, null where no row of
    the classifier has that label."""
    names = (class_dictionary_table(preds).where(F.col("label").isNotNull())
             .groupBy("classifier", "label").agg(F.min("class").alias("predicted_class"))
             .withColumnRenamed("label", "prediction"))
    # one row for each classifier and label, so every task can have them; labels are hot keys
    return preds.join(F.broadcast(names), ["classifier", "prediction"], "left").select(
        *psrc.PREDICTION_COLUMNS, "predicted_class")


def confusions(preds: DataFrame) -> DataFrame:
    """How often each classifier takes one topic for another on hold-out rows, right
    predictions included. Names of topics come from the rows of all folds.

    One row per classifier, label and prediction: their names, ``rows``, their ``share`` of
    the classifier's rows with that label, and ``also_filed``, the rows whose document has
    the predicted label too. Cases are counted by document first, so that neither a large
    topic nor a document with very many rows is one task's work.
    """
    holdout = preds.where(F.col("fold").isNull())
    cases = holdout.groupBy("classifier", "doc_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    filed = holdout.select("classifier", "doc_id", F.col("label").alias("prediction"), F.lit(True).alias("filed")).distinct()
    counts = (cases.join(filed, ["classifier", "doc_id", "prediction"], "left").groupBy("classifier", "label", "prediction")
              .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("filed"), F.col("n")).otherwise(0)).alias("also_filed")))
    names = preds.groupBy("classifier", "label").agg(F.min("class").alias("class"))
    predicted = names.select("classifier", F.col("label").alias("prediction"), F.col("class").alias("predicted_class"))
    of_label = F.sum("rows").over(Window.partitionBy("classifier", "label"))
    return (counts.withColumn("share", F.col("rows") / of_label)
            .join(F.broadcast(names), ["classifier", "label"]).join(F.broadcast(predicted), ["classifier", "prediction"], "left")
            .select("classifier", "label", "prediction", "class", "predicted_class", "rows", "share", "also_filed"))


def topic_confusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which topics each classifier confuses on hold-out articles, and how many of these cases
    are only articles filed under both."""
    return confusions(_predictions(spark, tables_dir))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions with the class name of the predicted label."""
    return with_predicted_class(_predictions(spark, tables_dir))


def predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows written as headed CSV per classifier, then read back."""
    out = work_dir(spark, "predictions_csv", "holdout", fresh=True)
    holdout = _predictions(spark, tables_dir).where(F.col("fold").isNull())
    psrc.write_holdout_csv(holdout, out, mode="overwrite")
    return psrc.read_holdout_csv(spark, out)


def fold_predictions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold rows written as headed CSV per classifier and fold, then read back."""
    out = work_dir(spark, "predictions_csv", "folds", fresh=True)
    folds = _predictions(spark, tables_dir).where(F.col("fold").isNotNull())
    psrc.write_fold_csv(folds, out, mode="overwrite")
    return psrc.read_fold_csv(spark, out)
