"""Search for Naive Bayes settings by any metric, greatest or smallest, with models that keep
what the search found: the refitted winner, its scores and the models of its folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textclf.operators import metrics
from textclf.operators.folds import NUM_FOLDS
from textclf.plans import modeling as m
from textclf.plans.article_jobs import featurized_corpus, nb_fold_units
from textclf.session import work_dir

# Whether a greater value of the metric is better.
GREATER_IS_BETTER = {"accuracy": True, "f1_weighted": True, "f1_macro": True, "log_loss": False}


@dataclass
class SearchedModel:
    """The winner of a cross-validated search. It predicts with ``best``, fitted on all training
    rows; ``folds`` holds the model fitted without each fold, ``scores`` every point's mean."""

    best: m.NaiveBayesUnit
    folds: dict[int, m.NaiveBayesUnit]
    scores: DataFrame

    def predict(self, corpus: m.FeaturizedCorpus, rows: DataFrame) -> DataFrame:
        return self.best.predict(corpus, rows)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SearchedModel:
        """Read a model that ``fit_winner`` saved at ``path``."""
        fold_ids = [r["fold"] for r in spark.read.parquet(f"{path}/folds/params").select("fold").collect()]
        return SearchedModel(m.NaiveBayesUnit.load(spark, f"{path}/best"),
                             {fold: m.NaiveBayesUnit.load_fold(spark, f"{path}/folds", fold) for fold in sorted(fold_ids)},
                             spark.read.parquet(f"{path}/scores"))


def metric_means(predictions: DataFrame, params: list[str]) -> DataFrame:
    """(metric, params, mean_value): each metric averaged over the folds that have rows."""
    group = [*params, "fold"]
    by_label = metrics.summary(predictions.withColumn("class", F.lit(None).cast("string")), group)
    each = by_label.join(predictions.groupBy(*group).agg(F.avg("log_loss").alias("log_loss")), group)
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in GREATER_IS_BETTER]))
    return each.select(*params, values.alias("v")).groupBy("v.metric", *params).agg(F.avg("v.value").alias("mean_value"))


def with_winners(means: DataFrame) -> DataFrame:
    """Flag one row of each metric: the greatest or smallest mean (rounded to 12 decimals), as
    the metric wants it; of equal ones the smallest param_id."""
    greater = F.col("metric").isin([name for name, greater in GREATER_IS_BETTER.items() if greater])
    value = F.round("mean_value", 12)
    order = Window.partitionBy("metric").orderBy(F.when(greater, -value).otherwise(value), "param_id")
    return means.withColumn("best", F.row_number().over(order) == 1)


def fit_winner(corpus: m.FeaturizedCorpus, training: DataFrame, stats: m.TrainingStats, scores: DataFrame,
               num_features: int, smoothing: float, path: str) -> SearchedModel:
    """Refit one point on all training rows and on each fold's, and save them with the scores."""
    fold_ids = sorted(r[0] for r in training.select("fold").distinct().collect())
    best = m.fit_naive_bayes(corpus, training, num_features, smoothing)
    best.save(f"{path}/best")
    units = nb_fold_units(corpus, stats, fold_ids, f"{path}/folds", num_features, smoothing)
    return SearchedModel(best, units, m.written(scores, f"{path}/scores"))


def nb_search_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accuracy, F1 and log loss of every Naive Bayes setting over ten folds, with the best
    setting of each metric flagged, refitted and saved; metrics that agree share a model."""
    out = work_dir(spark, "nb_search_by_metric", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    training = corpus.rows("training")
    grid = m.NB_GRID
    stats = m.training_stats(corpus, training, max(grid["num_features"]), by_fold=True)
    found = m.nb_cv_predictions(corpus, training, grid["num_features"], grid["smoothing"], NUM_FOLDS, stats=stats)
    points = spark.createDataFrame([(i, p["smoothing"], p["num_features"]) for i, p in enumerate(m.grid_points(grid))],
                                   "param_id int, smoothing double, num_features int")
    means = metric_means(found, ["num_features", "smoothing"]).join(F.broadcast(points), ["num_features", "smoothing"])
    means = m.written(with_winners(means).select("metric", "param_id", "smoothing", "num_features", "mean_value", "best"), f"{out}/means")
    winners: dict[tuple, list[str]] = {}
    for row in means.where("best").collect():
        winners.setdefault((row["num_features"], row["smoothing"]), []).append(row["metric"])
    for (num_features, smoothing), names in winners.items():
        fit_winner(corpus, training, stats, means.where(F.col("metric").isin(names)), num_features, smoothing,
                   f"{out}/models/{'+'.join(sorted(names))}")
    return means
