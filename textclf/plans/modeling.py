"""Featurised corpora, classifier units, and cross-validated search.

``FeaturizedCorpus`` holds a fitted featuriser and the featurised rows in vector form
(one row per labelled row with a sparse tf_idf vector), written once to the shared
working folder and read back, so every later fit starts from stored data rather than
re-running tokenising and hashing, and a lost executor recomputes from that table.

Naive Bayes units are fitted relationally (``operators.naive_bayes``) and stored as two
small tables; tree units are grown on sparse rows (``operators.sparse_trees``).
Cross-validated search for Naive Bayes scores all folds and grid points from one pass over
the data; tree searches grow the trees of all folds and grid points together.
"""

from __future__ import annotations

import itertools
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.operators import naive_bayes as nb
from textclf.operators.features import Featurizer, fit_featurizer, sparse_entries
from textclf.operators.folds import NUM_FOLDS, SEED, assign_folds
from textclf.operators.selection import (SET, chi2_scores, feature_ranges, ranked_features,
                                         training_set_counts)
from textclf.operators.sparse_trees import Plan, SparseForest, correct_rows, grow, grow_forests

# The chosen settings of each classifier.
PRESETS = {
    "NB": {"num_features": 8000, "smoothing": 0.5},
    "DT": {"num_features": 4025, "max_bins": 32, "max_depth": 15, "impurity": "gini"},
    "RF": {"num_features": 8000, "num_trees": 15, "max_depth": 15, "impurity": "gini"},
}
CLASSIFIERS = ["NB", "DT", "RF"]
FIT_THREADS = 8


@dataclass
class FeaturizedCorpus:
    """Fitted featuriser plus featurised rows: keys, split, label, fold, tf_idf."""

    featurizer: Featurizer
    table: DataFrame
    keys: list[str]
    work: str

    def scratch(self, name: str) -> str:
        """A new folder under this corpus's working folder."""
        return f"{self.work}/{name}/{uuid.uuid4().hex}"

    @property
    def num_labels(self) -> int:
        return len(self.featurizer.labels)

    def rows(self, split: str | None = None) -> DataFrame:
        rows = self.table
        if split is not None:
            rows = rows.where(F.col("split") == F.lit(split))
        return rows

    def texts(self) -> DataFrame:
        """The labelled rows that were featurised, with their text."""
        return self.table.sparkSession.read.parquet(f"{self.work}/labelled")

    def entries(self, rows: DataFrame) -> DataFrame:
        """Non-zero (feature, value) entries of the given rows, with keys, label, fold."""
        extra = [c for c in ["split", "label", "fold"] if c in rows.columns]
        return sparse_entries(rows, "tf_idf", [*self.keys, *extra])


def featurize(spark: SparkSession, labelled: DataFrame, keys: list[str], work: str,
              featurizer: Featurizer | None = None, fold_key: str = "doc_id",
              num_folds: int = NUM_FOLDS, seed: int = SEED) -> FeaturizedCorpus:
    """Fit (or reuse) the featuriser, featurise all rows, write them under ``work``.

    The labelled rows are written first, so that whatever made them runs once."""
    labelled = written(labelled, f"{work}/labelled")
    if featurizer is None:
        featurizer = fit_featurizer(labelled)
        featurizer.save(f"{work}/featurizer")
    rows = featurizer.transform(labelled, keep=list(dict.fromkeys([*keys, "class", "split"])))
    rows = assign_folds(rows, fold_key, num_folds, seed)
    rows.write.mode("overwrite").parquet(f"{work}/featurized")
    table = spark.read.parquet(f"{work}/featurized")
    return FeaturizedCorpus(featurizer, table, keys, work)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it as read back: later plans start from the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- selection and NB


@dataclass
class TrainingStats:
    """Contingency cells, class sizes, ranks and ranges for one or more training sets."""

    cells: DataFrame
    sizes: DataFrame
    ranks: DataFrame
    ranges: DataFrame


def training_stats(corpus: FeaturizedCorpus, rows: DataFrame, max_k: int,
                   by_fold: bool = False, num_folds: int = NUM_FOLDS,
                   fold_col: str = "fold") -> TrainingStats:
    """Statistics of the training set (set 0), or of every leave-one-fold-out set."""
    entries = corpus.entries(rows)
    if by_fold:
        cells, sizes = training_set_counts(entries, rows, fold_col, num_folds)
    else:
        cells, sizes = training_set_counts(entries, rows)
    return ranked_stats(written(cells, corpus.scratch("cells")), written(sizes, corpus.scratch("sizes")),
                        max_k, corpus.scratch("stats"))


def ranked_stats(cells: DataFrame, sizes: DataFrame, max_k: int, work: str) -> TrainingStats:
    """Ranks and ranges of the features of each training set, from its stored counts."""
    sets = sizes.select(SET).distinct()
    ranks = written(ranked_features(chi2_scores(cells, sizes), sets, max_k), f"{work}/ranks")
    return TrainingStats(cells, sizes, ranks, written(feature_ranges(cells, sizes), f"{work}/ranges"))


@dataclass
class NaiveBayesUnit:
    """Chi-square top-k, min-max scaling and Naive Bayes, fitted together."""

    log_prob: DataFrame   # label, feature, log_prob (feature -1: prior)
    selected: DataFrame   # rank, feature, min, max
    num_features: int
    smoothing: float
    num_labels: int

    def _tables(self) -> tuple[DataFrame, DataFrame]:
        lp = self.log_prob.select(F.lit(0).alias(SET), F.lit(self.num_features).alias("num_features"),
                                  F.lit(self.smoothing).alias("smoothing"), "label", "feature", "log_prob")
        sel = self.selected.select(F.lit(0).alias(SET), "rank", "feature", "min", "max")
        return lp, sel

    def predict(self, corpus: FeaturizedCorpus, rows: DataFrame) -> DataFrame:
        """keys, label and prediction for each of ``rows``."""
        terms, consts = nb.scoring_tables(*self._tables(), self.num_labels)
        return nb.score_rows(rows.withColumn(SET, F.lit(0)), "tf_idf", [*corpus.keys, "label"],
                             written(terms, corpus.scratch("terms")), consts, self.num_labels).select(
            *corpus.keys, "label", "prediction")

    def save(self, path: str) -> None:
        self.log_prob.write.mode("overwrite").parquet(f"{path}/log_prob")
        self.selected.write.mode("overwrite").parquet(f"{path}/selected")
        spark = self.log_prob.sparkSession
        params = spark.createDataFrame(
            [(self.num_features, float(self.smoothing), self.num_labels)],
            "num_features int, smoothing double, num_labels int")
        params.coalesce(1).write.mode("overwrite").parquet(f"{path}/params")

    @staticmethod
    def load_fold(spark: SparkSession, out_dir: str, fold: int) -> "NaiveBayesUnit":
        """Load fold ``fold`` of units saved together by ``save_fold_units``."""
        params = spark.read.parquet(f"{out_dir}/params/fold={fold}").first()
        if params is None:
            raise FileNotFoundError(f"no Naive Bayes unit for fold {fold} under {out_dir}")
        return NaiveBayesUnit(spark.read.parquet(f"{out_dir}/log_prob/fold={fold}"),
                              spark.read.parquet(f"{out_dir}/selected/fold={fold}"),
                              int(params["num_features"]), float(params["smoothing"]),
                              int(params["num_labels"]))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesUnit":
        params = spark.read.parquet(f"{path}/params").first()
        if params is None:
            raise FileNotFoundError(f"no Naive Bayes unit at {path}")
        return NaiveBayesUnit(spark.read.parquet(f"{path}/log_prob"),
                              spark.read.parquet(f"{path}/selected"),
                              int(params["num_features"]), float(params["smoothing"]),
                              int(params["num_labels"]))


def save_fold_units(log_prob: DataFrame, selected: DataFrame, num_features: int, smoothing: float,
                    num_labels: int, fold_ids: list[int], out_dir: str) -> None:
    """Save the Naive Bayes units of all folds (tables keyed by set_id = fold), one
    partitioned write per table, so fold i lives under ``<table>/fold=<i>``."""
    log_prob.withColumnRenamed(SET, "fold").write.mode("overwrite").partitionBy("fold").parquet(
        f"{out_dir}/log_prob")
    selected.withColumnRenamed(SET, "fold").write.mode("overwrite").partitionBy("fold").parquet(
        f"{out_dir}/selected")
    spark = log_prob.sparkSession
    params = spark.createDataFrame(
        [(int(f), num_features, float(smoothing), num_labels) for f in fold_ids],
        "fold int, num_features int, smoothing double, num_labels int")
    params.write.mode("overwrite").partitionBy("fold").parquet(f"{out_dir}/params")


def fit_naive_bayes(corpus: FeaturizedCorpus, training: DataFrame, num_features: int,
                    smoothing: float, stats: TrainingStats | None = None) -> NaiveBayesUnit:
    """Fit one Naive Bayes unit on ``training`` rows."""
    stats = stats or training_stats(corpus, training, num_features)
    log_prob, selected = nb.fit_tables(stats.cells, stats.sizes, stats.ranks, stats.ranges,
                                       [num_features], [smoothing])
    log_prob = log_prob.where(F.col(SET) == 0).select("label", "feature", "log_prob")
    selected = (selected.where((F.col(SET) == 0) & (F.col("rank") <= num_features))
                .select("rank", "feature", "min", "max"))
    return NaiveBayesUnit(written(log_prob, corpus.scratch("log_prob")), written(selected, corpus.scratch("selected")),
                          num_features, smoothing, corpus.num_labels)


# ---------------------------------------------------------------- tree units


def fit_tree(corpus: FeaturizedCorpus, training: DataFrame, kind: str, num_features: int,
             max_depth: int, max_bins: int = 32, num_trees: int = 15, impurity: str = "gini",
             stats: TrainingStats | None = None, set_id: int = 0) -> SparseForest:
    """Fit a decision tree or random forest on the selected features of ``training`` rows.

    Scaling a feature doesn't change which rows a threshold parts, so trees take the tf-idf
    weights as they are."""
    if kind not in ("DT", "RF"):
        raise ValueError(f"unknown tree kind {kind}")
    stats = stats or training_stats(corpus, training, num_features)
    selected = stats.ranks.where((F.col(SET) == set_id) & (F.col("rank") <= num_features)).select("feature")
    values = stats.cells.where(F.col(SET) == set_id).join(selected, "feature", "left_semi").select("feature", "value", "n")
    return grow(training, corpus.keys, values, corpus.num_labels, corpus.scratch("trees"), max_depth, max_bins,
                1 if kind == "DT" else num_trees, impurity)


def fit_fold_trees(corpus: FeaturizedCorpus, rows: DataFrame, classifier: str, stats: TrainingStats,
                   fold_ids: list[int]) -> dict[int, SparseForest]:
    """The preset tree or forest of each fold, fitted on the ``rows`` outside it. They are the ones that
    ``fit_preset`` fits one by one, but grow together; ``stats`` are those of the folds."""
    preset = PRESETS[classifier]
    selected = stats.ranks.where(F.col("rank") <= preset["num_features"]).select(SET, "feature", "rank")
    values = written(stats.cells.join(selected, [SET, "feature"]).groupBy(SET, "rank", "feature", "value").agg(F.sum("n").alias("n"))
                     .withColumns({"min": F.lit(0.0), "max": F.lit(1.0)}), corpus.scratch("values"))
    plans = [Plan(fold, preset["num_features"], preset["max_depth"], preset.get("max_bins", 32), preset.get("num_trees", 1)) for fold in fold_ids]
    grown = grow_forests(rows, corpus.keys, values, plans, corpus.num_labels, corpus.scratch("trees"), preset["impurity"], "fold")
    return {fold: forest.forest() for fold, forest in zip(fold_ids, grown)}


def predict_tree(model: SparseForest, corpus: FeaturizedCorpus, rows: DataFrame) -> DataFrame:
    return model.predict(rows, [*corpus.keys, "label"])


def fit_preset(corpus: FeaturizedCorpus, training: DataFrame, classifier: str,
               stats: TrainingStats | None = None, set_id: int = 0):
    preset = PRESETS[classifier]
    if classifier == "NB":
        return fit_naive_bayes(corpus, training, preset["num_features"], preset["smoothing"], stats)
    return fit_tree(corpus, training, classifier, preset["num_features"], preset["max_depth"],
                    preset.get("max_bins", 32), preset.get("num_trees", 15), preset["impurity"],
                    stats, set_id)


def predict_unit(unit, corpus: FeaturizedCorpus, rows: DataFrame) -> DataFrame:
    if isinstance(unit, NaiveBayesUnit):
        return unit.predict(corpus, rows)
    return predict_tree(unit, corpus, rows)


def save_unit(unit: NaiveBayesUnit | SparseForest, path: str) -> None:
    unit.save(path)


def load_unit(spark: SparkSession, classifier: str, path: str):
    if classifier == "NB":
        return NaiveBayesUnit.load(spark, path)
    return SparseForest.load(spark, path)


# ---------------------------------------------------------------- cross-validation

NB_GRID = {"smoothing": [1.0, 0.5, 1.5], "num_features": [50, 4025, 8000]}
DT_GRID = {"max_depth": [5, 10, 15], "max_bins": [32, 16, 64], "num_features": [50, 4025, 8000]}
RF_GRID = {"max_depth": [5, 10, 15], "num_trees": [5, 10, 15], "impurity": ["entropy", "gini"],
           "num_features": [50, 4025, 8000]}


def grid_points(grid: dict[str, list]) -> list[dict]:
    """Cartesian product in the listed nesting order, first key outermost."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def nb_cv_predictions(corpus: FeaturizedCorpus, rows: DataFrame, ks: list[int], smoothings: list[float],
                      num_folds: int, fold_col: str = "fold", stats: TrainingStats | None = None) -> DataFrame:
    """Every row of ``rows`` predicted by every (k, smoothing) model fitted without its
    fold: keys, label, fold, num_features, smoothing, prediction, log_loss.

    Selection, scaling and Naive Bayes are refitted per fold, all in one aggregation, unless
    the folds' ``stats`` are given.
    """
    stats = stats or training_stats(corpus, rows, max(ks), by_fold=True, num_folds=num_folds, fold_col=fold_col)
    model = nb.fit(stats.cells, stats.sizes, stats.ranks, stats.ranges, ks)
    terms, consts = nb.scoring_tables_from_fit(model, smoothings, corpus.num_labels)
    preds = nb.score_rows(rows.withColumn(SET, F.col(fold_col)), "tf_idf", [*corpus.keys, "label"],
                          written(terms, corpus.scratch("terms")), consts, corpus.num_labels, label="label")
    return written(preds.select(*corpus.keys, "label", F.col(SET).cast("int").alias("fold"),
                                "num_features", "smoothing", "prediction", "log_loss"), corpus.scratch("cv_predictions"))


def fold_accuracy(predictions: DataFrame, params: list[str]) -> DataFrame:
    """(params, fold, n_validation, accuracy) from per-row predictions."""
    hit = (F.col("prediction") == F.col("label")).cast("int")
    return predictions.groupBy(*params, "fold").agg(
        F.count(F.lit(1)).alias("n_validation"), (F.sum(hit) / F.count(F.lit(1))).alias("accuracy"))


def tree_cv_scores(corpus: FeaturizedCorpus, rows: DataFrame, kind: str, grid: dict[str, list],
                   num_folds: int, fold_col: str = "fold") -> DataFrame:
    """(param_id, fold, n_validation, accuracy) for every tree grid point and fold.

    Selection and scaling are fitted for all folds at once. The trees of all folds and grid
    points grow together from one cached projection of the rows. Points that differ in depth or
    in the number of trees alone share a fit: a smaller forest is the upper part of the first
    trees of a larger one.
    """
    spark = rows.sparkSession
    points = grid_points(grid)
    stats = training_stats(corpus, rows, max(grid["num_features"]), by_fold=True,
                           num_folds=num_folds, fold_col=fold_col)
    values = (stats.cells.select(SET, "feature", "value", "n").groupBy(SET, "feature", "value").agg(F.sum("n").alias("n"))
              .join(stats.ranks.select(SET, "feature", "rank"), [SET, "feature"]).join(stats.ranges, [SET, "feature"]))
    table = rows.select(*corpus.keys, "label", F.col(fold_col).cast("int").alias("fold"), "tf_idf").persist()
    try:
        values = written(values, corpus.scratch("values"))
        fold_rows = {r["fold"]: r["count"] for r in table.groupBy("fold").count().collect()}
        shared: dict[tuple, list[int]] = defaultdict(list)
        for pid, point in enumerate(points):
            shared[(point.get("impurity", "gini"), point["num_features"], point.get("max_bins", 32))].append(pid)

        def score(task: tuple) -> list[tuple]:
            fold, pids, grown = task
            depths, sizes = ([points[p].get(name, 1) for p in pids] for name in ("max_depth", "num_trees"))
            correct = correct_rows(grown, table.where(F.col("fold") == fold), depths, sizes)
            return [(pid, int(fold), fold_rows[fold], correct[depth, size] / fold_rows[fold]) for pid, depth, size in zip(pids, depths, sizes)]

        def search(impurity: str) -> list[tuple]:
            fits = [(fold, key, pids) for fold in sorted(fold_rows) for key, pids in shared.items() if key[0] == impurity]
            plans = [Plan(fold, k, max(points[p]["max_depth"] for p in pids), bins, max(points[p].get("num_trees", 1) for p in pids))
                     for fold, (_, k, bins), pids in fits]
            forests = grow_forests(table, corpus.keys, values, plans, corpus.num_labels, corpus.scratch("trees"), impurity, "fold")
            with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
                return [row for found in pool.map(score, [(fold, pids, grown) for (fold, _, pids), grown in zip(fits, forests)]) for row in found]

        impurities = list(dict.fromkeys(key[0] for key in shared))
        with ThreadPoolExecutor(max_workers=len(impurities)) as pool:
            results = [row for found in pool.map(search, impurities) for row in found]
    finally:
        table.unpersist()
    return spark.createDataFrame(results, "param_id int, fold int, n_validation long, accuracy double")
