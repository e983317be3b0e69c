"""Jobs over the labelled article export: merging revisions, the labelled table, text
transforms, featurisation, chi-square selection, the three classifier units, hold-out
scoring, cross-validated search and model persistence.

Each job takes a session and the folder holding the tables and returns a DataFrame.
Fitted models, featurised tables and predictions go under the session's shared
checkpoint folder (see ``textclf.session.work_dir``).
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textclf.operators import features, folds, naive_bayes, scaling, selection, text_ops
from textclf.operators.selection import SET
from textclf.operators.trees import gini_stump
from textclf.plans import modeling as m
from textclf.session import work_dir
from textclf.sources import articles as asrc
from textclf.sources import word_lists as wsrc
from textclf.sources.predictions import read_holdout_csv, write_fold_csv, write_holdout_csv
from textclf.sources.tables import path_exists

KEYS = ["doc_id", "class"]
SELECTION_SIZES = [50, 4025, 8000]


# ---------------------------------------------------------------- tables and text


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asrc.read_articles(spark, f"{tables_dir}/articles.parquet")


def _word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/word_lists.parquet")


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows (doc_id, class, split, text) of the current articles."""
    return asrc.labelled_rows(asrc.latest_revisions(_articles(spark, tables_dir)))


def articles_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export into the current-articles table (one row per doc_id)."""
    source = f"{tables_dir}/articles.parquet"
    table_dir = work_dir(spark, "current_articles", hashlib.sha1(source.encode()).hexdigest()[:16])
    return asrc.merge_into_table(spark, _articles(spark, tables_dir), table_dir)


def labelled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current article and category, with its text."""
    return labelled(spark, tables_dir).select("doc_id", "class", "split", "text")


def word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word and punctuation entries, one per non-empty line."""
    return wsrc.word_list_entries(_word_lists(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case single-whitespace tokens of each labelled row."""
    return text_ops.tokenize(labelled(spark, tables_dir), KEYS)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without the engine's default English stop words."""
    return text_ops.remove_default_stopwords(tokenize(spark, tables_dir), KEYS)


def blank_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled text with listed punctuation replaced by spaces."""
    chars = wsrc.punctuation_characters(_word_lists(spark, tables_dir))
    return text_ops.blank_punctuation(labelled(spark, tables_dir), KEYS, chars)


def custom_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without those exactly equal to a supplied stop word."""
    words = wsrc.collect_entries(_word_lists(spark, tables_dir), wsrc.STOPWORDS)
    return text_ops.remove_listed_words(tokenize(spark, tables_dir), KEYS, words)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased, punctuation-blanked, stop-word-free text joined by single spaces."""
    lists = _word_lists(spark, tables_dir)
    chars = wsrc.punctuation_characters(lists)
    words = wsrc.collect_entries(lists, wsrc.STOPWORDS)
    return text_ops.clean_text(labelled(spark, tables_dir), KEYS, chars, words)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class with its label (most rows first) and row count."""
    return features.label_index_table(labelled(spark, tables_dir)).select("class", "label", "rows")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts of the stop-word-filtered tokens (non-zero buckets)."""
    return features.hashed_counts(remove_stopwords(spark, tables_dir), KEYS)


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold of each labelled row from the seeded hash of its doc_id."""
    return folds.assign_folds(labelled(spark, tables_dir).select(*KEYS)).select(*KEYS, "fold")


def kfold_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation sizes of every fold of the training rows."""
    training = labelled(spark, tables_dir).where(F.col("split") == "training")
    return folds.fold_sizes(folds.assign_folds(training), "fold", folds.NUM_FOLDS)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings scaled per position by min and max of the training vectors."""
    emb = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return scaling.minmax_scale_positions(emb, "vec_id", "embedding", (F.col("vec_id") % 5) != 0)


# ---------------------------------------------------------------- featurisation


def featurized_corpus(spark: SparkSession, tables_dir: str, work: str | None = None) -> m.FeaturizedCorpus:
    """Featurise the labelled articles (label index on all rows, IDF on training rows)."""
    work = work or work_dir(spark, "articles", fresh=True)
    return m.featurize(spark, labelled(spark, tables_dir), KEYS, work)


def _long(corpus: m.FeaturizedCorpus, rows: DataFrame | None = None) -> DataFrame:
    rows = corpus.table if rows is None else rows
    return corpus.entries(rows).select(*corpus.keys, "split", "label",
                                       "feature", F.col("value").alias("tf_idf"))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero tf * idf weights of every labelled row, IDF fitted on training rows."""
    corpus = featurized_corpus(spark, tables_dir)
    return _long(corpus).select(*KEYS, "split", "feature", "tf_idf")


def featurize_labelled(spark: SparkSession, rows: DataFrame, work: str,
                       reuse: bool = False) -> m.FeaturizedCorpus:
    """Fit the label index on all rows and the IDF on training rows, save the
    featuriser and write the featurised table under ``work``. With ``reuse`` a
    featuriser already saved there is loaded and reapplied instead of refitted."""
    saved = f"{work}/featurizer"
    featurizer = None
    if reuse and path_exists(spark, f"{saved}/metadata"):
        featurizer = features.Featurizer.load(saved)
    return m.featurize(spark, rows, KEYS, work, featurizer=featurizer)


def featurize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole featurisation job: (doc_id, class, split, label, feature, tf_idf) rows."""
    corpus = featurize_labelled(spark, labelled(spark, tables_dir), work_dir(spark, "featurize", fresh=True))
    return _long(corpus).select(*KEYS, "split", "label", "feature", "tf_idf")


def project_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns training needs, held cached while a search fits, then released.

    The projection drops text, tokens and raw counts; the cache lives only for the
    duration of the fit and is released even when the fit fails.
    """
    work = work_dir(spark, "project_cache", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, work)
    projected = corpus.table.select(*KEYS, "split", "label", "fold", "tf_idf").persist()
    try:
        m.nb_cv_predictions(corpus, projected.where(F.col("split") == "training"),
                            [m.PRESETS["NB"]["num_features"]], [m.PRESETS["NB"]["smoothing"]],
                            folds.NUM_FOLDS).write.mode("overwrite").parquet(f"{work}/fold_predictions")
        out = _long(corpus, projected).select(*KEYS, "label", "feature", "tf_idf")
        out.write.mode("overwrite").parquet(f"{work}/projected")
    finally:
        projected.unpersist()
    return spark.read.parquet(f"{work}/projected")


# ---------------------------------------------------------------- selection


def _training_stats(corpus: m.FeaturizedCorpus, max_k: int = 8000) -> m.TrainingStats:
    return m.training_stats(corpus, corpus.rows("training"), max_k)


def chi2_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson chi-square of every feature present in training rows against the label."""
    corpus = featurized_corpus(spark, tables_dir)
    stats = _training_stats(corpus)
    scores = selection.chi2_scores(stats.cells, stats.sizes).select("feature", "chi2", "dof", "p_value")
    return m.written(scores, corpus.scratch("chi2_scores"))


def chi2_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k features by chi-square p-value for k of 50, 4025 and 8000."""
    corpus = featurized_corpus(spark, tables_dir)
    stats = _training_stats(corpus, max(SELECTION_SIZES))
    ks = F.array(*[F.lit(k) for k in SELECTION_SIZES])
    chosen = (stats.ranks.select("*", F.explode(F.filter(ks, lambda k: F.col("rank") <= k)).alias("k"))
              .select(F.col("k").cast("int"), "rank", "feature", "chi2", "p_value"))
    return m.written(chosen, corpus.scratch("chi2_select"))


def dt_stump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-one Gini tree on presence of the top fifty chi-square features."""
    corpus = featurized_corpus(spark, tables_dir)
    stats = _training_stats(corpus, 50)
    candidates = stats.ranks.where(F.col("rank") <= 50).select("feature")
    stump = gini_stump(stats.cells, stats.sizes, candidates)
    return m.written(stump, corpus.scratch("dt_stump"))


# ---------------------------------------------------------------- units


def nb_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes (8000 features, smoothing 0.5) log-probabilities and priors."""
    corpus = featurized_corpus(spark, tables_dir)
    unit = m.fit_preset(corpus, corpus.rows("training"), "NB")
    log_prob = unit.log_prob.select("label", "feature", "log_prob")
    return m.written(log_prob, corpus.scratch("nb_model"))


def nb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes predictions for every test row."""
    corpus = featurized_corpus(spark, tables_dir)
    unit = m.fit_preset(corpus, corpus.rows("training"), "NB")
    preds = unit.predict(corpus, corpus.rows("test"))
    return m.written(preds, corpus.scratch("nb_predict"))


def _tree_predict(spark: SparkSession, tables_dir: str, classifier: str) -> DataFrame:
    corpus = featurized_corpus(spark, tables_dir)
    unit = m.fit_preset(corpus, corpus.rows("training"), classifier)
    return m.predict_tree(unit, corpus, corpus.rows("test"))


def dt_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree unit (4025 features, 32 bins, depth 15) predictions for test rows."""
    return _tree_predict(spark, tables_dir, "DT")


def rf_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest unit (8000 features, 15 trees, depth 15) predictions for test rows."""
    return _tree_predict(spark, tables_dir, "RF")


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each classifier unit on training rows and save it; return the fitted
    selection and scaling: (classifier, rank, feature, min, max)."""
    corpus = featurized_corpus(spark, tables_dir)
    training = corpus.rows("training")
    stats = _training_stats(corpus, 8000)
    out = work_dir(spark, "train_classifier", fresh=True)

    def fit_and_save(classifier: str) -> None:
        m.save_unit(m.fit_preset(corpus, training, classifier, stats), f"{out}/{classifier}")

    with ThreadPoolExecutor(max_workers=len(m.CLASSIFIERS)) as pool:
        list(pool.map(fit_and_save, m.CLASSIFIERS))
    parts = [stats.ranks.where((F.col(SET) == 0) & (F.col("rank") <= m.PRESETS[c]["num_features"]))
             .select(F.lit(c).alias("classifier"), "rank", "feature") for c in m.CLASSIFIERS]
    ranges = stats.ranges.where(F.col(SET) == 0).select("feature", "min", "max")
    selected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    fitted = (selected.join(ranges, "feature", "left")
              .select("classifier", "rank", "feature",
                      F.coalesce(F.col("min"), F.lit(0.0)).alias("min"),
                      F.coalesce(F.col("max"), F.lit(0.0)).alias("max")))
    return m.written(fitted, corpus.scratch("train_classifier"))


def _accuracy_row(preds: DataFrame, classifier: str) -> DataFrame:
    hit = (F.col("prediction") == F.col("label")).cast("int")
    return preds.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct")) \
        .select(F.lit(classifier).alias("classifier"), "n_test", "correct",
                F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n_test").cast("double")),
                           F.lit(0.0)).alias("accuracy"))


def holdout_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the Naive Bayes preset on the hold-out test rows."""
    corpus = featurized_corpus(spark, tables_dir)
    unit = m.fit_preset(corpus, corpus.rows("training"), "NB")
    score = _accuracy_row(unit.predict(corpus, corpus.rows("test")), "NB")
    return m.written(score, corpus.scratch("holdout_score"))


def evaluate_holdout(corpus: m.FeaturizedCorpus, out_dir: str, mode: str = "overwrite",
                     fit: bool = True) -> DataFrame:
    """Fit (or load) each preset unit on training rows, score the test rows, write the
    predictions (class, label, prediction) per classifier, and return accuracies."""
    spark = corpus.table.sparkSession
    training, test = corpus.rows("training"), corpus.rows("test")
    stats = _training_stats(corpus, 8000) if fit else None

    def unit_for(classifier: str):
        path = f"{out_dir}/models/{classifier}"
        if not fit:
            return classifier, m.load_unit(spark, classifier, path)
        unit = m.fit_preset(corpus, training, classifier, stats)
        m.save_unit(unit, path)
        return classifier, unit

    with ThreadPoolExecutor(max_workers=len(m.CLASSIFIERS)) as pool:
        units = dict(pool.map(unit_for, m.CLASSIFIERS))
    parts = [m.predict_unit(units[c], corpus, test).withColumn("classifier", F.lit(c)) for c in m.CLASSIFIERS]
    all_preds = parts[0].unionByName(parts[1]).unionByName(parts[2])
    with_class = all_preds.join(test.select(*dict.fromkeys([*corpus.keys, "class"])), corpus.keys)
    write_holdout_csv(with_class, f"{out_dir}/holdout_predictions", mode)
    written = read_holdout_csv(spark, f"{out_dir}/holdout_predictions")
    hit = (F.col("prediction") == F.col("label")).cast("int")
    return (written.groupBy("classifier")
            .agg(F.count(F.lit(1)).alias("n_test"), F.sum(hit).cast("bigint").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n_test")))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hold-out job for NB, DT and RF presets."""
    corpus = featurized_corpus(spark, tables_dir)
    out = work_dir(spark, "holdout_evaluation", fresh=True)
    return evaluate_holdout(corpus, out).select("classifier", "n_test", "correct", "accuracy")


# ---------------------------------------------------------------- persistence


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two outputs hold the same rows (as multisets); each side is computed once."""
    a, b = a.persist(), b.persist()
    try:
        return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    finally:
        a.unpersist()
        b.unpersist()


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save featuriser, tuned NB unit and ten fold NB units with overwrite, reload
    them and check that they give the same outputs."""
    out = work_dir(spark, "model_roundtrip", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    rows = []
    corpus.featurizer.save(f"{out}/featurizer")
    reloaded = features.Featurizer.load(f"{out}/featurizer")
    source = labelled(spark, tables_dir)
    before = corpus.featurizer.transform(source).select(*KEYS, "label", F.unwrap_udt("tf_idf").alias("v"))
    after = reloaded.transform(source).select(*KEYS, "label", F.unwrap_udt("tf_idf").alias("v"))
    rows.append(("featurizer", None, before.count(), _same(before, after)))

    training, test = corpus.rows("training"), corpus.rows("test")
    unit = m.fit_preset(corpus, training, "NB")
    unit.save(f"{out}/model")
    again = m.NaiveBayesUnit.load(spark, f"{out}/model")
    p1, p2 = unit.predict(corpus, test), again.predict(corpus, test)
    rows.append(("model", None, p1.count(), _same(p1, p2)))

    fold_models = cross_validate_presets(corpus, ["NB"], f"{out}/fold_models")["NB"]
    loaded = {fold: m.NaiveBayesUnit.load_fold(spark, f"{out}/fold_models/NB", fold) for fold in fold_models}
    checks = (_fold_predictions(corpus, fold_models).alias("a")
              .join(_fold_predictions(corpus, loaded).alias("b"), [*KEYS, SET], "full_outer")
              .groupBy(SET).agg(F.count(F.lit(1)).alias("rows_checked"),
                                F.bool_and(F.col("a.prediction").eqNullSafe(F.col("b.prediction"))).alias("same")))
    for check in checks.orderBy(SET).collect():
        rows.append(("fold_model", int(check[SET]), int(check["rows_checked"]), bool(check["same"])))
    schema = "artefact string, fold int, rows_checked bigint, same boolean"
    return spark.createDataFrame(rows, schema)


def _fold_predictions(corpus: m.FeaturizedCorpus, units: dict) -> DataFrame:
    """Every row scored by the unit of its own fold, all folds in one pass."""
    log_prob = selected = None
    for fold, unit in units.items():
        lp = unit.log_prob.select(F.lit(int(fold)).alias(SET), F.lit(unit.num_features).alias("num_features"),
                                  F.lit(unit.smoothing).alias("smoothing"), "label", "feature", "log_prob")
        sel = unit.selected.select(F.lit(int(fold)).alias(SET), "rank", "feature", "min", "max")
        log_prob = lp if log_prob is None else log_prob.unionByName(lp)
        selected = sel if selected is None else selected.unionByName(sel)
    rows = corpus.table.where(F.col("fold").isin(*[int(f) for f in units]))
    terms, consts = naive_bayes.scoring_tables(log_prob, selected, corpus.num_labels)
    return naive_bayes.score_rows(rows.withColumn(SET, F.col("fold")), "tf_idf", corpus.keys,
                                  m.written(terms, corpus.scratch("terms")), consts, corpus.num_labels)


def fit_or_load_unit(corpus: m.FeaturizedCorpus, classifier: str, path: str, fit: bool):
    """Fit the preset unit on training rows and save it, or load the saved unit.
    Loading with nothing saved raises instead of refitting."""
    spark = corpus.table.sparkSession
    if fit:
        unit = m.fit_preset(corpus, corpus.rows("training"), classifier)
        m.save_unit(unit, path)
        return unit
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved {classifier} unit at {path}")
    return m.load_unit(spark, classifier, path)


def model_fit_or_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a freshly fitted NB unit and of the same unit loaded back."""
    out = work_dir(spark, "model_fit_or_load", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    test = corpus.rows("test")
    fitted = fit_or_load_unit(corpus, "NB", f"{out}/NB", fit=True).predict(corpus, test)
    loaded = fit_or_load_unit(corpus, "NB", f"{out}/NB", fit=False).predict(corpus, test)
    return (fitted.withColumnRenamed("prediction", "prediction_fit")
            .join(loaded.select(*KEYS, F.col("prediction").alias("prediction_loaded")), KEYS)
            .select(*KEYS, "label", "prediction_fit", "prediction_loaded"))


# ---------------------------------------------------------------- search


def _nb_grid() -> list[dict]:
    return m.grid_points(m.NB_GRID)


def nb_fold_scores(corpus: m.FeaturizedCorpus, rows: DataFrame, num_folds: int = folds.NUM_FOLDS) -> DataFrame:
    """(param_id, smoothing, num_features, fold, n_validation, accuracy) for the NB grid."""
    spark = rows.sparkSession
    preds = m.nb_cv_predictions(corpus, rows, m.NB_GRID["num_features"], m.NB_GRID["smoothing"], num_folds)
    points = spark.createDataFrame(
        [(i, float(p["smoothing"]), int(p["num_features"])) for i, p in enumerate(_nb_grid())],
        "param_id int, smoothing double, num_features int")
    scores = m.fold_accuracy(preds, ["num_features", "smoothing"])
    return (scores.join(F.broadcast(points), ["num_features", "smoothing"])
            .select("param_id", "smoothing", "num_features", F.col("fold").cast("int"),
                    F.col("n_validation").cast("bigint"), "accuracy"))


def mean_scores(fold_scores: DataFrame, params: list[str], num_folds: int) -> DataFrame:
    """Mean accuracy per grid point: the sum of fold accuracies over k folds."""
    return fold_scores.groupBy("param_id", *params).agg(
        (F.sum("accuracy") / F.lit(float(num_folds))).alias("mean_accuracy"))


def with_best(means: DataFrame) -> DataFrame:
    """Flag the greatest mean (rounded to 12 decimals), ties to the smallest param_id."""
    order = Window.orderBy(F.round("mean_accuracy", 12).desc(), F.col("param_id").asc())
    return means.withColumn("best", F.row_number().over(order) == 1)


def cv_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NB grid point scored on every fold of the training rows."""
    corpus = featurized_corpus(spark, tables_dir)
    return nb_fold_scores(corpus, corpus.rows("training"))


def cv_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of each NB grid point's fold accuracies."""
    scores = cv_fold_scores(spark, tables_dir)
    return mean_scores(scores, ["smoothing", "num_features"], folds.NUM_FOLDS).select(
        "param_id", "smoothing", "num_features", "mean_accuracy")


def _tune_nb(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    training = corpus.rows("training")
    scores = nb_fold_scores(corpus, training)
    means = m.written(with_best(mean_scores(scores, ["smoothing", "num_features"], folds.NUM_FOLDS)), corpus.scratch("means"))
    best = means.where("best").first()
    unit = m.fit_naive_bayes(corpus, training, int(best["num_features"]), float(best["smoothing"]))
    unit.save(f"{out}/tuned_model")
    return means


def cv_best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NB grid point with the best mean accuracy, refitted and saved."""
    means = _tune_nb(spark, tables_dir, work_dir(spark, "cv_best_params", fresh=True))
    return means.where("best").select("param_id", "smoothing", "num_features", "mean_accuracy")


def tune_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole NB search: 9 points x 10 folds, best refitted on all training rows."""
    means = _tune_nb(spark, tables_dir, work_dir(spark, "tune_nb", fresh=True))
    return means.select("param_id", "smoothing", "num_features", "mean_accuracy", "best")


def _tune_trees(spark: SparkSession, tables_dir: str, kind: str, grid: dict, num_folds: int,
                name: str) -> DataFrame:
    out = work_dir(spark, name, fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    training = corpus.rows("training")
    if num_folds != folds.NUM_FOLDS:
        training = folds.assign_folds(training, "doc_id", num_folds)
    scores = m.tree_cv_scores(corpus, training, kind, grid, num_folds)
    points = m.grid_points(grid)
    names = list(grid)
    means = m.written(with_best(mean_scores(scores, [], num_folds)), corpus.scratch("means"))
    best = means.where("best").first()
    point = points[int(best["param_id"])]
    model = m.fit_tree(corpus, training, kind, point["num_features"], point["max_depth"],
                       point.get("max_bins", 32), point.get("num_trees", 15), point.get("impurity", "gini"))
    model.save(f"{out}/tuned_model")
    schema = T.StructType([T.StructField("param_id", T.IntegerType())] + [
        T.StructField(n, T.StringType() if n == "impurity" else T.IntegerType()) for n in names])
    table = spark.createDataFrame([(i, *[p[n] for n in names]) for i, p in enumerate(points)], schema)
    return table.join(means, "param_id").select("param_id", *names, "mean_accuracy", "best")


def tune_dt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole decision-tree search: 27 points x 10 folds, best refitted and saved."""
    return _tune_trees(spark, tables_dir, "DT", m.DT_GRID, folds.NUM_FOLDS, "tune_dt")


def tune_rf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole random-forest search: 54 points x 3 folds, best refitted and saved."""
    return _tune_trees(spark, tables_dir, "RF", m.RF_GRID, 3, "tune_rf")


def cross_validate_presets(corpus: m.FeaturizedCorpus, classifiers: list[str], out_dir: str,
                           num_folds: int = folds.NUM_FOLDS, stats: m.TrainingStats | None = None) -> dict:
    """Fit each classifier's preset unit on every fold's training part of all labelled
    rows and save every fold's model. Returns {classifier: {fold: unit}}.

    Selection statistics for all folds come from one aggregation; the units of all folds
    are fitted together and then stored per fold.
    """
    rows = corpus.table
    stats = stats or m.training_stats(corpus, rows, 8000, by_fold=True, num_folds=num_folds)
    fold_ids = sorted(r[0] for r in rows.select("fold").distinct().collect())
    result: dict = {classifier: {} for classifier in classifiers}
    if "NB" in classifiers:
        result["NB"] = nb_fold_units(corpus, stats, fold_ids, f"{out_dir}/NB", **m.PRESETS["NB"])

    trees = [c for c in classifiers if c != "NB"]
    with ThreadPoolExecutor(max_workers=m.FIT_THREADS) as pool:
        result |= zip(trees, pool.map(lambda c: m.fit_fold_trees(corpus, rows, c, stats, fold_ids), trees))
        list(pool.map(lambda task: m.save_unit(result[task[0]][task[1]], f"{out_dir}/{task[0]}/fold={task[1]}"),
                      [(c, fold) for c in trees for fold in fold_ids]))
    return result


def nb_fold_units(corpus: m.FeaturizedCorpus, stats: m.TrainingStats, fold_ids: list[int], out_dir: str,
                  num_features: int, smoothing: float) -> dict:
    """Fit the Naive Bayes units of all folds at once and save them with one partitioned
    write per table (``<table>/fold=<i>``)."""
    log_prob, selected = naive_bayes.fit_tables(stats.cells, stats.sizes, stats.ranks, stats.ranges,
                                                [num_features], [smoothing])
    log_prob = m.written(log_prob.select(SET, "label", "feature", "log_prob"), corpus.scratch("fold_log_prob"))
    selected = m.written(selected.where(F.col("rank") <= num_features).select(SET, "rank", "feature", "min", "max"),
                         corpus.scratch("fold_selected"))
    m.save_fold_units(log_prob, selected, num_features, smoothing, corpus.num_labels, fold_ids, out_dir)
    units = {}
    for fold in fold_ids:
        units[fold] = m.NaiveBayesUnit(
            log_prob.where(F.col(SET) == fold).drop(SET), selected.where(F.col(SET) == fold).drop(SET),
            num_features, smoothing, corpus.num_labels)
    return units


def out_of_fold(corpus: m.FeaturizedCorpus, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Every labelled row scored once per classifier by the fold model that did not
    train on it; predictions are written per classifier and fold with a header,
    apart from the hold-out predictions."""
    spark = corpus.table.sparkSession
    stats = m.training_stats(corpus, corpus.table, 8000, by_fold=True)
    models = cross_validate_presets(corpus, m.CLASSIFIERS, f"{out_dir}/fold_models", stats=stats)
    preset = m.PRESETS["NB"]
    nb_preds = (m.nb_cv_predictions(corpus, corpus.table, [preset["num_features"]], [preset["smoothing"]],
                                    folds.NUM_FOLDS, stats=stats)
                .select(F.lit("NB").alias("classifier"), "fold", *corpus.keys, "label", "prediction"))
    parts = [nb_preds]
    for classifier in ["DT", "RF"]:
        for fold, unit in models[classifier].items():
            validation = corpus.table.where(F.col("fold") == fold)
            preds = m.predict_unit(unit, corpus, validation)
            parts.append(preds.select(F.lit(classifier).alias("classifier"), F.lit(int(fold)).alias("fold"),
                                      *corpus.keys, "label", "prediction"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out.write.mode("overwrite").parquet(f"{out_dir}/oof")
    written = spark.read.parquet(f"{out_dir}/oof")
    write_fold_csv(written, f"{out_dir}/fold_predictions", mode)
    return written


def cv_best_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each classifier's preset cross-validated over ten folds of all labelled rows,
    every fold's model kept and saved."""
    out = work_dir(spark, "cv_best_preset", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    preds = out_of_fold(corpus, out)
    hit = (F.col("prediction") == F.col("label")).cast("int")
    return preds.groupBy("classifier", "fold").agg(
        F.count(F.lit(1)).alias("n_validation"), (F.sum(hit) / F.count(F.lit(1))).alias("accuracy"))


def oof_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold predictions of NB, DT and RF for every labelled row."""
    out = work_dir(spark, "oof_predictions", fresh=True)
    corpus = featurized_corpus(spark, tables_dir, f"{out}/featurize")
    return out_of_fold(corpus, out).select("classifier", "fold", *KEYS, "label", "prediction")
