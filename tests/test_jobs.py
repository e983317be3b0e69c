"""Whole jobs on the smallest tables: fold sharing, persistence, search bookkeeping."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textclf.plans import article_jobs, modeling


@pytest.fixture(scope="module")
def corpus(spark, tiny):
    work = tempfile.mkdtemp(prefix="featurized-")
    return article_jobs.featurize_labelled(spark, article_jobs.labelled(spark, tiny), work)


def test_shared_fold_fit_equals_direct_fit(spark, corpus):
    rows = corpus.rows("training")
    rows = rows.withColumn("fold", F.pmod(F.col("fold"), F.lit(3)))
    shared = modeling.nb_cv_predictions(corpus, rows, [50, 8000], [0.5], 3)
    got = {(r["doc_id"], r["class"], r["num_features"]): r["prediction"] for r in shared.collect()}
    for fold in range(3):
        training = rows.where(F.col("fold") != fold)
        validation = rows.where(F.col("fold") == fold)
        for k in [50, 8000]:
            unit = modeling.fit_naive_bayes(corpus, training, k, 0.5)
            for r in unit.predict(corpus, validation).collect():
                assert got[(r["doc_id"], r["class"], k)] == r["prediction"]


def test_featurizer_reuse_gives_same_table(spark, tiny):
    work = tempfile.mkdtemp(prefix="reuse-")
    rows = article_jobs.labelled(spark, tiny)
    first = article_jobs.featurize_labelled(spark, rows, work)
    before = first.entries(first.table).collect()
    again = article_jobs.featurize_labelled(spark, rows, work, reuse=True)
    assert sorted(map(tuple, again.entries(again.table).collect())) == sorted(map(tuple, before))


def test_loading_without_a_saved_unit_fails(spark, corpus):
    missing = os.path.join(tempfile.mkdtemp(prefix="none-"), "NB")
    with pytest.raises(FileNotFoundError):
        article_jobs.fit_or_load_unit(corpus, "NB", missing, fit=False)


def test_saved_unit_predicts_the_same(spark, corpus):
    path = os.path.join(tempfile.mkdtemp(prefix="unit-"), "NB")
    fitted = article_jobs.fit_or_load_unit(corpus, "NB", path, fit=True)
    loaded = article_jobs.fit_or_load_unit(corpus, "NB", path, fit=False)
    test = corpus.rows("test")
    assert sorted(map(tuple, fitted.predict(corpus, test).collect())) == \
        sorted(map(tuple, loaded.predict(corpus, test).collect()))


def test_search_bookkeeping(spark, tiny):
    scores = article_jobs.cv_fold_scores(spark, tiny)
    means = article_jobs.mean_scores(scores, ["smoothing", "num_features"], 10)
    flagged = article_jobs.with_best(means).collect()
    assert len(flagged) == 9 and sum(r["best"] for r in flagged) == 1
    by_point = {}
    for r in scores.collect():
        by_point.setdefault(r["param_id"], []).append(r["accuracy"])
    for r in flagged:
        assert r["mean_accuracy"] == pytest.approx(sum(by_point[r["param_id"]]) / 10)
    best = max(flagged, key=lambda r: (round(r["mean_accuracy"], 12), -r["param_id"]))
    assert best["best"]


def test_trees_of_all_folds_grow_together(corpus, monkeypatch):
    """One growth for each classifier gives the models that each fold's own rows give."""
    monkeypatch.setitem(modeling.PRESETS, "DT", modeling.PRESETS["DT"] | {"max_depth": 4})
    monkeypatch.setitem(modeling.PRESETS, "RF", modeling.PRESETS["RF"] | {"max_depth": 4, "num_trees": 3})
    grown, grow_forests = [], modeling.grow_forests
    monkeypatch.setattr(modeling, "grow_forests", lambda *a, **k: grown.append(1) or grow_forests(*a, **k))
    rows = corpus.table.withColumn("fold", F.pmod(F.col("fold"), F.lit(2)))
    halves = modeling.FeaturizedCorpus(corpus.featurizer, rows, corpus.keys, corpus.work)
    stats = modeling.training_stats(halves, rows, 8000, by_fold=True, num_folds=2)
    models = article_jobs.cross_validate_presets(halves, ["DT", "RF"], tempfile.mkdtemp(prefix="folds-"), 2, stats)
    assert len(grown) == 2
    for classifier in ("DT", "RF"):
        alone = modeling.fit_preset(halves, rows.where("fold <> 1"), classifier, stats, set_id=1)
        for name in ("splits", "leaves"):
            one, two = (getattr(x, name) for x in (alone, models[classifier][1]))
            order = list(one.columns)[:3]
            assert one.sort_values(order).reset_index(drop=True).equals(two.sort_values(order).reset_index(drop=True))
