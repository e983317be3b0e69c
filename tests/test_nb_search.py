"""Choice of settings by metrics with a direction, and models that keep their folds."""

import math

import pytest

from textclf.operators.folds import NUM_FOLDS
from textclf.plans import article_jobs, modeling, nb_search


def test_means_and_directions(spark):
    rows = [(0, 0, 0.0, 0.0, 0.5), (0, 0, 1.0, 1.0, 0.25), (0, 0, 1.0, 0.0, 0.0), (0, 1, 0.0, 0.0, 1.0),
            (1, 0, 0.0, 0.0, 0.9), (1, 0, 1.0, 1.0, 0.9), (1, 0, 1.0, 0.0, 0.4), (1, 1, 0.0, 0.0, 1.0),
            (2, 0, 0.0, 0.0, 0.9), (2, 0, 1.0, 1.0, 0.9), (2, 0, 1.0, 0.0, 0.4), (2, 1, 0.0, 0.0, 1.0)]
    table = spark.createDataFrame([(p, f, y, z, -math.log(max(q, 1e-15))) for p, f, y, z, q in rows],
                                  "param_id int, fold int, label double, prediction double, log_loss double")
    found = {(r["metric"], r["param_id"]): r for r in nb_search.with_winners(nb_search.metric_means(table, ["param_id"])).collect()}
    assert len(found) == 12
    assert found["log_loss", 0]["mean_value"] == pytest.approx(12.206073 / 2, abs=1e-6)
    assert found["accuracy", 0]["mean_value"] == pytest.approx((2 / 3 + 1) / 2)
    best = {metric: param for (metric, param), r in found.items() if r["best"]}
    assert best == {"accuracy": 0, "f1_weighted": 0, "f1_macro": 0, "log_loss": 1}


def test_saved_winner_predicts_the_same(spark, tiny, tmp_path):
    corpus = article_jobs.featurized_corpus(spark, tiny, str(tmp_path / "corpus"))
    training = corpus.rows("training")
    stats = modeling.training_stats(corpus, training, 50, by_fold=True)
    scores = spark.createDataFrame([("accuracy", 0.5)], "metric string, mean_value double")
    model = nb_search.fit_winner(corpus, training, stats, scores, 50, 0.5, str(tmp_path / "model"))
    again = nb_search.SearchedModel.load(spark, str(tmp_path / "model"))
    assert sorted(again.folds) == sorted(model.folds) and len(again.folds) <= NUM_FOLDS
    assert again.scores.collect() == scores.collect()
    test = corpus.rows("test")
    assert sorted(again.predict(corpus, test).collect()) == sorted(model.predict(corpus, test).collect())
    fold = max(model.folds)
    held = training.where(f"fold = {fold}")
    together = modeling.nb_cv_predictions(corpus, training, [50], [0.5], NUM_FOLDS, stats=stats).where(f"fold = {fold}")
    assert sorted(again.folds[fold].predict(corpus, held).collect()) == sorted(together.select("doc_id", "class", "label", "prediction").collect())
