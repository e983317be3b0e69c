"""Chi-square scores, top-k selection, min-max ranges and Naive Bayes (worked cases
and parity with Spark ML)."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from textclf.operators import naive_bayes as nb
from textclf.operators import scaling
from textclf.operators.selection import (SET, chi2_scores, feature_ranges, ranked_features,
                                         training_set_counts)

ROWS = [(0, 0.0, [1.0, 5.0, 0.0]), (1, 0.0, [2.0, 5.0, 0.0]), (2, 1.0, [3.0, 5.0, 1.0])]


def _entries(spark, rows):
    entries = [(i, label, j, v) for i, label, vec in rows for j, v in enumerate(vec) if v != 0]
    e = spark.createDataFrame(entries, "row long, label double, feature int, value double")
    r = spark.createDataFrame([(i, label) for i, label, _ in rows], "row long, label double")
    return e, r


def _stats(spark, rows, num_features, max_k):
    e, r = _entries(spark, rows)
    cells, sizes = training_set_counts(e, r)
    scores = chi2_scores(cells, sizes)
    ranks = ranked_features(scores, sizes.select(SET).distinct(), max_k, num_features)
    return e, r, cells, sizes, scores, ranks, feature_ranges(cells, sizes)


def test_chi2_worked_case(spark):
    _e, _r, _c, _s, scores, ranks, _ = _stats(spark, ROWS, 3, 3)
    got = {r["feature"]: (r["chi2"], r["dof"], round(r["p_value"], 6)) for r in scores.collect()}
    assert got[0] == pytest.approx((3.0, 2, 0.223130))
    assert got[1] == pytest.approx((0.0, 0, 1.0))
    assert got[2] == pytest.approx((3.0, 1, 0.083265))
    order = [r["feature"] for r in ranks.orderBy("rank").collect()]
    assert order[:2] == [2, 0]


def test_chi2_matches_spark_chisquare_test(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        label = float(rnd.randrange(3))
        vec = [float(rnd.choice([0, 0, 1, 2])) + (label if j == 0 else 0) for j in range(6)]
        rows.append((i, label, vec))
    _e, _r, _c, _s, scores, _ranks, _ = _stats(spark, rows, 6, 6)
    mine = {r["feature"]: (r["chi2"], r["dof"], r["p_value"]) for r in scores.collect()}
    df = spark.createDataFrame([(label, Vectors.dense(v)) for _, label, v in rows], ["label", "features"])
    ref = ChiSquareTest.test(df, "features", "label", flatten=True).collect()
    for row in ref:
        j = row["featureIndex"]
        if row["statistic"] == 0 and j not in mine:
            continue
        assert mine[j][0] == pytest.approx(row["statistic"], abs=1e-9)
        assert mine[j][1] == row["degreesOfFreedom"]
        assert mine[j][2] == pytest.approx(row["pValue"], abs=1e-9)


def test_selection_fills_with_unseen_features_by_index(spark):
    _e, _r, _c, _s, _scores, ranks, _ = _stats(spark, ROWS, 6, 6)
    assert [r["feature"] for r in ranks.orderBy("rank").collect()] == [2, 0, 1, 3, 4, 5]


def test_minmax_ranges_and_scaling(spark):
    _e, _r, _c, _s, _scores, _ranks, ranges = _stats(spark, ROWS, 3, 3)
    got = {r["feature"]: (r["min"], r["max"]) for r in ranges.collect()}
    assert got == {0: (1.0, 3.0), 1: (5.0, 5.0), 2: (0.0, 1.0)}
    emb = spark.createDataFrame([(1, [1.0, 5.0, 0.0]), (2, [2.0, 5.0, 0.0]), (3, [3.0, 5.0, 1.0]),
                                 (5, [0.0, 9.0, 4.0]), (6, None), (7, [None, 5.0, 1.0])],
                                "vec_id long, embedding array<double>")
    out = scaling.minmax_scale_positions(emb, "vec_id", "embedding", F.col("vec_id") % 5 != 0)
    got = {(r["vec_id"], r["position"]): r["scaled"] for r in out.collect()}
    assert [got[(1, j)] for j in range(3)] == [0.0, 0.5, 0.0]
    assert [got[(3, j)] for j in range(3)] == [1.0, 0.5, 1.0]
    assert [got[(5, j)] for j in range(3)] == [-0.5, 0.5, 4.0]
    assert got[(7, 0)] is None and (6, 0) not in got


def test_naive_bayes_worked_case(spark):
    e, r, cells, sizes, _scores, ranks, ranges = _stats(spark, ROWS, 3, 3)
    log_prob, selected = nb.fit_tables(cells, sizes, ranks, ranges, [3], [0.5])
    got = {(row["label"], row["feature"]): row["log_prob"] for row in log_prob.collect()}
    assert got[(0.0, -1)] == pytest.approx(-0.470004, abs=1e-6)
    assert got[(1.0, -1)] == pytest.approx(-0.980829, abs=1e-6)
    assert [got[(0.0, j)] for j in range(3)] == pytest.approx([-1.098612, -0.693147, -1.791759], abs=1e-6)
    assert [got[(1.0, j)] for j in range(3)] == pytest.approx([-0.980829, -1.386294, -0.980829], abs=1e-6)


def scored(spark, rows, log_prob, selected, num_labels):
    """{row: (prediction, log loss)} by the fitted models of training set 0."""
    table = spark.createDataFrame([(i, label, Vectors.sparse(len(v), [(j, x) for j, x in enumerate(v) if x])) for i, label, v in rows], ["row", "label", "v"])
    terms, consts = nb.scoring_tables(log_prob, selected, num_labels)
    found = nb.score_rows(table.withColumn(SET, F.lit(0)), "v", ["row"], terms, consts, num_labels, label="label")
    return {(r["row"], r["smoothing"]): (r["prediction"], r["log_loss"]) for r in found.collect()}


def test_naive_bayes_predicts_only_training_labels(spark):
    rows = [(0, 0.0, [9.0, 0.0]), (1, 2.0, [0.0, 9.0])]
    e, r, cells, sizes, _scores, ranks, ranges = _stats(spark, rows, 2, 2)
    log_prob, selected = nb.fit_tables(cells, sizes, ranks, ranges, [2], [1.0])
    got = scored(spark, [*rows, (2, 1.0, [0.0, 9.0])], log_prob, selected, 3)
    assert [got[i, 1.0][0] for i in range(3)] == [0.0, 2.0, 2.0]
    assert got[2, 1.0][1] == pytest.approx(-math.log(1e-15))  # the model doesn't know label 1


@pytest.mark.parametrize("most", [nb.BROADCAST_VALUES, 1])
def test_naive_bayes_matches_spark_ml(spark, monkeypatch, most):
    import random

    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import MinMaxScaler
    rnd = random.Random(3)
    rows = []
    for i in range(80):
        label = float(rnd.randrange(3))
        vec = [float(rnd.choice([0, 0, 0, 1, 2, 3]) * (1 + (j % 3 == label))) for j in range(8)]
        rows.append((i, label, vec))
    e, r, cells, sizes, _scores, ranks, ranges = _stats(spark, rows, 8, 8)
    monkeypatch.setattr(nb, "BROADCAST_VALUES", most)  # 1: each model goes to the tasks on its own
    log_prob, selected = nb.fit_tables(cells, sizes, ranks, ranges, [8], [1.0, 0.5])
    got = scored(spark, rows, log_prob, selected, 3)
    assert len(got) == 2 * len(rows)
    df = spark.createDataFrame([(i, label, Vectors.dense(v)) for i, label, v in rows], ["row", "label", "raw"])
    scaled_rows = MinMaxScaler(inputCol="raw", outputCol="features").fit(df).transform(df)
    model = NaiveBayes(smoothing=1.0).fit(scaled_rows)
    for p in model.transform(scaled_rows).collect():
        assert got[p["row"], 1.0] == (p["prediction"], pytest.approx(-math.log(p["probability"][int(p["label"])])))


def test_a_task_holds_few_models_at_a_time(spark, monkeypatch):
    """The models of many folds don't all go to every task, and rows go only to their own fold's."""
    assert 8 * nb.BROADCAST_VALUES <= 64_000_000  # bytes
    sent, score = [], nb._score
    monkeypatch.setattr(nb, "BROADCAST_VALUES", 4)
    monkeypatch.setattr(nb, "_score", lambda rows, *a: sent.append(sorted(r["set_id"] for r in rows.collect())) or score(rows, *a))
    terms = spark.createDataFrame([(i, 1, 1.0, 0, 0.0, 1.0, [0.0, float(i)]) for i in range(4)],
                                  "set_id int, num_features int, smoothing double, feature int, min double, span double, theta array<double>")
    consts = terms.select(*nb.MODEL_KEYS, F.array(F.lit(0.5), F.lit(0.0)).alias("const"))
    rows = spark.createDataFrame([(i, i % 4, Vectors.sparse(1, [0], [1.0])) for i in range(8)], ["id", "set_id", "v"])
    found = {r["id"]: r["prediction"] for r in nb.score_rows(rows, "v", ["id"], terms, consts, 2).collect()}
    assert found == {i: float(i % 4 > 0) for i in range(8)}
    assert sent == [[0, 0, 1, 1], [2, 2, 3, 3]]
