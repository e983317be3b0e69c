"""Audits of features, predictions and filing, on small rows worked out by hand."""

import math
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from textclf.plans import article_jobs, audit_jobs, backtest, modeling, report_jobs
from textclf.sources import articles as asrc
from textclf.sources.predictions import PREDICTIONS_SCHEMA


def test_document_frequencies(spark):
    rows = spark.createDataFrame([(1, "a", "grain wheat wheat"), (1, "b", "grain corn"), (2, "a", "grain corn")],
                                 "doc_id long, class string, text string")
    found = sorted((r["df"], round(r["idf"], 6), r["removed"]) for r in audit_jobs.document_frequencies(rows).collect())
    assert found == [(1, 0.0, True), (2, round(math.log(4 / 3), 6), False), (3, 0.0, False)]


def test_kept_features_are_those_of_the_featurised_table(spark, tiny):
    kept = {r["feature"] for r in audit_jobs.feature_document_frequency(spark, tiny).where("idf > 0").collect()}
    weights = article_jobs.tf_idf(spark, tiny).where("split = 'training'")
    assert kept == {r["feature"] for r in weights.select("feature").distinct().collect()}


def test_terms_of_features(spark):
    rows = spark.createDataFrame([(1, "a", "Grain  the grain"), (2, "a", "grain corn")], "doc_id long, class string, text string")
    counts = article_jobs.features.hashed_counts(
        spark.createDataFrame([("grain", ["grain"]), ("", [""])], "term string, tokens array<string>"), ["term"])
    buckets = {r["term"]: r["feature"] for r in counts.collect()}
    chosen = spark.createDataFrame([(buckets["grain"], 1), (buckets[""], 2)], "feature int, rank int")
    found = {r["term"]: (r["feature"], r["rank"], r["rows"]) for r in audit_jobs.terms_of_features(rows, chosen).collect()}
    assert found == {"grain": (buckets["grain"], 1, 2), "": (buckets[""], 2, 1)}


def test_duplicate_texts(spark, tmp_path):
    rows = spark.createDataFrame([("p1", 7, "same"), ("p0", 7, "same"), ("p2", 8, "same"), ("p3", 9, "Same"),
                                  ("p4", 9, "own"), ("p5", 9, "own"), ("p6", 1, ""), ("p7", 2, "")], "path string, doc_id long, text string")
    found = {tuple(r) for r in audit_jobs.duplicate_texts(rows, str(tmp_path)).collect()}
    assert found == {("p0", 7, "p0"), ("p1", 7, "p0"), ("p2", 8, "p0"), ("p6", 1, "p6"), ("p7", 2, "p6")}


def test_never_right(spark):
    rows = [("NB", 0, 1, "x", 0.0, 2.0), ("DT", 0, 1, "x", 0.0, 9.0),                                  # always wrong
            ("NB", 1, 2, "x", 0.0, 1.0), ("NB", 1, 2, "y", 1.0, 1.0),                                  # another own topic
            ("NB", 1, 3, "z", 2.0, 0.0), ("NB", None, 3, "z", 2.0, 2.0)]                               # hold-out rows don't count
    titles = spark.createDataFrame([(1, "One")], "doc_id long, title string")
    found = sorted(map(tuple, audit_jobs.never_right(spark.createDataFrame(rows, PREDICTIONS_SCHEMA), titles).collect()))
    assert found == [(1, "One", ["x"], ["z"]), (3, None, ["z"], ["x"])]


def test_confusions(spark):
    """Article 1 is filed under both topics, article 2 under the second only."""
    rows = [("NB", None, 1, "x", 0.0, 0.0), ("NB", None, 1, "y", 1.0, 0.0), ("NB", None, 2, "y", 1.0, 0.0),
            ("NB", None, 2, "z", 2.0, 7.0), ("NB", 3, 2, "a", 1.0, 1.0)]
    found = {tuple(r) for r in report_jobs.confusions(spark.createDataFrame(rows, PREDICTIONS_SCHEMA)).collect()}
    assert found == {("NB", 0.0, 0.0, "x", "x", 1, 1.0, 1), ("NB", 1.0, 0.0, "a", "x", 2, 1.0, 1), ("NB", 2.0, 7.0, "z", None, 1, 1.0, 0)}


def test_mcnemar(spark):
    rows = []
    for case in range(20):  # 10 only A, 2 only B, the rest both
        rows.append(("A", None, case, "x", 0.0, 1.0 if 10 <= case < 12 else 0.0))
        rows.append(("B", None, case, "x", 0.0, 1.0 if case < 10 else 0.0))
        rows.append(("C", None, case, "x", 0.0, 1.0 if case < 10 else 0.0))
    rows.append(("C", None, 19, "x", 0.0, 5.0))  # two rows that disagree: wrong
    rows.append(("D", None, 99, "x", 0.0, 0.0))  # shares no case
    found = {(r["a"], r["b"]): r for r in audit_jobs.mcnemar(spark.createDataFrame(rows, PREDICTIONS_SCHEMA)).collect()}
    assert set(found) == {("A", "B"), ("A", "C"), ("B", "C")}
    first = found["A", "B"]
    assert (first["cases"], first["only_a"], first["only_b"]) == (20, 10, 2)
    assert first["chi2"] == pytest.approx(5.333333, abs=1e-6) and first["p_value"] == pytest.approx(0.020921, abs=1e-6)
    assert (found["B", "C"]["only_a"], found["B", "C"]["only_b"]) == (1, 0)


def test_mcnemar_without_differences(spark):
    rows = [(c, None, 1, "x", 0.0, 0.0) for c in "AB"]
    found = audit_jobs.mcnemar(spark.createDataFrame(rows, PREDICTIONS_SCHEMA)).first()
    assert (found["cases"], found["chi2"], found["p_value"]) == (1, None, None)


def test_months_are_utc(spark):
    times = spark.sql("select timestamp'2026-02-01 00:30:00+01:00' as t union all select timestamp'2026-02-28 23:59:59+00:00'")
    assert sorted(str(r[0]) for r in times.select(backtest.utc_month("t")).collect()) == ["2026-01-01", "2026-02-01"]


def test_backtest_equals_separate_fits(spark, tiny):
    """A month's row is what the hold-out job gives when that month is the test split."""
    current = asrc.latest_revisions(asrc.read_articles(spark, f"{tiny}/articles.parquet"))
    rows = asrc.labelled_rows(current, keep=["published"]).persist()
    found = sorted(backtest.backtest(rows, tempfile.mkdtemp(prefix="backtest-")).collect())
    assert len(found) > 3
    for r in (found[0], found[-1]):
        month = backtest.utc_month("published")
        split = F.when(month == F.lit(r["month"]), "test").when(month < F.lit(r["month"]), "training").otherwise("later")
        corpus = modeling.featurize(spark, rows.withColumn("split", split), article_jobs.KEYS, tempfile.mkdtemp(prefix="month-"))
        unit = modeling.fit_preset(corpus, corpus.rows("training"), "NB")
        scored = unit.predict(corpus, corpus.rows("test"))
        assert (r["n_train"], r["n_test"]) == (corpus.rows("training").count(), scored.count())
        assert r["correct"] == scored.where("prediction = label").count()
    rows.unpersist()


def test_backtest_without_dates(spark):
    rows = spark.createDataFrame([(1, "a", "x", None)], "doc_id long, class string, text string, published timestamp")
    assert backtest.backtest(rows, tempfile.mkdtemp(prefix="none-")).count() == 0
    rows = spark.createDataFrame([(1, "a", "x", datetime(2026, 1, 5))], rows.schema)
    assert backtest.backtest(rows, tempfile.mkdtemp(prefix="one-")).count() == 0
