"""Metrics, ANOVA and Tukey-Kramer on hand-worked cases."""

import pytest

from textclf.functions.stats import studentized_range_sf_scalar

PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 3.0), (2.0, 0.0)]


def _preds(spark):
    rows = [("NB", None, i, f"c{int(label)}", label, pred) for i, (label, pred) in enumerate(PAIRS)]
    return spark.createDataFrame(rows, "classifier string, fold int, doc_id long, class string, "
                                       "label double, prediction double")


def _groups(spark):
    rows = [("m", g, float(v)) for g, vals in {"A": [1, 2, 3], "B": [2, 3, 4], "C": [5, 6, 7]}.items() for v in vals]
    return spark.createDataFrame(rows, "metric string, grp string, value double")


def test_studentized_range_tabulated_points():
    assert studentized_range_sf_scalar(3.877, 3, 10) == pytest.approx(0.05, abs=2e-4)
    assert studentized_range_sf_scalar(3.506, 3, 27) == pytest.approx(0.05, abs=2e-4)


def test_event_anova_and_tukey_match_numpy(spark, small):
    import numpy as np
    import pandas as pd

    from textclf.plans import report_jobs
    events = pd.read_parquet(f"{small}/events.parquet", columns=["event_type", "value"])
    events = events[events["event_type"].notna() & np.isfinite(events["value"].astype(float))]
    groups = {k: g["value"].to_numpy(float) for k, g in events.groupby("event_type")}
    grand = events["value"].mean()
    ssb = sum(len(v) * (v.mean() - grand) ** 2 for v in groups.values())
    ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
    k, n = len(groups), len(events)
    row = report_jobs.anova_events(spark, small).first()
    assert (row["ddof1"], row["ddof2"]) == (k - 1, n - k)
    assert row["ssb"] == pytest.approx(ssb, rel=1e-9) and row["ssw"] == pytest.approx(ssw, rel=1e-9)
    assert row["f"] == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    assert 0.0 <= row["p_value"] <= 1.0
    msw = ssw / (n - k)
    pairs = report_jobs.tukey_events(spark, small).collect()
    assert len(pairs) == k * (k - 1) // 2
    for r in pairs:
        a, b = groups[r["a"]], groups[r["b"]]
        assert r["a"] < r["b"]
        assert r["diff"] == pytest.approx(a.mean() - b.mean(), rel=1e-9, abs=1e-12)
        assert r["se"] == pytest.approx((msw * (1 / len(a) + 1 / len(b))) ** 0.5, rel=1e-9)
        pooled = ((((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()) / (len(a) + len(b) - 2)) ** 0.5
        g = (a.mean() - b.mean()) / pooled * (1 - 3 / (4 * (len(a) + len(b)) - 9))
        assert r["hedges"] == pytest.approx(g, rel=1e-9, abs=1e-12)


def test_vocabulary_estimate_within_bound(spark, small):
    from textclf.plans import corpus_jobs
    exact = corpus_jobs.vocabulary_budget(spark, small).first()
    approx = corpus_jobs.approx_vocabulary_budget(spark, small).first()
    assert abs(approx["n_terms_est"] - exact["n_terms"]) <= 0.05 * exact["n_terms"]
    assert approx["total_terms"] == exact["total_terms"]
