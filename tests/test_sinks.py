"""Prediction CSV sinks round-trip exactly, one folder per classifier (and fold)."""

import tempfile

from textclf.sources import predictions as psrc

# Made-up class names that stress CSV quoting.
AWKWARD = ["plain", "with, comma", 'with "quotes"', " edge spaces ", "multi\nline", "größe – ü"]


def _rows(spark, fold):
    rows = [("NB" if i % 2 else "RF", fold, i, name, float(i), float(i % 3)) for i, name in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, psrc.PREDICTIONS_SCHEMA)


def test_holdout_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="holdout-csv-") + "/out"
    df = _rows(spark, None)
    psrc.write_holdout_csv(df, out)
    back = psrc.read_holdout_csv(spark, out)
    want = sorted(tuple(r) for r in df.select("classifier", "class", "label", "prediction").collect())
    assert sorted(tuple(r) for r in back.collect()) == want
    psrc.write_holdout_csv(df, out, mode="overwrite")
    assert psrc.read_holdout_csv(spark, out).count() == len(AWKWARD)


def test_fold_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="fold-csv-") + "/out"
    df = _rows(spark, 3).unionByName(_rows(spark, 7))
    psrc.write_fold_csv(df, out)
    back = psrc.read_fold_csv(spark, out)
    want = sorted(tuple(r) for r in df.select("classifier", "fold", "class", "label", "prediction").collect())
    assert sorted(tuple(r) for r in back.collect()) == want
