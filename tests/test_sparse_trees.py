"""Sparse trees against Spark ML's dense learner, and forests under other partitionings."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textclf.operators.features import sparse_entries
from textclf.operators import sparse_trees
from textclf.operators.sparse_trees import Plan, SparseForest, correct_rows, grow, grow_forests

WIDTH, LABELS = 12, 4


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    table = []
    for i in range(400):
        held = np.flatnonzero(rng.random(WIDTH) < 0.35)
        weights = rng.integers(1, 6, len(held)) / 2
        signal = weights[held < 4].sum() + 2 * (5 in held)
        label = int(min(LABELS - 1, signal // 2)) if rng.random() < 0.85 else int(rng.integers(LABELS))
        table.append((i, float(label), Vectors.sparse(WIDTH, held.tolist(), weights.tolist())))
    return spark.createDataFrame(table, ["doc_id", "label", "tf_idf"])


def values(rows):
    return sparse_entries(rows, "tf_idf", []).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def fitted(rows, folder, **settings):
    return grow(rows, ["doc_id"], values(rows), LABELS, str(folder / "work"), **settings)


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_same_splits_as_the_dense_learner(rows, tmp_path, impurity):
    model = fitted(rows, tmp_path, max_depth=4, impurity=impurity)
    dense = DecisionTreeClassifier(featuresCol="tf_idf", maxDepth=4, impurity=impurity, seed=1).fit(rows)
    found = {r["doc_id"]: r["prediction"] for r in model.predict(rows, ["doc_id"]).collect()}
    expected = {r["doc_id"]: r["prediction"] for r in dense.transform(rows).collect()}
    assert found == expected
    root = model.splits[model.splits["node"] == 1].iloc[0]
    first = dense.toDebugString.splitlines()[1]
    assert f"feature {root['feature']:.0f} <= {root['threshold']}" in first


def test_forest_depends_on_the_rows_alone(spark, rows, tmp_path):
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    one = fitted(rows.coalesce(1), tmp_path / "a", max_depth=5, num_trees=9)
    two = fitted(rows.repartition(7, F.rand(3)), tmp_path / "b", max_depth=5, num_trees=9)
    for name in ("splits", "leaves"):
        a, b = (getattr(m, name).sort_values(list(getattr(m, name).columns)[:3]).reset_index(drop=True) for m in (one, two))
        assert a.equals(b)
    assert one.splits["tree"].nunique() == 9 and one.splits.groupby("tree")["feature"].first().nunique() > 1
    right = one.predict(rows, ["doc_id", "label"]).where("label = prediction").count()
    assert right > 280
    one.save(str(tmp_path / "saved"))
    again = SparseForest.load(spark, str(tmp_path / "saved"))
    assert again.predict(rows, ["doc_id"]).exceptAll(one.predict(rows, ["doc_id"])).isEmpty()


def test_more_values_than_bins_and_rows_without_entries(spark, tmp_path):
    table = [(i, float(i >= 50), Vectors.sparse(2, [0], [1.0 + i])) for i in range(100)] + [(100 + i, 0.0, Vectors.sparse(2, [], [])) for i in range(9)]
    rows = spark.createDataFrame(table, ["doc_id", "label", "tf_idf"])
    model = fitted(rows, tmp_path, max_depth=6, max_bins=8)
    wrong = model.predict(rows, ["doc_id", "label"]).where("label <> prediction").count()
    assert wrong <= 109 // 8
    assert model.splits["threshold"].between(0, 101).all()


def test_one_label_gives_one_leaf(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2.0, Vectors.sparse(2, [0], [1.0])), (2, 2.0, Vectors.sparse(2, [], []))], ["doc_id", "label", "tf_idf"])
    model = fitted(rows, tmp_path, max_depth=3)
    assert model.splits.empty and [r["prediction"] for r in model.predict(rows, ["doc_id"]).collect()] == [2.0, 2.0]


def in_order(table):
    return table.sort_values(list(table.columns)[:3]).reset_index(drop=True)


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_many_tasks_grow_the_same_trees_as_one(rows, tmp_path, monkeypatch, impurity):
    found = []
    for entries in (10**6, 700, 0):  # whole trees in one task, lower parts only, none
        monkeypatch.setattr(sparse_trees, "SMALL_ENTRIES", entries)
        (tmp_path / str(entries)).mkdir()
        found.append(fitted(rows, tmp_path / str(entries), max_depth=5, num_trees=3, impurity=impurity))
    for model in found[1:]:
        assert in_order(model.splits).equals(in_order(found[0].splits)) and in_order(model.leaves).equals(in_order(found[0].leaves))


def test_forests_of_several_folds_grow_together(rows, tmp_path):
    """Each forest, and each smaller one cut out of it, is the one that grows from its own rows alone."""
    folds = rows.withColumn("fold", (F.col("doc_id") % 3).cast("int"))
    sets = [values(folds.where(F.col("fold") != i)).select(
        F.lit(i).alias("set_id"), (F.col("feature") + 1).alias("rank"), "feature", F.lit(0.0).alias("min"), F.lit(4.0).alias("max"), "value", "n") for i in (0, 2)]
    plans = [Plan(0, WIDTH, 6, 32, 1), Plan(2, 7, 6, 4, 5)]
    both = grow_forests(folds, ["doc_id"], sets[0].unionByName(sets[1]), plans, LABELS, str(tmp_path / "both"), fold="fold")
    for number, (plan, grown) in enumerate(zip(plans, both)):
        own = folds.where(F.col("fold") != plan.training_set)
        for depth, trees in ((6, plan.num_trees), (2, min(3, plan.num_trees))):
            alone = grow(own, ["doc_id"], values(own).where(F.col("feature") < plan.num_features), LABELS,
                         str(tmp_path / f"{number}-{depth}"), depth, plan.max_bins, plan.num_trees)
            cut = grown.forest(depth, trees)
            for name in ("splits", "leaves"):
                expected = getattr(alone, name)
                assert in_order(getattr(cut, name)).equals(in_order(expected[expected["tree"] < trees]))


def test_all_sizes_of_a_forest_are_scored_in_one_pass(rows, tmp_path):
    table = values(rows).select(F.lit(0).alias("set_id"), F.lit(1).alias("rank"), "feature", F.lit(0.0).alias("min"), F.lit(1.0).alias("max"), "value", "n")
    grown, = grow_forests(rows, ["doc_id"], table, [Plan(max_depth=6, num_trees=5)], LABELS, str(tmp_path / "work"))
    found = correct_rows(grown, rows.repartition(3), [6, 2, 6], [5, 1, 3])
    assert found == {(depth, trees): grown.forest(depth, trees).predict(rows, ["label"]).where("label = prediction").count()
                     for depth in (2, 6) for trees in (1, 3, 5)}
