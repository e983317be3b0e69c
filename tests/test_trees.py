"""Exact one-split Gini tree against a brute-force computation, and tree units."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textclf.operators import trees
from textclf.operators.selection import training_set_counts
from textclf.operators.trees import fit_rows, gini_stump, nodes_at_depths, tree_learner
from textclf.plans import article_jobs, modeling


def _brute(rows, candidates):
    def gini(labels):
        if not labels:
            return 0.0
        return 1.0 - sum((labels.count(c) / len(labels)) ** 2 for c in set(labels))

    def majority(labels):
        return min(set(labels), key=lambda c: (-labels.count(c), c))

    labels = [label for label, _ in rows]
    best = None
    for f in candidates:
        present = [label for label, vec in rows if vec.get(f, 0) > 0]
        absent = [label for label, vec in rows if vec.get(f, 0) <= 0]
        gain = gini(labels) - len(absent) / len(rows) * gini(absent) - len(present) / len(rows) * gini(present)
        key = (round(gain, 12), -f)
        if best is None or key > best[0]:
            best = (key, f, gain, absent, present)
    if best[0][0] <= 0:
        return None, 0.0, majority(labels), majority(labels)
    return best[1], best[2], majority(best[3]), majority(best[4])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gini_stump_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(40):
        label = float(rnd.randrange(3))
        vec = {f: float(rnd.randrange(1, 4)) for f in range(6) if rnd.random() < (0.3 + 0.4 * (f == label))}
        rows.append((label, vec))
    entries = spark.createDataFrame([(label, f, v) for label, vec in rows for f, v in vec.items()],
                                    "label double, feature int, value double")
    labels = spark.createDataFrame([(label,) for label, _ in rows], "label double")
    cells, sizes = training_set_counts(entries, labels)
    candidates = spark.createDataFrame([(f,) for f in range(6)], "feature int")
    got = gini_stump(cells, sizes, candidates).first()
    feature, gain, absent, present = _brute(rows, range(6))
    assert got["feature"] == feature
    assert got["gain"] == pytest.approx(gain, abs=1e-12)
    assert (got["prediction_absent"], got["prediction_present"]) == (absent, present)


def test_gini_stump_without_gain(spark):
    # every row holds the feature, so no split separates anything
    entries = spark.createDataFrame([(0.0, 1, 1.0), (1.0, 1, 1.0), (1.0, 1, 1.0)],
                                    "label double, feature int, value double")
    labels = spark.createDataFrame([(0.0,), (1.0,), (1.0,)], "label double")
    cells, sizes = training_set_counts(entries, labels)
    candidates = spark.createDataFrame([(1,)], "feature int")
    got = gini_stump(cells, sizes, candidates).first()
    assert got["feature"] is None and got["gain"] == 0.0
    assert (got["prediction_absent"], got["prediction_present"]) == (1.0, 1.0)


def test_one_deep_tree_scores_all_depths(spark):
    """Pruned predictions of the deepest tree equal those of trees grown to each depth."""
    dice = random.Random(4)
    rows = []
    for _ in range(400):
        x = [round(dice.random(), 2) for _ in range(6)]
        rows.append((float((x[0] > 0.5) + (x[1] > 0.3) * (x[2] > 0.6) + (dice.random() < 0.2)), Vectors.dense(x)))
    table = spark.createDataFrame(rows, ["label", "_features"]).coalesce(1).persist()
    depths = [0, 1, 2, 4, 7]
    model = tree_learner("DT", 7).setLeafCol("leaf").fit(table)
    nodes = nodes_at_depths(model.toDebugString, depths)
    leaves = [(int(r["leaf"]), r["label"]) for r in model.transform(table).collect()]
    for i, depth in enumerate(depths):
        votes = defaultdict(Counter)
        for leaf, label in leaves:
            votes[nodes[leaf][i]][label] += 1
        mine = [min(votes[nodes[leaf][i]], key=lambda c: (-votes[nodes[leaf][i]][c], c)) for leaf, _ in leaves]
        stock = [r["prediction"] for r in tree_learner("DT", depth).fit(table).transform(table).collect()]
        assert mine == stock


def test_fit_layout_ignores_partitions(spark):
    table = spark.range(1000).withColumn("v", F.col("id") * 2)
    first, second = (fit_rows(t, ["id"], 250_000).select("id", F.spark_partition_id()).collect()
                     for t in (table.repartition(7), table.coalesce(1)))
    assert first == second and len({r[1] for r in first}) == 3


def test_tree_without_constant_features_is_the_same(spark, tiny, tmp_path):
    corpus = article_jobs.featurized_corpus(spark, tiny, str(tmp_path))
    training = corpus.rows("training")
    stats = modeling.training_stats(corpus, training, 4025)
    every = trees.selected_indices(stats.ranks, 0, 4025)
    varying = trees.splitting_indices(stats.ranks, stats.ranges, 0, 4025)
    assert 0 < len(varying) < len(every) and set(varying) <= set(every)
    rows = trees.fit_rows(training.select(*corpus.keys, "label", "tf_idf"), corpus.keys, training.count())
    found = []
    for indices in (every, varying):
        scaled = trees.fit_scaling(rows, indices).transform(rows)
        model = trees.tree_learner("DT", 8).fit(scaled)
        found.append((model.numNodes, sorted(model.transform(scaled).select(*corpus.keys, "prediction").collect())))
    assert found[0] == found[1] and found[0][0] > 1


def test_forest_search_scores_the_forests_that_are_fitted(spark, tiny, tmp_path):
    """The accuracy of each grid point is that of its own forest, fitted without the fold."""
    corpus = article_jobs.featurized_corpus(spark, tiny, str(tmp_path))
    training = corpus.rows("training").withColumn("fold", (F.col("doc_id") % 2).cast("int"))
    grid = {"max_depth": [2, 4], "num_trees": [2, 3], "impurity": ["entropy"], "num_features": [300]}
    scores = {(r["param_id"], r["fold"]): (r["n_validation"], r["accuracy"])
              for r in modeling.tree_cv_scores(corpus, training, "RF", grid, 2).collect()}
    assert set(scores) == {(p, f) for p in range(4) for f in range(2)}
    for param_id, depth, trees in ((0, 2, 2), (3, 4, 3)):
        model = modeling.fit_tree(corpus, training.where("fold <> 1"), "RF", 300, depth, num_trees=trees, impurity="entropy")
        held = modeling.predict_tree(model, corpus, training.where("fold = 1"))
        assert scores[param_id, 1] == (held.count(), pytest.approx(held.where("label = prediction").count() / held.count()))
