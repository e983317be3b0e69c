"""Trees of Spark ML on dense rows, plus an exact one-split tree.

A ``VectorSlicer`` on the chi-square-selected indices and a ``MinMaxScaler`` fitted on the
training rows feed the Spark ML tree learners. They suit small tables and comparisons; searches
and chosen models are fitted by ``sparse_trees``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.operators.folds import SEED
from textclf.operators.selection import SET

# Rows per partition for tree fits. Every partition ships one full split histogram
# (features x bins x classes) per tree level, so a fit should use no more partitions
# than its row count needs.
TREE_ROWS_PER_PARTITION = 100_000


def selected_indices(ranks: DataFrame, set_id: int, k: int) -> list[int]:
    """Feature indices of ranks 1..k of one training set, ascending (k is at most the hash width)."""
    rows = (ranks.where((F.col(SET) == set_id) & (F.col("rank") <= k))
            .select("feature").collect())
    return sorted(int(r["feature"]) for r in rows)


def splitting_indices(ranks: DataFrame, ranges: DataFrame, set_id: int, k: int) -> list[int]:
    """The selected indices whose feature varies over the training set, or the first one if
    none does. A single tree considers every feature at every node and can't split on a
    constant one, so it comes out the same from these alone. A forest draws its features
    at random among all that it gets, so it needs them all."""
    varying = {int(r["feature"]) for r in ranges.where((F.col(SET) == set_id) & (F.col("max") > F.col("min")))
               .join(ranks.where(F.col("rank") <= k), [SET, "feature"], "left_semi").select("feature").collect()}
    return sorted(varying) or selected_indices(ranks, set_id, k)[:1]


def tree_learner(kind: str, max_depth: int, max_bins: int = 32, num_trees: int = 15,
                 impurity: str = "gini", seed: int = SEED, cache_node_ids: bool = False):
    if kind == "DT":
        return DecisionTreeClassifier(featuresCol="_features", labelCol="label",
                                      predictionCol="prediction", maxDepth=max_depth,
                                      maxBins=max_bins, impurity=impurity, seed=seed,
                                      cacheNodeIds=cache_node_ids)
    if kind == "RF":
        return RandomForestClassifier(featuresCol="_features", labelCol="label",
                                      predictionCol="prediction", maxDepth=max_depth,
                                      maxBins=max_bins, numTrees=num_trees,
                                      impurity=impurity, seed=seed, bootstrap=True,
                                      cacheNodeIds=cache_node_ids)
    raise ValueError(f"unknown tree kind {kind}")


def fit_rows(training: DataFrame, keys: list[str], num_rows: int) -> DataFrame:
    """Training rows in a layout that depends on the rows alone.

    Spark ML draws bootstrap samples by partition and row order, so a forest is only
    reproducible if both are: rows are dealt by a hash of their keys and sorted.
    """
    return (training.repartition(max(1, -(-num_rows // TREE_ROWS_PER_PARTITION)), *keys)
            .sortWithinPartitions(*keys))


def fit_scaling(training: DataFrame, indices: list[int]) -> PipelineModel:
    """Slicer on the selected indices and a min-max scaler fitted on ``training``."""
    stages = [VectorSlicer(inputCol="tf_idf", outputCol="_selected", indices=indices),
              MinMaxScaler(inputCol="_selected", outputCol="_features")]
    return Pipeline(stages=stages).fit(training)


def nodes_at_depths(description: str, depths: list[int]) -> list[list[int]]:
    """For each leaf of a described tree, in order, the node above it (or itself) at each of
    ``depths``, as a number that is the same for all leaves below that node.

    A tree grown to a smaller depth has exactly these nodes as leaves, as each level is
    split without regard to the ones below.
    """
    branch, leaves = [], []
    for line in description.splitlines()[1:]:
        text = line.strip()
        depth = len(line) - len(line.lstrip()) - 2
        if text.startswith(("If", "Else")):
            del branch[depth:]
            branch.append(text.startswith("Else"))
        elif text.startswith("Predict"):
            path = branch[:depth]
            leaves.append([int("1" + "".join("01"[x] for x in path[:d]), 2) for d in depths])
    return leaves


def gini_stump(cells: DataFrame, sizes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Best single split on presence (value > 0) of a candidate feature, by Gini gain.

    One row: feature (greatest gain, ties to the smallest feature; null when no
    candidate gains), gain, and the majority label on each side (ties to the smallest).
    Works on the contingency cells, so it never touches the rows again. With p_l rows of
    label l holding the feature, the absent side's sum of squares follows from the
    class sizes: sum (n_l - p_l)^2 = sum n_l^2 - 2 sum n_l p_l + sum p_l^2.
    """
    labels = sizes.where(F.col("n") > 0).select("label", F.col("n").alias("n_l"))
    totals = labels.agg(F.sum("n_l").alias("n_total"), F.sum(F.col("n_l") * F.col("n_l")).alias("sl2"))
    present = (cells.where(F.col("value") > 0).join(F.broadcast(candidates.select("feature")), "feature")
               .groupBy("feature", "label").agg(F.sum("n").alias("p"))
               .join(F.broadcast(labels), "label"))
    per_feature = present.groupBy("feature").agg(
        F.sum("p").alias("n_p"), F.sum(F.col("p") * F.col("p")).alias("sp2"),
        F.sum(F.col("p") * F.col("n_l")).alias("spl"))
    scored = (candidates.select("feature").join(per_feature, "feature", "left")
              .na.fill(0, ["n_p", "sp2", "spl"]).join(F.broadcast(totals), how="inner"))
    n_a = F.col("n_total") - F.col("n_p")
    sa2 = F.col("sl2") - 2 * F.col("spl") + F.col("sp2")
    gini_all = 1.0 - F.col("sl2") / (F.col("n_total") * F.col("n_total"))
    gini_p = F.when(F.col("n_p") > 0, 1.0 - F.col("sp2") / (F.col("n_p") * F.col("n_p"))).otherwise(0.0)
    gini_a = F.when(n_a > 0, 1.0 - sa2 / (n_a * n_a)).otherwise(0.0)
    gain = gini_all - n_a / F.col("n_total") * gini_a - F.col("n_p") / F.col("n_total") * gini_p
    gains = scored.select(F.col("feature").cast("int").alias("feature"), gain.alias("gain"))
    best = gains.orderBy(F.round("gain", 12).desc(), F.col("feature").asc()).limit(1)
    best = best.withColumn("_split", F.round("gain", 12) > 0)
    sides = (labels.crossJoin(best.select("feature", "_split"))
             .join(present.select("feature", "label", "p"), ["feature", "label"], "left")
             .select("label", "_split", F.coalesce(F.col("p"), F.lit(0)).alias("p"),
                     (F.col("n_l") - F.coalesce(F.col("p"), F.lit(0))).alias("a"), "n_l"))
    pick = sides.agg(
        (-F.max(F.struct(F.col("a").alias("c"), (-F.col("label")).alias("l")))["l"]).alias("absent"),
        (-F.max(F.struct(F.col("p").alias("c"), (-F.col("label")).alias("l")))["l"]).alias("present"),
        (-F.max(F.struct(F.col("n_l").alias("c"), (-F.col("label")).alias("l")))["l"]).alias("overall"))
    split = F.col("_split")
    return (best.crossJoin(pick).select(
        F.when(split, F.col("feature")).alias("feature"),
        F.when(split, F.col("gain")).otherwise(F.lit(0.0)).alias("gain"),
        F.when(split, F.col("absent")).otherwise(F.col("overall")).cast("double").alias("prediction_absent"),
        F.when(split, F.col("present")).otherwise(F.col("overall")).cast("double").alias("prediction_present")))
