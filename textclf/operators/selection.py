"""Chi-square feature scoring and top-k selection as sparse aggregations.

Each weight value of a feature is a category of Pearson's test against the label, zero
included. Only non-zero cells are ever materialised: the zero category's cells follow
from the class sizes. The statistic for every feature, and for every training set of a
cross-validation at once, comes from one aggregation over the non-zero entries:

* ``cells``: (set_id, feature, value, label, n) counts of non-zero entries
* ``sizes``: (set_id, label, n) training rows per label

A training set is either all training rows (set 0) or, for fold i of a k-fold search,
the rows outside fold i. Per-fold partial counts are computed once and each is added to
the k-1 training sets that contain it, so a ten-fold search costs one pass over the data,
not ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textclf.functions.stats import chi2_upper_tail
from textclf.operators.features import NUM_FEATURES

SET = "set_id"


def _other_folds(fold: Column, num_folds: int) -> Column:
    return F.explode(F.filter(F.sequence(F.lit(0), F.lit(num_folds - 1)), lambda i: i != fold))


def training_set_counts(entries: DataFrame, rows: DataFrame, fold_col: str | None = None,
                        num_folds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Contingency cells and class sizes per training set.

    ``entries`` holds (label, feature, value[, fold]) of training rows, ``rows`` one
    (label[, fold]) row per training row. Without ``fold_col`` there is one set, 0.
    """
    if fold_col is None:
        cells = (entries.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn(SET, F.lit(0)))
        sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn(SET, F.lit(0))
        return cells, sizes
    per_fold = entries.groupBy(fold_col, "feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))
    cells = (per_fold.select(_other_folds(F.col(fold_col), num_folds).alias(SET),
                             "feature", "value", "label", "n")
             .groupBy(SET, "feature", "value", "label").agg(F.sum("n").alias("n")))
    fold_sizes = rows.groupBy(fold_col, "label").agg(F.count(F.lit(1)).alias("n"))
    sizes = (fold_sizes.select(_other_folds(F.col(fold_col), num_folds).alias(SET), "label", "n")
             .groupBy(SET, "label").agg(F.sum("n").alias("n")))
    return cells, sizes


def chi2_scores(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """(set_id, feature, chi2, dof, p_value) for every feature with a non-zero entry.

    chi2 = N * (sum over cells of O^2 / (row total * class size) - 1); the zero
    category contributes (N - 2P + sum_l p_l^2/n_l) / (N - P), where P is the number of
    rows holding the feature and p_l those of label l.
    """
    class_sizes = F.broadcast(sizes.where(F.col("n") > 0).select(SET, "label", F.col("n").alias("n_l")))
    totals = F.broadcast(sizes.groupBy(SET).agg(
        F.sum("n").alias("n_total"), F.count(F.when(F.col("n") > 0, True)).alias("n_labels")))
    value_totals = cells.groupBy(SET, "feature", "value").agg(F.sum("n").alias("r_v"))
    nonzero = (cells.join(value_totals, [SET, "feature", "value"])
               .join(class_sizes, [SET, "label"])
               .groupBy(SET, "feature")
               .agg(F.sum(F.col("n") * F.col("n") / (F.col("r_v") * F.col("n_l"))).alias("a"),
                    F.sum("n").alias("n_present")))
    values = value_totals.groupBy(SET, "feature").agg(F.count(F.lit(1)).alias("values"))
    label_present = (cells.groupBy(SET, "feature", "label").agg(F.sum("n").alias("p_l"))
                     .join(class_sizes, [SET, "label"])
                     .groupBy(SET, "feature")
                     .agg(F.sum(F.col("p_l") * F.col("p_l") / F.col("n_l")).alias("b")))
    stats = (nonzero.join(values, [SET, "feature"]).join(label_present, [SET, "feature"])
             .join(totals, SET))
    has_zero = F.col("n_present") < F.col("n_total")
    zero_term = F.when(has_zero, (F.col("n_total") - 2 * F.col("n_present") + F.col("b")) / (F.col("n_total") - F.col("n_present"))) \
        .otherwise(F.lit(0.0))
    chi2 = F.greatest(F.col("n_total") * (F.col("a") + zero_term - 1.0), F.lit(0.0))
    categories = F.col("values") + F.when(has_zero, 1).otherwise(0)
    dof = ((categories - 1) * (F.col("n_labels") - 1)).cast("bigint")
    scored = stats.select(SET, F.col("feature").cast("int").alias("feature"),
                          chi2.alias("chi2"), dof.alias("dof"))
    return scored.withColumn("p_value", chi2_upper_tail(F.col("chi2"), F.col("dof")))


def ranked_features(scores: DataFrame, sets: DataFrame, max_k: int,
                    num_features: int = NUM_FEATURES) -> DataFrame:
    """Top ``max_k`` features per training set: (set_id, rank, feature, chi2, p_value).

    chi2 is rounded to 6 decimals and the p-value recomputed from the rounded value, so
    features with equal tables tie exactly. Order: p-value ascending, chi2 descending,
    feature ascending; features never seen score chi2 0, p 1 and fill remaining ranks
    by index. The candidate space per set is the fixed hash width, not the data.
    """
    universe = sets.select(SET, F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("feature"))
    scored = scores.select(SET, "feature", F.round("chi2", 6).alias("chi2"), "dof")
    full = (universe.join(scored, [SET, "feature"], "left")
            .select(SET, "feature",
                    F.coalesce(F.col("chi2"), F.lit(0.0)).alias("chi2"),
                    F.coalesce(F.col("dof"), F.lit(0).cast("bigint")).alias("dof")))
    full = full.withColumn("p_value", chi2_upper_tail(F.col("chi2"), F.col("dof")))
    order = Window.partitionBy(SET).orderBy(F.col("p_value").asc(), F.col("chi2").desc(),
                                            F.col("feature").asc())
    return (full.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= max_k)
            .select(SET, "rank", "feature", "chi2", "p_value"))


def feature_ranges(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """(set_id, feature, min, max) of each feature's dense value over a training set:
    absent rows count as 0, so the minimum is 0 unless every row holds the feature."""
    totals = F.broadcast(sizes.groupBy(SET).agg(F.sum("n").alias("n_total")))
    per = cells.groupBy(SET, "feature").agg(F.sum("n").alias("n_present"), F.min("value").alias("vmin"),
                                            F.max("value").alias("vmax"))
    return (per.join(totals, SET)
            .select(SET, "feature",
                    F.when(F.col("n_present") >= F.col("n_total"), F.col("vmin"))
                    .otherwise(F.least(F.col("vmin"), F.lit(0.0))).alias("min"),
                    F.when(F.col("n_present") >= F.col("n_total"), F.col("vmax"))
                    .otherwise(F.greatest(F.col("vmax"), F.lit(0.0))).alias("max")))
