"""Multinomial Naive Bayes on chi-square-selected, min-max-scaled sparse features.

Fitting is an aggregation over the non-zero entries, for any number of training sets
(cross-validation folds), feature counts k and smoothing values at once:

    prior_c  = ln((n_c + s) / (N + C s))
    theta_cj = ln((S_cj + s) / (S_c + k s)),   S_cj = sum of scaled x_j over rows of c

with x_j = (v_j - min_j) / (max_j - min_j), or 0.5 for a constant feature. Because an
absent entry scales to 0 (or to 0.5 for a constant feature), S_cj needs only the
non-zero entries and the class sizes.

Scoring is sparse too: score_c = const_c + sum over present features of x_j theta_cj,
where const_c holds the prior and the 0.5-weighted constant features. x_j is floored at
0 (a test value below the training minimum), never clipped above. Labels missing from
a training set score minus infinity, so predictions are always labels seen in training;
ties go to the smallest label.

A model is two tables: ``log_prob`` (model keys, label, feature, log_prob; feature -1
for priors) and ``selected`` (model keys, rank, feature, min, max).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.operators.selection import SET

MODEL_KEYS = [SET, "num_features", "smoothing"]

# Values of all scoring tables together (features x labels x models) that every task gets at a time.
BROADCAST_VALUES = 8_000_000
SCORED_ROWS = 100  # rows whose products with one model are formed at once


@dataclass
class Fit:
    """Sufficient statistics of Naive Bayes models for several training sets and k.

    ``sparse_sums`` holds S_cj only where label c has entries of a non-constant
    selected feature j; every other S_cj is 0 (non-constant) or 0.5 n_c (constant).
    """

    selected: DataFrame       # set_id, rank, feature, min, max
    class_sizes: DataFrame    # set_id, label, n_c
    totals: DataFrame         # set_id, n_total, n_labels
    sparse_sums: DataFrame    # set_id, rank, feature, label, s_cj
    class_totals: DataFrame   # set_id, num_features, label, s_c, constant_features


def fit(cells: DataFrame, sizes: DataFrame, ranks: DataFrame, ranges: DataFrame,
        ks: list[int]) -> Fit:
    """Aggregate what every (training set, k) model needs from the contingency cells."""
    ks = sorted(ks)
    selected = (ranks.where(F.col("rank") <= ks[-1]).select(SET, "rank", "feature")
                .join(ranges, [SET, "feature"], "left")
                .select(SET, "rank", "feature",
                        F.coalesce(F.col("min"), F.lit(0.0)).alias("min"),
                        F.coalesce(F.col("max"), F.lit(0.0)).alias("max")))
    class_sizes = sizes.where(F.col("n") > 0).select(SET, "label", F.col("n").alias("n_c"))
    totals = class_sizes.groupBy(SET).agg(F.sum("n_c").alias("n_total"), F.count(F.lit(1)).alias("n_labels"))
    span = F.col("max") - F.col("min")
    sums = cells.groupBy(SET, "feature", "label").agg(
        F.sum(F.col("value") * F.col("n")).alias("s_raw"), F.sum("n").alias("p"))
    sparse_sums = (sums.join(selected.where(span > 0), [SET, "feature"])
                   .select(SET, "rank", "feature", "label",
                           ((F.col("s_raw") - F.col("p") * F.col("min")) / span).alias("s_cj")))
    per_label = sparse_sums.groupBy(SET, "label").agg(
        *[F.sum(F.when(F.col("rank") <= k, F.col("s_cj"))).alias(f"_s{k}") for k in ks])
    constants = selected.groupBy(SET).agg(
        *[F.count(F.when((span <= 0) & (F.col("rank") <= k), True)).alias(f"_m{k}") for k in ks])
    joined = class_sizes.join(per_label, [SET, "label"], "left").join(constants, SET)
    per_k = F.explode(F.array(*[
        F.struct(F.lit(k).alias("num_features"),
                 (F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) + 0.5 * F.col("n_c") * F.col(f"_m{k}")).alias("s_c"),
                 F.col(f"_m{k}").alias("constant_features"))
        for k in ks]))
    class_totals = joined.select(SET, "label", per_k.alias("_k")).select(
        SET, "_k.num_features", "label", "_k.s_c", "_k.constant_features")
    return Fit(selected, class_sizes, totals, sparse_sums, class_totals)


def _smoothing(smoothings: list[float]) -> F.Column:
    return F.explode(F.array(*[F.lit(float(s)) for s in smoothings])).alias("smoothing")


def log_prob_table(model: Fit, smoothings: list[float]) -> DataFrame:
    """(set_id, num_features, smoothing, label, feature, log_prob) for every selected
    feature and training label, plus priors at feature -1. The full k x C table of each
    model; scoring does not need it, reporting and persistence do."""
    span = F.col("max") - F.col("min")
    grid = (model.selected.join(model.class_sizes, SET)
            .join(model.sparse_sums.select(SET, "feature", "label", "s_cj"), [SET, "feature", "label"], "left")
            .select(SET, "rank", "feature", "label",
                    F.when(span > 0, F.coalesce(F.col("s_cj"), F.lit(0.0)))
                    .otherwise(0.5 * F.col("n_c")).alias("s_cj")))
    terms = (grid.join(model.class_totals, [SET, "label"])
             .where(F.col("rank") <= F.col("num_features"))
             .select("*", _smoothing(smoothings))
             .select(*MODEL_KEYS, "label", "feature",
                     (F.log(F.col("s_cj") + F.col("smoothing"))
                      - F.log(F.col("s_c") + F.col("num_features") * F.col("smoothing"))).alias("log_prob")))
    priors = (model.class_totals.select(SET, "num_features", "label").join(model.class_sizes, [SET, "label"])
              .join(model.totals, SET).select("*", _smoothing(smoothings))
              .select(*MODEL_KEYS, "label", F.lit(-1).alias("feature"),
                      (F.log(F.col("n_c") + F.col("smoothing"))
                       - F.log(F.col("n_total") + F.col("n_labels") * F.col("smoothing"))).alias("log_prob")))
    return priors.unionByName(terms)


def fit_tables(cells: DataFrame, sizes: DataFrame, ranks: DataFrame, ranges: DataFrame,
               ks: list[int], smoothings: list[float]) -> tuple[DataFrame, DataFrame]:
    """Fit every (training set, k, smoothing) model; returns (log_prob, selected)."""
    model = fit(cells, sizes, ranks, ranges, ks)
    return log_prob_table(model, smoothings), model.selected


def _dense(pairs: F.Column, value: str, fill: float, num_labels: int) -> F.Column:
    """Values by label 0..L-1 from (label, value) pairs. Labels are consecutive, so
    when all are present the sorted pairs are already in place; gaps take ``fill``."""
    ordered = F.array_sort(pairs)
    lookup = F.map_from_entries(pairs)
    by_lookup = F.transform(F.sequence(F.lit(0), F.lit(num_labels - 1)),
                            lambda i: F.coalesce(F.element_at(lookup, i.cast("double")), F.lit(fill)))
    in_place = F.transform(ordered, lambda p: p.getField(value))
    return F.when(F.size(pairs) == num_labels, in_place).otherwise(by_lookup)


def scoring_tables_from_fit(model: Fit, smoothings: list[float],
                            num_labels: int) -> tuple[DataFrame, DataFrame]:
    """Scoring tables of every (training set, k, smoothing) model, built from the
    sparse sums as label arrays, without materialising the k x C log-probabilities."""
    span = F.col("max") - F.col("min")
    s_arrays = (model.sparse_sums.groupBy(SET, "feature")
                .agg(F.collect_list(F.struct("label", "s_cj")).alias("_pairs"))
                .join(model.selected.where(span > 0), [SET, "feature"])
                .select(SET, "feature", "rank", "min", span.alias("span"),
                        _dense(F.col("_pairs"), "s_cj", 0.0, num_labels).alias("_s")))
    c_arrays = (model.class_totals.groupBy(SET, "num_features")
                .agg(F.collect_list(F.struct("label", "s_c")).alias("_pc"),
                     F.max("constant_features").alias("_m")))
    terms = (s_arrays.join(c_arrays, SET).where(F.col("rank") <= F.col("num_features"))
             .select("*", _smoothing(smoothings))
             .select(*MODEL_KEYS, "feature", "min", "span",
                     F.zip_with("_s", _dense(F.col("_pc"), "s_c", 0.0, num_labels),
                                lambda sj, sc: F.log(sj + F.col("smoothing"))
                                - F.log(sc + F.col("num_features") * F.col("smoothing"))).alias("theta")))
    sizes = (model.class_sizes.groupBy(SET).agg(F.collect_list(F.struct("label", "n_c")).alias("_pn"))
             .join(model.totals, SET))
    consts = (c_arrays.join(sizes, SET).select("*", _smoothing(smoothings))
              .select(*MODEL_KEYS, F.zip_with(
                  _dense(F.col("_pn"), "n_c", 0.0, num_labels), _dense(F.col("_pc"), "s_c", 0.0, num_labels),
                  lambda n, sc: F.when(n <= 0, F.lit(float("-inf"))).otherwise(
                      F.log(n + F.col("smoothing"))
                      - F.log(F.col("n_total") + F.col("n_labels") * F.col("smoothing"))
                      + 0.5 * F.col("_m") * (F.log(0.5 * n + F.col("smoothing"))
                                             - F.log(sc + F.col("num_features") * F.col("smoothing")))))
                      .alias("const")))
    return terms, consts


def scoring_tables(log_prob: DataFrame, selected: DataFrame,
                    num_labels: int) -> tuple[DataFrame, DataFrame]:
    """Per-feature theta arrays over all labels and per-model constant arrays."""
    theta = log_prob.where(F.col("feature") >= 0).join(
        selected.select(SET, "feature", "rank", "min", "max"), [SET, "feature"])
    theta = theta.where(F.col("rank") <= F.col("num_features"))
    span = F.col("max") - F.col("min")

    terms = (theta.where(span > 0)
             .groupBy(*MODEL_KEYS, "feature", "min", "max")
             .agg(F.collect_list(F.struct("label", "log_prob")).alias("_pairs"))
             .select(*MODEL_KEYS, "feature", "min", (F.col("max") - F.col("min")).alias("span"),
                     _dense(F.col("_pairs"), "log_prob", 0.0, num_labels).alias("theta")))
    constant = (theta.where(span <= 0).groupBy(*MODEL_KEYS, "label")
                .agg(F.sum(0.5 * F.col("log_prob")).alias("c_sum")))
    priors = log_prob.where(F.col("feature") < 0).select(*MODEL_KEYS, "label", F.col("log_prob").alias("prior"))
    consts = (priors.join(constant, [*MODEL_KEYS, "label"], "left")
              .select(*MODEL_KEYS, "label",
                      (F.col("prior") + F.coalesce(F.col("c_sum"), F.lit(0.0))).alias("c"))
              .groupBy(*MODEL_KEYS)
              .agg(F.collect_list(F.struct("label", "c")).alias("_pairs"))
              .select(*MODEL_KEYS, _dense(F.col("_pairs"), "c", float("-inf"), num_labels).alias("const")))
    return terms, consts


def _model_groups(terms: DataFrame, num_labels: int) -> list[list[tuple]]:
    """The models (keys) in groups of ``BROADCAST_VALUES`` values, or of one larger model."""
    groups, size = [], BROADCAST_VALUES + 1
    for row in terms.groupBy(*MODEL_KEYS).count().orderBy(*MODEL_KEYS).collect():
        size += row["count"] * num_labels
        if size > BROADCAST_VALUES:
            groups.append([])
            size = row["count"] * num_labels
        groups[-1].append(tuple(row[k] for k in MODEL_KEYS))
    return groups


def score_rows(rows: DataFrame, vector: str, keys: list[str], terms: DataFrame, consts: DataFrame,
               num_labels: int, label: str | None = None) -> DataFrame:
    """Predict rows (keys, set_id, sparse ``vector``) under every model of their training set.

    With ``label``, the column of the true label, ``log_loss`` is added: -ln of the probability
    that the model gives it, at most that of 1e-15.

    The models' size depends on features, labels and grid points, not on the rows. They go to
    every task, which scores its rows where they are, ``BROADCAST_VALUES`` values at a time.
    """
    constants = {tuple(row[k] for k in MODEL_KEYS): np.array(row["const"], dtype=float) for row in consts.collect()}
    groups = _model_groups(terms, num_labels)
    bare = [name for name in constants if not any(name in group for group in groups)]  # constant features only
    found = None
    for group in [*groups, bare] if bare or not groups else groups:
        own = rows.where(F.col(SET).isin(sorted({int(name[0]) for name in group})))
        part = _score(own, vector, keys, terms, {name: constants[name] for name in group}, num_labels, label)
        found = part if found is None else found.unionByName(part)
    return found


def _score(rows: DataFrame, vector: str, keys: list[str], terms: DataFrame, constants: dict[tuple, np.ndarray],
           num_labels: int, label: str | None) -> DataFrame:
    models: dict[int, list[tuple]] = {}
    spark = rows.sparkSession
    if constants:
        kinds = ", ".join(f"{k} {t}" for k, t in terms.select(*MODEL_KEYS).dtypes)
        own = terms.join(F.broadcast(spark.createDataFrame(list(constants), kinds)), MODEL_KEYS)
        parts = {name: part.sort_values("feature") for name, part in own.toPandas().groupby(MODEL_KEYS)}
    for name, const in constants.items():
        part = parts.get(name)
        theta = np.zeros((0, num_labels)) if part is None else np.stack(part["theta"])
        low, span, feature = (np.zeros(0),) * 3 if part is None else (part[c].to_numpy() for c in ("min", "span", "feature"))
        models.setdefault(name[0], []).append((*name[1:], feature, low, span, theta, const))
    shared = spark.sparkContext.broadcast(models)
    carried = list(dict.fromkeys([*keys, SET]))
    results = ["num_features", "smoothing", "prediction"] + ["log_loss"] * (label is not None)

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = batch.column(SET).to_numpy()
        lists = batch.column("_indices")
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
        indices, values = lists.flatten().to_numpy(), batch.column("_values").flatten().to_numpy()
        for own in np.unique(sets):
            mine = np.flatnonzero(sets == own)
            for k, smoothing, feature, low, span, theta, const in shared.value.get(int(own), []):
                place = np.searchsorted(feature, indices)
                known = (place < len(feature)) & (sets[row] == own)
                known[known] = feature[place[known]] == indices[known]
                at, place = row[known], place[known]
                x = np.maximum((values[known] - low[place]) / span[place], 0.0)
                scores = np.tile(const, (batch.num_rows, 1))
                if len(at):
                    first = np.flatnonzero(np.diff(at, prepend=-1))
                    scores[at[first]] += np.add.reduceat(x[:, None] * theta[place], first)
                scores = scores[mine]
                columns = [pa.array(np.full(len(mine), k, dtype=np.int32)), pa.array(np.full(len(mine), smoothing)),
                           pa.array(scores.argmax(axis=1).astype(float))]
                if label is not None:
                    top = scores.max(axis=1)
                    truth = scores[np.arange(len(mine)), batch.column("_label").to_numpy()[mine].astype(np.int64)]
                    loss = top - truth + np.log(np.exp(scores - top[:, None]).sum(axis=1))
                    columns.append(pa.array(np.minimum(loss, -np.log(1e-15))))
                kept = batch.take(pa.array(mine))
                yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in carried), *columns], [*carried, *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SCORED_ROWS):
                yield from scored(batch.slice(first, SCORED_ROWS))

    raw = F.unwrap_udt(vector)
    truth = [] if label is None else [F.col(label).alias("_label")]
    plain = rows.select(*carried, *truth, raw.getField("indices").alias("_indices"), raw.getField("values").alias("_values"))
    kinds = dict(plain.select(*carried).dtypes) | {"num_features": "int"} | dict.fromkeys(results[1:], "double")
    return plain.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in kinds.items()))
