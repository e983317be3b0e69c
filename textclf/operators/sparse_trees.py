"""Decision trees and random forests on sparse rows.

Trees grow level by level, those of several forests together. Each level is one aggregation:
tasks find the node of every row and count (node, feature, bin, label) over the row's non-zero
entries only. What the rows without a feature add to a node follows from the node's totals, so
no row is ever made dense, and the counts don't grow with the hash width times the rows. Nodes
that are left with few rows are dealt to tasks, each of which grows all that is below its node.

A forest weights rows by Poisson(1) draws from a hash of the row's key and the tree, and a
node considers the features that a hash of the node picks. The same rows therefore give the
same forest in any order and partitioning, and after any lost task.

Weights of features must not be negative; a missing one counts as 0. Rows go left at a split
if their value is at most its threshold. Equal gains go to the smallest feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textclf.operators.folds import SEED
from textclf.operators.selection import SET

BINS = 256                 # at most so many bins for a feature
BATCH_ROWS = 500           # rows counted at once
TASK_CELLS = 2_000_000     # counts that a task adds up before it sends them
SMALL_ENTRIES = 2_000_000  # of a node whose subtree one task grows
SMALL_PARTS = 400          # tasks for such nodes at most
TOTALS = -1  # feature number of a node's label totals among its counts
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))  # of mean 1: chance of at most 0, 1, 2, ...


def _hash(*parts) -> np.ndarray:
    """A hash of integers or integer arrays, as a fraction of 1."""
    x = np.uint64(0)
    with np.errstate(over="ignore"):
        for part in parts:
            x = (x ^ np.asarray(part).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(31))
    return x / 2.0**64


@dataclass
class Entries:
    """Non-zero entries of the rows of a batch, by row and then by feature."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch, features: str = "indices", values: str = "values") -> Entries:
        lists = batch.column(features)
        return Entries(batch.num_rows, np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy()),
                       lists.flatten().to_numpy().astype(np.int64), batch.column(values).flatten().to_numpy())

    def leaf(self, tree: int, splits: Splits) -> np.ndarray:
        """The node of ``tree`` at which each row ends. The root is 1, the children of n are 2n and 2n + 1."""
        node = np.ones(self.rows, dtype=np.int64)
        keys, moving = (self.row << 32) + self.feature, np.arange(self.rows)
        while len(moving):
            at, found = _find(splits.code, (tree << 32) + node[moving])
            moving, at = moving[found], at[found]
            entry, held = _find(keys, (moving << 32) + splits.feature[at])
            value = np.zeros(len(moving))
            value[held] = self.value[entry[held]]
            node[moving] = 2 * node[moving] + (value > splits.cut[at])
        return node


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, whether it is there) of each wanted value."""
    at = np.searchsorted(ordered, wanted)
    found = at < len(ordered)
    found[found] = ordered[at[found]] == wanted[found]
    return at, found


@dataclass
class Splits:
    """Inner nodes, ordered by ``code``: tree * 2**32 + node."""

    code: np.ndarray
    feature: np.ndarray
    cut: np.ndarray

    @staticmethod
    def none() -> Splits:
        return Splits(*(np.empty(0, dtype=np.int64) for _ in range(3)))

    def with_more(self, *more: np.ndarray) -> Splits:
        code, feature, cut = (np.append(old, new) for old, new in zip((self.code, self.feature, self.cut), more))
        order = np.argsort(code)
        return Splits(code[order], feature[order], cut[order])


@dataclass
class SparseForest:
    """Fitted trees: ``splits`` (tree, node, feature, threshold) and ``leaves`` (tree, node,
    label, share), the share of each label among the training rows that ended there."""

    splits: pd.DataFrame
    leaves: pd.DataFrame
    num_labels: int

    def predict(self, rows: DataFrame, keep: list[str], vector: str = "tf_idf") -> DataFrame:
        """``keep`` and the prediction of each row: the label with the greatest sum of shares over
        all trees, the smallest one of equal ones."""
        shared = rows.sparkSession.sparkContext.broadcast(Votes.of(self))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best, = shared.value.predictions(Entries.of(batch), [None])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(best.astype(float))], [*keep, "prediction"])

        kinds = dict(rows.select(*keep).dtypes)
        return rows.select(*keep, *_lists(vector)).mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", prediction double")

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        for name, table, kind in (("splits", self.splits, "tree int, node long, feature int, threshold double"),
                                  ("leaves", self.leaves, "tree int, node long, label int, share double"),
                                  ("labels", pd.DataFrame({"num_labels": [self.num_labels]}), "num_labels int")):
            spark.createDataFrame(table, kind).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> SparseForest:
        splits, leaves, labels = (spark.read.parquet(f"{path}/{name}").toPandas() for name in ("splits", "leaves", "labels"))
        return SparseForest(splits, leaves, int(labels["num_labels"].iloc[0]))


@dataclass
class Votes:
    """A forest as tasks use it: inner nodes, and the shares of labels in each leaf."""

    inner: Splits
    ends: np.ndarray     # codes of the leaves
    bounds: np.ndarray   # where each leaf's labels begin
    label: np.ndarray
    share: np.ndarray
    trees: list[int]
    num_labels: int

    @staticmethod
    def of(forest: SparseForest) -> Votes:
        splits = forest.splits.sort_values(["tree", "node"])
        leaves = forest.leaves.sort_values(["tree", "node", "label"])
        code = lambda table: (table["tree"].to_numpy(np.int64) << 32) + table["node"].to_numpy(np.int64)
        inner = Splits(code(splits), splits["feature"].to_numpy(np.int64), splits["threshold"].to_numpy(float))
        ends, start = np.unique(code(leaves), return_index=True)
        return Votes(inner, ends, np.append(start, len(leaves)), leaves["label"].to_numpy(np.int64), leaves["share"].to_numpy(float),
                     sorted(set(leaves["tree"])), forest.num_labels)

    def predictions(self, entries: Entries, sizes: list[int | None]) -> Iterator[np.ndarray]:
        """The label of each row by the first trees, for each of the ascending ``sizes``; None: by all."""
        votes, waiting = np.zeros((entries.rows, self.num_labels)), list(self.trees)
        for size in sizes:
            while waiting and (size is None or waiting[0] < size):
                tree = waiting.pop(0)
                at, _ = _find(self.ends, (tree << 32) + entries.leaf(tree, self.inner))
                held = self.bounds[at + 1] - self.bounds[at]
                each = np.repeat(self.bounds[at] - np.cumsum(held) + held, held) + np.arange(held.sum())
                votes[np.repeat(np.arange(entries.rows), held), self.label[each]] += self.share[each]
            yield votes.round(9).argmax(axis=1)


def correct_rows(grown: Grown, rows: DataFrame, depths: list[int], sizes: list[int], vector: str = "tf_idf") -> dict[tuple[int, int], int]:
    """How many of ``rows`` (label, sparse ``vector``) each forest of ``grown`` that is cut to one of
    ``depths`` and to its first trees (``sizes``) predicts correctly, in one pass over the rows."""
    depths, sizes = sorted(set(depths)), sorted(set(sizes))
    shared = rows.sparkSession.sparkContext.broadcast([Votes.of(grown.forest(depth, sizes[-1])) for depth in depths])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, label = Entries.of(batch), batch.column("label").to_numpy()
            hits = [(depth, size, int((best == label).sum())) for depth, forest in zip(depths, shared.value)
                    for size, best in zip(sizes, forest.predictions(entries, sizes))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)], ["depth", "size", "hits"])

    found = (rows.select("label", *_lists(vector)).mapInArrow(run, "depth long, size long, hits long")
             .groupBy("depth", "size").agg(F.sum("hits").alias("hits")).collect())
    shared.destroy()
    return {(r["depth"], r["size"]): r["hits"] for r in found}


def _lists(vector: str) -> list[Column]:
    raw = F.unwrap_udt(vector)
    return [raw.getField("indices").alias("indices"), raw.getField("values").alias("values")]


# ---------------------------------------------------------------- bins


@dataclass(frozen=True)
class Plan:
    """A forest to grow: its training set, and how many of the set's features it may use."""

    training_set: int = 0
    num_features: int = 1
    max_depth: int = 15
    max_bins: int = 32
    num_trees: int = 1


@dataclass
class Bins:
    """Bins of several forests. A code stands for a feature and a range of its values that no
    forest parts; ``of`` gives each forest's bin for it. Bin 0 holds the rows without the feature,
    and all rows where a forest doesn't use it."""

    feature: np.ndarray       # of each code
    of: list[np.ndarray]      # for each forest, the bin of each code
    cuts: list[tuple[np.ndarray, np.ndarray]]  # for each forest, its (feature, threshold), both ascending

    @staticmethod
    def build(feature: np.ndarray, threshold: np.ndarray, owned: list[np.ndarray]) -> tuple[Bins, np.ndarray, np.ndarray, np.ndarray]:
        """Also (features, bounds of their thresholds, thresholds), to find a value's code.
        ``owned``: which of the thresholds each forest has."""
        order = np.lexsort((threshold, feature))
        feature, threshold = feature[order], threshold[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (feature[1:] != feature[:-1]) | (threshold[1:] != threshold[:-1])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        feature, threshold = feature[new], threshold[new]
        known, first = np.unique(feature, return_index=True)
        bounds = np.append(first, len(feature)).astype(np.int64)
        number = np.repeat(np.arange(len(known)), np.diff(bounds) + 1)
        until = np.arange(len(number)) - number
        of, cuts = [], []
        for own in owned:
            held = np.zeros(len(feature), dtype=bool)
            held[place[own]] = True
            below = np.concatenate([[0], np.cumsum(held)])
            of.append((below[until] - below[bounds[number]]).astype(np.uint8))
            cuts.append((feature[held], threshold[held]))
        return Bins(known[number], of, cuts), known, bounds, threshold


def thresholds(values: DataFrame, rows: DataFrame, max_bins: list[int]) -> DataFrame:
    """(set_id, max_bins, feature, rank, thresholds ascending) from (set_id, rank, feature, min, max,
    value, n), the counts of non-zero values, and (set_id, rows).

    Values are scaled by ``min`` and ``max``, and the thresholds scaled back, so that they hold for
    rows as they are.
    With up to ``max_bins`` different values, 0 included, a threshold lies midway between each
    two neighbours. With more, values are joined into bins of about equally many rows. Features
    with a single value have no threshold and are left out.
    """
    own = [SET, "rank", "feature", "min", "max"]
    span = F.when(F.col("max") > F.col("min"), F.col("max") - F.col("min")).otherwise(1.0)
    held = values.withColumn("value", (F.col("value") - F.col("min")) / span).groupBy(*own, "value").agg(F.sum("n").alias("n"))
    absent = (held.groupBy(*own).agg(F.sum("n").alias("n")).join(F.broadcast(rows), SET)
              .select(*own, F.lit(0.0).alias("value"), (F.col("rows") - F.col("n")).alias("n")).where("n > 0"))
    order = Window.partitionBy(*own).orderBy("value")
    counted = held.unionByName(absent).select(
        *own, "value", F.lead("value").over(order).alias("following"), F.sum("n").over(order).alias("until"), "n",
        F.count(F.lit(1)).over(Window.partitionBy(*own)).alias("different"))
    counted = (counted.where(F.col("following").isNotNull()).join(F.broadcast(rows), SET)
               .withColumn("max_bins", F.explode(F.array(*[F.lit(b) for b in max_bins]))))
    bin_of = lambda count: F.floor(count * F.col("max_bins").cast("double") / F.greatest(F.col("rows"), F.lit(1)).cast("double"))
    chosen = (F.col("different") <= F.col("max_bins")) | (bin_of(F.col("until")) > bin_of(F.col("until") - F.col("n")))
    middle = F.col("min") + (F.col("value") + F.col("following")) / 2 * span
    return (counted.where(chosen).groupBy(*own, "max_bins").agg(F.array_sort(F.collect_list(middle)).alias("thresholds"))
            .withColumn("thresholds", F.slice("thresholds", F.lit(1), F.col("max_bins") - 1)))


def _bins(values: DataFrame, rows: DataFrame, plans: list[Plan]) -> tuple[Bins, np.ndarray, np.ndarray, np.ndarray]:
    found = thresholds(values, rows, sorted({p.max_bins for p in plans})).toArrow().combine_chunks()
    lists = found.column("thresholds").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    sets, bins, rank, feature = (np.repeat(found.column(c).to_numpy(), sizes) for c in (SET, "max_bins", "rank", "feature"))
    owned = [(sets == p.training_set) & (bins == p.max_bins) & (rank <= p.num_features) for p in plans]
    return Bins.build(feature.astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False).astype(float), owned)


def _coded(rows: DataFrame, keys: list[str], vector: str, fold: str | None, features: np.ndarray, bounds: np.ndarray,
           cuts: np.ndarray) -> DataFrame:
    """(row, label, fold, codes): a hash of each row's keys, and the codes of its entries."""
    shared = rows.sparkSession.sparkContext.broadcast((features, bounds, np.append(cuts, np.inf)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, bounds, cuts = shared.value
        for batch in batches:
            entries = Entries.of(batch)
            at, known = _find(features, entries.feature)
            at, value = at[known], entries.value[known]
            low, high = bounds[at], bounds[at + 1]
            while (low < high).any():  # binary search for the first threshold that isn't below the value
                middle = (low + high) // 2
                below = (cuts[middle] < value) & (low < high)
                low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(high, middle))
            above = low > bounds[at]   # the others count as absent
            ends = np.concatenate([[0], np.cumsum(np.bincount(entries.row[known][above], minlength=batch.num_rows))]).astype(np.int32)
            codes = pa.ListArray.from_arrays(ends, pa.array((low + at)[above].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "label", "fold")), codes], ["row", "label", "fold", "codes"])

    plain = rows.select(F.xxhash64(*keys).alias("row"), F.col("label").cast("int"),
                        (F.lit(-1) if fold is None else F.col(fold)).cast("int").alias("fold"), *_lists(vector))
    return plain.mapInArrow(run, "row long, label int, fold int, codes array<int>")


# ---------------------------------------------------------------- splits


def _running(x: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Running sums of ``x`` that start anew wherever ``place``, the place in a group, is 0."""
    step, most = 1, place.max(initial=0)
    while step <= most:
        x = x + np.where(place >= step, np.concatenate([np.zeros(step), x[:-step]]), 0.0)
        step *= 2
    return x


def _places(group: np.ndarray) -> np.ndarray:
    """Place of each item in its group; groups lie together."""
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))


def best_of_counts(node: np.ndarray, feature: np.ndarray, bin_: np.ndarray, label: np.ndarray, n: np.ndarray,
                   totals: np.ndarray, impurity: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, feature, bin) of the best split of each node that has one, as ``best_splits``
    finds them; ``totals``: rows of each node and label."""
    labels = totals.shape[1]
    if not len(node):
        return node, feature, bin_
    if impurity == "gini":
        f = np.square
    else:
        f = lambda x: x * np.log2(np.maximum(x, 1.0))
    width = int(feature.max(initial=0)) + 1
    place = node * width + feature
    cells, number = np.unique((place * labels + label) * BINS + (BINS - 1 - bin_), return_inverse=True)
    n = np.bincount(number, n, len(cells))
    group, down = np.divmod(cells, BINS)
    place, label = np.divmod(group, labels)
    total, right = totals[place // width, label], _running(n, _places(group))
    on_right, on_left = f(right) - f(right - n), f(total - right) - f(total - right + n)
    steps, number = np.unique(place * BINS + down, return_inverse=True)
    place, down = np.divmod(steps, BINS)
    inside, bin_ = _places(place), BINS - 1 - down
    n, on_right, on_left = (_running(np.bincount(number, x, len(steps)), inside) for x in (n, on_right, on_left))
    node, feature = np.divmod(place, width)
    rows, whole = totals.sum(axis=1)[node], f(totals).sum(axis=1)[node]
    lower = np.where(np.append(inside[1:], 0) > 0, np.append(bin_[1:], 0), 0)
    left = rows - n
    used = (left > 0) & (lower < bin_)
    node, feature, lower, n, left, rows, whole, on_right, on_left = (
        x[used] for x in (node, feature, lower, n, left, rows, whole, on_right, on_left))
    if impurity == "gini":
        gain = ((whole + on_left) / left + on_right / n - whole / rows) / rows
    else:
        gain = (f(rows) - whole - f(left) + whole + on_left - f(n) + on_right) / rows
    gain = gain.round(12)
    order = np.lexsort((lower, feature, -gain, node))
    order = order[gain[order] > 0]
    order = order[np.diff(node[order], prepend=-1) != 0]
    return node[order], feature[order], lower[order]


def best_splits(counts: DataFrame, totals: pd.DataFrame, impurity: str) -> DataFrame:
    """(node, feature, bin, left, right) of the best split of each node that has one, with the
    rows on its two sides.

    ``counts``: (node, feature, bin, label, n) over non-zero entries; ``totals``: (node, label,
    n) over all rows. Rows up to ``bin`` go left. Going down from the highest
    bin, the right side's sum over labels of f(count) changes only where a count does, and so
    does the left side's; f is the square for Gini and n log n for entropy.
    """
    square = impurity == "gini"

    def f(n: Column) -> Column:
        return n * n if square else F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    each = totals["n"].to_numpy(float)
    known = totals.assign(total=each, rows=each, whole=each**2 if square else each * np.log2(each))
    known[["rows", "whole"]] = known.groupby("node")[["rows", "whole"]].transform("sum")
    by_label = counts.sparkSession.createDataFrame(known[["node", "label", "total", "rows", "whole"]],
                                                   "node long, label long, total double, rows double, whole double")
    cells = (counts.where(F.col("feature") != TOTALS).repartition("node", "feature")
             .groupBy("node", "feature", "bin", "label").agg(F.sum("n").cast("double").alias("n")).join(by_label, ["node", "label"]))
    down = Window.partitionBy("node", "feature", "label").orderBy(F.desc("bin"))
    right = F.sum("n").over(down)
    moved = cells.select("node", "feature", "bin", "n", "total", "rows", "whole", right.alias("right"), (right - F.col("n")).alias("before"))
    change = moved.groupBy("node", "feature", "bin").agg(
        F.first("rows").alias("rows"), F.first("whole").alias("whole"), F.sum("n").alias("n"), F.sum(f(F.col("right")) - f(F.col("before"))).alias("on_right"),
        F.sum(f(F.col("total") - F.col("right")) - f(F.col("total") - F.col("before"))).alias("on_left"))
    below = Window.partitionBy("node", "feature").orderBy(F.desc("bin"))
    sides = change.select("node", "feature", "rows", "whole", F.lead("bin", 1, 0).over(below).alias("lower"), "bin",
                          *[F.sum(c).over(below).alias(c) for c in ("n", "on_right", "on_left")])
    left, left_sum = F.col("rows") - F.col("n"), F.col("whole") + F.col("on_left")
    if square:
        gain = (left_sum / left + F.col("on_right") / F.col("n") - F.col("whole") / F.col("rows")) / F.col("rows")
    else:
        gain = (f(F.col("rows")) - F.col("whole") - f(left) + left_sum - f(F.col("n")) + F.col("on_right")) / F.col("rows")
    found = (sides.where((left > 0) & (F.col("lower") < F.col("bin")))
             .select("node", "feature", F.col("lower").alias("bin"), left.alias("left"), F.col("n").alias("right"),
                     F.round(gain, 12).alias("gain")).where("gain > 0"))
    best = F.max_by(F.struct("feature", "bin", "left", "right"), F.struct("gain", -F.col("feature"), -F.col("bin")))
    return found.groupBy("node").agg(best.alias("b")).select("node", "b.*")


# ---------------------------------------------------------------- growth


@dataclass
class Growth:
    """What tasks need to place rows in the trees grown so far."""

    bins: Bins
    plans: list[Plan]
    seed: int
    width: int         # above all features
    labels: int
    impurity: str

    def trees(self) -> list[tuple[int, int]]:
        """(forest, number in it) of each tree."""
        return [(i, t) for i, plan in enumerate(self.plans) for t in range(plan.num_trees)]

    def placed(self, batch: pa.RecordBatch, splits: list[Splits], nodes: list[np.ndarray]) -> Iterator[tuple]:
        """For each tree with ``nodes``: (tree, entries' places in the batch, their rows, the place of
        each row's node in ``nodes``, each row's weight). Rows outside have weight 0."""
        lists, fold, key = batch.column("codes"), batch.column("fold").to_numpy(), batch.column("row").to_numpy()
        codes = lists.flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        forest = None
        for tree, (i, t) in enumerate(self.trees()):
            if not len(nodes[tree]):
                continue
            if i != forest:
                forest, bins = i, self.bins.of[i][codes]
                used = np.flatnonzero(bins)
                entries = Entries(batch.num_rows, row[used], self.bins.feature[codes[used]], bins[used].astype(np.int64))
            single = self.plans[i].num_trees == 1
            weight = np.ones(len(key)) if single else np.searchsorted(_POISSON, _hash(self.seed, t, key)).astype(float)
            node, found = _find(nodes[tree], (t << 32) + entries.leaf(t, splits[tree]))
            yield tree, used, entries, node, np.where(found & (fold != self.plans[i].training_set), weight, 0.0)


def _counts(coded: DataFrame, growth: Growth, shares: list[float], splits: list[Splits], nodes: list[np.ndarray]) -> DataFrame:
    """(node, feature, bin, label, n) over all rows; ``node`` is the place among all ``nodes``."""
    shared = coded.sparkSession.sparkContext.broadcast((growth, shares, splits, nodes))

    def count(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        growth, shares, splits, nodes = shared.value
        first = np.cumsum([0, *map(len, nodes)])
        label = batch.column("label").to_numpy().astype(np.int64)
        cells, weights = [], []
        for tree, _, entries, node, weight in growth.placed(batch, splits, nodes):
            rows = np.flatnonzero(weight)
            cells.append(((first[tree] + node[rows]) * growth.width * BINS) * growth.labels + label[rows])  # feature TOTALS, moved up by one
            weights.append(weight[rows])
            held = weight[entries.row] > 0
            if shares[tree] < 1:
                held[held] = _hash(growth.seed, nodes[tree][node[entries.row[held]]], entries.feature[held]) < shares[tree]
            at = entries.row[held]
            place = ((first[tree] + node[at]) * growth.width + entries.feature[held] + 1) * BINS + entries.value[held]
            cells.append(place * growth.labels + label[at])
            weights.append(weight[at])
        return _summed(cells, weights)

    def table(cells: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        growth = shared.value[0]
        place, label = np.divmod(cells, growth.labels)
        place, bin_ = np.divmod(place, BINS)
        node, feature = np.divmod(place, growth.width)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (node, feature - 1, bin_, label, n.astype(np.int64))],
                                          ["node", "feature", "bin", "label", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                held.append(count(batch.slice(first, BATCH_ROWS)))
                size += len(held[-1][0])
                if size > TASK_CELLS:  # the same cells come again: add them up before they are sent
                    held = [_summed(*zip(*held))]
                    size = len(held[0][0])
                    if size > TASK_CELLS // 2:
                        yield table(*held[0])
                        held, size = [], 0
        if held:
            yield table(*_summed(*zip(*held)))

    return coded.mapInArrow(run, "node long, feature long, bin long, label long, n long")


def _summed(cells: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, number = np.unique(np.concatenate([np.zeros(0, np.int64), *cells]), return_inverse=True)
    return found, np.bincount(number, np.concatenate([np.zeros(0), *weights]), len(found))


def _small_nodes(coded: DataFrame, growth: Growth, shares: list[float], splits: list[Splits], nodes: list[np.ndarray]) -> pa.Table:
    """Grow all that is below ``nodes``, each in one task: (tree, node, feature, bin, label, n), a
    row for each split, and for each label of each leaf, with feature TOTALS."""
    shared = coded.sparkSession.sparkContext.broadcast((growth, shares, splits, nodes))
    names = ["tree", "node", "labels", "weights", "sizes", "codes"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        growth, _, splits, nodes = shared.value
        for batch in batches:
            label, codes = batch.column("label").to_numpy(), batch.column("codes").flatten().to_numpy()
            for tree, used, entries, node, weight in growth.placed(batch, splits, nodes):
                rows = np.flatnonzero(weight)
                rows = rows[np.argsort(node[rows], kind="stable")]
                held = np.flatnonzero(weight[entries.row])
                held = held[np.argsort(node[entries.row[held]], kind="stable")]
                size = np.bincount(entries.row, minlength=batch.num_rows)[rows].astype(np.int32)
                present, first = np.unique(node[rows], return_index=True)
                ends = np.append(first, len(rows))
                until = np.concatenate([[0], np.cumsum(size)])[ends]
                out = [(tree, int(nodes[tree][p]), label[rows[a:b]].astype(np.int32).tobytes(), weight[rows[a:b]].astype(np.uint8).tobytes(),
                        size[a:b].tobytes(), codes[used[held[x:y]]].astype(np.int32).tobytes())
                       for p, a, b, x, y in zip(present, ends[:-1], ends[1:], until[:-1], until[1:])]
                if out:
                    kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        growth, shares, _, _ = shared.value
        tree, code = int(part["tree"].iloc[0]), int(part["node"].iloc[0])
        plan, of = [(growth.plans[i], growth.bins.of[i]) for i, _ in growth.trees()][tree]
        label, weight, size, codes = (np.concatenate([np.frombuffer(x, dtype=kind) for x in part[name]]) for name, kind in
                                      (("labels", np.int32), ("weights", np.uint8), ("sizes", np.int32), ("codes", np.int32)))
        found = _grow_below(code, label.astype(np.int64), weight.astype(float), np.repeat(np.arange(len(size)), size),
                            growth.bins.feature[codes], of[codes].astype(np.int64), plan.max_depth, shares[tree], growth)
        return found.assign(tree=tree)[["tree", "node", "feature", "bin", "label", "n"]]

    parts = min(SMALL_PARTS, sum(map(len, nodes)))
    return (coded.mapInArrow(deal, "tree int, node long, labels binary, weights binary, sizes binary, codes binary")
            .repartition(parts, "tree", "node").groupBy("tree", "node")
            .applyInPandas(finish, "tree int, node long, feature long, bin long, label long, n double").toArrow())


def _grow_below(code: int, label: np.ndarray, weight: np.ndarray, row: np.ndarray, feature: np.ndarray, bin_: np.ndarray,
                max_depth: int, share: float, growth: Growth) -> pd.DataFrame:
    """The tree below the node ``code`` from its rows (label, weight) and their entries."""
    codes, node, found = np.array([code]), np.zeros(len(label), dtype=np.int64), []
    depth = (code & 0xFFFFFFFF).bit_length() - 1
    while len(codes):
        totals = np.bincount(node * growth.labels + label, weight, len(codes) * growth.labels).reshape(len(codes), -1)
        at = node[row]
        chosen = slice(None) if share == 1 else _hash(growth.seed, codes[at], feature) < share
        if depth == max_depth:
            chosen = slice(0, 0)
        split, by, cut = best_of_counts(at[chosen], feature[chosen], bin_[chosen], label[row[chosen]], weight[row[chosen]], totals, growth.impurity)
        going = np.zeros(len(codes), dtype=bool)
        going[split] = True
        ended, held = np.nonzero(totals * ~going[:, None])
        found.append(pd.DataFrame({"node": codes[ended], "feature": TOTALS, "bin": 0, "label": held, "n": totals[ended, held]}))
        found.append(pd.DataFrame({"node": codes[split], "feature": by, "bin": cut, "label": 0, "n": 0.0}))
        by_node, cut_node, next_ = (np.full(len(codes), -1) for _ in range(3))
        by_node[split], cut_node[split], next_[split] = by, cut, 2 * np.arange(len(split))
        right = np.zeros(len(label), dtype=np.int64)
        right[row[(feature == by_node[at]) & (bin_ > cut_node[at])]] = 1
        stays, kept = going[node], going[at]
        place = np.cumsum(stays) - 1
        row, feature, bin_ = place[row[kept]], feature[kept], bin_[kept]
        node, label, weight = (next_[node] + right)[stays], label[stays], weight[stays]
        tree, below = codes[split] >> 32 << 32, 2 * (codes[split] & 0xFFFFFFFF)
        codes = np.stack([tree + below, tree + below + 1], axis=1).ravel()
        depth += 1
    return pd.concat(found)


@dataclass
class Grown:
    """Trees with the rows of each label in their leaves: (tree, node, label, n)."""

    splits: pd.DataFrame
    leaves: pd.DataFrame
    num_labels: int

    def forest(self, max_depth: int = 30, num_trees: int | None = None) -> SparseForest:
        """The forest of the first ``num_trees`` trees down to ``max_depth``. It is the one that
        grows with these settings, as no draw depends on them."""
        splits, leaves = self.splits, self.leaves
        if num_trees is not None:
            splits, leaves = splits[splits["tree"] < num_trees], leaves[leaves["tree"] < num_trees]
        splits = splits[splits["node"] < 2**max_depth]
        node = leaves["node"].to_numpy(np.int64)
        depth = np.frexp(node.astype(float))[1] - 1
        leaves = leaves.assign(node=node >> np.maximum(depth - max_depth, 0)).groupby(["tree", "node", "label"], as_index=False)["n"].sum()
        share = leaves["n"] / leaves.groupby(["tree", "node"])["n"].transform("sum")
        return SparseForest(splits, leaves.assign(share=share).drop(columns="n"), self.num_labels)


def grow_forests(rows: DataFrame, keys: list[str], values: DataFrame, plans: list[Plan], num_labels: int, work: str,
                 impurity: str = "gini", fold: str | None = None, vector: str = "tf_idf", seed: int = SEED) -> list[Grown]:
    """Fit several forests at once on ``rows`` (keys, label, sparse ``vector``).

    ``values`` (set_id, rank, feature, min, max, value, n) counts the non-zero values of the features
    to use in each training set. With the column ``fold``, training set i is the rows outside fold i.
    ``work`` is a new folder for the coded rows and each level's counts.

    Nodes with many rows are split level by level, over all tasks. Once a node has at most
    ``SMALL_ENTRIES`` entries, one task grows all that is below it. What comes to the driver is the
    models: thresholds, splits and leaves.
    """
    spark = rows.sparkSession
    if impurity not in ("gini", "entropy"):
        raise ValueError(f"unknown impurity {impurity}")
    if any(p.max_bins > BINS or p.max_depth > 30 for p in plans):
        raise ValueError(f"at most {BINS} bins and depth 30")
    sizes = {r[0]: r[1] for r in rows.groupBy((F.lit(-1) if fold is None else F.col(fold)).alias("fold")).count().collect()}
    training = {p.training_set: sum(sizes.values()) - sizes.get(p.training_set, 0) for p in plans}
    found, *search = _bins(values, spark.createDataFrame(list(training.items()), f"{SET} int, rows long"), plans)
    _coded(rows, keys, vector, fold, *search).write.parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")
    growth = Growth(found, plans, seed, int(found.feature.max(initial=0)) + 2, num_labels, impurity)
    trees = growth.trees()
    shares = [1.0] * len(trees)
    if any(p.num_trees > 1 for p in plans):
        ranks = values.select(SET, "rank", "feature").distinct().toArrow()
        sets, rank = ranks.column(SET).to_numpy(), ranks.column("rank").to_numpy()
        features = [int(((sets == p.training_set) & (rank <= p.num_features)).sum()) for p in plans]
        shares = [1.0 if plans[i].num_trees == 1 else float(np.ceil(np.sqrt(features[i])) / max(1, features[i])) for i, _ in trees]
    entries = coded.agg(F.sum(F.size("codes"))).first()[0] or 0
    most = SMALL_ENTRIES * sum(sizes.values()) / max(1, entries)   # rows of a node that one task takes
    splits = [Splits.none() for _ in trees]
    none, root = np.empty(0, dtype=np.int64), lambda t: np.array([(t << 32) + 1])
    small = [root(t) if training[plans[i].training_set] <= most else none for i, t in trees]
    active = [root(t) if not len(s) else none for (_, t), s in zip(trees, small)]
    leaves, level = [], 0
    while sum(map(len, active)):
        _counts(coded, growth, shares, splits, active).write.parquet(f"{work}/level={level}")
        counts = spark.read.parquet(f"{work}/level={level}")
        totals = counts.where(F.col("feature") == TOTALS).groupBy("node", "label").agg(F.sum("n").alias("n")).toPandas()
        best = best_splits(counts, totals, impurity).toPandas().sort_values("node")
        owner, codes = np.repeat(np.arange(len(trees)), [len(a) for a in active]), np.concatenate(active)
        deepest = np.array([plans[i].max_depth for i, _ in trees])[owner]
        best = best[deepest[best["node"].to_numpy(np.int64)] > level]
        ended = totals[~totals["node"].isin(best["node"])]
        leaves.append(pd.DataFrame({"tree": owner[ended["node"]], "node": codes[ended["node"]], "label": ended["label"], "n": ended["n"].astype(float)}))
        level += 1
        for tree in range(len(trees)):
            own = best[owner[best["node"].to_numpy(np.int64)] == tree]
            code = codes[own["node"].to_numpy(np.int64)]
            splits[tree] = splits[tree].with_more(code, own["feature"].to_numpy(np.int64), own["bin"].to_numpy(np.int64))
            left = (code >> 32 << 32) + 2 * (code & 0xFFFFFFFF)
            below, size = np.concatenate([left, left + 1]), np.concatenate([own["left"], own["right"]])
            small[tree] = np.sort(np.concatenate([small[tree], below[size <= most]]))
            active[tree] = np.sort(below[size > most])
    if sum(map(len, small)):
        rest = _small_nodes(coded, growth, shares, splits, small).to_pandas()
        ended = rest["feature"] == TOTALS
        leaves.append(rest.loc[ended, ["tree", "node", "label", "n"]])
        for tree, own in rest[~ended].groupby("tree"):
            splits[tree] = splits[tree].with_more(own["node"].to_numpy(), own["feature"].to_numpy(), own["bin"].to_numpy())
    leaves = dict(iter(pd.concat(leaves).groupby("tree")))
    grown, first = [], 0
    for plan, (feature, threshold) in zip(plans, found.cuts):
        inner, ends = [], []
        for tree in range(first, first + plan.num_trees):
            own = splits[tree]
            value = threshold[np.searchsorted(feature, own.feature) + own.cut.astype(np.int64)]
            inner.append(pd.DataFrame({"tree": own.code >> 32, "node": own.code & 0xFFFFFFFF, "feature": own.feature, "threshold": value}))
            if tree in leaves:
                code = leaves[tree]["node"].to_numpy(np.int64)
                ends.append(leaves[tree].assign(tree=code >> 32, node=code & 0xFFFFFFFF))
        first += plan.num_trees
        empty = pd.DataFrame({"tree": none, "node": none, "label": none, "n": none.astype(float)})
        grown.append(Grown(pd.concat(inner, ignore_index=True), pd.concat([empty, *ends], ignore_index=True), num_labels))
    return grown


def grow(rows: DataFrame, keys: list[str], values: DataFrame, num_labels: int, work: str, max_depth: int,
         max_bins: int = 32, num_trees: int = 1, impurity: str = "gini", vector: str = "tf_idf", seed: int = SEED) -> SparseForest:
    """Fit a tree, or a forest of ``num_trees``, on all ``rows``; ``values`` (feature, value, n)
    counts the non-zero values of the features to use."""
    values = values.select(F.lit(0).alias(SET), F.lit(1).alias("rank"), "feature", F.lit(0.0).alias("min"), F.lit(1.0).alias("max"), "value", "n")
    plan = Plan(max_depth=max_depth, max_bins=max_bins, num_trees=num_trees)
    return grow_forests(rows, keys, values, [plan], num_labels, work, impurity, vector=vector, seed=seed)[0].forest()
