"""Exact Jaccard join of whole documents on word shingles.

Jaccard distance is a metric, so a join can cut the documents into Voronoi regions around
pivots: two documents within distance ``eps`` share a region if each is also copied into
every region whose pivot is at most ``2 * eps`` farther than its nearest one. Regions are
cut again until they are small, and then joined exactly.

Most documents of a corpus are at distance 1 from each other, where no pivot tells them
apart. An exact step sets those aside first. The hash range is cut into more parts than two
linked sets can differ in, so a certain number of parts hold the same shingles in both. A
document that has fewer parts in common with all others together has no partner and ends here.
The others form the start regions by their rarest parts, directly or through others. Texts that
only share phrases have too many parts of their own for that, however large the corpus is.

Copies with equal shingle sets are joined as one document. Links are reported as a
spanning forest (each document points at one of its class), never as all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textclf.llm.tables import BROADCAST_ROWS, TEXT_ROWS, connected_components, stored, with_keys
from textclf.llm.words import mix, run_hashes, slices, split_words

BUCKET_PARTS = 4_000_000     # parts counted by one task at a time
REGION_DOCUMENTS = 4096      # documents joined by one task at a time
PARTED_BYTES = 1 << 19       # text whose parts become rows at a time
PIVOTS = 8
LEAF = 256
COLUMNS = 4096
NONE = np.uint16(65535)
SPARE_PARTS = 30             # in % of the parts in which linked sets can differ
NEVER = 1 << 40


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; documents link from ``percent`` % Jaccard on."""

    words: int = 5
    percent: int = 80

    @property
    def eps(self) -> float:
        return 1 - self.percent / 100

    def linked(self, common: np.ndarray, total: np.ndarray) -> np.ndarray:
        """total: the two set sizes added."""
        return 100 * common >= self.percent * (total - common)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted distinct shingles of each text in turn, their bytes without spaces, bounds of
    each text's part).

    ASCII capitals count as small letters. A text of fewer words is one shingle, a text
    without words (or null) has none.
    """
    split = split_words(texts, lower=True)
    hashes = split.hashes()
    runs = run_hashes(hashes, words)
    until = np.concatenate([[0], np.cumsum(split.end - split.start)])
    parts, lengths, bounds = [hashes[:0]], [until[:0]], np.zeros(len(split.counts) + 1, dtype=np.int64)
    for i, (first, last) in enumerate(zip(split.bounds[:-1], split.bounds[1:])):
        if last - first >= words:
            own, at = np.unique(runs[first:last - words + 1], return_index=True)
            at += first
            length = until[at + words] - until[at]
        else:
            own = run_hashes(hashes[first:last], last - first) if last > first else hashes[:0]
            length = until[[last] * len(own)] - until[first]
        parts.append(own)
        lengths.append(length)
        bounds[i + 1] = bounds[i] + len(own)
    return np.concatenate(parts), np.concatenate(lengths), bounds


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """(greatest size of each band of set sizes, in how many shingles two linked sets can differ
    if the smaller one is in that band). Linked sets are in the same band or in neighbouring ones."""
    upper = [0]
    while upper[-1] < largest:
        upper.append(100 * (upper[-1] + 1) // percent)
    upper = np.array(upper[1:], dtype=np.int64)
    return upper, (100 - percent) * (upper + 100 * upper // percent) // (100 + percent)


def partings(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How sets of these sizes are parted for links inside their band (first row) and with the
    band below (second row): the smaller set's band, the number of parts, and in how many of them
    a set agrees with any that it links with, at least. There are no parts where no link is possible.
    """
    upper, allowed = size_bands(percent, int(sizes.max(initial=1)))
    band = np.searchsorted(upper, sizes) - np.array([[0], [1]])
    largest = np.stack([100 * sizes // percent, upper[np.maximum(band[1], 0)]])  # size of a partner
    used = (sizes > 0) & (band >= 0) & (percent * sizes <= 100 * largest)
    differ = allowed[np.maximum(band, 0)]
    parts = np.where(used, differ + 1 + SPARE_PARTS * differ // 100, 0)
    return band, parts, np.where(used, parts - (100 - percent) * (sizes + largest) // (100 + percent), NEVER)


def part_marks(sets: tuple[np.ndarray, np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the set, fingerprint of a part of it) for all parts of both partings.

    Two sets that differ in ``d`` shingles agree in all but ``d`` parts at most. The last bit of
    a fingerprint is that of the band, which tells the two partings of a set apart.
    """
    hashes, _, bounds = sets
    sizes = np.diff(bounds)
    owners, marks = [], []
    for band, parts, _ in zip(*partings(sizes, percent)):
        start = np.concatenate([[0], np.cumsum(parts)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        held = parts[owner] > 0
        owner, own = owner[held], hashes[held]
        place = start[owner] + ((own >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=start[-1]))]).astype(np.int64)
        content = np.diff(np.concatenate([np.zeros(1, own.dtype), np.cumsum(own)])[ends])
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(start[-1]) - start[owner]
        mark = mix(content + mix(((band[owner] + 1 << 32) + number).astype(np.uint64)))
        owners.append(owner)
        marks.append(mark & ~np.uint64(1) | (band[owner] & 1).astype(np.uint64))
    return np.concatenate(owners), np.concatenate(marks)


def parts_needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many parts each set agrees with any that it links with, by the last bit of their
    fingerprints (columns)."""
    band, _, needed = partings(sizes, percent)
    out = np.empty((len(sizes), 2), dtype=np.int64)
    out[np.arange(len(sizes)), band & 1] = needed
    return out


# ---------------------------------------------------------------- documents without partner


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, _, bounds = shingle_sets(batch.column("text"), words)
        marks = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() if b > a else None
                 for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(bounds)), pa.array(marks, pa.binary())],
            ["key", "n", "mark"])


def _deal_parts(batches: Iterator[pa.RecordBatch], like: Similarity, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket of part fingerprints, those of one slice of documents.

    A part that several documents of the slice have is known to be shared: it is counted
    here and sent once, without an owner. So a very common one costs a row entry for each
    slice, not for each document.
    """
    part = TaskContext.get().partitionId()
    edges = (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64)
    for number, batch in enumerate(slices(batches, rows=int(NONE) // 2)):
        sets = shingle_sets(batch.column("text"), like.words)
        owners, hashes = part_marks(sets, like.percent)
        owners = 2 * owners + (hashes & np.uint64(1)).astype(np.int64)  # a parting of a document
        order = np.argsort(hashes)
        owners = owners.astype(np.uint16)[order]
        hashes = hashes[order]
        first = np.ones(len(hashes), dtype=bool)
        first[1:] = hashes[1:] != hashes[:-1]
        alone = first.copy()
        alone[:-1] &= first[1:]
        known = np.bincount(owners[~alone], minlength=2 * batch.num_rows)
        owners = np.where(alone, owners, NONE)[first]
        hashes = hashes[first]
        cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
        codes = hashes.astype(np.uint32)
        home = (part * 7919 + number) % buckets  # carries the slice's own facts
        rows = [(b, codes[x:y].tobytes(), owners[x:y].tobytes()) for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:]))
                if y > x or b == home]
        keys = batch.column("key").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        facts = np.concatenate([keys, known, parts_needed(np.diff(sets[2]), like.percent).ravel()]).tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([(part << 32) + number] * len(rows), pa.int64()),
             pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary()),
             pa.array([facts if r[0] == home else None for r in rows], pa.binary())],
            ["bucket", "slice", "codes", "owners", "facts"])


def _count_shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each slice, how many parts of its documents' partings in this bucket others have too.

    Within a bucket the low 32 bits stand for the part. A rare clash counts a part as
    shared that isn't, which keeps a document for the exact steps and drops none.
    """
    codes = [np.frombuffer(x, dtype=np.uint32) for x in bucket["codes"]]
    cuts = np.cumsum([0, *map(len, codes)])
    codes = np.concatenate(codes)
    order = np.argsort(codes)
    codes = codes[order]
    same = codes[1:] == codes[:-1]
    shared = np.zeros(len(codes), dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    counts = []
    for owners, a, b in zip(bucket["owners"], cuts[:-1], cuts[1:]):
        own = np.frombuffer(owners, dtype=np.uint16)[shared[a:b]]
        counts.append(np.bincount(own[own != NONE]).astype(np.int32).tobytes())
    return pd.DataFrame({"slice": bucket["slice"], "counts": counts, "facts": bucket["facts"]})


def _add_counts(part: pd.DataFrame) -> pd.DataFrame:
    """Documents of one slice that share as many parts with others as a link needs."""
    facts = np.frombuffer(part["facts"].dropna().iloc[0], dtype=np.int64)
    keys, shared, needed = np.split(facts, [len(facts) // 5, 3 * len(facts) // 5])
    shared = shared.copy()
    for counts in part["counts"]:
        found = np.frombuffer(counts, dtype=np.int32)
        shared[:len(found)] += found
    return pd.DataFrame({"key": keys[(shared >= needed).reshape(-1, 2).any(axis=1)]})


def possible_partners(texts: DataFrame, parts: int, like: Similarity) -> DataFrame:
    """Keys of the documents that share enough parts with others; ``parts``: about how many there are."""
    buckets = max(1, -(-parts // BUCKET_PARTS))
    return (texts.mapInArrow(lambda x: _deal_parts(x, like, buckets),
                             "bucket int, slice long, codes binary, owners binary, facts binary")
            .groupBy("bucket").applyInPandas(_count_shared, "slice long, counts binary, facts binary")
            .groupBy("slice").applyInPandas(_add_counts, "key long"))


# ---------------------------------------------------------------- regions


def _part_rows(batches: Iterator[pa.RecordBatch], like: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=PARTED_BYTES):
        sets = shingle_sets(batch.column("text"), like.words)
        owners, marks = part_marks(sets, like.percent)
        needed = parts_needed(np.diff(sets[2]), like.percent)[owners, (marks & np.uint64(1)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owners)), pa.array(marks.view(np.int64)),
                                          pa.array(needed, pa.int32())], ["key", "mark", "needed"])


def start_regions(texts: DataFrame, like: Similarity) -> DataFrame:
    """(key, region): documents that share one of their rarest parts share a region.

    Two sets that agree in ``needed`` parts also have one in common when each leaves out the
    ``needed - 1`` most frequent of its parts, ties by fingerprint.
    """
    parts = texts.mapInArrow(lambda x: _part_rows(x, like), "key long, mark long, needed int")
    shared = parts.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("mark"))).where("times > 1")
    parting = Window.partitionBy("key", F.col("mark").bitwiseAND(1))
    place = F.row_number().over(parting.orderBy(F.desc("times"), F.desc("mark")))
    rare = shared.withColumn("place", place).where("place >= needed")
    head = F.min("key").over(Window.partitionBy("mark"))
    found = connected_components(rare.select(F.col("key").alias("a"), head.alias("b")), "regions")
    return found.select(F.col("node").alias("key"), F.col("component").alias("region"))


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, _, bounds = shingle_sets(batch.column("text"), words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("region"), batch.column("key"),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
            ["region", "key", "shingles"])


def common_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``sets`` with all ``others``."""
    codes, where = np.unique(np.concatenate([*sets, *others]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets) + len(others)), [len(x) for x in (*sets, *others)])
    often = np.bincount(where, minlength=len(codes)) > 1
    place = np.cumsum(often) - 1
    owner, where = owner[often[where]], place[where[often[where]]]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    out = np.zeros((len(sets), len(others)), dtype=np.float32)
    for first in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(where, [first, first + COLUMNS])
        has = np.zeros((len(sets) + len(others), COLUMNS), dtype=np.float32)
        has[owner[a:b], where[a:b] - first] = 1
        out += has[:len(sets)] @ has[len(sets):].T
    return out.astype(np.int64)


def distances(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    common = common_counts(sets, pivots)
    total = np.array([len(x) for x in sets])[:, None] + np.array([len(x) for x in pivots])[None, :]
    return 1 - common / (total - common)


def cells(distance: np.ndarray, eps: float) -> np.ndarray:
    """Which document (row) goes to which pivot's region (column): its nearest pivot's, and
    each whose pivot is at most 2 * eps farther. With x nearest to p, y nearest to q and
    d(x, y) <= eps, d(y, p) <= d(x, p) + eps <= d(x, q) + eps <= d(y, q) + 2 * eps, so that
    y is in the region of x."""
    return distance <= distance.min(axis=1, keepdims=True) + 2 * eps + 1e-9


def join_region(sets: list[np.ndarray], like: Similarity) -> np.ndarray:
    """Component of each set, as the index of its first member, under all links."""
    root = np.arange(len(sets))

    def merge(rows: np.ndarray) -> None:
        if len(rows) > 2 * LEAF:
            chosen = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
            inside = cells(distances([sets[i] for i in rows], [sets[i] for i in chosen]), like.eps)
            if inside.sum() < 2 * len(rows):
                for column in np.unique(inside, axis=1).T:
                    merge(rows[column])
                return
        for a in range(0, len(rows), LEAF):
            block, rest = rows[a:a + LEAF], rows[a:]
            if (root[block] == root[block[0]]).all():  # only documents outside their class can add to it
                rest = rest[root[rest] != root[block[0]]]
                if not len(rest):
                    continue
            sizes = [np.array([len(sets[i]) for i in side]) for side in (block, rest)]
            common = common_counts([sets[i] for i in block], [sets[i] for i in rest])
            linked = like.linked(common, sizes[0][:, None] + sizes[1][None, :])
            for i, row in zip(block, linked):
                own = np.unique(root[rest[row]])
                if len(own) > 1 or (len(own) and own[0] != root[i]):
                    joined = np.union1d(own, root[i])
                    root[np.isin(root, joined)] = joined[0]

    if sets:
        merge(np.arange(len(sets)))
    return root


def _region_links(region: pd.DataFrame, like: Similarity) -> pd.DataFrame:
    region = region.sort_values("key")
    keys = region["key"].to_numpy()
    root = join_region([np.asarray(x).view(np.uint64) for x in region["shingles"]], like)
    return pd.DataFrame({"a": keys, "b": keys[root]})


def _to_cells(batches: Iterator[pd.DataFrame], like: Similarity) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby("region"):
            pivots = [np.asarray(x).view(np.uint64) for x in part["pivots"].iloc[0]]
            inside = cells(distances([np.asarray(x).view(np.uint64) for x in part["shingles"]], pivots), like.eps)
            row, cell = np.nonzero(inside)
            out = part.iloc[row][["region", "key", "shingles"]]
            yield out.assign(region=out["region"] + "/" + pd.Series(cell, index=out.index).astype(str))


def split_region_table(regions: DataFrame, like: Similarity, capacity: int) -> DataFrame:
    """Cut regions of more than ``capacity`` documents by the size of their sets, then around
    pivots until none is left.

    Linked sets lie in the same band of sizes or in neighbouring ones, so each document goes
    into its own band and the one below.
    A region that pivots do not shrink (its documents are all about equally far apart) is
    cut into blocks, and each pair of blocks becomes a region.
    """
    ready, wide = None, regions
    before, by_size = None, False
    band = F.floor(F.log(F.size("shingles")) / np.log(100.1 / like.percent))  # a bit wider than needed, for rounding
    while True:
        sizes = wide.groupBy("region").agg(F.count(F.lit(1)).alias("size"))
        sized = wide.join(sizes, "region")
        small = sized.where(F.col("size") <= capacity).select("region", "key", "shingles")
        ready = small if ready is None else ready.unionByName(small)
        large = sizes.where(F.col("size") > capacity)
        state = large.agg(F.count(F.lit(1)), F.max("size")).first()
        if not state[0]:
            return ready
        sized = sized.where(F.col("size") > capacity)
        if not by_size:
            by_size = True
            wide = stored(sized.withColumn("band", F.explode(F.array(band, band - 1)))
                          .select(F.concat_ws("/size", "region", "band").alias("region"), "key", "shingles"), "bands")
            continue
        if before is not None and state[1] > 0.7 * before:
            blocks = F.ceil(2 * F.col("size") / capacity)
            own, other = F.pmod(F.xxhash64("key"), blocks), F.col("other")
            pairs = (sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                     .select(F.concat_ws("/", "region", F.lit("pair"), F.least("own", other), F.greatest("own", other)).alias("region"),
                             "key", "shingles"))
            return ready.unionByName(pairs)
        before = state[1]
        nearest = [F.min_by("key", F.xxhash64("key", F.lit(i))).alias(f"p{i}") for i in range(PIVOTS)]
        chosen = (sized.groupBy("region").agg(*nearest)
                  .select("region", F.explode(F.array_distinct(F.array(*[f"p{i}" for i in range(PIVOTS)]))).alias("key")))
        pivots = (chosen.join(wide, ["region", "key"]).groupBy("region").agg(F.collect_list("shingles").alias("pivots")))
        wide = stored(sized.select("region", "key", "shingles").join(pivots, "region")
                      .mapInPandas(lambda x: _to_cells(x, like), "region string, key long, shingles array<long>"), "cells")


# ---------------------------------------------------------------- the join


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", like: Similarity = Similarity(),
                       capacity: int = REGION_DOCUMENTS) -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the smallest key
    that it reaches over links.

    A document without words or with null text has no shingles and its own key as
    component. Rows that repeat a key count as one document for links. Other columns of
    ``docs`` are not read. ``docs`` should be a stored table: it is read four times.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    marks = stored(texts.mapInArrow(lambda x: _signatures(x, like.words), "key long, n long, mark binary"), "marks", TEXT_ROWS)
    total = marks.agg(F.sum("n")).first()[0] or 0
    partners = stored(possible_partners(texts, total * (100 - like.percent) // 30, like), "partners", TEXT_ROWS)
    heads = marks.where("n > 0").groupBy("mark").agg(F.min("key").alias("key"))
    chosen = stored(heads.join(partners.distinct(), "key", "left_semi").select("key"), "heads")
    members = stored(start_regions(with_keys(texts, chosen, "key"), like), "members")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    sets = (texts.join(members, "key").select(F.col("region").cast("string"), "key", "text")
            .mapInArrow(lambda x: _set_rows(x, like.words), "region string, key long, shingles array<long>"))
    regions = split_region_table(stored(sets, "regions", TEXT_ROWS), like, capacity)
    links = regions.groupBy("region").applyInPandas(lambda x: _region_links(x, like), "a long, b long")
    found = connected_components(links, "links")
    classes = (heads.join(found.withColumnRenamed("node", "key"), "key", "left")
               .select("mark", F.coalesce("component", "key").alias("component")))
    return marks.join(classes, "mark", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
