"""Corpus scan, rejects, versions and the directory-tree source."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from textclf.operators import corpus_ops
from textclf.operators.ordering import global_position
from textclf.sources import corpus

T0 = dt.datetime(2026, 1, 1)


def _listing(spark, files):
    rows = [(p, T0 + dt.timedelta(hours=h), len(c), bytearray(c)) for p, h, c in files]
    return spark.createDataFrame(rows, corpus.CORPUS_FILES_SCHEMA)


# Made-up landed files: duplicated category copies, Latin-1 bytes, a bad name, an
# empty file, a layout break and CR/LF mixes.
WORKED = [
    ("corpus/training/acq/0001", 1, b" a \r\n\r\n b\rc\n"),
    ("corpus/training/oil/0001", 1, b" a \r\n\r\n b\rc\n"),
    ("corpus/training/oil/0002", 1, b"x \xfc y"),
    ("corpus/training/oil/notes", 1, b"x"),
    ("corpus/training/oil/0004", 1, b""),
    ("corpus/test/oil/0003", 1, b"p  q\t\n"),
    ("corpus/test/index.txt", 1, b"listing"),
    ("corpus/training/oil/sub/0005", 1, b"deep"),
    ("corpus/training/oil/ 17", 1, b"space"),
    ("corpus/training/oil/99999999999999999999", 1, b"too big"),
]


def test_worked_scan(spark):
    scan = corpus.corpus_scan(_listing(spark, WORKED))
    got = sorted((r["split"], r["category"], r["doc_id"], r["text"]) for r in scan.collect())
    assert got == [("test", "oil", 3, "p  q"), ("training", "acq", 1, "a b c"),
                   ("training", "oil", 1, "a b c")]


def test_worked_rejects(spark):
    rejects = corpus.corpus_rejects(_listing(spark, WORKED))
    got = {r["path"]: (r["reason"], r["length"]) for r in rejects.collect()}
    assert got == {
        "corpus/training/oil/0002": ("encoding", 5),
        "corpus/training/oil/notes": ("name", 1),
        "corpus/test/index.txt": ("layout", 7),
        "corpus/training/oil/sub/0005": ("layout", 4),
        "corpus/training/oil/ 17": ("name", 5),
        "corpus/training/oil/99999999999999999999": ("name", 7),
    }


def test_latest_version_wins_and_late_older_version_is_ignored(spark):
    files = [
        ("corpus/training/acq/7", 5, b"new"),
        ("corpus/training/acq/7", 2, b"old but landed later"),
        ("corpus/training/acq/8", 3, b"aaa"),
        ("corpus/training/acq/8", 3, b"bbb"),
        ("corpus/training/acq/9", 1, b"\xff"),
        ("corpus/training/acq/9", 4, b"fixed"),
        ("corpus/training/acq/10", 1, b"x"),
        ("corpus/training/acq/10", 1, b"x"),
    ]
    scan = corpus.corpus_scan(_listing(spark, files))
    got = {r["doc_id"]: r["text"] for r in scan.collect()}
    assert got == {7: "new", 8: "bbb", 9: "fixed", 10: "x"}


def test_categories_dedup_and_sorting(spark):
    scan = corpus.corpus_scan(_listing(spark, WORKED))
    index = {r["doc_id"]: r["categories"] for r in corpus_ops.collect_categories(scan).collect()}
    assert index == {1: ["acq", "oil"], 3: ["oil"]}
    attached = corpus_ops.attach_categories(corpus_ops.dedup_articles(scan),
                                            corpus_ops.collect_categories(scan))
    got = sorted((r["doc_id"], r["categories"]) for r in attached.collect())
    assert got == [(1, ["acq", "oil"]), (3, ["oil"])]
    unknown = spark.createDataFrame([(42, "t")], "doc_id long, text string")
    empty = corpus_ops.attach_categories(unknown, corpus_ops.collect_categories(scan)).first()
    assert empty["categories"] == []


def test_global_position_matches_sorted_order(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 104729 % 100003).alias("doc_id")).distinct()
    numbered = global_position(df, ["doc_id"], num_ranges=9)
    got = [r["doc_id"] for r in numbered.orderBy("position").collect()]
    positions = sorted(r["position"] for r in numbered.collect())
    assert got == sorted(got)
    assert positions == list(range(1, len(got) + 1))


def test_directory_tree_source(spark):
    root = tempfile.mkdtemp(prefix="corpus-tree-")
    for path, _h, content in WORKED:
        full = os.path.join(root, path)
        if full.endswith("/index.txt") or "/sub/" in full or full.endswith("/ 17"):
            continue
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as handle:
            handle.write(content)
    files = corpus.read_corpus_tree(spark, os.path.join(root, "corpus"))
    scan = corpus.corpus_scan(files)
    got = sorted((r["path"], r["text"]) for r in scan.collect())
    assert got == [("corpus/test/oil/0003", "p  q"), ("corpus/training/acq/0001", "a b c"),
                   ("corpus/training/oil/0001", "a b c")]


def test_union_splits_keeps_duplicates(spark):
    scan = corpus.corpus_scan(_listing(spark, WORKED))
    both = corpus_ops.union_splits(scan)
    assert both.count() == scan.count()
