"""Stages of the corpus pipeline on rows that the tests make up."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], SCHEMA)


def words(seed, count=80):
    dice = random.Random(seed)
    return " ".join(f"w{dice.randrange(10**6)}" for _ in range(count))


def pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_repeated_rows_leave_one_whole_document(spark):
    rows = [(1, words(1)), (1, words(1)), (2, words(2)), (2, words(3)), (4, words(4)), (3, words(4)), (5, " "), (5, " "), (6, " ")]
    docs = table(spark, rows)
    wanted = sorted([(1, words(1)), (2, words(2)), (2, words(3)), (3, words(4)), (5, " "), (6, " ")], key=repr)
    once = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert pairs(once) == wanted
    assert pairs(corpus_pipeline.without_repeated_passages(spark, once, "")) == wanted


def test_passages_are_cut_by_row(spark):
    shared = words(5, 60)
    docs = table(spark, [(1, f"a {shared}"), (1, f"b {shared}"), (None, f"c {shared}"), (None, "d")])
    found = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert pairs(found) == sorted([(1, "a"), (1, "b"), (None, "c"), (None, "d")], key=repr)


def test_documents_without_id_are_judged_like_others(spark):
    texts = [words(i) for i in range(40)]
    docs = table(spark, [(None if i % 2 else i, t) for i, t in enumerate(texts)] + [(None, None), (None, "12 %"), (None, texts[0]), (None, texts[1])])
    known = corpus_pipeline.recognised_language(spark, docs, "")
    assert sorted(r["text"] for r in known.collect()) == sorted([*texts, *texts[:2]])
    once = corpus_pipeline.one_of_near_copies(spark, known, "")
    assert pairs(once) == sorted(((None if i % 2 else i, t) for i, t in enumerate(texts)), key=repr)
    mixed = corpus_pipeline.mixed_sources(spark, once, "")
    assert pairs(mixed) == pairs(once)


def test_mix_repeats_rows_of_one_id_by_their_own_plan(spark):
    rows = [(i // 2 if i % 3 else None, words(i, 5 + i % 7), "en", "a" if i % 4 == 0 else "b", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    found = pairs(mixed)
    size = sum(len(r[1].split()) for r in rows)
    assert abs(sum(len(t.split()) for _, t in found) - size) <= 24
    assert {t for _, t in found} >= {r[1] for r in rows if r[3] == "a"}
    assert found == pairs(corpus_pipeline.mixed_sources(spark, docs.repartition(7), ""))


def test_stages_keep_other_columns(spark):
    """Columns named like those that the stages work with; row 1 and 2 share a passage."""
    extra = ["copies", "kept", "key", "size", "class", "n_removed", "rejected", "target", "label", "component_id", "spans"]
    shared = words(7, 60)
    docs = table(spark, [(1, f"a {shared}"), (2, f"b {shared} {words(8)}"), (3, words(9)), (4, None)])
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in extra})
    wanted = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == wanted, name
        assert found.count() and found.where("copies <> concat('copies', doc_id) or kept <> concat('kept', doc_id)").count() == 0
    assert corpus_pipeline.packed(spark, docs, "").select("doc_id").distinct().count() == 4


def test_whole_run(spark, tmp_path):
    """Every word of the documents that stay is packed once; copies and letterless rows are gone."""
    texts = [words(i, 90) for i in range(30)]
    table(spark, [*enumerate(texts), (100, texts[3]), (101, "12 %"), (102, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(30))
    table(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
