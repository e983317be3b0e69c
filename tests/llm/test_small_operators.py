"""Language identification, mixing and sharding on rows that the tests make up."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from textclf.llm.language_id import train
from textclf.llm.mixing import mix_sources, water_fill
from textclf.llm.sharding import shuffle_into_shards
from textclf.llm.tables import distinct_sample


def test_language_is_learned_and_nonsense_is_rejected(spark):
    dice = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "lich", "ung", "en"], "cc": ["é", "eau", "oi", "lle"]}
    rows = [(i, " ".join("".join(dice.choices(parts[lang], k=3)) for _ in range(dice.randint(3, 60))), lang, "x")
            for i, lang in enumerate(["aa", "bb", "cc"] * 120)]
    odd = [(1000, None, "aa", "x"), (1001, "", "aa", "x"), (1002, "12 %$ \n", "bb", "x"), (1003, "k", None, "x"), (1004, "lich" * 90_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, label string")
    model = train(docs.where("doc_id % 3 = doc_id % 2 or doc_id % 4 = 1"))
    found = {r["doc_id"]: r for r in model.predict(docs).collect()}
    right = sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert right >= 0.98 * len(rows)
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1000]["rejected"] and found[1002]["score"] == 0
    assert found[1003]["lang_pred"] in parts and found[1004]["lang_pred"] == "bb"
    assert len(found) == len(rows) + 5 and all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert train(docs).predict(docs).first()["lang_pred"] == "und"


def test_water_filling_reshares_the_excess():
    assert water_fill([100, 100, 1000], [5, 5, 1], 1200, 3) == [300, 300, 600]
    assert water_fill([10, 0], [1, 1], 10, 3) == [10, 0]
    assert water_fill([], [], 0, 3) == []


def test_mix_meets_targets(spark):
    dice = random.Random(8)
    rows = [(i, " ".join(["w"] * dice.randint(0, 40)), dice.choice(["a", "b", "b", "c", "ü", None, "b"]), 1) for i in range(900)]
    rows += [(900, None, "a", 1), (901, "w\x0b w\x85w", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    names = {r[0]: r[2] for r in rows}
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        taken[names[r["doc_id"]]] += r["taken"]
        size[names[r["doc_id"]]] += r["size"]
        target[names[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    wanted = water_fill([size[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], sum(size.values()), 3)
    assert [target[s] for s in order] == pytest.approx(wanted)
    assert all(abs(taken[s] - target[s]) <= 21 for s in order)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))


@pytest.mark.parametrize("rows,shards", [(0, 3), (1, 3), (2, 24), (10, 3), (1000, 24), (1023, 7)])
def test_shards_hold_each_row_once(spark, monkeypatch, rows, shards):
    monkeypatch.setattr("textclf.llm.sharding.GROUP_ROWS", 50)
    df = spark.range(rows).withColumn("slot", F.lit("x").cast("string")).withColumnRenamed("slot", "part_name")
    found = shuffle_into_shards(df, ["id"], shards).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["id"] for r in found) == list(range(rows))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert not rows or max(map(len, slots.values())) - min(len(slots[i]) for i in range(shards)) <= 1
    again = shuffle_into_shards(df.repartition(5), ["id"], shards).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    if rows == 1000:
        placed = [r["slot"] * shards + r["shard"] for r in sorted(found, key=lambda r: r["id"])]
        assert sum(abs(a - b) == 1 for a, b in zip(placed, placed[1:])) < 20


@pytest.mark.parametrize("each_label", [True, False])
def test_copies_take_one_place_in_a_sample(spark, each_label):
    rows = [(label, f"text {i}") for label in ("a", "b") for i in range(12) for _ in range(40)]
    labelled = spark.createDataFrame(rows, "label string, text string")
    found = [tuple(r) for r in distinct_sample(labelled, 10, seed=11, each_label=each_label).collect()]
    assert len(found) == len(set(found)) == (20 if each_label else 10)


def test_language_is_learned_from_more_than_one_copied_text(spark):
    """Language aa has two vocabularies; the copied text holds words of one of them only."""
    dice = random.Random(5)
    parts = [("aa", ["ka", "lo", "mi", "tu"]), ("aa", ["rez", "sof", "vix", "gup"]), ("bb", ["ster", "lich", "ung", "en"])]
    rows = [(lang, " ".join("".join(dice.choices(own, k=3)) for _ in range(12))) for lang, own in parts for _ in range(60)]
    first = spark.createDataFrame(rows, "lang string, text string").where("lang = 'aa'").orderBy(F.xxhash64("text", F.lit(11))).first()
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + [tuple(first)] * 80)], "doc_id long, lang string, text string")
    found = train(docs, sample=60).predict(docs.where("doc_id < 180")).join(docs, "doc_id")
    assert found.where("lang_pred = lang and not rejected").count() >= 171


def test_unknown_languages_are_rejected(spark):
    """Each language is left out of training in turn; the syllables are made up."""
    dice = random.Random(9)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ster", "lich", "ung", "en"], "cc": ["é", "eau", "oi", "lle"]}
    rows = [(i, " ".join("".join(dice.choices(parts[lang], k=3)) for _ in range(dice.randint(20, 60))), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for left_out in parts:
        found = train(docs.where(F.col("lang") != left_out)).predict(docs).join(docs, "doc_id")
        assert found.where((F.col("lang") == left_out) & ~F.col("rejected")).count() <= 4
        assert found.where((F.col("lang") != left_out) & F.col("rejected")).count() <= 2


def test_shards_keep_columns_of_any_name(spark):
    names = ["part", "start", "inside", "row", "own", "n", "place"]
    df = spark.range(50).select("id", *[(F.col("id") + i).alias(name) for i, name in enumerate(names)], F.lit("old").alias("slot"))
    found = shuffle_into_shards(df, ["id"], 3)
    assert found.columns == ["id", *names, "shard", "slot"]
    assert all(r[name] == r["id"] + i for r in found.collect() for i, name in enumerate(names))
    assert found.agg(F.max("slot")).first()[0] == 16
