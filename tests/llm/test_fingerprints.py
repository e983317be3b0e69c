"""Fingerprints against the shingle sets of small texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from textclf.llm import fingerprints as fp


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return {r["id"]: r["f"] for r in fp.with_fingerprint(rows, "text", "f").collect()}


def compare(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a array<bigint>, b array<bigint>")
    return row.select(fp.likeness(F.col("a"), F.col("b")), fp.containment(F.col("a"), F.col("b")), fp.merged(F.col("a"), F.col("b")),
                      fp.as_text(F.col("a"))).first()


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "one two\tthree\n four  five six", "one two three four five six", " one "]
    found = prints(spark, texts)
    assert [len(found[i]) for i in range(7)] == [0, 0, 0, 1, 2, 2, 1]
    assert found[4] == found[5] and found[3] == found[6]
    assert tuple(compare(spark, [], []))[:2] == (1.0, None)
    assert tuple(compare(spark, found[3], []))[:2] == (0.0, 0.0)
    assert len(compare(spark, found[4], [])[3]) == 32


def test_short_texts_are_compared_exactly(spark):
    words = [f"w{i}" for i in range(30)]
    a, b = " ".join(words[:24]), " ".join(words[10:])
    found = prints(spark, [a, b])
    exact = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert compare(spark, found[0], found[1])[0] == pytest.approx(exact)


def test_estimates_and_merging_of_unequal_texts(spark):
    rng = random.Random(5)
    long = [str(rng.randrange(10**6)) for _ in range(40_000)]
    part, other = long[1000:5000], [str(rng.randrange(10**6)) for _ in range(4000)]
    texts = [" ".join(x) for x in (long, part, part[:2000] + other[:2000], other)]
    found = prints(spark, texts)
    for i, text in enumerate(texts):
        assert len(found[i]) == pytest.approx(len(shingles(text)) / 8, rel=0.2)
    assert compare(spark, found[1], found[0])[1] == 1.0
    assert compare(spark, found[2], found[0])[1] == pytest.approx(0.5, abs=0.08)
    assert compare(spark, found[1], found[2])[0] == pytest.approx(1 / 3, abs=0.06)
    assert compare(spark, found[3], found[0])[0] < 0.01
    for a, b in ((0, 1), (1, 3)):
        both = compare(spark, found[a], found[b])[2]
        assert set(both) == set(found[a]) | set(found[b]) and both == sorted(both)
