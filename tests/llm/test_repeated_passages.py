"""Repeated passages against a brute-force version on rows that the test makes up."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from textclf.llm.repeated_passages import _deal, _window_marks, counted_windows, remove_repeats
from textclf.llm.suffix_automaton import SuffixAutomaton


def brute_force(rows, size):
    words = {k: (t or "").encode().split() for k, t in rows}
    seen = collections.Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out[key] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    return out


@pytest.mark.parametrize("size,vocabulary,crowd", [(35, 300, 500), (10, 300, 2), (9, 3, 500), (9, 3, 4), (3, 40, 500)])
def test_equals_brute_force(spark, monkeypatch, size, vocabulary, crowd):
    monkeypatch.setattr("textclf.llm.repeated_passages.AUTOMATON_CONTEXTS", crowd)
    dice = random.Random(size)
    names = [f"w{i}" for i in range(vocabulary)]
    passages = [dice.choices(names, k=size + d) for d in (-1, 0, 1, 20)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a  b\tc"), (4, "word " * 500), (5, "é è x\x1fy"), (6, "Word " * (size + 3))]
    for key in range(10, 50):
        text = dice.choices(names, k=dice.randint(0, 120))
        for passage in dice.sample(passages, k=dice.randint(0, 2)):
            at = dice.randint(0, len(text))
            text[at:at] = passage
        rows.append((key, dice.choice([" ", "\n", " \t"]).join(text)))
        if key % 9 == 0:
            rows.append((key + 100, " ".join(text)))
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int").repartition(3)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs, size).collect()}
    assert found == brute_force(rows, size)


def test_automaton_counts_runs():
    dice = random.Random(5)
    texts = [(dice.choices(range(3), k=dice.randint(0, 30)), dice.randint(1, 2)) for _ in range(12)]
    automaton = SuffixAutomaton(texts)
    for size in (1, 3, 6):
        seen = collections.Counter()
        for text, times in texts:
            for i in range(len(text) - size + 1):
                seen[tuple(text[i:i + size])] += times
        for text, _ in texts:
            assert automaton.repeated(text, size) == [i for i in range(len(text) - size + 1) if seen[tuple(text[i:i + size])] > 1]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_windows_of_a_crowded_anchor_travel_together(spark):
    """Many different surroundings of one passage: packed marks, not a row for every window."""
    dice = random.Random(3)
    size, shared = 10, [7] * 9
    texts = [[*dice.choices(range(100, 103), k=4), *shared, *dice.choices(range(100, 103), k=4)] for _ in range(400)]
    seen = collections.Counter(tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1))
    rows = [(i, 1, np.array(t, dtype=np.uint32).tobytes()) for i, t in enumerate(texts)] + [(400, 2, np.arange(12, dtype=np.uint32).tobytes())]
    contexts = spark.createDataFrame(rows, "context long, times long, words binary").repartition(3)
    found = {r["context"]: {j for a, b in zip(r["spans"][::2], r["spans"][1::2]) for j in range(a, b)}
             for r in counted_windows(contexts, size).collect()}
    expected = {i: {j for k in range(len(t) - size + 1) if seen[tuple(t[k:k + size])] > 1 for j in range(k, k + size)} for i, t in enumerate(texts)}
    assert found == {i: x for i, x in expected.items() if x} | {400: set(range(12))}
    packed = contexts.select(F.col("context").alias("key"), "times", "words").coalesce(1).mapInArrow(
        lambda x: _deal(x, lambda y: _window_marks(y, size), 1), "bucket int, slice long, marks binary, owners binary, keys binary, runs binary, known binary")
    assert packed.count() == 1
