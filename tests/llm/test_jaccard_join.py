"""The Jaccard join against a brute-force version on rows that the test makes up."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from textclf.llm.jaccard_join import Similarity, jaccard_components, join_region, part_marks, possible_partners, shingle_sets, start_regions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, words, percent):
    sets = {}
    for key, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
        sets[key] = runs
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def made_up_rows(seed):
    """Invented texts: groups of near copies, exact copies, a shared passage, odd rows."""
    dice = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = dice.choices(vocabulary, k=30)
    rows, key = [], 10
    for size in (1, 1, 1, 2, 3, 12, 25):
        text = dice.choices(vocabulary, k=dice.randint(20, 90))
        for _ in range(size):
            own = list(text)
            for _ in range(dice.randint(0, 3)):
                own[dice.randrange(len(own))] = dice.choice(vocabulary)
            rows.append((key, " ".join(own)))
            key += 3
    for _ in range(6):
        rows.append((key, "\n".join(passage + dice.choices(vocabulary, k=dice.randint(3, 8)))))
        key += 1
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\x0btwo"), (6, "two one"), (7, "é è x y z"),
             (8, rows[0][1].upper()), (9, "word " * 3000)]
    return rows


@pytest.mark.parametrize("seed,words,percent,capacity", [(1, 4, 85, 4096), (2, 5, 80, 4096), (3, 4, 85, 6), (4, 2, 60, 6)])
def test_links_equal_brute_force(spark, seed, words, percent, capacity):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(k, t, "x", k) for k, t in rows], "doc_id long, text string, key string, n long").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in jaccard_components(docs, like=Similarity(words, percent), capacity=capacity).collect()}
    assert found == brute_force(rows, words, percent)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_large_region_of_near_copies_is_joined_whole():
    dice = np.random.default_rng(1)
    stems = [np.unique(dice.integers(0, 2**63, 300).astype(np.uint64)) for _ in range(2)]
    sets = [np.union1d(stems[i % 7 == 0][dice.random(len(stems[i % 7 == 0])) > 0.03], dice.integers(0, 2**63, 5).astype(np.uint64))
            for i in range(3000)]
    assert join_region(sets, Similarity()).tolist() == [int(i % 7 != 0) for i in range(3000)]


@pytest.mark.parametrize("percent", [60, 80, 85, 100])
def test_linked_sets_share_a_part(percent):
    dice = random.Random(percent)
    linked = 0
    for _ in range(600):
        text = [f"w{dice.randrange(1000)}" for _ in range(dice.choice([1, 4, 9, 15, 40, 200]))]
        other = list(text)
        for _ in range(dice.randint(0, max(1, len(text) * (100 - percent) // 300))):
            other[dice.randrange(len(other))] = "other"
        hashes, lengths, bounds = shingle_sets(pa.array([" ".join(text), " ".join(other)]), 4)
        a, b = (set(hashes[bounds[i]:bounds[i + 1]].tolist()) for i in (0, 1))
        if 100 * len(a & b) >= percent * len(a | b):
            linked += 1
            owners, marks = part_marks((hashes, lengths, bounds), percent)
            assert np.intersect1d(marks[owners == 0], marks[owners == 1]).size
    assert linked > 100


def test_rare_phrases_in_common_make_no_region(spark):
    """Each invented text shares a phrase with the next one, as texts of a large corpus do."""
    dice = random.Random(5)
    phrases = [[f"p{i}x{j}" for j in range(5)] for i in range(301)]
    texts = [" ".join([*phrases[i], *(f"w{dice.randrange(10**9)}" for _ in range(60)), *phrases[i + 1]]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "key long, text string")
    sizes = start_regions(docs, Similarity(4, 85)).groupBy("region").count().collect()
    assert max(r["count"] for r in sizes) < 10


def test_texts_that_share_passages_form_no_region(spark):
    """A fifth of each invented text is a passage that it shares with the next one."""
    dice = random.Random(6)
    passages = [[f"p{i}x{j}" for j in range(30)] for i in range(201)]
    texts = [" ".join([*passages[i], *(f"w{dice.randrange(10**9)}" for _ in range(240)), *passages[i + 1]]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "key long, text string")
    like = Similarity(5, 80)
    assert {r["key"] for r in possible_partners(docs, 10**5, like).collect()} >= {7, 200}
    assert possible_partners(docs, 10**5, like).count() < 20
    assert [r["count"] for r in start_regions(docs, like).groupBy("region").count().collect()] == [2]
