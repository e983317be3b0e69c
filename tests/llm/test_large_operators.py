"""Packing, archives, searches and toxicity on rows that the tests make up."""

import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from textclf.llm import jobs, packing, vector_search, warc
from textclf.llm.code_search import nearest_codes, sign_codes
from textclf.llm.toxicity import train_chain
from textclf.llm.vector_search import nearest


@pytest.fixture(scope="module")
def definition():
    return open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()


def test_word_cache_gives_the_tokenizers_ids(definition):
    texts = ["It's don't 'S a b\tc\x1fd é ̈x <|endoftext|> ΑΣ ΑΣ. 12x", "", None, "\n \n", "x" * 5000, "Straße\r\nİ İI ǅ 　z", "a\x85b c"]
    plain = Tokenizer.from_str(definition)
    for text, ids in zip(texts, packing.WordTokenizer(definition).encode(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("blocks,weights", [(2048, None), (3, None), (3, {"a": 5.0, None: 1.0})])
def test_every_token_is_packed_once(spark, definition, monkeypatch, blocks, weights):
    monkeypatch.setattr(packing, "BLOCKS", blocks)
    dice = random.Random(2)
    rows = [(i, " ".join(dice.choices(["One", "two,", "three!", "é"], k=dice.randint(0, 60))), dice.choice(["a", "a", "b", None, "c"]), i) for i in range(300)]
    rows += [(300, None, "a", 1), (301, "word " * 5000, "rare", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(4)
    found = packing.pack(docs, definition, size=64, weights=weights).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    plain = Tokenizer.from_str(definition)
    for key, text, _, _ in rows:
        own = sorted(pieces[key], key=lambda r: r["start"])
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == sum(x["length"] for x in own) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
    filled = [sum(r["length"] for r in own) for _, own in sorted(sequences.items())]
    assert all(n == 64 for n in filled[:-1]) and filled[-1] <= 64
    if weights is None:
        names = {r[0]: r[2] for r in rows}
        total = sum(filled)
        for name in ("a", "rare", None):
            share = sum(r["length"] for r in found if names[r["doc_id"]] == name) / total
            shares = [sum(r["length"] for r in own if names[r["doc_id"]] == name) / 64 for own in sequences.values()]
            assert all(abs(x - share) <= 4 / 64 for x in sorted(shares)[1:-1])


def test_packing_nothing(spark, definition):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string"), definition).collect() == []


def test_archives_round_trip(spark, tmp_path):
    long, short = "<p>é</p>" * 40, "x" * 99
    pages = [(5, "http://a/\r\nb c", long), (3, None, long), (9, "http://é", long), (1, "u", short), (2, "u", short), (4, "u", None), (6, "u", ""), (7, "u", "a\r\n\r\nb" * 30)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    found = {r["page_id"]: r for r in warc.read_archives(warc.archive_pages(table, str(tmp_path / "archives"))).collect()}
    for key, _, html in pages:
        payload = (html or "").encode()
        own = found[key]
        assert (own["payload_bytes"], own["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisits = key in (5, 9)
        assert (own["record_type"], own["refers_to"]) == (("revisit", 3) if revisits else ("response", None))
        assert own["payload"] == (None if revisits else payload)
    assert len(found) == len(pages)
    assert warc.read_archives(warc.archive_pages(table.limit(0), str(tmp_path / "none"))).collect() == []


def test_pages_without_id_are_stored_whole(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "x" * 200), (None, None, "x" * 200), (4, "u", "x" * 200), (6, "u", "x" * 200)], "page_id long, url string, html string")
    found = warc.read_archives(warc.archive_pages(pages, str(tmp_path / "archives"))).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=repr) == [(4, "response", None), (6, "revisit", 4), (None, "response", None), (None, "response", None)]


def test_damage_is_found():
    page = {"page_id": 1, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(), "refers_to": None}
    record = warc._record(page)
    assert warc.parse_record(record)[1].endswith(b"abc")
    for damaged in (record.replace(b"\r\n\r\nabc", b"\r\n\r\nabd"), record[:-1], record + b"x"):
        with pytest.raises(warc.DamagedRecord):
            warc.parse_record(damaged)
    packed = warc._compressed(record)
    assert list(warc.read_members(io.BytesIO(packed * 3))) == [record] * 3
    with pytest.raises(warc.DamagedRecord):
        list(warc.read_members(io.BytesIO(packed + packed[:-20])))


def test_vector_search_recall(spark):
    dice = np.random.default_rng(4)
    vectors = dice.normal(size=(1500, 24)).astype(np.float32) * dice.uniform(0.2, 2, (1500, 1)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [float("nan")] * 24, 1), (2060, [None] + [1.0] * 23, 1), (2080, [float("inf")] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for query in range(0, 1500, 20):
        own = exact[query].copy()
        own[query] = -np.inf
        assert len(found[query]) == 20 and all(s == pytest.approx(own[i], rel=1e-12) for i, s in found[query])
        hits += len({i for i, _ in found[query]} & set(np.argsort(-own)[:20].tolist()))
    assert len(found) == 75 and hits >= 0.9 * 75 * 20


def test_radius_fits_codes_with_a_long_vector_outside_the_sample(spark, monkeypatch):
    dice, fitted, fit = np.random.default_rng(4), [], vector_search.fit_codes
    vectors = dice.normal(size=(600, 24))
    vectors[spark.range(600).orderBy(F.xxhash64("id").desc()).first()[0]] *= 20
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "SAMPLE", 300)
    monkeypatch.setattr(vector_search, "fit_codes", lambda sample, *x: fitted.append((sample, fit(sample, *x))) or fitted[-1][1])
    nearest(table, table.where("vec_id = 0"), 20)
    sample, book = fitted[0]
    near = sample @ sample.T
    np.fill_diagonal(near, -np.inf)
    best = np.argsort(-near, axis=1)[:, :20]
    apart = np.bitwise_count(book.codes(sample)[best] ^ book.codes(sample, query=True)[:, None])
    assert (apart <= book.radius).mean() >= 0.97


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert nearest(table.limit(0), table).collect() == []


def test_code_search_is_exact(spark):
    dice = np.random.default_rng(9)
    vectors = np.repeat(dice.normal(size=(300, 16)), 3, axis=0) + dice.normal(size=(900, 16)) * 0.2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "vec_id long, embedding array<double>")
    codes = sign_codes(table)
    own = {r["vec_id"]: r["code"] & (2**64 - 1) for r in codes.collect()}
    found = defaultdict(list)
    for r in nearest_codes(codes, codes.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["distance"], r["vec_id"]))
    assert len(found) == 18
    for query, got in found.items():
        assert got == sorted(((own[query] ^ c).bit_count(), i) for i, c in own.items() if i != query)[:10]


def test_chain_finds_insults(spark):
    """Invented texts with invented insults."""
    dice = random.Random(6)
    names, insults = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)], ["zorg", "blarf", "snit"]
    rows = []
    for i in range(1500):
        words, toxic = dice.choices(names, k=dice.randint(30, 80)), i % 8 == 0
        if toxic:
            words[3:3] = dice.choices(insults, k=2)
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic), int(toxic or i % 3 == 0), "x"))
    docs = spark.createDataFrame(rows + [(1500, None, 1, 0, "x"), (1501, "", None, 0, "x")], "doc_id long, text string, toxic int, rude int, key string")
    chain = train_chain(docs.where("doc_id % 5 <> 0"), ["rude", "toxic"])
    found = {r["doc_id"]: r for r in chain.predict(docs).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[r[0]]["is_toxic"] == bool(r[2]) for r in held) >= 0.97 * len(held)
    assert len(found) == 1502 and not found[1500]["is_toxic"]
    assert not any(r["is_toxic"] for r in train_chain(docs.limit(0), ["toxic"]).predict(docs.limit(3)).collect())


def test_job_returns_all_categories_of_the_chain(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"word{i % 7} other") for i in range(40)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 2) quality", "int(doc_id % 7 = 0) toxic").write.parquet(str(tmp_path / "labels.parquet"))
    found = jobs.toxic_documents(spark, str(tmp_path))
    assert set(found.columns) == {"doc_id", "quality_probability", "is_quality", "toxic_probability", "is_toxic"}
    assert found.count() == 40
