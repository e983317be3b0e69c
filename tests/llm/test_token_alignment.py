"""Alignment against a plain computation with the tokenizers' own encoders. Texts are made up
for the test, or drawn from the documents table."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from textclf.llm import token_alignment
from textclf.llm.perfect_hash import PerfectHash
from textclf.llm.token_units import byte_characters, tokenizer_pair

ODD = ["", None, " ", "  a  b ", "a▁b c", "x  y", "tail \n", "<|endoftext|> <s> </s>", "日本語 テキスト 🙂🙂 ok", "a" * 3000,
       "é é́ ﬁ", "\n\n  z\t\tq", "don't they'll", "▁", "x  y", "word " * 50, "　wide　 space  here"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def groups_of(text, first, second):
    """[(A ids, B ids)] of a text, empty if it has no tokens."""
    if not text:
        return []
    decode = byte_characters()
    a = [(i, bytes(decode[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
    if b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    common, found = sorted(set(ends[0]) & set(ends[1])), defaultdict(lambda: ([], []))
    for side, tokens in enumerate((a, b)):
        for (token, _), end in zip(tokens, ends[side]):
            found[next(c for c in common if c >= end) if len(common) < 50 else common[np.searchsorted(common, end)]][side].append(token)
    return [found[c] for c in common]


@pytest.mark.parametrize("most", [10**6, 200])
def test_alignment(spark, files, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "PART_PAIRS", most)
    monkeypatch.setattr(token_alignment, "CHUNK", 64)
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    texts = ODD + [r["text"] for r in table.orderBy("n_chars").limit(60).collect()]
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    groups = [groups_of(t, first, second) for t in texts]
    links = [Counter((a, b) for x, y in own for a in x for b in y) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(5)
    found = {r["doc_id"]: r for r in token_alignment.align(rows, *files).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(groups):
        assert found[i]["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own), texts[i]
        assert [found[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == [
            sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), sum(links[i].values()),
            sum(n for (a, b), n in links[i].items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in links[i].items())], texts[i]


def test_part_of_a_batch_gives_the_same_units(files):
    both, texts = tokenizer_pair(*files), pa.array(ODD * 3)
    assert both.units(texts.slice(20)).group_texts().to_pylist() == both.units(texts).group_texts().to_pylist()[20:]


def test_empty_table(spark, files):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_perfect_hash_numbers_each_key_once(count):
    keys = np.unique(np.random.default_rng(count).integers(0, 2**62, count))
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))
