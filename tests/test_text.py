"""Text transforms: line normalisation, tokens, stop words, hashing, labels, folds."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textclf.functions.text import normalize_lines, seeded_fold
from textclf.operators import features, text_ops


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_normalize_lines_worked_cases(spark):
    assert _one(spark, normalize_lines, " a \r\n\r\n b\rc\n") == "a b c"
    assert _one(spark, normalize_lines, "p  q\t\n") == "p  q"
    assert _one(spark, normalize_lines, "") == ""
    # form feed and other controls are trimmed at line ends; a no-break space is kept
    assert _one(spark, normalize_lines, "\x0c x\x01 \r\n\xa0y\xa0") == "x \xa0y\xa0"


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=" \t\r\n\x0b\x0cab\xa0é", max_size=30))
def test_normalize_lines_is_idempotent(spark, text):
    once = _one(spark, normalize_lines, text)
    assert _one(spark, normalize_lines, once) == once
    assert "\n" not in once and "\r" not in once


def test_tokenizer_keeps_inner_and_leading_empty_tokens(spark):
    rows = [(1, "A  b\tC, "), (2, ""), (3, " x"), (4, "  ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r["tokens"] for r in text_ops.tokenize(df, ["doc_id"]).collect()}
    assert out == {1: ["a", "", "b", "c,"], 2: [""], 3: ["", "x"], 4: []}


def test_default_stopwords_case_insensitive_order_kept(spark):
    df = spark.createDataFrame([(1, ["The", "oil", "", "AND", "oil", "price"])], "doc_id long, tokens array<string>")
    out = text_ops.remove_default_stopwords(df, ["doc_id"]).first()["tokens"]
    assert out == ["oil", "", "oil", "price"]


def test_exact_stopwords(spark):
    df = spark.createDataFrame([(1, ["The", "the", "of", "x"])], "doc_id long, tokens array<string>")
    out = text_ops.remove_listed_words(df, ["doc_id"], ["The", "of "]).first()["tokens"]
    assert out == ["the", "of", "x"]


def test_hash_buckets(spark):
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(["", "a", "oil", "corn", "größe"])],
                               "doc_id long, tokens array<string>")
    got = {r["doc_id"]: r["feature"] for r in features.hashed_counts(df, ["doc_id"]).collect()}
    assert got == {0: 249180, 1: 107107, 2: 73171, 3: 94043, 4: 135145}


def test_hash_collisions_add_up(spark):
    df = spark.createDataFrame([(1, ["oil", "oil", "corn"])], "doc_id long, tokens array<string>")
    got = {r["feature"]: r["tf"] for r in features.hashed_counts(df, ["doc_id"]).collect()}
    assert got == {73171: 2.0, 94043: 1.0}


def test_label_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "class string")
    got = {r["class"]: (r["label"], r["rows"]) for r in features.label_index_table(df).collect()}
    assert got == {"c": (0.0, 2), "a": (1.0, 1), "b": (2.0, 1)}


def test_seeded_folds(spark):
    df = spark.range(6).select(F.col("id").alias("doc_id"))
    got = [r["f"] for r in df.select(seeded_fold(F.col("doc_id"), 10, 58913).alias("f")).orderBy("doc_id").collect()]
    assert got == [2, 7, 1, 1, 9, 7]


def test_folds_ignore_partitioning(spark):
    df = spark.range(200).select(F.col("id").alias("doc_id"))
    a = df.repartition(7).select("doc_id", seeded_fold(F.col("doc_id"), 10, 58913).alias("f"))
    b = df.coalesce(1).select("doc_id", seeded_fold(F.col("doc_id"), 10, 58913).alias("f"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_clean_text_and_blanking(spark):
    # made-up text with punctuation, mixed case, tabs and listed stop words
    df = spark.createDataFrame([(1, "The  OIL,\tprice of-corn. A")], "doc_id long, text string")
    cleaned = text_ops.clean_text(df, ["doc_id"], ",.-", ["the", "of", "a"]).first()["text"]
    assert cleaned == "oil price corn"
    again = spark.createDataFrame([(1, cleaned)], "doc_id long, text string")
    assert text_ops.clean_text(again, ["doc_id"], ",.-", ["the", "of", "a"]).first()["text"] == cleaned
    blanked = text_ops.blank_punctuation(df, ["doc_id"], ",.-").first()["text"]
    assert blanked == "The  OIL \tprice of corn  A"


def test_term_frequency_and_budget(spark):
    df = spark.createDataFrame([("Zürich zürich  x",), ("\tx\n",)], "text string")
    tf = {r["term"]: r["tf"] for r in text_ops.term_frequency(df).collect()}
    assert tf == {"zürich": 2, "x": 2}
    budget = text_ops.vocabulary_budget(text_ops.term_frequency(df)).first()
    assert (budget["n_terms"], budget["total_terms"], budget["budget"]) == (2, 4, 0.6000000000000001)
