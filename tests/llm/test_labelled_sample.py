"""Labelled texts, made up for the test, chosen by keys and hashes."""

from textclf.llm.tables import labelled_sample


def test_sample_counts_copies_once_and_ignores_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", 9), (2, "a", 9), (3, "b", 9), (4, None, 9), (5, "c", 9), (None, "d", 9)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (5, None), (6, 1)], "doc_id long, toxic int")
    every = labelled_sample(docs, labels, "doc_id", "text", 10, seed=1)
    assert every.columns == ["text", "toxic"] and sorted(map(tuple, every.collect())) == [("a", 0), ("b", 1)]
    assert labelled_sample(docs, labels, "doc_id", "text", 1, seed=1).count() == 1
