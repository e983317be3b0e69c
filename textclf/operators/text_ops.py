"""Token and text transforms on labelled rows.

Tokenising and stop-word removal use Spark ML's own transformers, so the fitted
featuriser applies exactly the same steps; the rest are JVM column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.functions.text import blank_characters, split_whitespace_runs

STOPWORD_LOCALE = "en_US"


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case, then split at every single whitespace character (space, tab, LF,
    VT, FF, CR). Adjacent separators leave empty tokens; trailing ones are dropped."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def default_stopword_remover(input_col: str, output_col: str) -> StopWordsRemover:
    """Spark's default English list, matched case-insensitively under en_US."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                            caseSensitive=False, locale=STOPWORD_LOCALE)


def exact_stopword_remover(words: list[str], input_col: str, output_col: str) -> StopWordsRemover:
    """Drop tokens exactly equal to an entry (case-sensitive, no trimming)."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=list(words), caseSensitive=True, locale=STOPWORD_LOCALE)


def tokenize(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's text as lower-case single-whitespace tokens."""
    return tokenizer("text", "tokens").transform(rows.select(*keys, "text")).select(*keys, "tokens")


def remove_default_stopwords(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Tokens without the engine's default English stop words; order and repeats kept."""
    out = default_stopword_remover("tokens", "_kept").transform(tokens.select(*keys, "tokens"))
    return out.select(*keys, F.col("_kept").alias("tokens"))


def remove_listed_words(tokens: DataFrame, keys: list[str], words: list[str]) -> DataFrame:
    """Tokens without those exactly equal to a supplied entry; order and repeats kept."""
    out = exact_stopword_remover(words, "tokens", "_kept").transform(tokens.select(*keys, "tokens"))
    return out.select(*keys, F.col("_kept").alias("tokens"))


def blank_punctuation(rows: DataFrame, keys: list[str], chars: str) -> DataFrame:
    """Text with each listed character replaced by one space (length unchanged)."""
    return rows.select(*keys, blank_characters("text", chars).alias("text"))


def clean_text(rows: DataFrame, keys: list[str], punctuation: str, stopwords: list[str]) -> DataFrame:
    """Lower-case, blank punctuation, split on whitespace runs, drop listed stop words
    exactly, join with single spaces. Cleaning a cleaned text changes nothing."""
    pieces = rows.select(*keys, split_whitespace_runs(
        blank_characters(F.lower(F.col("text")), punctuation)).alias("_pieces"))
    kept = exact_stopword_remover(stopwords, "_pieces", "_kept").transform(pieces)
    return kept.select(*keys, F.array_join("_kept", " ").alias("text"))


def term_frequency(rows: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased whitespace-separated term over all rows.

    The aggregation combines map-side first, so a very common term costs one partial
    count per task, not one shuffled row per occurrence.
    """
    terms = rows.select(F.explode(split_whitespace_runs(F.lower(F.col("text")))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary_budget(term_counts: DataFrame, fraction_tenths: int = 3) -> DataFrame:
    """Number of distinct terms, total occurrences, and the budget n/10*3."""
    return term_counts.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("tf"), F.lit(0)).cast("bigint").alias("total_terms"),
    ).withColumn("budget", F.col("n_terms").cast("double") / 10.0 * fraction_tenths)


def approx_vocabulary_budget(rows: DataFrame, rsd: float = 0.01, fraction_tenths: int = 3) -> DataFrame:
    """Vocabulary size from a HyperLogLog++ sketch (relative error ``rsd``), exact
    total count, and the budget from the estimate. Sketches merge register-wise, so
    the estimate does not depend on partitioning."""
    terms = rows.select(F.explode(split_whitespace_runs(F.lower(F.col("text")))).alias("term"))
    return terms.agg(
        F.approx_count_distinct("term", rsd).cast("bigint").alias("n_terms_est"),
        F.count(F.lit(1)).cast("bigint").alias("total_terms"),
    ).withColumn("budget_est", F.col("n_terms_est").cast("double") / 10.0 * fraction_tenths)
