"""Cleaning word lists stored one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOPWORDS = "stopwords_en"
PUNCTUATION = "punctuation_en"


def word_list_entries(word_lists: DataFrame) -> DataFrame:
    """One row per non-empty line: the whole line for stop words, the first character
    for punctuation. Other lists are ignored; repeated entries stay separate rows."""
    line = F.col("line")
    entry = F.when(F.col("list_name") == STOPWORDS, line).otherwise(F.substring(line, 1, 1))
    return (word_lists
            .where(F.col("list_name").isin(STOPWORDS, PUNCTUATION)
                   & line.isNotNull() & (line != F.lit("")))
            .select("list_name", F.col("line_no").cast("int").alias("line_no"),
                    entry.alias("entry")))


def collect_entries(word_lists: DataFrame, list_name: str) -> list[str]:
    """The entries of one list, in line order, as a stage parameter.

    Lists are configuration that people maintain by hand, so they fit any driver.
    """
    entries = word_list_entries(word_lists).where(F.col("list_name") == list_name)
    return [row["entry"] for row in entries.orderBy("line_no").collect()]


def punctuation_characters(word_lists: DataFrame) -> str:
    """The distinct punctuation characters, in list order."""
    seen: list[str] = []
    for ch in collect_entries(word_lists, PUNCTUATION):
        if ch not in seen:
            seen.append(ch)
    return "".join(seen)
