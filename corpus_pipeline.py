"""Cleaning and packing of a document corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is written and read
back before the next one. All but the last return documents (doc_id, text, lang, source,
n_chars), with any other columns that the input has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.llm import language_id
from textclf.llm.jaccard_join import Similarity, jaccard_components
from textclf.llm.jobs import tokenizer_definition
from textclf.llm.mixing import mix_sources
from textclf.llm.packing import pack
from textclf.llm.repeated_passages import remove_repeats
from textclf.llm.tables import TEXT_ROWS, stored, with_keys

# Columns that the stages add for a while; the underscore keeps them apart from those of the input.
ROW, LEFT, TIMES = "row_number_", "text_left_", "times_"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a stored table with a unique number in ``ROW``. Ids can be null or repeat,
    so the stages join on this number; it is stored because a second scan could number anew."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised, null and letterless ones too."""
    rows = numbered(docs)
    found = language_id.train(rows).predict(rows, key=ROW)
    lost = stored(found.where("rejected").select(ROW), "rejected", TEXT_ROWS)
    return with_keys(rows, lost, ROW, without=True).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies; null ids come last.

    Of rows that repeat an id and a text, one stays. Other texts without words all stay.
    """
    rows = numbered(docs)
    found = jaccard_components(rows, key=ROW, like=Similarity(words=5, percent=80))
    facts = rows.select(ROW, "doc_id", F.md5(F.col("text").cast("binary")).alias("text_md5"))
    wordless = F.col("n_shingles") == 0
    members = stored(found.join(facts, ROW).select(
        ROW, "doc_id", F.when(~wordless, F.col("component_id")).alias("class"),
        F.when(wordless, F.col("doc_id")).alias("same_id"), F.when(wordless, F.col("text_md5")).alias("same_text")), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = members.groupBy("class", "same_id", "same_text").agg(first.alias("first")).select(f"first.{ROW}")
    lost = stored(members.select(ROW).join(kept, ROW, "left_anti"), "near_copies")
    return with_keys(rows, lost, ROW, without=True).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occur more than once; other texts stay as they are."""
    rows = numbered(docs)
    cut = stored(remove_repeats(rows, size=50, key=ROW).where("n_removed > 0")
                 .select(ROW, F.col("kept").alias(LEFT)), "cut", TEXT_ROWS)
    text = F.coalesce(LEFT, "text")
    changed = rows.join(cut, ROW, "left").withColumns({
        "text": text, "n_chars": F.when(F.col(LEFT).isNull(), F.col("n_chars")).otherwise(F.length(LEFT).cast("long"))})
    return changed.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    rows = numbered(docs)
    plan = mix_sources(rows, also=[ROW]).where("copies > 0").select(ROW, F.sequence(F.lit(1), "copies").alias(TIMES))
    return rows.join(plan, ROW).withColumn(TIMES, F.explode(TIMES)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer_definition(), size=2048)


STAGES = [
    ("language", recognised_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
