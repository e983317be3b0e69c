"""Jobs over landed corpus files. Each takes a session and the folder holding the
tables (``corpus_files.parquet``) and returns a DataFrame; jobs that write tables put
them under the shared checkpoint folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.operators import corpus_ops, text_ops
from textclf.session import work_dir
from textclf.sources import corpus
from textclf.sources.corpus import SCAN_COLUMNS


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.read_corpus_listing(spark, f"{tables_dir}/corpus_files.parquet")


def scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_scan(_files(spark, tables_dir))


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed files as labelled rows: path, split, category, doc_id, text."""
    return scanned(spark, tables_dir)


def corpus_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose latest version fails layout, name or encoding, with the reason."""
    return corpus.corpus_rejects(_files(spark, tables_dir))


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed UTF-8 row, line-normalised, versions and repeats kept."""
    return corpus.normalized_versions(_files(spark, tables_dir))


def dedup_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per document id of the scanned corpus."""
    return corpus_ops.dedup_articles(scanned(spark, tables_dir))


def collect_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category index of the scanned corpus."""
    return corpus_ops.collect_categories(scanned(spark, tables_dir))


def attach_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scanned article with its category list."""
    return corpus_ops.articles_with_categories(scanned(spark, tables_dir))


def sorted_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scanned articles with categories, numbered by ascending doc_id."""
    return corpus_ops.sorted_articles(attach_categories(spark, tables_dir))


def union_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows then test rows of the scanned corpus, duplicates kept."""
    return corpus_ops.union_splits(scanned(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lower-cased whitespace-separated term of the scan."""
    return text_ops.term_frequency(scanned(spark, tables_dir))


def vocabulary_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms, total terms and the 30% feature budget."""
    return text_ops.vocabulary_budget(term_frequency(spark, tables_dir))


def approx_vocabulary_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary budget from a bounded-error distinct count."""
    return text_ops.approx_vocabulary_budget(scanned(spark, tables_dir))


def ingest_corpus(files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate landed files and write the corpus and rejects tables.

    The corpus table is partitioned by split; both tables are overwritten, so a rerun
    on the same input leaves the same tables. Returns (corpus, rejects, ids in both
    splits) as read back from storage.
    """
    spark = files.sparkSession
    corpus.classified(corpus.latest_versions(files)).write.mode("overwrite").parquet(f"{out_dir}/classified")
    versions = spark.read.parquet(f"{out_dir}/classified")
    corpus.scan_valid(versions).write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/corpus")
    corpus.rejects(versions).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    table = spark.read.parquet(f"{out_dir}/corpus").select(*SCAN_COLUMNS)
    rejected = spark.read.parquet(f"{out_dir}/rejects")
    both = (table.groupBy("doc_id").agg(F.countDistinct("split").alias("splits"))
            .where(F.col("splits") > 1).select("doc_id"))
    return table, rejected, both


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingest: fixed-schema read, latest versions, validation, rejects table,
    corpus table partitioned by split, and a report of ids found in both splits."""
    out_dir = work_dir(spark, "corpus_ingest", fresh=True)
    table, _rejected, both = ingest_corpus(_files(spark, tables_dir), out_dir)
    both.write.mode("overwrite").parquet(f"{out_dir}/ids_in_both_splits")
    return table
