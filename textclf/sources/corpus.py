"""Landed corpus files: reading, versioning, validation and line normalisation.

A corpus is a tree ``corpus/<split>/<category>/<id>`` of UTF-8 text files, one per
document and category. Files arrive as a binary-file listing (path, modification_time,
length, content); a path may land several times. Everything here is a DataFrame
transformation: the latest version per path is one shuffle keyed by path, and
validation and normalisation are per-row JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textclf.functions.text import normalize_lines

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

SPLITS = ("training", "test")

SCAN_COLUMNS = ["path", "split", "category", "doc_id", "text"]


def read_corpus_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored listing of landed files (parquet) with the fixed listing schema."""
    return spark.read.schema(CORPUS_FILES_SCHEMA).parquet(path)


def read_corpus_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory tree of landed files with the binaryFile source.

    Paths are returned relative to the parent of ``root``, so they start with the
    tree's own folder name (``corpus/training/acq/1``), as in a stored listing.
    """
    root = root.rstrip("/")
    local_root = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    local_root = "/" + local_root.lstrip("/")
    tree_name = local_root.rsplit("/", 1)[-1]
    files = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true").load(root))
    at = F.locate(local_root + "/", F.col("path"))
    rest = F.expr(f"substring(path, locate('{local_root}/', path) + {len(local_root) + 1})")
    return files.select(
        F.when(at > 0, F.concat(F.lit(tree_name + "/"), rest)).otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.coalesce(F.col("content"), F.lit(b"")).alias("content"),
    )


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per path: the version with the greatest modification_time, ties broken
    by the greatest content (unsigned byte order). Exact repeats collapse to one.

    A single shuffle keyed by path; the ordering runs inside each path's partition.
    """
    order = Window.partitionBy("path").orderBy(F.col("modification_time").desc(),
                                               F.col("content").desc())
    return (files.withColumn("_version", F.row_number().over(order))
            .where(F.col("_version") == 1).drop("_version"))


def _segments(path: F.Column) -> F.Column:
    return F.split(path, "/", -1)


def classified(latest: DataFrame) -> DataFrame:
    """Add split, category, doc_id, validity and the reject reason to file versions.

    reason is the first failing test among 'layout', 'name' and 'encoding', or null.
    A valid file with empty content is neither scanned nor rejected (``empty``).
    """
    seg = _segments(F.col("path"))
    layout_ok = ((F.size(seg) == 4) & (seg.getItem(0) == F.lit("corpus"))
                 & seg.getItem(1).isin(*SPLITS) & (seg.getItem(2) != F.lit("")))
    name = F.element_at(seg, -1)
    doc_id = F.when(name.rlike("\\A[0-9]+\\z"), name.try_cast("bigint"))
    text = F.col("content").cast("string")
    utf8_ok = F.is_valid_utf8(text)
    reason = (F.when(~layout_ok, F.lit("layout"))
              .when(doc_id.isNull(), F.lit("name"))
              .when(~utf8_ok, F.lit("encoding")))
    return latest.select(
        "path", "modification_time", "length", "content",
        F.when(layout_ok, seg.getItem(1)).alias("split"),
        F.when(layout_ok, seg.getItem(2)).alias("category"),
        F.when(layout_ok, doc_id).alias("doc_id"),
        reason.alias("reason"),
        (F.octet_length(F.col("content")) == 0).alias("empty"),
    )


def scan_valid(classified_files: DataFrame) -> DataFrame:
    """Valid, non-empty files as labelled rows with line-normalised text."""
    return (classified_files
            .where(F.col("reason").isNull() & ~F.col("empty"))
            .select("path", "split", "category", "doc_id",
                    normalize_lines(F.col("content").cast("string")).alias("text")))


def rejects(classified_files: DataFrame) -> DataFrame:
    """Files left out of the scan, with the first failing test and the byte length."""
    return (classified_files.where(F.col("reason").isNotNull())
            .select("path", "reason", F.col("length").cast("bigint").alias("length")))


def corpus_scan(files: DataFrame) -> DataFrame:
    """One labelled row per valid path, judged on the path's latest version."""
    return scan_valid(classified(latest_versions(files)))


def corpus_rejects(files: DataFrame) -> DataFrame:
    """One row per path whose latest version fails layout, name or encoding."""
    return rejects(classified(latest_versions(files)))


def normalized_versions(files: DataFrame) -> DataFrame:
    """Every landed row with valid UTF-8 content, normalised as it is (all versions)."""
    text = F.col("content").cast("string")
    return (files.where(F.is_valid_utf8(text))
            .select("path", "modification_time", normalize_lines(text).alias("text")))
