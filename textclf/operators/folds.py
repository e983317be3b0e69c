"""Seeded k-fold assignment and user-defined fold splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.functions.text import seeded_fold

SEED = 58913
NUM_FOLDS = 10


def assign_folds(rows: DataFrame, key: str = "doc_id", num_folds: int = NUM_FOLDS,
                 seed: int = SEED, fold_col: str = "fold") -> DataFrame:
    """Add a fold from a seeded hash of ``key``: independent of order and partitioning,
    and every copy of one document falls in the same fold."""
    return rows.withColumn(fold_col, seeded_fold(F.col(key), num_folds, seed))


def split_by_fold(rows: DataFrame, fold_col: str, fold: int) -> tuple[DataFrame, DataFrame]:
    """(training part, validation part) for one fold of a user fold column; the fold
    column itself is dropped so that it never becomes a feature."""
    training = rows.where(F.col(fold_col) != F.lit(fold)).drop(fold_col)
    validation = rows.where(F.col(fold_col) == F.lit(fold)).drop(fold_col)
    return training, validation


def fold_sizes(rows: DataFrame, fold_col: str, num_folds: int, key: str = "doc_id") -> DataFrame:
    """Per fold i: rows outside and inside fold i, and distinct keys inside it."""
    spark = rows.sparkSession
    per_fold = rows.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n_validation"),
                                          F.countDistinct(key).alias("n_documents"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    folds = spark.range(num_folds).select(F.col("id").cast("int").alias(fold_col))
    return (folds.join(per_fold, fold_col, "left").crossJoin(F.broadcast(total))
            .select(F.col(fold_col).cast("int").alias("fold"),
                    (F.col("_total") - F.coalesce(F.col("n_validation"), F.lit(0))).cast("bigint").alias("n_training"),
                    F.coalesce(F.col("n_validation"), F.lit(0)).cast("bigint").alias("n_validation"),
                    F.coalesce(F.col("n_documents"), F.lit(0)).cast("bigint").alias("n_documents")))
