"""Stored classifier predictions: reading with a fixed schema and CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("classifier", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("class", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

PREDICTION_COLUMNS = [f.name for f in PREDICTIONS_SCHEMA.fields]

# Header line, doubled quotes, whitespace kept as is: class text round-trips exactly.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

CSV_SCHEMA = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Prediction rows of all classifiers and folds, every part file included, with
    repeated rows from reruns collapsed (all six columns compared)."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path).distinct()


def write_holdout_csv(predictions: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Hold-out rows as headed CSV (class,label,prediction), one folder per classifier.

    Written by all tasks in parallel; the caller chooses the save mode.
    """
    (predictions.select("classifier", "class", "label", "prediction")
     .write.mode(mode).partitionBy("classifier")
     .options(**CSV_OPTIONS).csv(out_dir))


def read_holdout_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read hold-out CSV folders back; classifier comes from the folder name."""
    schema = T.StructType([*CSV_SCHEMA.fields, T.StructField("classifier", T.StringType())])
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(out_dir)
    return df.select("classifier", "class", "label", "prediction")


def write_fold_csv(predictions: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Out-of-fold rows as headed CSV, one folder per (classifier, fold), in parallel."""
    (predictions.select("classifier", "fold", "class", "label", "prediction")
     .write.mode(mode).partitionBy("classifier", "fold")
     .options(**CSV_OPTIONS).csv(out_dir))


def read_fold_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read per-fold CSV folders back; classifier and fold come from folder names."""
    schema = T.StructType([*CSV_SCHEMA.fields, T.StructField("classifier", T.StringType()),
                           T.StructField("fold", T.IntegerType())])
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(out_dir)
    return df.select("classifier", F.col("fold").cast("int").alias("fold"),
                     "class", "label", "prediction")


def _csv_files(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Rows of all headed CSV files that match, with the folders of each file as an array."""
    folders = F.split(F.regexp_replace(F.col("_metadata.file_path"), "/+", "/"), "/")
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(pattern).select("*", folders.alias("folders"))


def read_results_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of an earlier run: (classifier, fold, class, label, prediction), one row for
    each row of every file.

    The layout is ``<classifier>/*.csv`` for hold-out rows (label,prediction), whose fold is
    null, and ``<classifier>/CV_<fold>/*.csv`` for fold rows (class,label,prediction). Names of
    classifiers and folds come from the path of each file. A hold-out row gets the class that
    the classifier's fold rows pair with its label, the smallest of several, or null. An empty
    field is an empty class.
    """
    own = lambda at: F.url_decode(F.replace(F.element_at("folders", at), F.lit("+"), F.lit("%2B")))
    holdout = _csv_files(spark, f"{folder}/*/*.csv", T.StructType(CSV_SCHEMA.fields[1:])).select(
        own(-2).alias("classifier"), "label", "prediction")
    fold = F.regexp_extract(F.element_at("folders", -2), r"^CV_(\d+)$", 1).cast("int")
    folds = _csv_files(spark, f"{folder}/*/CV_*/*.csv", CSV_SCHEMA).select(
        own(-3).alias("classifier"), fold.alias("fold"), F.coalesce("class", F.lit("")).alias("class"), "label", "prediction")
    names = folds.groupBy("classifier", "label").agg(F.min("class").alias("class"))
    named = holdout.join(names, ["classifier", "label"], "left").withColumn("fold", F.lit(None).cast("int"))
    columns = ["classifier", "fold", "class", "label", "prediction"]
    return folds.select(*columns).unionByName(named.select(*columns))
