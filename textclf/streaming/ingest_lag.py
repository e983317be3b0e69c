"""Monitoring of a feed of corpus files that arrives in numbered batches.

The feed is read as a stream with a fixed schema and a checkpoint; what landed is logged
under the stream's own batch ids, so a replay overwrites and nothing counts twice. The
report is derived from the log. Batches are the feed's own: in which portions the stream
reads them, and where it stops and resumes, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textclf.session import work_dir
from textclf.sources.corpus import CORPUS_FILES_SCHEMA
from textclf.sources.tables import stream_path

FEED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), False), *CORPUS_FILES_SCHEMA.fields])


def log_feed(spark: SparkSession, feed: str, state_dir: str, checkpoint_dir: str) -> None:
    """Log what landed in ``feed`` since the last call with this checkpoint."""
    def log(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/landed/batch={number:012d}")

    stream = spark.readStream.schema(FEED_SCHEMA).parquet(feed)
    query = (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(log)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_report(landed: DataFrame) -> DataFrame:
    """(batch_id, rows_landed, paths_changed, late_ignored) for every batch of the feed.

    A version is newer by modification_time, then by content. ``paths_changed`` counts the
    paths whose newest version is another one after the batch; ``late_ignored`` counts rows
    older than the newest version of their path in earlier batches. Contents travel only for
    versions of one path that share a modification_time.
    """
    version = ["path", "modification_time"]
    slim = landed.select("batch_id", *version, F.sha2("content", 256).alias("digest"))
    tied = (slim.groupBy(*version).agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b").select(*version))
    places = (landed.join(tied, version, "left_semi").select(*version, "content").distinct()
              .select(*version, F.sha2("content", 256).alias("digest"),
                      F.row_number().over(Window.partitionBy(*version).orderBy("content")).alias("place")))
    versions = (slim.groupBy("batch_id", *version, "digest").agg(F.count(F.lit(1)).alias("n"))
                .join(places, [*version, "digest"], "left")
                .select("batch_id", "path", F.struct("modification_time", F.coalesce("place", F.lit(0)).alias("place")).alias("version"), "n"))
    earlier = Window.partitionBy("path").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    by_path = (versions.withColumn("before", F.max("version").over(earlier))
               .groupBy("batch_id", "path").agg(
                   F.sum("n").alias("rows"), F.max("version").alias("newest"), F.first("before").alias("before"),
                   F.sum(F.when(F.col("version") < F.col("before"), F.col("n")).otherwise(0)).alias("late")))
    changed = F.col("before").isNull() | (F.col("newest") > F.col("before"))
    return by_path.groupBy("batch_id").agg(F.sum("rows").alias("rows_landed"), F.count_if(changed).alias("paths_changed"),
                                           F.sum("late").alias("late_ignored"))


def stream_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed, paths changed and late versions of each batch of the corpus feed."""
    root = work_dir(spark, "stream_ingest_lag", fresh=True)
    log_feed(spark, stream_path(f"{tables_dir}/corpus_batches.parquet"), root, f"{root}/checkpoint")
    return batch_report(spark.read.schema(FEED_SCHEMA).parquet(f"{root}/landed"))
