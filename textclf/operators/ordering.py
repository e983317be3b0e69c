"""Global row positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order_cols: list[str], position_col: str = "position",
                    num_ranges: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... by ``order_cols`` ascending (the first one numeric).

    A window with no partition would pull every row into a single task. Instead the
    first ordering column is cut into ranges at approximate quantiles, rows are
    numbered within their range (one task per range), and each range is shifted by
    the count of rows in the ranges before it. The quantiles only balance the ranges;
    the positions are exact whatever they are.
    """
    spark = df.sparkSession
    lead = order_cols[0]
    # The input is read three times (quantiles, range sizes, numbering); a reliable
    # checkpoint in the shared folder computes it once and cuts its lineage.
    df = df.checkpoint(eager=True)
    if num_ranges is None:
        num_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    cuts = df.select(F.col(lead).cast("double").alias("_k")).where(F.col("_k").isNotNull()) \
        .approxQuantile("_k", probabilities, 0.001) if probabilities else []
    splits = [float("-inf")] + sorted(set(c for c in cuts if c == c)) + [float("inf")]
    keyed = df.withColumn("_k", F.col(lead).cast("double"))
    keyed = keyed.withColumn("_k", F.coalesce(F.col("_k"), F.lit(float("-inf"))))
    ranged = Bucketizer(splits=splits, inputCol="_k", outputCol="_range",
                        handleInvalid="keep").transform(keyed).drop("_k")
    sizes = ranged.groupBy("_range").count()
    offsets = sizes.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = ranged.withColumn("_n", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(position_col, (F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_range", "_offset", "_n"))
