"""Min-max scaling of dense array features, fitted on a subset of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minmax_scale_positions(rows: DataFrame, id_col: str, array_col: str, fit_on: Column) -> DataFrame:
    """(id, position, scaled) for every element of every row.

    min and max per position are taken over the non-null values of rows where
    ``fit_on`` holds; scaled = (x - min) / (max - min), or 0.5 when max = min, never
    clipped. The per-position statistics are bounded by the array width, so they are
    broadcast to the element rows.
    """
    elements = rows.select(id_col, fit_on.alias("_fit"),
                           F.posexplode(array_col).alias("position", "x"))
    elements = elements.withColumn("x", F.col("x").cast("double"))
    stats = (elements.where(F.col("_fit")).groupBy("position")
             .agg(F.min("x").alias("_min"), F.max("x").alias("_max")))
    span = F.col("_max") - F.col("_min")
    scaled = F.when(F.col("x").isNull() | F.col("_min").isNull(), F.lit(None).cast("double")) \
        .when(span == 0, F.lit(0.5)).otherwise((F.col("x") - F.col("_min")) / span)
    return (elements.join(F.broadcast(stats), "position", "left")
            .select(id_col, F.col("position").cast("int").alias("position"), scaled.alias("scaled")))
