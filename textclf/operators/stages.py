"""Stages for Spark ML pipelines: sparse chi-square selection and column projection. A pipeline
that holds them saves and loads like any other."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.operators.features import sparse_entries
from textclf.operators.selection import SET, chi2_scores, ranked_features, training_set_counts


class _Selection(HasFeaturesCol, HasOutputCol):
    """Parameters of the selector and its model."""


class ChiSquareSelector(_Selection, HasLabelCol, Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Selects the ``numTopFeatures`` features that depend most on the label, by chi-square
    p-value. Every weight is a category of its own, and vectors stay sparse."""

    numTopFeatures = Param(Params._dummy(), "numTopFeatures", "number of features to keep", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", outputCol: str = "selected", numTopFeatures: int = 50):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(numTopFeatures=50, outputCol="selected")

    def _fit(self, dataset: DataFrame) -> ChiSquareSelectorModel:
        features, label = self.getFeaturesCol(), self.getLabelCol()
        rows = dataset.select(F.col(label).alias("label"), features)
        cells, sizes = training_set_counts(sparse_entries(rows, features, ["label"]), rows.select("label"))
        first = rows.select(F.unwrap_udt(features).getField("size").alias("size")).first()
        width = 0 if first is None else first["size"]
        ranks = ranked_features(chi2_scores(cells, sizes), sizes.select(SET).distinct(), self.getOrDefault(self.numTopFeatures), width)
        indices = sorted(r["feature"] for r in ranks.select("feature").collect())
        return ChiSquareSelectorModel(featuresCol=features, outputCol=self.getOutputCol(), indices=indices)


class ChiSquareSelectorModel(_Selection, Model, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the selected ``indices`` of each vector, in ascending order."""

    indices = Param(Params._dummy(), "indices", "selected features, ascending", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", outputCol: str = "selected", indices: list[int] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slicer = VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), indices=self.getOrDefault(self.indices))
        return slicer.transform(dataset)


class ColumnProjection(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps ``columns``, so that wide text doesn't travel with what a model needs. With ``cache``
    the result is cached for the stages that read it repeatedly; the caller releases it."""

    columns = Param(Params._dummy(), "columns", "columns to keep", TypeConverters.toListString)
    cache = Param(Params._dummy(), "cache", "whether to cache the result", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, columns: list[str] | None = None, cache: bool = False):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(cache=False)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = dataset.select(*self.getOrDefault(self.columns))
        return kept.persist() if self.getOrDefault(self.cache) else kept
