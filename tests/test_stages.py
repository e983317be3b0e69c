"""Pipelines that hold the library's own stages."""

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import ChiSqSelector
from pyspark.ml.linalg import Vectors

from textclf.operators.stages import ChiSquareSelector, ColumnProjection


def test_pipeline_saves_loads_and_predicts_the_same(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        label = i % 3
        held = {j: float(rng.randint(1, 3)) for j in range(10) if rng.random() < (0.9 if j % 5 == label else 0.3)}
        rows.append((i, float(label), "long text", Vectors.sparse(10, held)))
    table = spark.createDataFrame(rows, ["doc_id", "label", "text", "features"])
    pipeline = Pipeline(stages=[ColumnProjection(columns=["doc_id", "label", "features"], cache=True), ChiSquareSelector(numTopFeatures=4),
                                DecisionTreeClassifier(featuresCol="selected", maxDepth=4, seed=1)])
    pipeline.write().save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(table)
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    found = again.transform(table)
    assert found.columns[:4] == ["doc_id", "label", "features", "selected"] and found.is_cached is False
    assert sorted(found.select("doc_id", "prediction").collect()) == sorted(model.transform(table).select("doc_id", "prediction").collect())
    stock = ChiSqSelector(numTopFeatures=4, outputCol="s").fit(table).selectedFeatures
    assert again.stages[1].getOrDefault("indices") == sorted(stock)
    assert again.stages[0].transform(table).is_cached
    spark.catalog.clearCache()
