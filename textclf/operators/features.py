"""Featurisation: label index, tokens, stop words, hashed term counts and IDF.

The fitted featuriser is a Spark ML ``PipelineModel``, so it saves, loads and applies
like any other stage. The label index is fitted on all labelled rows and the IDF on
training rows only. Features stay sparse throughout: a row carries a 262,144-wide sparse
vector, and ``sparse_entries`` explodes it into one (feature, value) row per non-zero,
the long form used by the relational statistics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textclf.operators.text_ops import default_stopword_remover, tokenizer

NUM_FEATURES = 1 << 18
MIN_DOC_FREQ = 2


def hashing_tf(input_col: str = "tokens", output_col: str = "tf",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """MurmurHash3 x86 32-bit (seed 42) of each token's UTF-8 bytes, modulo the width;
    colliding tokens add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def label_indexer(input_col: str = "class", output_col: str = "label") -> StringIndexer:
    """Most frequent class gets 0.0; equal counts are ordered by class."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error")


def sparse_entries(df: DataFrame, vector_col: str, keys: list[str],
                   feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """One row per non-zero entry of a sparse vector column: keys, feature, value."""
    raw = F.unwrap_udt(F.col(vector_col))
    pairs = F.arrays_zip(raw.getField("indices").alias("i"), raw.getField("values").alias("v"))
    exploded = df.select(*keys, F.explode(pairs).alias("_e"))
    return (exploded.select(*keys, F.col("_e.i").cast("int").alias(feature_col),
                            F.col("_e.v").alias(value_col))
            .where(F.col(value_col) != 0.0))


class Featurizer:
    """A fitted featuriser: class -> label, text -> tokens -> counts -> tf_idf."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @property
    def labels(self) -> list[str]:
        """Class names by label value (bounded by the number of classes)."""
        for stage in self.model.stages:
            if isinstance(stage, StringIndexerModel):
                return list(stage.labels)
        raise ValueError("featuriser has no label index")

    def transform(self, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Apply to labelled rows; returns keys, split, label and the tf_idf vector."""
        keep = keep or [c for c in ["doc_id", "class", "split"] if c in labelled.columns]
        out = self.model.transform(labelled)
        return out.select(*keep, "label", "tf_idf")

    def vectors(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the tf_idf vector of rows with a text but no class."""
        stages = [s for s in self.model.stages if not isinstance(s, StringIndexerModel)]
        return PipelineModel(stages=stages).transform(rows.select(*keep, "text")).select(*keep, "tf_idf")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "Featurizer":
        return Featurizer(PipelineModel.load(path))


def fit_featurizer(labelled: DataFrame, idf_on: str = "training",
                   num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ) -> Featurizer:
    """Fit the label index on all rows and the IDF on rows of split ``idf_on`` (or on
    all rows when ``idf_on`` is None). N for the IDF counts every such row, including
    rows whose tokens all drop out."""
    indexer = label_indexer().fit(labelled.select("class"))
    text_stages = [tokenizer("text", "tokens_raw"),
                   default_stopword_remover("tokens_raw", "tokens"),
                   hashing_tf("tokens", "tf", num_features)]
    fit_rows = labelled if idf_on is None else labelled.where(F.col("split") == F.lit(idf_on))
    counts = Pipeline(stages=text_stages).fit(fit_rows.select("text")).transform(fit_rows.select("text"))
    idf = IDF(inputCol="tf", outputCol="tf_idf", minDocFreq=min_doc_freq).fit(counts)
    return Featurizer(PipelineModel(stages=[indexer, *text_stages, idf]))


def hashed_counts(tokens: DataFrame, keys: list[str], num_features: int = NUM_FEATURES) -> DataFrame:
    """Long form of hashed term counts: keys, feature, tf (only non-zero buckets)."""
    vec = hashing_tf("tokens", "_tf", num_features).transform(tokens)
    return sparse_entries(vec, "_tf", keys, "feature", "tf")


def label_index_table(labelled: DataFrame) -> DataFrame:
    """Every class with its row count and label (most rows first, ties by class)."""
    indexer = label_indexer().fit(labelled.select("class"))
    labels = indexer.labels
    mapping = F.create_map(*[x for i, name in enumerate(labels) for x in (F.lit(name), F.lit(float(i)))])
    return (labelled.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
            .select("class", F.element_at(mapping, F.col("class")).alias("label"), "rows"))
