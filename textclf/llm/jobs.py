"""The corpus operators applied to whole tables: each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textclf.llm import language_id
from textclf.llm.code_search import nearest_codes, sign_codes
from textclf.llm.jaccard_join import Similarity, jaccard_components
from textclf.llm.mixing import mix_sources
from textclf.llm.packing import pack
from textclf.llm.repeated_passages import remove_repeats
from textclf.llm.sharding import shuffle_into_shards
from textclf.llm.tables import labelled_sample
from textclf.llm.token_alignment import align
from textclf.llm.toxicity import SAMPLE, train_chain
from textclf.llm.vector_search import nearest
from textclf.llm.warc import archive_pages, read_archives
from textclf.session import work_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.85 on 4-word shingles."""
    return jaccard_components(_table(spark, tables_dir, "documents"), like=Similarity(words=4, percent=85))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def nearest_sign_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest sign codes, in bits, of every fiftieth embedding."""
    codes = sign_codes(_table(spark, tables_dir, "embeddings"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"), count=10)


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each mixing the sources alike."""
    return pack(_table(spark, tables_dir, "documents"), tokenizer_definition(), size=2048).drop("ids")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    facts = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(facts, ["doc_id", "text_crc32", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads stored once."""
    manifest = archive_pages(_table(spark, tables_dir, "pages"), work_dir(spark, "llm", "archives", fresh=True))
    return read_archives(manifest).drop("payload", "url")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a document is of quality and whether it is toxic, with probabilities, by a chain."""
    docs = _table(spark, tables_dir, "documents")
    categories = ["quality", "toxic"]
    labels = _table(spark, tables_dir, "labels").select("doc_id", *categories)
    return train_chain(labelled_sample(docs, labels, "doc_id", "text", SAMPLE, seed=23), categories).predict(docs)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    found = remove_repeats(_table(spark, tables_dir, "documents"), size=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mix_sources(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), epochs=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from those outside a held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language_id.train(docs.where(~held_out)).predict(docs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common the matches are.
    Their files lie in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    found = align(_table(spark, tables_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
