"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) with `docs` as the stage before left it
and returns what it keeps, in the columns of documents; the last returns the
sequences.  `run` stores every stage's result and gives the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrmart.llm import quality, toxicity
from qrmart.llm.packing import pack_documents, words_and_cluster
from qrmart.llm.simhash import near_duplicates
from qrmart.sources.tables import materialize


def keep_acceptable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely than not below the acceptable grade."""
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return quality.keep_acceptable(docs, quality.train_quality(docs, ratings), acceptable=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely than not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id; rows without an id stay."""
    copies = near_duplicates(docs, words=3, radius=3).filter("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_documents(words_and_cluster(docs))


STAGES = [
    ("quality classifier", keep_acceptable),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
