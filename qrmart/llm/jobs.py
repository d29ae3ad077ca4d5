"""Runnable jobs over a folder of tables: `(spark, input_folder) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrmart.llm.byte_bpe import encode_texts
from qrmart.llm.embeddings import near_duplicate_vectors
from qrmart.llm.language_model import score_texts
from qrmart.llm.packing import pack_documents, words_and_cluster
from qrmart.llm.phrase_fingerprint import compare_with_next
from qrmart.llm.quality import grade_documents, train_quality
from qrmart.llm.repeated_passages import remove_repeats
from qrmart.llm.simhash import near_duplicates
from qrmart.llm.toxicity import score_toxicity, train_toxicity
from qrmart.llm.url_rules import judge_urls
from qrmart.llm.wrappers import extract_main_text

# host, path, verdict
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]



def _fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, the same for a document in every table."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and whether it is acceptable."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return grade_documents(docs, train_quality(docs, ratings), acceptable=1)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).drop("url")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), ranks, decode=True)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited copy, with their likeness."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of four fifths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scores = score_texts(docs, docs.filter(_fold() != 1))
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1,024 words from all documents."""
    return pack_documents(words_and_cluster(spark.read.parquet(f"{folder}/documents.parquet")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a model that has not seen the labels of one fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scores = score_toxicity(docs, train_toxicity(docs.filter(_fold() != 0), labels))
    return scores.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings that earlier documents hold."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
