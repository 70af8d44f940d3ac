"""The operators applied to the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.llm import class_model, clustering, coding, extraction, infilling, licenses, mixing, near_dups, packing, transducer
from issuelake.llm.common import word_count, written
from issuelake.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, sources weighing 3, 1, 2 in turn."""
    sized = written(
        _table(spark, folder, "documents").select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.mixing_hash("doc_id", "text").alias("mix_hash")
        )
    )
    mixed = mixing.mix_sources(sized, mixing.mixing_thresholds(sized, mixing.source_targets(sized)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a compact store and report what reads back from it."""
    path = f"{work_dir(spark)}/llm/store-{uuid.uuid4().hex}"
    coding.write_store(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"))
    return coding.store_digest(spark, path)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = transducer.count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    found = near_dups.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "class_size")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a class model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_model.score_documents(_table(spark, folder, "documents"), held_out)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(_table(spark, folder, "pages"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of every document, with digests of each result and of the text restored from it."""
    framed = written(infilling.frame_texts(_table(spark, folder, "documents")))
    return infilling.with_digests(infilling.infill(framed))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))
