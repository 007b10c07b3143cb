"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes all documents that the one before kept, and its result is written as
Parquet and read again: low-quality documents go, then near duplicates, then documents that hold
benchmark items; secrets are replaced; what is left is encoded.

Run it with ``run(spark, tables)``; the intermediate tables go to the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensmeter.llm import decontamination, quality, secret_scan, sentencepiece_codec, simhash
from lensmeter.llm.tables import table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality.judge(docs).where("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, at most two differing bits."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that hold an item of the table ``benchmark``."""
    return decontamination.without_benchmark(docs, table(spark, tables, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """With the secrets in texts replaced and ``n_chars`` brought up to date."""
    clean = secret_scan.without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the SentencePiece ids of each text."""
    encoded = sentencepiece_codec.encode(docs.select("doc_id", "lang", "source", "text"), sentencepiece_codec.default_model())
    return encoded.select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secrets", replace_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
