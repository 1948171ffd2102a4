"""From raw documents to token ids for training: each stage works on what the one before kept.

1. Quality rules: documents that a rule rejects go.
2. Near-duplicates: one document of each group stays.
3. Benchmark leaks: documents that contain a benchmark item go.
4. Secrets: they are masked in the texts, also where they are encoded.
5. Token ids: the texts are encoded for training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.decontamination import without_leaks
from marketpulse.llm.documents import read_documents, staged
from marketpulse.llm.jaccard_join import one_of_each
from marketpulse.llm.quality import kept_documents
from marketpulse.llm.secrets import mask_secrets
from marketpulse.llm.sentencepiece_merge import MODEL_FILE, encode_texts


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return kept_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mask_all_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their secrets masked, and n_chars for the masked text."""
    kind = docs.schema["n_chars"].dataType
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(kind))


def encode_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token_ids (little-endian 32-bit integers) and the text that they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_all_secrets),
    ("token ids", encode_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`; each result is stored before the next stage reads it."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
