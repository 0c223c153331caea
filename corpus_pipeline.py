"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return
the columns of ``docs``.  :func:`run` writes the result of each stage as Parquet in the
cluster's shared checkpoint folder and hands it to the next, so that a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm import decontaminate, packing, private, quality, simhash
from roadlake.llm.shared import checkpoint_folder, small_batches
from roadlake.sources.tables import Tables


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the trusted ones finds too surprising for their language."""
    small_batches(spark)
    return quality.accepted(docs, Tables(tables_dir).read(spark, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    small_batches(spark)
    return simhash.first_of_each_group(docs, shingle_words=3).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which at least one word in twenty lies in benchmark passages."""
    small_batches(spark)
    return decontaminate.clean(docs, Tables(tables_dir).read(spark, "benchmark")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put marks in place of addresses, card numbers and phone numbers."""
    small_batches(spark)
    return private.mask(docs, private.train(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    small_batches(spark)
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return packing.pack(docs, tokenizer)


STAGES = [
    ("quality", good_text),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    folder = f"{checkpoint_folder(spark).rstrip('/')}/corpus/{uuid.uuid4().hex}"
    docs = Tables(tables_dir).read(spark, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
