"""The text operators applied to whole tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import decontaminate, licenses, packing, pieces, private, quality, repeats, search, simhash, urls
from roadlake.sources.tables import Tables

#: Rules for crawled pages: verdict, host and path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the trusted ones."""
    tables = Tables(tables_dir)
    return quality.fit(tables.read(spark, "documents"), tables.read(spark, "labels")).judged()


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(Tables(tables_dir).read(spark, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, with a digest of the items."""
    tables = Tables(tables_dir)
    found = decontaminate.contamination(tables.read(spark, "documents"), tables.read(spark, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens.

    ``tokenizer`` is a ``tokenizers`` JSON file; by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    file = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(Tables(tables_dir).read(spark, "documents"), file.read_text()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what is written in full, and
    all spans as ``kind:start:end``."""
    docs = Tables(tables_dir).read(spark, "documents")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    full = F.filter("spans", lambda s: s["in_full"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.in_full AND s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in private.KINDS]
    return private.spans(docs, private.train(docs)).select(
        "doc_id", *counts, F.sha2(listed(full), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page, by ``URL_RULES``."""
    return urls.judge(Tables(tables_dir).read(spark, "pages"), URL_RULES)


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others.

    Components become whole multiples of 1/256, which makes scores exact on every machine.
    """
    vectors = Tables(tables_dir).read(spark, "embeddings").select(
        "vec_id", F.expr("transform(embedding, x -> CASE WHEN abs(x) < double('inf') THEN double(floor(256 * double(x))) END)").alias("vector"))
    return search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one has."""
    found = repeats.remove_repeats(Tables(tables_dir).read(spark, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan(Tables(tables_dir).read(spark, "documents"))


def piece_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids under a SentencePiece model, and a digest of
    the text decoded from them.

    ``model`` is the model's file; by default ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    content = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    decoded = pieces.decode(pieces.encode(Tables(tables_dir).read(spark, "documents"), content), content)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
