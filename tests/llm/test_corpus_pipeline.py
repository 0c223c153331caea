"""The whole pipeline over made-up documents, one for each decision."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 trusted documents of 5 to 300 words, 40 labelled bad, and one for each case below."""
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(3)
    words = ["river", "stone", "light", "garden", "winter", "table", "letter", "open", "quiet", "road"] + [a + b for a in ("sun", "moon", "tree", "hill") for b in ("side", "top", "light", "house")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    junk = lambda: " ".join("".join(rng.choice("%$#qxz") for _ in range(5)) for _ in range(60))
    item, good = prose(30), [prose(rng.choice([5, 20, 80, 300])) + f" Write to {rng.choice(words)}.{i}@mail.example.org." * (i % 8 == 1) for i in range(400)]
    made = {1000: good[0], 1001: junk(), 1002: f"{item} {prose(20)}", 1003: f"{prose(50)} mail jo.doe@mail.example.com now", 1004: None, 1005: ""}
    docs = [(i, t, "en", "made-up", 7) for i, t in [*enumerate(good), *((500 + i, junk()) for i in range(40)), *made.items()]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(400)] + [(500 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables, tmp_path):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not left["quality"] & {1001, *range(500, 540)} and {1000, 1002, 1003, 1004, 1005} <= left["quality"]
    assert left["quality"] - left["near_duplicates"] >= {1000, 1005} and {1002, 1003, 1004} <= left["near_duplicates"]
    assert left["near_duplicates"] - left["decontamination"] == {1002}
    assert left["decontamination"] == left["personal_data"] == left["packing"]
    assert len(left["packing"] & set(range(400))) >= 395
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in docs.where("doc_id = 1003").orderBy("start").collect()])
    text = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode(ids[:-1].tolist())
    assert text.endswith("mail <EMAIL> now")


def test_run_gives_the_last_stage(spark, odd_dir, tables, tmp_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
