"""The n-gram model against a plain restatement, and the filter's accuracy on held-out labels."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.llm import quality
from roadlake.llm.shared import checkpoint_folder

TEXTS = ["The cat sat on the mat.", "a dog, a cat and the cat sat", "12 mats: ünder straße | x", None, "", " \n", "the cat the the the the cat", "the cat sat"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, perplexity double")


def ring(text):
    words = (text or "").lower().split()
    marked = [w + " again" if i and w == words[i - 1] else w for i, w in enumerate(words)]
    return ["", *marked, ""]


def discounts(counts):
    n = Counter(counts.values())
    n1, n2, n3, n4 = (max(n[i], 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0, *(min(max(d, 0.1), i - 0.1) for i, d in enumerate(found, 1))]


def plain_model(texts):
    """p(word | context) from dictionaries."""
    pairs = Counter(p for t in texts for p in zip(ring(t), ring(t)[1:]))
    ends = Counter(w for _, w in pairs)
    off2, off1 = discounts(pairs), discounts(ends)
    total, rest = Counter(), defaultdict(float)
    for (v, _), n in pairs.items():
        total[v] += n
        rest[v] += off2[min(n, 3)]
    unseen = sum(off1[min(n, 3)] for n in ends.values()) / len(pairs) / (len(ends) + 1)
    alone = lambda w: (ends[w] - off1[min(ends[w], 3)]) / len(pairs) + unseen

    def p(v, w):
        if not total[v]:
            return alone(w)
        return (pairs[v, w] - off2[min(pairs[v, w], 3)]) / total[v] + rest[v] / total[v] * alone(w)

    assert all(np.isclose(sum(p(v, w) for w in [*ends, "never seen"]), 1) for v in ends)
    return p


def test_weights_are_the_same_however_many_words_there_are(spark):
    pairs = quality.pair_counts(frame(spark, TEXTS))
    few, many = (quality.weigh(pairs, few_words) for few_words in (1000, 0))
    assert few[1] == many[1] and sorted(few[0].collect()) == sorted(many[0].collect())
    plans = [table._jdf.queryExecution().optimizedPlan().toString() for table, _ in (few, many)]
    assert ["Join" in plan for plan in plans] == [False, True]


def test_only_the_weights_stay_on_disk(spark):
    tables = Path(checkpoint_folder(spark).removeprefix("file:"), "tables")
    before = {*tables.glob("*")}
    model = quality.train(frame(spark, TEXTS))
    assert len({*tables.glob("*")} - before) == 1 and model.table.count() > 0


@pytest.mark.parametrize("frequent", [1000, 6, 0])
def test_costs_equal_a_plain_model(spark, frequent):
    p, model = plain_model(TEXTS), quality.train(frame(spark, TEXTS), frequent=frequent)
    other = [*TEXTS, TEXTS[0], "a bird sat on the the mat", "wholly unknown words", "x " * 5000]
    rows = quality._scored(frame(spark, other), model).collect()
    assert len(rows) == len(other)
    for row in rows:
        words = ring(other[row.doc_id])
        want = -sum(np.log(p(v, w)) for v, w in zip(words, words[1:])) if len(words) > 2 else 0
        assert row.cost == pytest.approx(want, abs=0.002 * len(words)) and row.n == (len(words) - 1) * (len(words) > 2)


def test_every_word_of_trusted_text_is_known(spark):
    texts = ["tide rock tide", "ebbe fels", "marée roche"]
    model = quality.train(frame(spark, texts), frequent=1)
    cost = {r.doc_id: r.cost for r in quality._scored(frame(spark, ["fels", "roche", "never"]), model).collect()}
    assert max(cost[0], cost[1]) < cost[2]


def test_held_out_accuracy(spark, tables_dir):
    larger = os.path.join(os.path.dirname(tables_dir), "sf0.1")
    docs = spark.read.parquet(f"{larger}/documents.parquet")
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    test = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    model = quality.fit(docs, labels.where(~test))
    judged = model.judge(docs).join(labels.where(test & (F.col("toxic") == 0)), "doc_id").groupBy("quality").agg(F.avg(F.col("accepted").cast("int")).alias("share"))
    share = {r.quality: r.share for r in judged.collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def test_quantile_decides_unless_bad_documents_allow_more(spark):
    rng = np.random.default_rng(3)
    docs = frame(spark, [" ".join(f"w{i}" for i in rng.integers(0, 9 if d < 800 else 10**9, 60)) for d in range(900)])
    good, bad = [(i, 1, 0) for i in range(800)], [(i, 0, 0) for i in range(800, 900)]
    passed = []
    for labels in (good, good + bad):
        model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), quantile=0.5)
        passed.append({r.doc_id for r in model.judge(docs).where("accepted").collect()})
        assert sorted(model.judge(docs).collect()) == sorted(model.judged().collect())
    assert 200 < len(passed[0]) < 600
    assert passed[1] >= set(range(800)) and len(passed[1]) <= 810


def test_without_labels_or_rows(spark):
    docs = frame(spark, TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    assert model.judge(docs).where("accepted").count() == len(TEXTS)
    assert sorted(quality.accepted(docs, labels).collect(), key=lambda r: r.doc_id) == docs.collect()
    assert quality.fit(docs.limit(0), labels).judge(docs.limit(0)).count() == 0
