"""Repeated passages against a brute-force version on made-up texts."""

import random

import pytest

from roadlake.llm import repeats


def slow(docs, size):
    first = {}
    texts = {i: (t or "").split() for i, t in docs}
    for i in sorted(texts):
        for s in range(len(texts[i]) - size + 1):
            first.setdefault(tuple(texts[i][s:s + size]), i)
    out = {}
    for i, words in texts.items():
        gone = {s + k for s in range(len(words) - size + 1) if first[tuple(words[s:s + size])] < i for k in range(size)}
        out[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize("size", [1, 5, 50])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    word = lambda: rng.choice(["a", "B", "é.", "c"]) if rng.random() < 0.3 else f"w{rng.randrange(10_000)}"
    passages = [[word() for _ in range(rng.choice([size - 1, size, size + 1, 3 * size]))] for _ in range(8)] + [["a"] * 3 * size]
    docs = [(0, None), (1, ""), (2, "one")]
    for i in range(3, 120):
        words = [word() for _ in range(rng.choice([0, 5, 300]))]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words) + 1):0] = rng.choice(passages)
        docs.append((i * 7 % 127 + 1000, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(5000 - i, docs[50][1]) for i in range(30)]
    rows = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id long, text string, starts int").repartition(5)
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeats.remove_repeats(rows, size).collect()} == slow(docs, size)


def test_every_difference_is_covered():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
