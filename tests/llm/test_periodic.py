"""Runs of repeating words against a brute-force version on made-up texts."""

import random

import pytest

from roadlake.llm import periodic


def slow(words, repeats, shortest):
    """All runs, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            start, length = first - period, i - first + period
            run = words[start:i]
            if length >= max(shortest, repeats * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            i += i == first
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats, shortest", [(3, 1), (4, 6), (7, 2)])
def test_equals_brute_force(spark, repeats, shortest):
    rng = random.Random(repeats)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "a " * 500), (5, "a b " * 300 + "é a"), (6, "ab c ab c \tab c\x0bab c ab c ab c")]
    for i in range(7, 400):
        words = []
        for _ in range(rng.randrange(5)):
            unit = [rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randrange(1, 12))]
            words += (unit * 9)[:rng.randrange(80)]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [docs[20]] * 3
    got = periodic.collapse_runs(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, runs int").repartition(3), repeats, shortest)
    want = []
    for i, text in docs:
        words = [w.decode() for w in (text or "").encode().split()]
        found = slow(words, repeats, shortest)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        want.append((i, len(words), found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(len(w[2]) for w in want) > 50
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()) == sorted(want)


def test_very_long_text(spark):
    """A line printed 100,000 times between ordinary words."""
    text = "start " + "one two three two " * 100_000 + " ".join(f"w{i}" for i in range(50_000))
    row = periodic.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 400_000, 4)]
    assert row.collapsed.startswith("start one two three two w0 w1 ")


def test_empty_table(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
