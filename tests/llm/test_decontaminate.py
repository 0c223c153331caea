"""Benchmark passages in documents against a brute-force search of made-up texts."""

import random
import re

from roadlake.llm import decontaminate


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(docs, items, size=13):
    out = {}
    for doc_id, text in docs:
        words, hit, found = slow_words(text), set(), set()
        for item_id, item in items:
            own = slow_words(item)
            n = min(size, len(own))
            for s in range(len(own) - n + 1 if own else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == own[s:s + n]:
                        hit |= set(range(i, i + n))
                        found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words))
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "the", "Of", "x1", "naïve"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 13, 14, 40])))) for i in range(12)] + [(98, ""), (99, None), (100, "a a a")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "a A a a a")]
    for i in range(4, 40):
        words = [word() for _ in range(rng.choice([5, 60, 600]))]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(own) + 1) if rng.random() < 0.5 else 0
            words[rng.randrange(len(words)):0] = own[cut:]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words)))
    return docs, items


def run(spark, docs, items):
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found.collect()}


def test_equals_brute_force(spark):
    docs, items = made_up(1)
    assert run(spark, docs, items) == slow(docs, items)


def test_equals_brute_force_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    docs, items = made_up(2)
    assert run(spark, docs, items) == slow(docs, items)


def test_repeated_and_missing_ids_stay_apart(spark, monkeypatch):
    docs, items = made_up(3)
    texts = [t for _, t in docs] + [docs[-1][1]]
    expected = sorted(slow(enumerate(texts), items).values())
    for block in (4 << 20, 500):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        for doc_id in (7, None):
            found = decontaminate.contamination(spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string"),
                                                spark.createDataFrame(items, "item_id long, text string"))
            assert sorted((r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found.collect()) == expected


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a b")]) == {}
    assert run(spark, [(1, "a b")], []) == {1: (2, 0, [], False)}


def test_clean_documents_stay_with_all_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 5), (2, "other words", 6)], "doc_id long, text string, n_hit int")
    kept = decontaminate.clean(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    assert [tuple(r) for r in kept.collect()] == [(2, "other words", 6)]
