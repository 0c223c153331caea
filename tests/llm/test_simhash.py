"""Near-duplicate groups against a brute-force version on made-up texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from roadlake.llm import graph, simhash


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(1, len(words))))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "straße", "Ünder", " x"]
    texts = [None, "", " \n", "One", "one", "two Words", "a b c"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(base).upper() if rng.random() < 0.2 else " ".join(copy)]
    docs = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {1000 - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    assert len(set(groups.values())) < len(texts)
    assert {r.doc_id for r in simhash.first_of_each_group(docs).collect()} == set(groups.values())


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "one text"), (1, "another one"), (2, "another one")], "doc_id long, text string")
    assert {r.doc_id for r in simhash.first_of_each_group(docs).collect()} == {None, 1}


def test_links_between_close_fingerprints(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in values[:20]:
        for _ in range(4):
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            values.append(v)
        values.append(v ^ (1 << 63))
    signed = [v - (1 << 64) * (v >> 63) for v in set(values)]
    labels = {r.node: r.label for r in graph.components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))).collect()}
    groups = slow_groups({v: v % 2**64 for v in signed})
    pairs = {(a, b) for a in signed for b in signed if groups[a] == groups[b] and a != b}
    assert pairs == {(a, b) for a in labels for b in labels if labels[a] == labels[b] and a != b}


def test_components_of_long_chains_in_rounds(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    ring = spark.range(1000, 1040).select(F.col("id").alias("a"), (F.lit(1000) + (F.col("id") + 7) % 40).alias("b"))
    rows = graph.components(chain.union(ring), task_links=60).collect()
    labels = {r.node: r.label for r in rows}
    assert len(labels) == len(rows) == 341
    assert len({labels[n] for n in range(301)}) == 1 and len({labels[n] for n in range(1000, 1040)}) == 1
    assert labels[0] != labels[1000]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
