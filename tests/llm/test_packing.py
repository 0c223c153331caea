"""Packed sequences hold every token once; token ids equal those of the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlake.llm import packing, tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library(tokenizer_file):
    encode, reference = tokens.encoder(open(tokenizer_file).read()), Tokenizer.from_file(tokenizer_file)
    rng = random.Random(2)
    parts = ["the ", "Ünder", "  ", "\n\n", "\t", "12", "²", "'s", "漢字", "🙂", " ", "\x85", "<|endoftext|>", "<|end", "é", "é", "x" * 300]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(15)))
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer_file):
    rng = random.Random(4)
    texts = [None, "", "one", "one"] + [" ".join(rng.choice(["sun", "moon", "tide", "rock", "x9"]) for _ in range(rng.choice([3, 200, 5000]))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").coalesce(2)
    rows = packing.pack(docs, open(tokenizer_file).read(), 256).collect()
    encode = tokens.encoder(open(tokenizer_file).read())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*encode(text or "").tolist(), packing.END]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and {r.doc_tokens for r in own} == {len(ids)}
    lengths = []
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        lengths.append(sum(r.length for r in own))
    assert max(lengths) == 256 and all(n & (n - 1) == 0 for n in lengths)
    assert len(lengths) <= sum(lengths) / 256 + 2 * 8


def test_neighbours_share_subjects():
    rng = np.random.default_rng(1)
    docs = [rng.integers(1000 * (i % 4), 1000 * (i % 4) + 60, 100) for i in range(80)]
    mixed = [len({i % 4 for i, *_ in pieces}) for pieces in packing.sequences(docs, 512)]
    assert sum(n == 1 for n in mixed) >= 0.7 * len(mixed)


def test_neighbours_meet_across_partitions(spark, tokenizer_file):
    rng = random.Random(8)
    words = [[f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(12)] for _ in range(40)]
    texts = [(16 * s + p, p, " ".join(rng.choice(words[s]) for _ in range(20))) for p in range(16) for s in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, part int, text string").repartitionByRange(16, "part")
    subjects = {}
    for row in packing.pack(docs, open(tokenizer_file).read(), 512).collect():
        subjects.setdefault(row.sequence_id, []).append(row.doc_id // 16)
    assert sum(len(set(s)) <= 2 for s in subjects.values()) >= 0.6 * len(subjects)


def test_bm25_ranks_as_by_hand():
    docs = [np.array(d) for d in ([1, 2, 3], [1, 1, 9], [2, 3, 3, 3], [7])]
    mean, n = sum(map(len, docs)) / 4, 4

    def score(seed, doc):
        total = 0
        for term in set(docs[seed]):
            df, tf = sum(term in d for d in docs), list(docs[doc]).count(term)
            total += np.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(docs[doc]) / mean))
        return total

    for seed in range(4):
        assert packing.Index(docs).ranked(seed).tolist() == sorted(range(4), key=lambda d: -score(seed, d))


def test_empty_table(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), open(tokenizer_file).read()).count() == 0


def test_forgotten_documents_leave_the_ranking_of_others_as_it_was():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 50, rng.integers(1, 40)) for _ in range(60)]
    index, wanted = packing.Index(docs), rng.random(60) < 0.4
    before = {seed: [d for d in index.ranked(seed) if wanted[d]] for seed in np.flatnonzero(wanted)}
    size = len(index.doc)
    index.keep(wanted)
    assert {seed: index.ranked(seed).tolist() for seed in before} == before and len(index.doc) < 0.6 * size
