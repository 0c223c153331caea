"""Encoding and decoding against the sentencepiece library on made-up texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from roadlake.llm import pieces

PARTS = ["a", "b", "th", "e", " ", "  ", "\n", "\t", "é", "漢", "字", "🙂", "▁", "=", "-", "0", "<s>", "</s>", "<0x41>", "return", "\u0000", " ", "ing", " " * 7, "ab" * 3, "‍"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_encodes_and_decodes_like_the_library(spark, model):
    library, rng = SentencePieceProcessor(model_proto=model), random.Random(1)
    texts = [None, "", " ", "▁", "a" * 1000, " " * 5000 + "the", "=" * 777, "".join(rng.choice("etaoinshrdlu+/0123") for _ in range(20_000))]
    texts += [" " * n + word for n in range(70) for word in ("", "a", "the x", "\n")]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(2000)] + ["again and again"] * 5
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == library.decode(ids)


def test_decodes_any_ids(model):
    library, own, rng = SentencePieceProcessor(model_proto=model), pieces.Pieces(model), random.Random(2)
    for most in (262, 32_000):
        for _ in range(3000):
            ids = [rng.randrange(most) for _ in range(rng.randrange(12))]
            assert own.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_empty_table(spark, model):
    assert pieces.decode(pieces.encode(spark.createDataFrame([], "doc_id long, text string"), model), model).count() == 0
