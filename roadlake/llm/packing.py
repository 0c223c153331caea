"""Pack documents into training sequences next to documents on similar subjects.

All documents are sorted by the rarest tokens that they share with others, so that those on one
subject meet wherever they are stored, and cut into shards of a few megabytes.  A shard has an
inverted index over its tokens.  The first document not yet used opens a sequence; the unused
documents that BM25 ranks highest for it fill the rest.  How rare a token is and how long
documents are is counted over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import slices, written
from roadlake.llm.tokens import encoder, id_type

#: Token ids in a shard.
SHARD_TOKENS = 1 << 20
#: Documents are sorted by so many of their tokens; the later ones split groups of a common one.
SORT_TOKENS = 4
#: An index forgets used documents when they are one in so many.
FORGET = 8
K1, B = 1.2, 0.75
END = 1

Piece = tuple[int, int, int]  # document, first token, number of tokens


def _postings(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of each document once, in order of tokens: token, document, and how often."""
    tokens = np.concatenate(docs)
    # Narrow keys sort in half the time.
    kind = np.uint32 if (int(tokens.max()) + 1) * len(docs) < 1 << 32 else np.int64
    keys = tokens.astype(kind) * kind(len(docs)) + np.repeat(np.arange(len(docs), dtype=kind), [len(d) for d in docs])
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    token, doc = np.divmod(keys[first], kind(len(docs)))
    return token.astype(np.int64), doc.astype(np.int64), np.diff(first, append=len(keys))


def _terms(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and the number of ``docs`` that hold each."""
    df = np.bincount(_postings(docs)[0])
    terms = np.flatnonzero(df)
    return terms, df[terms]


@dataclass(frozen=True)
class Corpus:
    """The number of documents, their mean length, how many hold each token, the tokens that
    several hold, rarest first, and the place of each token among these (after them for others)."""

    n: int
    mean: float
    df: np.ndarray
    shared: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, n: int, tokens: int, terms: np.ndarray, counts: np.ndarray) -> Corpus:
        df = np.zeros(terms.max(initial=0) + 1, np.int64)
        df[terms] = counts
        shared = np.flatnonzero(df > 1)
        shared = shared[np.argsort(df[shared], kind="stable")]
        place = np.full(len(df), len(shared), np.int32)
        place[shared] = np.arange(len(shared))
        return cls(n, tokens / max(n, 1), df, shared, place)

    def sort_key(self, doc: np.ndarray) -> list[int]:
        """The rarest tokens of ``doc`` that other documents have too, rarest first."""
        places = self.place[doc]
        places.sort()
        first = places[np.append(True, places[1:] != places[:-1])][:SORT_TOKENS]
        return self.shared[first[first < len(self.shared)]].tolist()


class Index:
    """BM25 over the tokens of a shard's documents, with the statistics of ``corpus`` or, without
    one, of the shard."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus | None = None):
        corpus = corpus or Corpus.of(len(docs), sum(map(len, docs)), *_terms(docs))
        lengths = np.array([len(d) for d in docs])
        term, self.doc, n = _postings(docs)
        self.df = np.bincount(term)
        rarity = np.log(1 + (corpus.n - corpus.df[term] + 0.5) / (corpus.df[term] + 0.5))
        self.weight = rarity * n * (K1 + 1) / (n + (K1 * (1 - B + B * lengths / corpus.mean))[self.doc])
        self.start = np.cumsum(self.df) - self.df
        self.docs, self.left = docs, np.arange(len(docs))

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the documents that are not ``wanted`` (a mask)."""
        held = wanted[self.doc]
        self.df = np.bincount(np.repeat(np.arange(len(self.df)), self.df)[held], minlength=len(self.df))
        self.start = np.cumsum(self.df) - self.df
        self.doc, self.weight, self.left = self.doc[held], self.weight[held], self.left[wanted[self.left]]

    def ranked(self, seed: int) -> np.ndarray:
        """All documents that are left, those most like ``seed`` first."""
        terms = np.unique(self.docs[seed])
        start, df = self.start[terms], self.df[terms]
        postings = np.arange(df.sum()) + np.repeat(start - np.cumsum(df) + df, df)
        scores = np.bincount(self.doc[postings], self.weight[postings], len(self.docs))[self.left]
        return self.left[np.argsort(-scores, kind="stable")]


def sequences(docs: list[np.ndarray], size: int, corpus: Corpus | None = None) -> Iterator[list[Piece]]:
    """Every token of ``docs`` in sequences of ``size``.

    What is left for the last one is cut into powers of two, which need no padding.
    """
    left = [(len(d) // size * size, len(d) % size) for d in docs]
    for i, (full, _) in enumerate(left):
        yield from ([(i, start, size)] for start in range(0, full, size))
    index = Index(docs, corpus) if docs else None
    pieces: list[Piece] = []
    used = 0
    for seed in range(len(docs)):
        while left[seed][1]:
            pieces, room = [], size
            if used * FORGET > len(index.left):
                index.keep(np.array([n > 0 for _, n in left]))
                used = 0
            for i in chain([seed], index.ranked(seed)):
                start, n = left[i]
                if take := min(n, room):
                    pieces.append((int(i), start, take))
                    left[i] = start + take, n - take
                    room -= take
                    used += take == n
                if not room:
                    yield pieces
                    pieces = []
                    break
    while total := sum(n for *_, n in pieces):
        room, own = 1 << total.bit_length() - 1, []
        while room:
            i, start, n = pieces.pop(0)
            take = min(n, room)
            own.append((i, start, take))
            room -= take
            if n > take:
                pieces.insert(0, (i, start + take, n - take))
        yield own


def _ids(batch: pa.RecordBatch, kind: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(ids, kind) for ids in batch["ids"].to_pylist()]


def pack(docs: DataFrame, tokenizer_json: str, size: int = 2048) -> DataFrame:
    """Pieces of all documents (doc_id, text), with their place in sequences of ``size`` tokens.

    One row per piece: doc_id, start (tokens of the document before it), length, ids (the
    token ids as little-endian unsigned 32-bit numbers), doc_tokens (length of the document,
    with the end token that closes it), sequence_id, and offset in the sequence.  A null text
    is empty and consists of the end token.  ``size`` is a power of two.
    """
    context = docs.sparkSession.sparkContext
    tokenizer = context.broadcast(tokenizer_json)
    kind = id_type(tokenizer_json)
    shard = SHARD_TOKENS * kind.itemsize

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        for batch in slices(batches):
            ids = [np.append(encode(t or ""), np.uint32(END)).astype(kind).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", shard):
            yield pa.RecordBatch.from_arrays([*map(pa.array, _terms(_ids(batch, kind)))], ["term", "n"])

    tokens = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary"))
    terms = tokens.select("ids").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n, total = tokens.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0)) / kind.itemsize).first()
    corpus = context.broadcast(Corpus.of(n, total, terms["term"].to_numpy(), terms["n"].to_numpy()))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [corpus.value.sort_key(d) for d in _ids(batch, kind)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "ids", "key"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "ids", shard):
            ids, rows = _ids(batch, kind), []
            for pieces in sequences(ids, size, corpus.value):
                offset = 0
                for i, start, n in pieces:
                    rows.append((i, start, n, ids[i][start:start + n].astype("<u4").tobytes(), len(ids[i]), sequence, offset))
                    offset += n
                sequence += 1
            doc, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), *map(pa.array, columns)],
                                             ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    order = [*(F.get("key", F.lit(i)) for i in range(SORT_TOKENS)), F.xxhash64("doc_id")]
    return tokens.mapInArrow(keyed, "doc_id long, ids binary, key array<long>").repartitionByRange(*order).sortWithinPartitions(*order) \
                 .select("doc_id", "ids").mapInArrow(packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
