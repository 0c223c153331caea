"""Remove passages that an earlier document already has.

Comparing every run of ``window`` words would shuffle a row for each word.  Instead shorter
runs are hashed at the places of a difference cover: for any two places in two documents, some
shift below the period moves both onto the cover.  So documents that share a window also share
a hashed run within it, at the same distance from its start.  Only windows around runs that
two documents share are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm import bloom
from roadlake.llm.shared import checkpointed, slices, text_bytes

#: Period -> places; every difference modulo the period is one of two places.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Words:
    """The word hashes of several texts, end to end."""

    def __init__(self, texts: list[bytes]):
        words = [t.split() for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w) for own in words for w in own), np.uint64, self.sizes.sum())
        self.doc = np.repeat(np.arange(len(words)), self.sizes)
        self.at = np.arange(len(self.doc)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.at

    def runs(self, length: int, factor: int = _FACTORS[0]) -> np.ndarray:
        """A hash of the ``length`` words from each place (meaningless across texts)."""
        n = len(self.hashes)
        power = np.cumprod(np.full(n, factor, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power)])
        out = np.zeros(n, np.uint64)
        if n >= length:
            inverse = np.cumprod(np.full(n - length + 1, pow(factor, -1, 1 << 64), np.uint64))
            out[:n - length + 1] = (sums[length:] - sums[:n - length + 1]) * inverse
        return out.view(np.int64)


def _cover(window: int) -> tuple[int, tuple[int, ...]]:
    return max((p, c) for p, c in COVERS.items() if 3 * p <= 2 * window or p == 1)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the hashed runs start, and the hash from every place."""
    period, cover = _cover(window)
    length = window - period + 1
    # 48 bits: chance matches only add candidates, and rows stay small.
    return np.isin(words.at % period, cover) & (words.left >= length), words.runs(length) >> 16


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor): hashes of runs at cover places that more than one document has.

    Each task counts the documents with a run, so that a row holds little beside its hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, ids = Words(text_bytes(batch["text"])), batch["doc_id"].to_numpy()
            here, hashes = _anchors(words, window)
            key, doc = hashes[here], ids[words.doc[here]]
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
            first = np.flatnonzero(new)
            n = np.add.reduceat(np.concatenate([[True], doc[1:] != doc[:-1]])[:len(key)] | new, first, dtype=np.int64) if len(key) else first
            yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(n)], ["anchor", "n"])

    return docs.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")


def _windows(docs: DataFrame, window: int, anchors: np.ndarray) -> DataFrame:
    """(a, b, doc_id, starts): windows that may repeat, by their 96-bit hash.

    Of the documents that a task sees together, only the first with a window leaves the
    question open; the later ones are settled there and come
    as one row for each document, with b null.  So a passage that very many documents
    share adds few rows to its key.
    """
    shared, (period, _) = docs.sparkSession.sparkContext.broadcast(anchors), _cover(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, ids = Words(text_bytes(batch["text"])), batch["doc_id"].to_numpy()
            here, hashes = _anchors(words, window)
            here[here] = bloom.probe(shared.value, hashes[here])
            near = np.concatenate([[0], np.cumsum(here)])
            places = np.flatnonzero(words.left >= window)
            places = places[near[places + period] > near[places]]
            a, b = (words.runs(window, f)[places] for f in _FACTORS)
            b = (b >> 32).astype(np.int32)
            doc, at = ids[words.doc[places]], words.at[places]
            order = np.lexsort((at, doc, b, a))
            a, b, doc, at = a[order], b[order], doc[order], at[order]
            new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)]
            own = np.concatenate([[True], doc[1:] != doc[:-1]])[:len(a)] | new
            settled = doc != doc[np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))]
            rows = np.flatnonzero(own & ~settled)
            starts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.diff(np.append(np.flatnonzero(own), len(own)))[~settled[own]])).astype(np.int32)),
                                              pa.array(at[~settled].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(a[rows]), pa.array(b[rows]), pa.array(doc[rows]), starts],
                                             ["a", "b", "doc_id", "starts"])
            order = np.lexsort((at[settled], doc[settled]))
            late, at = doc[settled][order], at[settled][order]
            first = np.flatnonzero(np.concatenate([[True], late[1:] != late[:-1]])[:len(late)])
            starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(late)).astype(np.int32)), pa.array(at.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(late[first]), pa.nulls(len(first), pa.int32()), pa.array(late[first]), starts],
                                             ["a", "b", "doc_id", "starts"])

    return docs.mapInArrow(run, "a long, b int, doc_id long, starts array<int>")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) of every document (doc_id, text).

    Words are separated by ASCII white space.  A word goes if it lies in ``window`` consecutive
    words that also occur in a document with a smaller doc_id.  ``kept`` has the other words,
    joined by one space.  All documents are judged by their full texts.  A null text has no
    words.  Ids are distinct and not null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = bloom.build(checkpointed(shared_anchors(docs, window)))
    first = F.min("doc_id").over(Window.partitionBy("a", "b"))
    repeated = _windows(docs, window, anchors).withColumn("first", first).where("b IS NULL OR first < doc_id") \
        .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, starts in zip(text_bytes(batch["text"]), batch["starts"]):
                words = text.split()
                n = len(words)
                if starts.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                rows.append((b" ".join(words), n, n - len(words)))
            kept, n, removed = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n), pa.array(removed)],
                                             ["doc_id", "kept", "n_words", "n_removed"])

    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        run, "doc_id long, kept string, n_words long, n_removed long")
