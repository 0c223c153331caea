"""Find and collapse runs of repeating words, such as a sentence or a line printed many times.

A run is a stretch of words in which each equals the one ``period`` words before.  Words are read
in order, and each looks up its latest earlier occurrence.  The distance to it, the lag, names a
diagonal of the table that compares the text with itself: while the lag stays the same the match
on that diagonal grows by a word, and when the lag changes the diagonal ends and gives its run.

A common word has many earlier occurrences, of which only the one a whole period back belongs to
the run.  So words are looked up together with the 0, 1, 3, 7, ... words before them: within a run
of period p, the latest earlier occurrence of p words or more is always p words back.  Each
length follows the lags of more than half its words, which takes each period exactly once.
Words whose context occurs only once drop out, so long contexts cost next to nothing in ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import numbered, slices, text_bytes


def runs(words: np.ndarray, sizes: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    ``words`` holds numbers that stand for the words of all texts, ``sizes`` the words of each
    text.  A run has at least ``shortest`` words and ``repeats`` (three or more) periods.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    at, context, found = np.arange(len(words)), 1, []
    grams = text * (words.max(initial=0) + 1) + words
    while len(at):
        _, grams, times = np.unique(grams, return_inverse=True, return_counts=True)
        again = times[grams] > 1
        at, grams = at[again], grams[again]
        order = np.argsort(grams, kind="stable")
        lag = np.zeros(len(at), np.int64)
        lag[order[1:]] = np.where(np.diff(grams[order]) == 0, np.diff(at[order]), 0)
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(lag, prepend=-1) != 0))
        last = np.append(first[1:], len(at))[:len(first)] - 1
        period, start = lag[first], at[first] - context + 1 - lag[first]
        length = at[last] - start + 1
        taken = (2 * period > context) & (period <= context) & (length >= np.maximum(shortest, repeats * period))
        found.append(np.stack([start, length, period])[:, taken])
        gram_at = np.full(len(words), -1)
        gram_at[at] = grams
        before = at - context
        longer = (before >= 0) & (gram_at[before] >= 0) & (text[before] == text[at])
        at, grams = at[longer], gram_at[before[longer]] * (grams.max(initial=0) + 1) + grams[longer]
        context *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    own = text[start]
    rows = np.stack([own, start - (np.cumsum(sizes) - sizes)[own], length, period], axis=1)
    return rows[np.lexsort((period, start))]


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of each row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space.  ``runs`` lists start (number of the first word,
    from 0), length and period of every run of at least ``shortest`` words and ``repeats``
    periods, by start and period.  Runs are as long as they can be and have their smallest
    period; they may overlap.  ``collapsed`` has the words joined by one space, without those that
    repeat an earlier period of a run.  A null text has no words.  Repeated rows stay, each with
    its result; other columns go.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.split() for t in text_bytes(batch["text"])]
            sizes = np.array([len(t) for t in texts], np.int64)
            starts, numbers = np.cumsum(sizes) - sizes, numbered()
            words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            rows = runs(words, sizes, repeats, shortest)
            text, start, length, period = rows.T
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, starts[text] + start + period, 1)
            np.add.at(depth, starts[text] + start + length, -1)
            kept = np.cumsum(depth[:-1]) == 0
            for i in np.unique(text):
                texts[i] = compress(texts[i], kept[starts[i]:starts[i] + sizes[i]])
            ends = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), spans), pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
