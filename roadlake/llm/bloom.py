"""Bloom filters built by Spark and probed in numpy.

All bits of a key lie in one 64-bit word of the filter, so that building one moves a single
row for each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import shuffles_dropped

HASHES = 4
#: A filter never takes more bits; beyond 2 ** 28 / 12 keys it lets more strangers through.
MOST_BITS = 1 << 28


def _marks(keys: np.ndarray, words: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each 64-bit key and its ``HASHES`` bits there; ``words`` is a power of two."""
    x = keys.view(np.uint64) ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((31, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (33, 0xBF58476D1CE4E5B9)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x ^= x >> np.uint64(32)
    bits = np.zeros(len(x), np.uint64)
    for i in range(HASHES):
        bits |= np.uint64(1) << (x >> np.uint64(6 * i) & np.uint64(63))
    return (x >> np.uint64(6 * HASHES) & np.uint64(words - 1)).astype(np.int32), bits


def build(keys: DataFrame, salt: int = 0) -> np.ndarray:
    """A filter, as 64-bit words, of the distinct values of the only column (long).

    Tasks turn keys into words of the filter, which are combined before one row for each word
    in use goes to the driver.
    """
    column, n = keys.columns[0], max(1, keys.count())
    words = np.zeros(min(MOST_BITS, max(64, 1 << (12 * n - 1).bit_length())) // 64, np.uint64)
    size = len(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bits = _marks(batch[0].to_numpy(), size, salt)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    with shuffles_dropped(keys.sparkSession):
        rows = keys.select(column).mapInArrow(run, "word int, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    for batch in rows.to_batches():
        words[batch["word"].to_numpy()] = batch["bits"].to_numpy().view(np.uint64)
    return words


def probe(words: np.ndarray, keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Whether each key may be in the filter; true for all that are."""
    word, bits = _marks(keys, len(words), salt)
    return words[word] & bits == bits
