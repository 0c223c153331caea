"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.graph import components
from roadlake.llm.shared import checkpointed, slices, text_bytes

SEED = 42
#: Fingerprints are cut into 22 segments of three bits (the last has one).  A cell number
#: holds each segment's count of set bits, plus one, as a digit of base 5.
SEGMENTS, SEGMENT_BITS, BASE = 22, 3, 5


def fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    """Hashes of all word shingles of a text: A-Z lower-cased, words split at ASCII white
    space and joined by one space.  A text with fewer words is one shingle."""
    words = text.lower().split()
    if len(words) < shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits set in more than half of them; zero for none."""
    out = np.zeros(len(hashes), np.uint64)
    for i, own in enumerate(hashes):
        counts = np.zeros(64, np.int64)
        for start in range(0, len(own), 1 << 15):
            bits = np.unpackbits(own[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.uint32)
        out[i] = np.packbits(2 * counts > len(own), bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint: long) of every document (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = majority([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _near(distinct: DataFrame) -> DataFrame:
    """Fingerprints that may have another one within two bits.

    A fingerprint is embedded as the numbers of set bits in its segments.  Manhattan
    distance between two embeddings never exceeds the number of differing bits, so two
    linked fingerprints meet in a grid cell at most one step from either.
    """
    mask = (1 << SEGMENT_BITS) - 1
    cell = sum(((F.bit_count(F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(F.lit(mask))).cast("long") + 1) * BASE ** i
                for i in range(SEGMENTS)), F.lit(0).cast("long"))
    steps = F.array(*(F.lit(s * BASE ** i).cast("long") for i in range(SEGMENTS) for s in (1, -1)), F.lit(0).cast("long"))
    cells = distinct.select("fingerprint", cell.alias("home")).select("fingerprint", "home", F.explode(steps).alias("step")) \
                    .select("fingerprint", (F.col("home") + F.col("step")).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo != hi").select("cell")
    return cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()


def links(distinct: DataFrame) -> DataFrame:
    """(a, b) links whose components are those of all pairs of fingerprints that differ in one
    or two bits.

    Two fingerprints differ in at most two bits exactly when some value lies within one bit of
    both.  Such a value has at most 65 fingerprints around it, and linking them to their
    smallest keeps the number of links in proportion to the fingerprints, however large a
    group of near copies grows.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64) * (i == 63)).cast("long") for i in range(64)))
    around = _near(distinct).select("fingerprint", F.explode(flips).alias("flip")) \
                            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = F.min("fingerprint").over(Window.partitionBy("middle"))
    return around.select("fingerprint", least.alias("least")).where("fingerprint != least") \
                 .select(F.col("least").alias("a"), F.col("fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in two bits or fewer are linked; component_id is the
    smallest doc_id that links reach, the document's own included.  A null text counts as
    empty; texts without words have fingerprint zero and are linked like any other.  Other
    columns are ignored and an empty table gives an empty table.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    labels = components(links(distinct)).withColumnRenamed("node", "fingerprint")
    labelled = checkpointed(distinct.join(labels, "fingerprint", "left")
                            .select("fingerprint", "first_doc", F.coalesce("label", "fingerprint").alias("label")))
    least = labelled.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    groups = labelled.join(least, "label").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group, and all rows
    without a doc_id."""
    copies = near_duplicates(docs, shingle_words).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
