"""Find benchmark passages inside documents.

A window is a run of consecutive item words.  An occurrence holds all its words, so a
document can hold the window only if it holds the window's rarest word: the prefix that a set
join for full containment needs.  Documents are looked up by those words; the place of the
word bounds where the window would have to start and end, and the words there are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import slices, text_bytes, written

#: Words are runs of ASCII letters and digits and of any other non-ASCII characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of item text that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value.__contains__, Counter()
        for batch in batches:
            for text in text_bytes(batch["text"]):
                seen.update(filter(known, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def _prefixes(items: list[list[bytes]], window: int, frequency: dict[bytes, int]) -> dict[bytes, list[tuple[int, int, int, int]]]:
    """Rarest word -> (item, first word of the window, its length, place of the rarest word)."""
    found = defaultdict(list)
    for i, words in enumerate(items):
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            word, at = min((frequency.get(w, 0), w, at) for at, w in enumerate(words[start:start + size]))[1:]
            found[word].append((i, start, size, at))
    return dict(found)


def _hits(words: list[bytes], items: list[list[bytes]], prefixes: dict) -> tuple[list[int], set[int]]:
    """Starts and ends (alternating) of all windows that occur in ``words``, and their items."""
    spans, found = [], set()
    for place in [i for i, w in enumerate(words) if w in prefixes]:
        for item, start, size, at in prefixes[words[place]]:
            first = place - at
            if first >= 0 and first + size <= len(words) and words[first:first + size] == items[item][start:start + size]:
                if spans[-2:] != [first, first + size]:
                    spans += (first, first + size)
                found.add(item)
    return spans, found


def _covered(spans: list[int]) -> int:
    """Number of words in the union of the spans."""
    total = end = 0
    for a, b in sorted(zip(spans[::2], spans[1::2])):
        total += max(0, b - max(a, end))
        end = max(end, b)
    return total


def _search(docs: DataFrame, block: list, window: int) -> DataFrame:
    """(doc_id, row, n_words, spans, items) of every document (doc_id, row, text) for one block of
    items."""
    texts = [words_of((r.text or "").encode()) for r in block]
    frequency = _frequencies(docs, set(chain.from_iterable(texts)))
    shared = docs.sparkSession.sparkContext.broadcast((texts, [r.item_id for r in block], _prefixes(texts, window, frequency)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, ids, prefixes = shared.value
        for batch in slices(batches):
            sizes, spans, found = [], [], []
            for text in text_bytes(batch["text"]):
                words = words_of(text)
                own, hit = _hits(words, items, prefixes)
                sizes.append(len(words))
                spans.append(own)
                found.append(sorted({ids[i] for i in hit}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                                              pa.array(found, pa.list_(pa.string()))], ["doc_id", "row", "n_words", "spans", "items"])

    return docs.mapInArrow(run, "doc_id long, row long, n_words long, spans array<int>, items array<string>")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_percent: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) of every document (doc_id, text).

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item
    (item_id, text); an item with fewer words is one window.  ``items`` lists the ids, as
    sorted strings, of the items found; rows with equal ids count as one item and a null id
    is written as an empty string.  A document is contaminated if at least
    ``least_percent`` of 100 of its words are hit.  Null texts have no words.

    Items are searched in blocks of bounded size, so a benchmark of any size works; each block
    reads the documents once to count its words and once to search.  Rows that share a doc_id, or
    have none, are judged one by one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    if blocks > 1:
        docs = written(docs)
    found = [_search(docs, items.where(block_of == i).collect(), window) for i in range(blocks)]
    if blocks > 1:
        found = [reduce(DataFrame.union, found).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = [_covered(s) if s else 0 for s in batch["spans"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(hit, pa.int64()), batch["items"]],
                                             ["doc_id", "n_words", "n_hit", "items"])

    return found[0].mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>") \
                   .withColumn("contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {least_percent} * n_words"))


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated.  Rows that share the doc_id of a contaminated one
    go with it; rows without a doc_id stay."""
    dirty = contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti")
