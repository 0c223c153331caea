"""Judge urls by rules for hosts and paths, with filters instead of joins.

A cascade of Bloom filters stores which of the keys that occur in the corpus are listed: the
first filter holds the listed keys, the second those others that the first lets through, the
third the listed keys that the second lets through, and so on until none are left.  Over the
keys it was built for, its answers are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import bloom
from roadlake.llm.shared import checkpointed

_URL = re.compile("://([^/?#]*)([^?#]*)")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


@dataclass(frozen=True)
class Shape:
    """Lengths of the hosts and paths of all rules; only such parts of a url can be a rule."""

    hosts: tuple[int, ...]
    paths: tuple[int, ...]

    def keys(self, host: str, path: str) -> list[str]:
        """All rules that would fit a url, longest first (of equals, the longest host)."""
        tails = [host[len(host) - n:] for n in self.hosts if n == len(host) or n < len(host) and host[len(host) - n - 1] == "."]
        fits = [(len(t) + n, len(t), t + path[:n]) for t in tails for n in self.paths if n <= len(path)]
        return [key for *_, key in sorted(fits, reverse=True)] if host else []


def _hashes(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64).view(np.int64)


@dataclass(frozen=True)
class Cascade:
    levels: list[np.ndarray]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed."""
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for i, words in enumerate(self.levels):
            passed = bloom.probe(words, keys[open_], salt=i)
            listed[open_[~passed]] = i % 2 == 1
            open_ = open_[passed]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def cascade(listed: DataFrame, universe: DataFrame, most_levels: int = 40) -> Cascade:
    """A cascade for ``listed`` keys, exact over ``universe``; both have one column, key (long)."""
    levels: list[np.ndarray] = []
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    while not levels or not inside.isEmpty():
        if len(levels) == most_levels:
            raise RuntimeError("keys can't be told apart")
        words, salt = bloom.build(inside, len(levels)), len(levels)
        levels.append(words)
        shared = listed.sparkSession.sparkContext.broadcast(words)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, salt=salt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(bloom.probe(shared.value, batch[0].to_numpy(), salt)))

        inside, outside = checkpointed(outside.mapInArrow(run, "key long")), inside
    return Cascade(levels)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page (page_id, url).

    ``rules`` are (verdict, host, path), each for a host with all its subdomains and the paths
    that start with its own; the longest that fits decides.  Urls that no rule fits, null ones
    included, get ``otherwise``.  Of equal rules with different verdicts the first counts.
    """
    spark: SparkSession = pages.sparkSession
    verdict_of = {host + path: verdict for verdict, host, path in reversed(rules)}
    shape = Shape(tuple({len(h) for _, h, _ in rules}), tuple({len(p) for *_, p in rules}))
    pages = pages.select(F.col("page_id").cast("long"), "url")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_hashes([k for u in batch["url"].to_pylist() for k in shape.keys(*split_url(u))])))], ["key"])

    universe = checkpointed(pages.mapInArrow(candidates, "key long").distinct())
    verdicts = sorted(set(verdict_of.values()))
    lists = [spark.createDataFrame([(int(k),) for k in _hashes([r for r, v in verdict_of.items() if v == verdict])], "key long") for verdict in verdicts]
    shared = spark.sparkContext.broadcast([cascade(keys, universe) for keys in lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u) for u in batch["url"].to_pylist()]
            keys = [shape.keys(*p) for p in parts]
            at, flat = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), [k for own in keys for k in own]
            hashes = _hashes(flat)
            rule: list[str | None] = [None] * len(parts)
            verdict = [otherwise] * len(parts)
            held = np.array([c.holds(hashes) for c in shared.value]).reshape(len(shared.value), len(flat))
            for i in np.flatnonzero(held.any(axis=0))[::-1]:
                rule[at[i]], verdict[at[i]] = flat[i], verdicts[held[:, i].argmax()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in ([h for h, _ in parts], [p for _, p in parts], rule, verdict))],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
