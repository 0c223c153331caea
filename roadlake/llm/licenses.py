"""Find license notices in documents.

Documents are cut into overlapping windows twice as long as a notice, so that one window holds
any occurrence whole.  Then at least ``share / (2 + 1 - share)`` of the shingles of window and
notice together are common: a band of one MinHash value agrees with that probability, and with
``BANDS`` bands an occurrence is missed less than once in 10,000 times.  Notices found that way
are verified by exact shingle containment.  Licenses share passages; of notices that overlap, the
one with most shingles found is reported.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.decontaminate import words_of
from roadlake.llm.shared import slices, text_bytes

SHINGLE_WORDS, BANDS = 5, 24


def _text(name: str) -> str:
    return files("roadlake.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")


def _gnu(work: str, license_: str, version: str, stop: str = ":") -> str:
    """The header that the GNU licenses ask for in each file."""
    return (f"This {work} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {license_} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: License -> notices that texts under it carry: short sentences, headers of files, full texts.
NOTICES = {
    # But for its preamble and section 13, the AGPL is the GPL under another name.
    "AGPL-3.0": [_gnu("program", "Affero General Public License", "3"), re.sub("(?i)(general public license)", r"Affero \1", _text("GPL-3.0"))],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
                   _text("Apache-2.0")],
    "BSD-2-Clause": [_text("BSD-2-Clause")],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
                     _text("BSD-3-Clause")],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
                _text("CC0-1.0")],
    "GPL-2.0": [_gnu("program", "General Public License", "2", ";"), _text("GPL-2.0")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _gnu("program", "General Public License", "3"), _text("GPL-3.0")],
    "ISC": [_text("ISC")],
    "LGPL-2.1": [_gnu("library", "Lesser General Public License", "2.1", ";"), _text("LGPL-2.1")],
    "LGPL-3.0": [_gnu("program", "Lesser General Public License", "3"), _text("LGPL-3.0")],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            _text("MIT")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", _text("MPL-2.0")],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", _text("Unlicense")],
}


def shingles(words: list[bytes]) -> np.ndarray:
    """A hash of the words from each place; fewer words than a shingle are one."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(out)]
    return out ^ (out >> np.uint64(29))


def _band(values: np.ndarray, band: int) -> np.ndarray:
    """The values in the order of one MinHash function."""
    return (values ^ np.uint64(band * 0xD6E8FEB86659FD93 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * band)


class Notices:
    """MinHash values of all notices, by their number of shingles, the step between windows."""

    def __init__(self, notices: list[tuple[str, str]], share: float):
        self.share = share
        self.names = [name for name, _ in notices]
        self.shingles = [shingles(words_of(text.encode())) for _, text in notices]
        self.sets = [np.unique(s) for s in self.shingles]
        self.tables: dict[int, list[dict[int, list[int]]]] = {}
        for i, own in enumerate(self.shingles):
            if len(own):
                table = self.tables.setdefault(len(own), [defaultdict(list) for _ in range(BANDS)])
                for band in range(BANDS):
                    table[band][int(_band(own, band).min())].append(i)

    def candidates(self, texts: list[np.ndarray]) -> list[set[tuple[int, int, int]]]:
        """For each text (its shingles), (notice, first shingle, last shingle + 1) of windows that
        share a band with a notice.  All texts are hashed end to end."""
        found: list[set[tuple[int, int, int]]] = [set() for _ in texts]
        lengths = np.array([len(t) for t in texts], np.int64)
        if not lengths.sum():
            return found
        own, first = np.concatenate(texts), np.cumsum(lengths) - lengths
        windows = {}
        for size in self.tables:
            n = -(-lengths // size)
            doc = np.repeat(np.arange(len(texts)), n)
            windows[size] = doc, (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * size
        for band in range(BANDS):
            values = _band(own, band)
            for size, table in self.tables.items():
                doc, start = windows[size]
                least = np.minimum.reduceat(values, first[doc] + start)
                least[:-1] = np.where(doc[1:] == doc[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                for at in np.flatnonzero(np.isin(least, np.fromiter(table[band], np.uint64, len(table[band])))):
                    found[doc[at]].update((i, int(start[at]), int(start[at]) + 2 * size) for i in table[band][int(least[at])])
        return found

    def find(self, texts: list[list[bytes]]) -> list[list[tuple[str, int, int, float]]]:
        """(license, first word, number of words, containment) of each notice in each text (its
        words)."""
        hashed = [shingles(words) for words in texts]
        return [self._verified(own, len(words), near) if near else [] for own, words, near in zip(hashed, texts, self.candidates(hashed))]

    def _held(self, i: int, inside: np.ndarray) -> np.ndarray:
        """How many different shingles of notice ``i`` each stretch of its length holds."""
        length, own = len(self.shingles[i]), self.sets[i]
        at = np.flatnonzero(own[np.minimum(np.searchsorted(own, inside), len(own) - 1)] == inside)
        order = np.argsort(inside[at], kind="stable")
        same = np.flatnonzero(np.diff(inside[at[order]]) == 0)
        before = np.full(len(at), -1)
        before[order[same + 1]] = at[order[same]]
        first = np.maximum(before, at - length) + 1
        change = np.bincount(np.maximum(first, 0), minlength=len(inside) + 1) - np.bincount(at + 1, minlength=len(inside) + 1)
        return np.cumsum(change)[:max(1, len(inside) - length + 1)]

    def _verified(self, own: np.ndarray, n_words: int, near: set[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for i, start, end in near:
            inside, notice = own[start:end], self.shingles[i]
            held = self._held(i, inside)
            for at in np.flatnonzero(held / len(self.sets[i]) >= self.share).tolist():
                part = inside[at:at + len(notice)]
                found = int(held[at]), int((part == notice[:len(part)]).sum()), -start - at, i
                key = i, (start + at) // len(notice)
                best[key] = max(best.get(key, found), found)
        out: list[tuple[int, int, str, float]] = []
        for held, _, at, i in sorted(best.values(), reverse=True):
            first, last = -at, min(n_words, len(self.shingles[i]) + SHINGLE_WORDS - 1 - at)
            place = bisect(out, (first,))
            if (place == 0 or out[place - 1][1] <= first) and (place == len(out) or last <= out[place][0]):
                insort(out, (first, last, self.names[i], held / len(self.sets[i])))
        return sorted((name, first, last - first, held) for first, last, name, held in out)


def scan(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, share: float = 0.8) -> DataFrame:
    """(doc_id, notices) of every document (doc_id, text).

    ``notices`` lists the license, the first word, the number of words, and the share of the
    notice's five-word shingles found there, which is at least ``share``.  Words are runs of
    letters and digits in lower case.  Null and empty texts hold no notices.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Notices([(name, t) for name, texts in notices.items() for t in texts], share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("license", "first_word", "n_words", "containment")
        kind = pa.list_(pa.struct(zip(fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))))
        for batch in slices(batches):
            found = shared.value.find([words_of(t) for t in text_bytes(batch["text"])])
            rows = [[dict(zip(fields, f)) for f in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, notices array<struct<license: string, first_word: long, n_words: long, containment: double>>")
