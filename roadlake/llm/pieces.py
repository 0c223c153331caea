"""Encode text with a SentencePiece BPE model, and decode it again.

All different words of a batch lie end to end in one array of symbols, at first characters.  In each
round every word merges its best pair of neighbours, all words at once; merged pairs close up
and words without a pair to merge leave the array, until none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from roadlake.llm.shared import numbered, slices

#: Stands for a space within pieces.
SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.iinfo(np.int32).max


class Pieces:
    """The pieces of a serialised SentencePiece model.

    It must be a BPE model with byte fallback that leaves text as it is but for a space in
    front, as those of most open language models are.  Symbols are ids of pieces, or
    for other characters the number of pieces plus the code point.
    """

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model)
        norm, kind, n = spec.normalizer_spec, ModelProto.SentencePiece, len(spec.pieces)
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        named = {p.piece: i for i, p in enumerate(spec.pieces)}
        plain = all(p.type in (kind.NORMAL, kind.BYTE, kind.CONTROL, kind.UNKNOWN) for p in spec.pieces)
        if not (spec.trainer_spec.model_type == 2 and spec.trainer_spec.byte_fallback and plain and norm.add_dummy_prefix and not norm.precompiled_charsmap
                and not norm.remove_extra_whitespaces and norm.escape_whitespaces and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)):
            raise ValueError("a BPE model with byte fallback that leaves texts as they are is needed")
        self.n, self.begin, self.end = n, named[spec.trainer_spec.bos_piece], named[spec.trainer_spec.eos_piece]
        self.bytes = np.array([named[f"<0x{b:02X}>"] for b in range(256)], np.int32)
        self.symbol = np.arange(n, n + 0x110000, dtype=np.int32)
        single = [p for p in ids if len(p) == 1]
        self.symbol[[ord(p) for p in single]] = [ids[p] for p in single]
        ranks = np.unique([-p.score for p in spec.pieces], return_inverse=True)[1]
        self.rank = np.append(ranks, _NONE).astype(np.int32)
        symbol = lambda part: ids.get(part, n + ord(part) if len(part) == 1 else None)
        splits = ((symbol(p[:k]), symbol(p[k:]), i) for p, i in ids.items() for k in range(1, len(p)))
        left, right, whole = np.array([s for s in splits if None not in s], np.int64).reshape(-1, 3).T
        order = np.argsort(left << 21 | right)
        self.pairs, self.merged = np.append((left << 21 | right)[order], -1), np.append(whole[order], -1).astype(np.int32)
        # A merge can be done in all places of a word at once if every longer piece comes later.
        # Otherwise what it leads to may come first, but that stays within the length of a piece.
        part = np.concatenate([left, right])
        early = (part < n) & (ranks[np.minimum(part, n - 1)] >= ranks[np.tile(whole, 2)]) & np.isin(part, whole)
        self.longest, self.apart = max(map(len, ids)), np.zeros(ranks.max() + 1, bool)
        self.apart[ranks[part[early]]] = True
        self.text = np.array([p.piece.replace(SPACE, " ").encode() if p.type == kind.NORMAL else b"" for p in spec.pieces], object)
        self.control = np.array([p.type == kind.CONTROL for p in spec.pieces])
        self.spaced = np.array([p.type == kind.NORMAL and p.piece.startswith(SPACE) for p in spec.pieces])
        self.text[self.bytes] = [bytes([b]) for b in range(256)]
        self.text[[i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN]] = spec.trainer_spec.unk_surface.encode()
        self.block = 0
        blocks = self.encode_words([SPACE * 1024])[0]
        size = len(self.text[blocks[0]])
        self.block = size if (blocks == blocks[0]).all() and 1024 % size == 0 else 0

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = left.astype(np.int64) << 21 | right
        at = np.searchsorted(self.pairs[:-1], keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def _segments(self, chars: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The number of each character's segment: a word, or a part of it where long white space
        is cut into the pieces it ends up as."""
        cut = np.diff(word) != 0
        if self.block:
            white = chars == ord(SPACE)
            first = np.flatnonzero(white & np.concatenate([[True], ~white[:-1] | (np.diff(word) != 0)]))
            last = np.flatnonzero(white & np.concatenate([~white[1:] | (np.diff(word) != 0), [True]]))
            for a, b in zip(first[last - first > 2 * self.block], last[last - first > 2 * self.block]):
                cut[a + self.block - 1:b - self.block:self.block] = True
        return np.concatenate([[0], np.cumsum(cut)])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` (none empty) end to end, and how many each has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols, place, segment = self.symbol[chars], np.arange(len(chars)), self._segments(chars, word)
        pair = np.append(np.where(np.diff(segment) == 0, self._pair(symbols[:-1], symbols[1:]), -1), -1)
        done = []
        while len(symbols):
            rank = self.rank[pair]
            first = np.flatnonzero(np.diff(segment, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(rank))))
            going = least < _NONE
            done.append((place[~going], symbols[~going]))
            symbols, place, segment, pair, rank, least = (x[going] for x in (symbols, place, segment, pair, rank, least))
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # Of overlapping pairs every other one is merged, from the left.
            start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            apart = (np.diff(segment[at], prepend=-1) != 0) | (np.diff(place[at], prepend=0) >= 2 * self.longest)
            at = at[np.where(self.apart[rank[at]], apart, (np.arange(len(at)) - start) % 2 == 0)]
            symbols[at] = pair[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, place, segment, pair = symbols[stay], place[stay], segment[stay], pair[stay]
            at -= np.arange(len(at))
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            new = np.flatnonzero(changed)
            after = np.minimum(new + 1, len(symbols) - 1)
            pair[new] = np.where((segment[new] == segment[after]) & (after > new), self._pair(symbols[new], symbols[after]), -1)
        place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        place, symbols = place[order], symbols[order]
        other = np.flatnonzero(symbols >= self.n)
        raw = [chr(c - self.n).encode() for c in symbols[other]]
        sizes = np.ones(len(symbols), np.int64)
        sizes[other] = [len(r) for r in raw]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(symbols >= self.n, sizes)] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.bincount(word[place], sizes, len(words)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text between those that mark its begin and end."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        numbers = numbered()
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
        ids, sizes = self.encode_words(list(numbers)) if numbers else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        starts, lengths = (np.cumsum(sizes) - sizes)[words], sizes[words]
        flat = ids[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, split)])]
        return [np.concatenate([[self.begin], flat[a:b], [self.end]]).astype("<u4") for a, b in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``.  Bytes that are not UTF-8 become replacement characters."""
        control = np.flatnonzero(self.control[ids])
        parts = [b"".join(self.text[part]).decode("utf-8", "surrogateescape") for part in np.split(ids, control)]
        said = re.sub("[\udc80-\udcff]", "�", "".join(parts))
        return said[1:] if self.spaced[np.delete(ids, control)[:1]].any() else said


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids) of each row of ``docs`` (doc_id, text) under a serialised
    SentencePiece model.  ``ids`` are little-endian unsigned 32-bit numbers, those for begin and end
    included; a null text is empty and has only these.  Repeated rows stay; other columns go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in slices(batches):
            ids = pieces.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                                             ["doc_id", "n_tokens", "ids"])

    return docs.selectExpr("cast(doc_id AS long)", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (doc_id, n_tokens, ids) with the ``text`` that the ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in slices(batches, "ids"):
            texts = [pieces.decode(np.frombuffer(ids, "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")
