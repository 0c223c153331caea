"""Find and mask personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns find what is written in full.  A skip-chain conditional random field adds mentions
that they miss: it labels everything in a document that looks like a number or an address,
where neighbours in the text and distant mentions that share their last digits (or the name
before the @) have common potentials, so that a number given in full once makes its short
forms recognisable elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.shared import slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: About so many documents, drawn by their ids, train the field, and about so many of their
#: mentions, drawn by a hash of the document and place.
TRAINING_DOCS = 20_000
TRAINING_MENTIONS = 200_000
ROUNDS = 15

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile("[0-9@]")
_MENTION = re.compile(r"(?<![\w.%+-])[\w.%+-]*+@[\w.-]*+|\+?\(?[0-9](?:[ ().-]{0,2}[0-9])*+")

Span = tuple[int, int, int]  # kind, start, end


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def written_in_full(text: str) -> list[Span]:
    """All matches of the patterns, by kind and place."""
    if not _ANY.search(text):
        return []
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((0, start, end))
    found += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


@dataclass
class Mentions:
    """What the field labels in one text: places, features, similarity keys and known labels."""

    spans: list[tuple[int, int]]
    features: list[list[float]]
    keys: list[str]
    known: list[int]


def mentions(text: str, full: list[Span]) -> Mentions:
    """Everything with an @ or at least seven digits.  ``known`` is the kind of a mention that
    overlaps one written in full, else OTHER."""
    out = Mentions([], [], [], [])
    if not _ANY.search(text):
        return out
    full, at = sorted((s, e, k) for k, s, e in full), 0
    for m in _MENTION.finditer(text):
        own, number = m[0], digits(m[0])
        address = "@" in own
        if not address and len(number) < 7:
            continue
        while at < len(full) and full[at][1] <= m.start():
            at += 1
        kind = full[at][2] if at < len(full) and full[at][0] < m.end() else OTHER
        name, _, domain = own.partition("@")
        n = 0 if address else len(number)
        inside = text[m.start() - 1:m.start()].isalnum() or text[m.end():m.end() + 1].isalnum()
        out.spans.append(m.span())
        out.known.append(kind)
        out.keys.append("@" + name.lower() if address else number[-7:])
        out.features.append([float(x) for x in (
            1, address, address and "." in domain, address and not name, not address and own[0] == "+", 7 <= n <= 8, 9 <= n <= 11,
            12 <= n <= 15, 16 <= n <= 19, n > 19, not address and _is_ip(own), 13 <= n <= 19 and luhn(number), "(" in own, " " in own, "-" in own, inside)])
    return out


def _edges(found: list[Mentions]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of mentions that follow each other, and pairs of one key without another of that
    key between them; numbered through all texts."""
    chain, skip, first = [], [], 0
    for own in found:
        last: dict[str, int] = {}
        for i, key in enumerate(own.keys, first):
            if i > first:
                chain.append((i - 1, i))
            if key in last:
                skip.append((last[key], i))
            last[key] = i
        first += len(own.keys)
    return np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2)


def _neighbour_labels(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each mention, how many of its neighbours have each label."""
    counts = np.zeros((len(labels), OTHER + 1))
    np.add.at(counts, (edges[:, 0], labels[edges[:, 1]]), 1)
    np.add.at(counts, (edges[:, 1], labels[edges[:, 0]]), 1)
    return counts


@dataclass(frozen=True)
class Field:
    """Weights of features (features x labels), of neighbours and of similar mentions
    (labels x labels, symmetric)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, found: list[Mentions]) -> np.ndarray:
        """The most probable label of every mention, by loopy message passing."""
        known = np.array([k for m in found for k in m.known], int)
        unary = np.array([f for m in found for f in m.features]) @ self.unary
        fixed = known != OTHER
        unary[fixed] = np.where(np.arange(OTHER + 1) == known[fixed, None], 0, -1e3)
        chain, skip = _edges(found)
        ends = np.concatenate([chain, skip])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        potential = np.concatenate([np.broadcast_to(w, (len(e), *w.shape)) for w, e in ((self.chain, chain), (self.skip, skip))] * 2)
        back = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(ROUNDS):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def _short_form(kind: int, text: str, variant: int) -> str:
    """Another way to write what ``text`` gives in full, as people do on second mention."""
    if kind == KINDS.index("email"):
        return text.partition("@")[0] + "@" + text.partition("@")[2].partition(".")[0]
    number = digits(text)
    if kind == KINDS.index("phone"):
        number = number[-10:]
        return (number, f"{number[:-7]} {number[-7:-4]} {number[-4:]}", f"({number[:-7]}) {number[-7:-4]}-{number[-4:]}")[variant % 3]
    return text


def _training_rows(text: str) -> Iterator[list[float]]:
    """Label, features and neighbour labels of each mention in a text to which a short form of
    every other thing written in full has been added."""
    full = written_in_full(text)
    for i, (kind, start, end) in enumerate(list(full)):
        if (start + i) % 2:
            short = _short_form(kind, text[start:end], start)
            text += " \n "
            full.append((kind, len(text), len(text) + len(short)))
            text += short
    found = mentions(text, full)
    if found.known:
        labels = np.array(found.known)
        chain, skip = _edges([found])
        yield from np.column_stack([labels, found.features, _neighbour_labels(labels, chain), _neighbour_labels(labels, skip)]).tolist()


def train(docs: DataFrame) -> Field:
    """Fit the field by pseudo-likelihood on about ``TRAINING_DOCS`` documents (doc_id, text),
    labelled by the patterns and by short forms added to their texts.  Where these have more
    than ``TRAINING_MENTIONS`` mentions, those with the lowest hashes are used, so that every
    run trains the same field."""
    parts = max(1, docs.count() // TRAINING_DOCS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(i, at, row) for i, text in enumerate(batch["text"].to_pylist()) if text for at, row in enumerate(_training_rows(text))]
            doc, at, row = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc, pa.int64())), pa.array(at, pa.int64()), pa.array(row, pa.list_(pa.float64()))],
                                             ["doc_id", "at", "row"])

    drawn = docs.select(F.col("doc_id").cast("long"), "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    rows = drawn.mapInArrow(run, "doc_id long, at long, row array<double>").orderBy(F.xxhash64("doc_id", "at"), "row").limit(TRAINING_MENTIONS) \
                .select("row").toArrow()["row"].combine_chunks()
    labels = OTHER + 1
    if not len(rows):
        return Field(np.eye(1, labels, OTHER).repeat(len(mentions("1234567", []).features[0]), axis=0), np.zeros((labels, labels)), np.zeros((labels, labels)))
    table = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    wanted, x = np.eye(labels)[table[:, 0].astype(int)], table[:, 1:]
    x = x / np.maximum(1, np.abs(x).max(axis=1, keepdims=True))
    weights, speed = np.zeros((x.shape[1], labels)), np.zeros((x.shape[1], labels))
    for _ in range(600):
        scores = x @ weights
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - p) / len(x) - 1e-4 * weights
        weights += speed
    unary, chain, skip = np.split(weights, [-2 * labels, -labels])
    return Field(unary, (chain + chain.T) / 2, (skip + skip.T) / 2)


def find(texts: list[str | None], field: Field) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, in_full) of all personal data in each text, by kind and place."""
    full = [written_in_full(t) if t else [] for t in texts]
    found = [mentions(t or "", f) for t, f in zip(texts, full)]
    open_ = [i for i, m in enumerate(found) if OTHER in m.known]
    added: dict[int, list[Span]] = {}
    if open_:
        labels = iter(field.label([found[i] for i in open_]).tolist())
        for i in open_:
            added[i] = [(label, *span) for span, known, label in zip(found[i].spans, found[i].known, labels) if known == OTHER != label]
    return [[(KINDS[k], s, e, sure) for k, s, e, sure in sorted([(*f, True) for f in own] + [(*a, False) for a in added.get(i, [])])]
            for i, own in enumerate(full)]


def spans(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, spans) of every document (doc_id, text): kind, start, end in code points, and
    whether a pattern found it (in_full).  A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("in_full", pa.bool_())]))
        for batch in slices(batches):
            rows = [[dict(zip(("kind", "start", "end", "in_full"), s)) for s in own] for own in find(batch["text"].to_pylist(), field)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long, in_full: boolean>>")


def masked(text: str, found: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with a mark such as ``<EMAIL>`` in place of each span; spans that overlap get
    the mark of the first."""
    out, end = [], 0
    for kind, start, stop, _ in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += (text[end:start], f"<{kind.upper()}>")
        end = max(end, stop)
    return "".join([*out, text[end:]])


def mask(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with personal data masked in ``text``; null texts and other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            clean = [masked(t, own) if own else t for t, own in zip(texts, find(texts, field))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
