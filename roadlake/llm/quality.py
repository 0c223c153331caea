"""Quality filter: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over pairs of words.  Its counts grow
with the trusted text and stay in Spark, partitioned by n-gram, so every word of trusted text
is known however many there are.  Every text is read as a ring that a boundary mark closes, so
each of its words is once predicted and once a context.  The log probability of a text is then
a sum of one weight for each word and each pair of words, zero for those never seen, which a
join with the table of weights adds up by document.  Texts are read ``PARTS`` times for that,
each time for a part of all n-grams, so that only a part of the lookups is on the disks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm import bloom
from roadlake.llm.shared import checkpointed, shuffles_dropped, slices, small_or_shuffled, text_bytes, written

#: Words are known by 32-bit hashes; a pair is (first << 32) | second, and a single word has
#: first 0.  A word that repeats the one before it counts as another word, which trusted text
#: seldom has: else text that says one ordinary word over and over would pass for good.
BOUNDARY, AGAIN = 1, 0x9E3779B9
#: Weights are whole multiples of 1 / UNIT, so that sums do not depend on their order.
UNIT = 1000
#: Parts of the n-grams by the last bits of their last word; a power of two.
PARTS = 2
#: So many of the most frequent n-grams at most are looked up where texts are read.
FREQUENT = 4_000_000
#: Up to so many words, tasks look up the figures of a pair's words in arrays.
FEW_WORDS = 2_000_000
#: A document's perplexity is averaged with that of this many ordinary words, so that a few
#: rare words do not condemn a short text.
PRIOR_WORDS = 20
#: One trusted document in so many is kept out of training and sets the thresholds.
HELD_OUT = 8


def _ring(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a boundary and the words of each text, end to end with a last boundary, and
    the number of words of each text.  Words are split at ASCII white space, A-Z lower-cased."""
    words = [t.lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    own = np.fromiter((xxhash.xxh32_intdigest(w) for text in words for w in text), np.int64, sizes.sum())
    ring = np.insert(np.maximum(own, 2), np.append(np.cumsum(sizes) - sizes, len(own)), BOUNDARY)
    again = 1 + np.flatnonzero((ring[1:] == ring[:-1]) & (ring[1:] != BOUNDARY))
    ring[again] ^= AGAIN
    return ring, sizes


def pair_counts(docs: DataFrame) -> DataFrame:
    """(gram, n): how often each pair of words occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            ring, _ = _ring(text_bytes(batch["text"]))
            grams, n = np.unique(ring[:-1] << 32 | ring[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The lowest power of two that at most ``most`` of the counts ``n`` reach."""
    least = 1 << 62
    for row in counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("k")).orderBy(F.desc("level")).collect():
        most -= row.k
        if most < 0:
            break
        least = 1 << row.level
    return least


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count ``n``, from how many n-grams occur
    once, twice, three and four times."""
    seen = {r.c: r.k for r in counts.groupBy(F.least("n", F.lit(5)).alias("c")).agg(F.count("*").alias("k")).collect()}
    n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    off = [min(max(d, 0.1), i - 0.1) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


@dataclass(frozen=True)
class WordModel:
    """Weights of n-grams (gram, n, weight), and the cost of a word never seen.  N-grams with
    ``least`` occurrences are the frequent ones."""

    table: DataFrame
    unseen: float
    least: int


def _with_words(pairs: DataFrame, words: DataFrame, few: int, after: ExitStack) -> DataFrame:
    """``pairs`` (gram, n, kept) with ``open`` of the first word and ``p`` of the second, from
    ``words`` (word, open, p), which has all of them.

    Arrays take less of the driver's memory than the tables that broadcast joins build there.
    """
    if words.count() > few:
        first, last = F.shiftrightunsigned("gram", 32).alias("first"), F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word")
        return pairs.select("*", first, last).join(words.select(F.col("word").alias("first"), "open"), "first") \
                    .join(words.select("word", "p"), "word").select("gram", "n", "kept", "open", "p")
    table = words.orderBy("word").toArrow()
    shared = pairs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("word", "open", "p")))
    after.callback(shared.destroy)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, open_, p = shared.value
        for batch in batches:
            gram = batch["gram"].to_numpy()
            first, last = np.searchsorted(word, gram >> 32 & 0xFFFFFFFF), np.searchsorted(word, gram & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(open_[first]), pa.array(p[last])], [*batch.schema.names, "open", "p"])

    return pairs.mapInArrow(run, "gram long, n long, kept double, open double, p double")


def weigh(pairs: DataFrame, few_words: int = FEW_WORDS, after: ExitStack | None = None) -> tuple[DataFrame, float]:
    """(gram, n, weight) of all words and pairs in ``pairs`` (gram, n), and the cost of a word
    never seen.  When ``after`` closes, what the table needs in memory is freed.

    With p the probability of a word by itself and r what its context leaves to unseen pairs,
    a pair never seen costs -log(r p).  A word's weight is the log of its p over that of an
    unseen word, plus the log of its r; a pair's weight is what it gains over r p.
    """
    pairs = pairs.select("gram", "n", F.shiftrightunsigned("gram", 32).alias("first"), F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word"))
    pairs = pairs.withColumn("kept", F.col("n") - _discount(pairs))
    contexts = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), (1 - F.sum("kept") / F.sum("n")).alias("rest"))
    ends = checkpointed(pairs.groupBy("word").agg(F.count("*").alias("n")))
    ends = ends.withColumn("kept", F.col("n") - _discount(ends))
    known, total, kept = ends.agg(F.count("*"), F.sum("n"), F.sum("kept")).first()
    unseen = (1 - kept / total) / (known + 1) if known else 1.0
    words = checkpointed(ends.join(contexts, "word").select("word", F.col("total").alias("n"), "rest", (F.col("kept") / (total or 1) + unseen).alias("p")))
    units = lambda gain: F.round(UNIT * F.log(gain)).cast("int").alias("weight")
    gains = _with_words(pairs.select("gram", "n", "kept"), words.select("word", (F.col("n") * F.col("rest")).alias("open"), "p"), few_words, after or ExitStack()) \
        .select("gram", "n", units(1 + F.col("kept") / (F.col("open") * F.col("p"))))
    return words.select(F.col("word").alias("gram"), "n", units(F.col("p") / unseen * F.col("rest"))).union(gains), -float(np.log(unseen))


def train(docs: DataFrame, frequent: int = FREQUENT) -> WordModel:
    """The model of all texts.  An empty table gives a model in which all texts cost nothing."""
    with ExitStack() as after, shuffles_dropped(docs.sparkSession):
        table, unseen = weigh(written(pair_counts(docs).sortWithinPartitions("gram"), after), after=after)
        table = written(table)
    return WordModel(table, unseen, _least_count(table, frequent))


def _gains(texts: DataFrame, model: WordModel, part: int) -> DataFrame:
    """(row, n, gain) for ``texts`` (row, text): the number of predictions in each text, zero for
    one without words, and the sum of the weights of its n-grams of one part.

    Tasks know the frequent n-grams and a filter of all others, which saves joining n-grams that
    were never seen.  A text becomes one line with what is known where it is read, and one for
    each n-gram still to be looked up.
    """
    table = model.table.where(F.col("gram").bitwiseAND(F.lit(PARTS - 1)) == part)
    rare = table.where(F.col("n") < model.least)
    with shuffles_dropped(texts.sparkSession):
        top = table.where(F.col("n") >= model.least).select("gram", "weight").orderBy("gram").toArrow()
    ends = np.append(top["gram"].to_numpy(), np.iinfo(np.int64).max), np.append(top["weight"].to_numpy(), 0).astype(np.int32)
    del top
    shared = texts.sparkSession.sparkContext.broadcast((*ends, bloom.build(rare.select("gram"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, others = shared.value
        for batch in slices(batches):
            ring, sizes = _ring(text_bytes(batch["text"]))
            doc = np.repeat(np.arange(len(sizes)), sizes + 1)
            here = (ring & (PARTS - 1) == part)
            single, pair = (np.flatnonzero(x & (sizes[doc] > 0)) for x in (here[:-1], here[1:]))
            doc = doc[np.concatenate([single, pair])]
            grams, where = np.unique(np.concatenate([ring[single], ring[pair] << 32 | ring[pair + 1]]), return_inverse=True)
            at = np.searchsorted(frequent, grams)
            known = frequent[at] == grams
            gain = np.bincount(doc, np.where(known, weights[at], 0)[where], len(sizes)).astype(np.int64)
            open_ = np.flatnonzero((~known & bloom.probe(others, grams))[where])
            open_ = open_[np.argsort(doc[open_], kind="stable")]
            starts = np.searchsorted(doc[open_], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array((sizes + 1) * (sizes > 0)), pa.array(gain), pa.ListArray.from_arrays(pa.array(starts), pa.array(grams[where[open_]]))],
                ["row", "n", "gain", "open"])

    lines = texts.mapInArrow(run, "row long, n long, gain long, open array<long>") \
                 .withColumn("gram", F.explode(F.concat(F.array(F.lit(None).cast("long")), "open")))
    own = F.col("gram").isNull()
    lines = lines.select("row", F.when(own, F.col("n")).alias("n"), F.when(own, F.col("gain")).alias("gain"), F.coalesce("gram", "row").alias("key"))
    found = lines.join(rare.select(F.col("gram").alias("key"), "weight"), "key", "left").where("n IS NOT NULL OR weight IS NOT NULL")
    gains = written(found.groupBy("row").agg(F.max("n").alias("n"), F.expr("sum(CASE WHEN n IS NULL THEN weight ELSE gain END) div count(n)").alias("gain")))
    shared.destroy()
    return gains


def _scored(docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, lang, cost, n) of every document: its negative log probability, and the number
    of predictions in it; both are zero for a text without words."""
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row")
    parts = [_gains(docs.select(row, "text"), model, part) for part in range(PARTS)]
    gains = reduce(DataFrame.union, parts).groupBy("row").agg(F.max("n").alias("n"), F.sum("gain").alias("gain"))
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), row).join(gains, "row") \
               .select("doc_id", "lang", (F.col("n") * model.unseen - F.col("gain") / UNIT).alias("cost"), "n")


def _perplexity(usual: float) -> Column:
    return F.exp((F.col("cost") + PRIOR_WORDS * usual) / (F.col("n") + PRIOR_WORDS))


@dataclass(frozen=True)
class QualityModel:
    """A trained model, the usual cost of a word, and the highest perplexity accepted, by
    language and otherwise.  ``scores`` holds the costs of the documents it was fitted to."""

    words: WordModel
    scores: DataFrame
    usual: float
    thresholds: dict[str | None, float]
    otherwise: float

    def _verdicts(self, scores: DataFrame) -> DataFrame:
        limit = F.lit(self.otherwise)
        for lang, most in self.thresholds.items():
            limit = F.when(F.col("lang").eqNullSafe(F.lit(lang)), most).otherwise(limit)
        return scores.select("doc_id", "lang", _perplexity(self.usual).alias("perplexity"), limit.alias("threshold")) \
                     .withColumn("accepted", F.col("perplexity") <= F.col("threshold"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """(doc_id, lang, perplexity, threshold, accepted) for each row of ``docs`` (doc_id,
        text, lang).  A null text or one without words has the perplexity of ordinary text."""
        return self._verdicts(_scored(docs, self.words))

    def judged(self) -> DataFrame:
        """The same for the documents that the model was fitted to, without reading them again."""
        return self._verdicts(self.scores)


def fit(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, let_in: float = 0.02, least_docs: int = 20) -> QualityModel:
    """Train on the documents (doc_id, text, lang) that ``labels`` (doc_id, quality, toxic)
    trusts: quality 1 and not toxic.

    One trusted document in ``HELD_OUT`` stays out of training.  The threshold of each language
    that has ``least_docs`` of them is the given quantile of their perplexities; other languages
    get the highest of these and of the one over all.  A quantile of few documents turns good
    ones away, so all thresholds are raised by one factor, as far as lets in the share
    ``let_in`` of the documents labelled bad (quality 0) that the quantiles reject.
    Without trusted documents the filter accepts everything.

    All documents are scored before any is judged; thresholds and :meth:`QualityModel.judged` use that table.
    """
    labelled = lambda rows, which: rows.join(small_or_shuffled(labels.where(which).select("doc_id").distinct()), "doc_id", "left_semi")
    trusted = "quality = 1 AND coalesce(toxic, 0) = 0"
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    words = train(labelled(docs.select("doc_id", "text"), trusted).where(~held))
    scores = written(_scored(docs, words))
    kept_out = labelled(scores, trusted).where(held & (F.col("n") > 0))
    usual = kept_out.agg(F.sum("cost") / F.sum("n")).first()[0]
    if usual is None:
        return QualityModel(words, scores, 0.0, {}, np.inf)
    top = F.percentile_approx(_perplexity(usual), quantile, 10_000)
    by_lang = kept_out.groupBy("lang").agg(top.alias("most"), F.count("*").alias("docs")).where(F.col("docs") >= least_docs)
    thresholds = {r.lang: r.most for r in by_lang.collect()}
    model = QualityModel(words, scores, usual, thresholds, max([kept_out.agg(top).first()[0], *thresholds.values()]))
    rejected = labelled(model.judged(), "quality = 0").where("NOT accepted")
    least = rejected.agg(F.percentile_approx(F.col("perplexity") / F.col("threshold"), let_in, 10_000)).first()[0] or 1.0
    factor = max(1.0, least * (1 - 1e-6))
    return replace(model, thresholds={lang: most * factor for lang, most in thresholds.items()}, otherwise=model.otherwise * factor)


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model fitted to them rejects.  Rows that share the doc_id
    of a rejected one go with it; rows without a doc_id stay."""
    bad = fit(docs, labels).judged().where("NOT accepted").select("doc_id").distinct()
    return docs.join(small_or_shuffled(bad), "doc_id", "left_anti").select(docs.columns)
