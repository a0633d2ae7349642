"""Phrase collocations, found by fingerprints and counted on the text.

Prefix polynomials over the words of a slice give the fingerprint of every
phrase in it.  A phrase is only as frequent as its parts, so phrases of one more
word are fingerprinted where both parts may be frequent: Spark adds up the
fingerprints, and those that occur often enough mark a bit table of fixed size.
Different phrases may share a fingerprint or a bit.  So the table only chooses
what a last pass reads as text, and that text is counted anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import written
from encore.llm.tokens import distinct_spans, lowered, mix, powers, span_hashes, text_slices, word_spans

#: Bits of a fingerprint that are added up; fewer bytes for the shuffle to move.
FINGERPRINT_BITS = 40
#: The bit table: 16 MB however many phrases are frequent.
TABLE_BITS = 27
#: Fingerprints are added up by ranges, which their first bits number.
RANGE_BITS = 12
REST_BITS = FINGERPRINT_BITS - RANGE_BITS
#: How many fingerprints a task gathers before it passes them on.
HELD_VALUES = 1 << 21
SLICE_BYTES = 1 << 22
NO_LANGUAGE = "und"

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE = _BREAK.copy()
_SPACE[list(b" \t")] = True
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class SliceWords:
    """The words of a slice, and which of its phrases may be frequent."""

    def __init__(self, batch: pa.RecordBatch, raw: np.ndarray, offsets: np.ndarray):
        self.raw = lowered(raw)
        self.begin, self.end = word_spans(raw, offsets, _SPACE)
        text = np.searchsorted(offsets, self.begin, "right") - 1
        lang = batch.column("lang").dictionary_encode()
        self.langs = lang.dictionary
        self.lang = lang.indices.to_numpy()[text]
        piece = np.cumsum(_BREAK[raw])[self.begin] if len(self.begin) else self.begin
        #: Whether a word continues the piece of the word before it.
        self.follows = np.zeros(len(piece), bool)
        self.follows[1:] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.to_pylist()],
                         np.uint64)
        self.total = np.zeros(len(piece) + 1, np.uint64)
        if len(piece):
            self.salt = salts[self.lang]
            np.cumsum(span_hashes(self.raw, self.begin, self.end) * powers(_BASE, len(piece)), out=self.total[1:])

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the phrases of ``size`` words that start at the words ``at``."""
        return mix((self.total[at + size] - self.total[at]) * powers(_INVERSE, len(self.total))[at] + self.salt[at] * np.uint64(size))

    def phrases(self, longest: int, table: np.ndarray | None) -> Iterator[np.ndarray]:
        """For each size up to ``longest``, the words at which a phrase starts
        whose parts of one word less are all in the table."""
        at = np.arange(len(self.begin))
        for size in range(1, longest + 1):
            yield at
            if size < longest and len(at):
                frequent = np.zeros(len(self.begin) + 1, bool)
                frequent[at[_holds(table, self.fingerprints(at, size))]] = True
                at = np.flatnonzero(frequent[:-1] & frequent[1:])
                at = at[self.follows[at + 1]]


def _holds(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values >> np.uint64(65 - (64 * len(table)).bit_length())
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _added(values: list[np.ndarray], counts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sums of their counts up to ``most``."""
    found = np.concatenate(values)
    order = np.argsort(found, kind="stable")
    found = found[order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    total = np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)
    return found[first], np.minimum(total, most).astype(np.min_scalar_type(most))


def packed(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Ordered fingerprints as one row per range, with 4 bytes for each beside its count."""
    edges = np.searchsorted(values >> np.uint64(REST_BITS), np.arange((1 << RANGE_BITS) + 1))
    used = np.flatnonzero(np.diff(edges))
    rest = (values & np.uint64((1 << REST_BITS) - 1)).astype(np.uint32)
    spans = list(zip(edges[used].tolist(), edges[used + 1].tolist(), strict=True))
    return pa.RecordBatch.from_pydict({"part": used, "rest": [rest[a:b].tobytes() for a, b in spans],
                                       "counts": [counts[a:b].tobytes() for a, b in spans]})


def _frequent(docs: DataFrame, size: int, least: int, table: np.ndarray) -> np.ndarray:
    """Mark the phrases of ``size`` words that may occur ``least`` times.

    Counts beyond ``least`` decide nothing more, so they stop there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kind = np.min_scalar_type(least)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [], []
        for part in text_slices(batches, size=SLICE_BYTES):
            words = SliceWords(*part)
            *_, at = words.phrases(size, shared.value)
            if len(at):
                found, count = np.unique(words.fingerprints(at, size) >> np.uint64(64 - FINGERPRINT_BITS), return_counts=True)
                held[0].append(found)
                held[1].append(np.minimum(count, least).astype(kind))
            if sum(map(len, held[0])) > HELD_VALUES:
                found, count = _added(*held, least)
                full = len(found) > HELD_VALUES // 2
                if full:
                    yield packed(found, count)
                held = ([], []) if full else ([found], [count])
        if held[0]:
            yield packed(*_added(*held, least))

    def add(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [], []
        for chunk in chunks:
            held[0].extend(np.frombuffer(x, np.uint32) for x in chunk["rest"])
            held[1].extend(np.frombuffer(x, kind) for x in chunk["counts"])
        found, count = _added(*held, least)
        bit = np.unique((found[count >= least] + np.uint64(key[0] << REST_BITS)) >> np.uint64(FINGERPRINT_BITS - TABLE_BITS))
        if len(bit):
            cell, first = np.unique(bit >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), first)
            yield pd.DataFrame({"cell": cell.view(np.int64), "bits": bits.view(np.int64)})

    cells = (docs.mapInArrow(rows, "part long, rest binary, counts binary").groupBy("part")
             .applyInPandas(add, "cell long, bits long").toArrow())
    table = table.copy()
    np.bitwise_or.at(table, cells["cell"].to_numpy(), cells["bits"].to_numpy().view(np.uint64))
    return table


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """Count the phrases of up to ``longest`` words that occur at least ``least`` times.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``f`` and ``size``:
    all occurrences in the language, overlaps included, and its words.  Per
    language, a row without ``phrase`` counts all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    for size in range(1, longest):
        table = _frequent(docs, size, least, table)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            words = SliceWords(*part)
            number, first = distinct_spans(words.raw, words.begin, words.end)
            data = words.raw.tobytes()
            vocabulary = pa.array([data[a:b] for a, b in zip(words.begin[first].tolist(), words.end[first].tolist(), strict=True)],
                                  pa.binary()).cast(pa.string())
            yield _counted(words.langs, pa.nulls(len(words.langs), pa.string()), np.bincount(words.lang, minlength=len(words.langs)))
            ids = words.lang.astype(np.int64)           # numbers of the phrases one word shorter
            for size, at in enumerate(words.phrases(longest, shared.value), 1):
                if size < longest:
                    at = at[_holds(shared.value, words.fingerprints(at, size))]
                if not len(at):
                    break
                _, where, found, count = np.unique(ids[at] * len(first) + number[at + size - 1],
                                                   return_index=True, return_inverse=True, return_counts=True)
                ids[at] = found
                parts = [vocabulary.take(pa.array(number[at[where] + k])) for k in range(size)]
                yield _counted(words.langs.take(pa.array(words.lang[at[where]])),
                               pc.binary_join_element_wise(*parts, " "), count)

    return (docs.mapInArrow(rows, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
            .where((F.col("f") >= least) | F.col("phrase").isNull()).withColumn("size", F.size(F.split("phrase", " "))))


def _counted(lang: pa.Array, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(count)], names=["lang", "phrase", "n"])


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered: int = 80) -> DataFrame:
    """Rank the phrases of every language by how firmly their parts belong together.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; phrases
    have 2 to ``longest`` words and do not cross cuts.  A phrase that occurs
    ``a`` times is cut after its first k words into parts that occur ``l`` and
    ``r`` times; its ``score`` is the least floor(2000000 * a / (l + r)) over all
    cuts, at the smallest k.  A phrase is dropped if a longer one holds it and
    occurs at least ``covered`` percent as often.

    Returns the first ``top`` phrases of each language with ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  A NULL ``lang`` counts as the language ``und``, and NULL text as
    empty.  Repeated rows count again.  Other columns are ignored.
    """
    counts = written(phrase_counts(docs, longest, least), "phrases")
    phrases = counts.where("phrase is not null")
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("2000000BD * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))

    inner = (candidates.where("size > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("f").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("cut.a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r",
                                             "n", "cut.score")
