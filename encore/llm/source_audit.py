"""How far the word use of sources diverges, counted in dense slots.

A first pass finds the terms that enough documents of a language use.  Spark
deals them into shards, and each shard builds a minimal perfect hash that gives
its terms the slots 0, 1, 2, ...  A second pass over the texts looks up every
term, checks it against the stored one, and counts in a dense vector per
source.  Vectors of a shard are compared where they meet; no task sees more than
one shard of a block of sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.shared import written
from encore.llm.tokens import distinct_spans, lowered, mix, span_hashes, text_slices, word_spans

SLICE_BYTES = 1 << 22
SHARD_TERMS = 8192
#: Bytes of terms that are sent to all executors at once; more take more passes.
BROADCAST_BYTES = 128 << 20
#: Counters that a task holds before it hands them on (32 MB).
HELD_SLOTS = 1 << 22
#: Sources that are compared in one task.
BLOCK_SOURCES = 64
SCALE_STEPS = 3         # shares are in units of 1000 ** -3
SMOOTHING = 5

_OTHER = np.zeros(256, bool)
_OTHER[:128] = True
_OTHER[[*range(65, 91), *range(97, 123)]] = False
_LEVEL = 0x9E3779B97F4A7C15


class SliceTerms:
    """The terms of a slice: their texts, each once, and where they stand."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        raw = lowered(raw)
        begin, end = word_spans(raw, offsets, _OTHER)
        self.text = np.searchsorted(offsets, begin, "right") - 1
        self.number, first = distinct_spans(raw, begin, end)
        self.hashes = span_hashes(raw, begin[first], end[first])
        data = raw.tobytes()
        self.terms = pa.array([data[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)],
                              pa.binary()).cast(pa.string())


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """The terms found in at least ``least`` documents of a language: ``lang``, ``term`` and ``hash``."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches, size=SLICE_BYTES):
            found, lang = SliceTerms(raw, offsets), batch.column("lang").dictionary_encode()
            once = np.unique(found.text * len(found.terms) + found.number)      # a term counts once per document
            text, number = once // max(len(found.terms), 1), once % max(len(found.terms), 1)
            pair, docs_with = np.unique(lang.indices.to_numpy()[text].astype(np.int64) * len(found.terms) + number, return_counts=True)
            which = pair % max(len(found.terms), 1)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(pair // max(len(found.terms), 1))), found.terms.take(pa.array(which)),
                 pa.array(found.hashes[which].view(np.int64)), pa.array(docs_with)], names=["lang", "term", "hash", "docs"])

    return (docs.select("lang", "text").mapInArrow(rows, "lang string, term string, hash long, docs long")
            .groupBy("lang", "term", "hash").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs"))


def _place(hashes: np.ndarray, level: int, size) -> np.ndarray:
    return (mix(hashes + np.uint64((level + 1) * _LEVEL & (1 << 64) - 1)) % np.asarray(size, np.uint64)).astype(np.int64)


def _build_shard(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """A minimal perfect hash of a shard's terms.

    On every level, terms that land alone in a cell are settled, and the others
    go on to the next.  The settled cells in order are the slots.
    """
    hashes = frame["hash"].to_numpy().view(np.uint64)
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("two terms of a language share a 64-bit hash")
    left, sizes, cells, order = np.arange(len(hashes)), [], [], []
    while len(left):
        size = 2 * len(left)
        at = _place(hashes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        order.append(left[settled][np.argsort(at[settled])])
        left = left[~settled]
        sizes.append(size)
        cells.append(alone)
    return pd.DataFrame({"lang": key[:1], "shard": key[1:], "sizes": [sizes],
                         "cells": [np.packbits(np.concatenate(cells)).tobytes()],
                         "terms": [frame["term"].to_numpy(object)[np.concatenate(order)]]})


class TermSlots:
    """The perfect hashes of one language: finds the slots of terms."""

    def __init__(self, shards: list, of: int):
        self.of = of                                        # shards of the language, here or not
        self.shard = np.array([x.shard for x in shards])
        self.row = np.full(of, -1)
        self.row[self.shard] = np.arange(len(shards))
        levels = max(len(x.sizes) for x in shards)
        self.size = np.array([[*x.sizes, *[0] * (levels - len(x.sizes))] for x in shards], np.int64)
        cells = [np.unpackbits(np.frombuffer(x.cells, np.uint8), count=sum(x.sizes)).astype(bool) for x in shards]
        self.start = np.cumsum(np.r_[0, self.size.ravel()])[:-1].reshape(self.size.shape)
        self.cells = np.concatenate(cells)
        self.slot = np.cumsum(self.cells, dtype=np.int32) - 1
        self.terms = pa.concat_arrays([pa.array(x.terms, pa.string()) for x in shards])
        #: The first slot of each shard, and the end of the last.
        self.edges = np.cumsum([0, *(len(x.terms) for x in shards)])

    def find(self, hashes: np.ndarray, terms: pa.Array) -> np.ndarray:
        """The slot of each term, or -1 where the stored term is another."""
        row, slot = self.row[hashes.view(np.int64) % self.of], np.full(len(hashes), -1, np.int64)
        searching = np.flatnonzero(row >= 0)
        for level in range(self.size.shape[1]):
            searching = searching[self.size[row[searching], level] > 0]
            at = self.start[row[searching], level] + _place(hashes[searching], level, self.size[row[searching], level])
            settled = self.cells[at]
            slot[searching[settled]] = self.slot[at[settled]]
            searching = searching[~settled]
        found = np.flatnonzero(slot >= 0)
        same = pc.equal(self.terms.take(pa.array(slot[found])), terms.take(pa.array(found))).to_numpy(zero_copy_only=False)
        slot[found[~same]] = -1
        return slot


def _count(docs: DataFrame, slots: dict[str, TermSlots]) -> DataFrame:
    """Dense counts of the terms in ``slots`` by ``lang``, ``source`` and ``shard``."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[tuple[str, str], np.ndarray] = {}

        def handed_on() -> pa.RecordBatch:
            parts = []
            for (lang, source), counts in dense.items():
                edges = shared.value[lang].edges.tolist()
                parts += [(lang, source, int(shard), counts[a:b].tobytes())
                          for shard, a, b in zip(shared.value[lang].shard, edges, edges[1:], strict=False) if counts[a:b].any()]
            dense.clear()
            columns = list(zip(*parts, strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(
                columns, (pa.string(), pa.string(), pa.int32(), pa.binary()), strict=True)], names=["lang", "source", "shard", "counts"])

        for batch, raw, offsets in text_slices(batches, size=SLICE_BYTES):
            found = SliceTerms(raw, offsets)
            group_of: dict[tuple[str, str], int] = {}
            groups = np.array([group_of.setdefault(x, len(group_of)) for x in zip(
                batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)])
            places = {lang: shared.value[lang].find(found.hashes, found.terms) for lang in {x for x, _ in group_of} & set(shared.value)}
            order = np.argsort(groups[found.text], kind="stable")
            edges = np.searchsorted(groups[found.text][order], np.arange(len(group_of) + 1))
            for (lang, source), i in group_of.items():
                if lang in places:
                    slot = places[lang][found.number[order[edges[i]:edges[i + 1]]]]
                    size = int(shared.value[lang].edges[-1])
                    if (lang, source) not in dense:
                        if (len(dense) + 1) * size > HELD_SLOTS and dense:
                            yield handed_on()
                        dense[lang, source] = np.zeros(size, np.int64)
                    dense[lang, source] += np.bincount(slot[slot >= 0], minlength=size)
        if dense:
            yield handed_on()

    return docs.mapInArrow(rows, "lang string, source string, shard int, counts binary")


def _add_up(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum dense counts by ``keys``; ``total`` is the sum over the slots."""

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for part in parts:
            for x in part["counts"]:
                total = total + np.frombuffer(x, np.int64)
        yield pd.DataFrame([(*key, total.tobytes(), total.sum())])

    types = dict(counts.dtypes)
    return counts.groupBy(*keys).applyInPandas(add, ", ".join(f"{x} {types[x]}" for x in keys) + ", counts binary, total long")


def _shares(counts: np.ndarray, n, kept) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (n + 5 * kept)), exact beyond 64-bit products."""
    rest, whole = counts + SMOOTHING, np.zeros_like(counts)
    size = np.asarray(n + SMOOTHING * kept, np.int64)
    for _ in range(SCALE_STEPS):
        whole, rest = 1000 * (whole + rest // size), 1000 * (rest % size)
    return 1 + whole + rest // size


def _compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Sums of share differences of all pairs of sources from two blocks, over one shard."""
    lang, _, a, b = key
    slots = int(frame["slots"].iloc[0])
    counts = np.stack([np.zeros(slots, np.int64) if x is None else np.frombuffer(x, np.int64) for x in frame["counts"]])
    share = counts if not slots else _shares(counts, frame["n"].to_numpy()[:, None], frame["kept"].to_numpy()[:, None])
    source, block = frame["source"].tolist(), frame["block"].to_numpy()
    found = []
    for i in np.flatnonzero(block == a):
        others = np.flatnonzero((block == b) & (np.arange(len(block)) != i))
        values = np.abs(share[others] - share[i]).sum(axis=1)
        found += [(lang, source[i], source[j], value) for j, value in zip(others.tolist(), values.tolist(), strict=True)]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def divergence_audit(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Compare the term use of the sources of each language.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased.  A
    language keeps the terms found in at least ``least`` of its documents.  A
    source uses a kept term with share 1 + floor(10**9 * (count + 5) / (N + 5V)),
    where N counts its kept terms and V is how many the language keeps.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has a row for each other source of the language, with the sum
    of share differences over all kept terms.  Part ``term`` has the ``top``
    terms that the source uses more than the language as a whole does, with the
    difference.  NULL in any column counts as an empty string; sources without
    terms take part in pairs.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    spark = docs.sparkSession
    terms = written(frequent_terms(docs, least), "terms")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept")).withColumn("shards", F.ceil(F.col("kept") / SHARD_TERMS).cast("int"))
    shards = written(terms.join(kept, "lang").withColumn("shard", F.pmod("hash", "shards").cast("int"))
                     .select("lang", "shard", "term", "hash").groupBy("lang", "shard")
                     .applyInPandas(_build_shard, "lang string, shard int, sizes array<int>, cells binary, terms array<string>"), "term-shards")

    size = shards.agg(F.sum(F.aggregate("terms", F.lit(0).cast("long"), lambda n, x: n + F.octet_length(x) + 32))).first()[0] or 0
    passes = -(-size // BROADCAST_BYTES)
    counts = spark.createDataFrame([], "lang string, source string, shard int, counts binary")
    for i in range(passes):
        rows: dict[str, list] = {}
        for x in shards.join(kept.select("lang", "shards"), "lang").where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == i).collect():
            rows.setdefault(x.lang, []).append(x)
        if rows:
            slots = {lang: TermSlots(sorted(x, key=lambda x: x.shard), x[0].shards) for lang, x in rows.items()}
            counts = counts.unionByName(_count(docs, slots))
    counts = written(_add_up(counts, "lang", "source", "shard"), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("n"))
    sources = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                      .join(kept, "lang", "left").na.fill(0, ["n", "kept"]).na.fill(1, ["shards"]), "sources")
    blocks = sources.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    lengths = shards.select("lang", "shard", F.size("terms").alias("slots"))
    grid = (sources.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
            .join(lengths, ["lang", "shard"], "left").na.fill(0, ["slots"])
            .join(counts.drop("total"), ["lang", "source", "shard"], "left"))
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = (grid.withColumn("other", met).withColumn("way", F.explode(F.when(F.col("other") == F.col("block"), F.array(F.lit(0)))
                                                                         .otherwise(F.array(F.lit(0), F.lit(1)))))
               .withColumn("a", F.when(F.col("way") == 0, F.col("block")).otherwise(F.col("other")))
               .withColumn("b", F.when(F.col("way") == 0, F.col("other")).otherwise(F.col("block"))))
    pairs = (blocked.groupBy("lang", "shard", "a", "b")
             .applyInPandas(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                own, whole = np.frombuffer(x.counts, np.int64), np.frombuffer(x.all_counts, np.int64)
                value = _shares(own, x.n, x.kept) - _shares(whole, x.all_n, x.kept)
                used = np.flatnonzero((own > 0) & (value > 0))
                if len(used) > top:                       # keep all that tie with the last one
                    used = used[value[used] >= np.partition(value[used], -top)[-top]]
                best = sorted(zip((-value[used]).tolist(), np.asarray(x.terms)[used].tolist(), strict=True))[:top]
                yield pd.DataFrame([(x.lang, x.source, t, -v) for v, t in best], columns=["lang", "source", "item", "value"])

    languages = sources.groupBy("lang").agg(F.sum("n").alias("all_n"))
    whole = (_add_up(counts.drop("total"), "lang", "shard").select("lang", "shard", F.col("counts").alias("all_counts"))
             .join(shards.select("lang", "shard", "terms"), ["lang", "shard"]).join(languages, "lang"))
    used = (counts.drop("total").join(sources.select("lang", "source", "n", "kept"), ["lang", "source"]).join(whole, ["lang", "shard"])
            .mapInPandas(leading, "lang string, source string, item string, value long").withColumn("part", F.lit("term")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(used).withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
