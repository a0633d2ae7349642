"""Exact set-similarity join by rare-first prefixes.

Items are documents or lines, seen as sets of word shingles.  Two items link
when the Jaccard similarity of their sets reaches a threshold.  The join finds
the connected groups of linked items and loses none, but it never lists all
pairs of a large group:

1. Shingles are ordered rarest first.  Linked sets share a shingle in their
   prefixes, so an inverted index of prefixes holds every candidate.
2. The items under one shingle gather around its *centre*, its smallest item.
   Shingles with the same centre share one gathering.
3. Every item is compared with its most promising centre.  The links found
   give first groups.
4. Most of a gathering now is in one group.  The items outside it are compared
   with a sample of the gathering, taking the nearest items of any two groups,
   and groups merge.  A larger sample follows, and last all items, for the few
   that are still outside.  Length, position and parity filters run inside the
   joins; pairs that pass are verified, by sketches and then on their whole sets.

``later_items`` asks only which items link to an earlier one, and compares the
items of a gathering until each has a match or no candidate is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.shared import fixed, small, written
from encore.llm.tokens import Sets, line_starts, lower_words, shingles, text_slices

#: Counters of the shingle frequency table: 8 MB however large the corpus is.
#: Shingles that share a counter only blur the order of rare ones.
FREQUENCY_CELLS = 1 << 20
_CHUNK = 1 << 12
#: A shingle counted this much above the table's mean counts as crowded.
CROWDED = 1000
#: About how many items of a large gathering a first comparison looks at.
SAMPLE = 16


@dataclass(frozen=True)
class Measure:
    """What counts as an item and when two items link."""

    lines: bool = False     # items are lines, else whole documents
    words: int = 5          # words per shingle
    percent: int = 75       # least Jaccard similarity
    parity_bits: int = 1024

    def sets(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[Sets, np.ndarray]:
        """The items of a text slice that have words, and where items start."""
        begins = line_starts(raw, offsets) if self.lines else offsets[:-1]
        at, words = lower_words(raw, offsets)
        owner = np.searchsorted(begins, at, "right") - 1
        return Sets(*shingles(words, owner, self.words)), begins

    @property
    def parities(self) -> list[str]:
        return [f"parity_{i}" for i in range(self.parity_bits // 64)]


def shingle_frequencies(docs: DataFrame, measure: Measure) -> np.ndarray:
    """Occurrences of all shingles of all texts in a hashed table of fixed size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for _, raw, offsets in text_slices(batches):
            begins = line_starts(raw, offsets) if measure.lines else offsets[:-1]
            at, words = lower_words(raw, offsets)
            values, _ = shingles(words, np.searchsorted(begins, at, "right") - 1, measure.words)
            total += np.bincount((values & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64), minlength=FREQUENCY_CELLS)
        if total.any():
            yield pa.RecordBatch.from_pydict({"chunk": np.arange(FREQUENCY_CELLS // _CHUNK),
                                              "counts": [x.tobytes() for x in total.reshape(-1, _CHUNK)]})

    def merge(key: tuple, chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(x, np.int64) for part in chunks for x in part["counts"])
        yield pd.DataFrame({"chunk": [key[0]], "counts": [total.tobytes()]})

    schema = "chunk long, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).groupBy("chunk").applyInPandas(merge, schema)
    total = np.zeros((FREQUENCY_CELLS // _CHUNK, _CHUNK), np.int64)
    for row in merged.collect():
        total[row.chunk] = np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def signatures(docs: DataFrame, measure: Measure) -> tuple[DataFrame, DataFrame]:
    """Write and return the items of all texts and their rare-first prefixes.

    Items: one row per item with words, with ``doc_id``, ``line`` (0 for
    documents), ``item`` (the id of its set), ``n`` (set size) and parity bits.
    Prefixes: ``shingle``, ``item``, ``position``, and ``crowded`` where very
    many items may share the shingle.
    """
    frequencies = shingle_frequencies(docs, measure)
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)
    limit = frequencies.mean() + CROWDED
    schema = ("shingle long, position int, crowded boolean, item long, doc_id long, line long, n long, "
              + ", ".join(f"{x} long" for x in measure.parities))
    names = [x.split()[0] for x in schema.split(", ")]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches):
            sets, begins = measure.sets(raw, offsets)
            doc = np.searchsorted(offsets, begins, "right") - 1 if measure.lines else np.arange(len(batch))
            line = np.arange(len(begins)) - np.searchsorted(doc, doc) if measure.lines else np.zeros(len(batch), np.int64)
            ids, parities = sets.ids(), sets.parities(measure.parity_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.bool_()), pa.array(ids),
                 batch.column("doc_id").take(pa.array(doc[sets.owner])), pa.array(line[sets.owner]), pa.array(sets.size),
                 *(pa.array(parities[:, i]) for i in range(parities.shape[1]))], names=names)
            values, number, position, count = sets.rare_first(shared.value, measure.percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(position.astype(np.int32)), pa.array(count > limit), pa.array(ids[number]),
                 *[pa.nulls(len(values), pa.int64())] * (3 + parities.shape[1])], names=names)

    table = written(docs.select("doc_id", "text").mapInArrow(rows, schema), "signatures")
    return (table.where("shingle is null").drop("shingle", "position", "crowded"),
            table.where("shingle is not null").select("shingle", "item", "position", "crowded"))


def gather(index: DataFrame) -> DataFrame:
    """Gather the items of each shared shingle around the smallest of them.

    Returns ``centre``, ``item``, the item's first ``position`` under that
    centre and how many shingles they have there (``shared``).  Crowded shingles are reduced before the shuffle and joined back,
    so that their rows can be split over tasks; all others have a bounded
    number of rows and need one shuffle.
    """
    ends = [F.min("item").alias("centre"), F.max("item").alias("last")]
    crowded = index.where("crowded")
    crowded = crowded.join(crowded.groupBy("shingle").agg(*ends), "shingle")
    same = Window.partitionBy("shingle")
    others = index.where("not crowded").select("*", F.min("item").over(same).alias("centre"),
                                               F.max("item").over(same).alias("last"))
    return (others.unionByName(crowded).where("centre <> last")
            .groupBy("centre", "item").agg(F.min("position").alias("position"), F.count("*").alias("shared")))


def _apart(measure: Measure) -> Column:
    return sum((F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in measure.parities), F.lit(0))


def _may_link(measure: Measure) -> Column:
    """Length, position and parity filters on items ``a`` and ``b``.

    With s the sum of both sizes, a link needs an overlap of at least
    percent * s / (100 + percent).  The overlap is at most what either set has
    from its first shared position on, and at most half of s less the parity
    bits that differ.
    """
    t, size = measure.percent, F.col("a.n") + F.col("b.n")
    rest = F.least(F.col("a.n") - F.col("a.position"), F.col("b.n") - F.col("b.position"))
    return ((100 * F.least("a.n", "b.n") >= t * F.greatest("a.n", "b.n"))
            & ((100 + t) * rest >= t * size)
            & (size * (100 - t) >= _apart(measure) * (100 + t)))


def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _sketch(values: np.ndarray) -> bytes:
    """Parity bits of a set, at least two per value."""
    bits = max(8, 1 << (2 * len(values) - 1).bit_length())
    return np.packbits(np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _least_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many values at least are in only one of two sketched sets.  The
    longer sketch is folded to the length of the other."""
    def one(x: bytes, y: bytes) -> int:
        short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())
    return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def _attach(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add a column of the sets of ``a`` and ``b`` as ``x`` and ``y``.

    Few pairs are sent to the sets of ``a``, and those of ``b`` are picked
    before they move.
    """
    ends = small(fixed(pairs.select(F.col("b").alias("item")).distinct()))
    first = sets.select(F.col("item").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("x"))
    second = sets.join(ends, "item", "left_semi").select(F.col("item").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("y"))
    return first.join(small(pairs), "a").join(second, "b").withColumn("size", F.col("n_a") + F.col("n_b"))


def verify(pairs: DataFrame, docs: DataFrame, items: DataFrame, measure: Measure) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose whole sets reach the threshold.

    Sketches, a small part of the sets' size, rule out most other pairs first.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    places = fixed(items.select("item", "doc_id").join(needed, "item", "left_semi")
                   .groupBy("item").agg(F.min("doc_id").alias("doc_id")))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches):
            sets, begins = measure.sets(raw, offsets)
            doc = np.searchsorted(offsets, begins[sets.owner], "right") - 1 if measure.lines else sets.owner
            ids = sets.ids()
            first = np.unique(np.stack([doc, ids]), axis=1, return_index=True)[1] if measure.lines else np.arange(len(ids))
            values = [sets.values[sets.begin[i]:sets.begin[i] + sets.size[i]] for i in first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[first])), pa.array(ids[first]),
                 pa.array(sets.size[first]), pa.array([_sketch(x) for x in values], pa.binary()),
                 pa.array([x.tobytes() for x in values], pa.binary())],
                names=["doc_id", "item", "n", "sketch", "shingles"])

    holders = places.select("doc_id").distinct()
    sets = (docs.select("doc_id", "text").join(small(fixed(holders)), "doc_id", "left_semi")
            .mapInArrow(rows, "doc_id long, item long, n long, sketch binary, shingles binary")
            .join(small(places), ["doc_id", "item"], "left_semi").drop("doc_id"))
    sets = written(sets, "sets")
    least_apart, overlap = F.pandas_udf(_least_apart, "long"), F.pandas_udf(_overlap, "long")
    t = measure.percent
    likely = _attach(pairs, sets, "sketch").where((100 + t) * least_apart("x", "y") <= (100 - t) * F.col("size"))
    return fixed(_attach(fixed(likely.select("a", "b")), sets, "shingles")
                 .where((100 + t) * overlap("x", "y") >= t * F.col("size")).select("a", "b"))


def similar_groups(docs: DataFrame, measure: Measure) -> DataFrame:
    """Label the items of all texts with their groups of linked items.

    ``docs`` has ``doc_id`` (unique) and ``text``.  Returns ``doc_id``,
    ``line``, ``n`` and ``label`` for every item with words; items have the
    same label if links connect them or their sets are equal.
    """
    items, index = signatures(docs, measure)
    sizes = items.groupBy("item").agg(F.first("n").alias("n"))
    gathered = written(gather(index).join(sizes, "item"), "gatherings")

    links = verify(_nearest_centres(gathered, measure), docs, items, measure)
    groups = connected_components(links)

    largest = gathered.groupBy("centre").count().agg(F.max("count")).first()[0] or 0
    parities = items.groupBy("item").agg(*(F.first(x).alias(x) for x in measure.parities))
    for bits in _samples(largest, 6):
        pairs = _between_groups(gathered, small(groups), parities, measure, bits)
        if bits:
            pairs = pairs.groupBy(F.least("x", "y"), F.greatest("x", "y")).agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.*")
        pairs = _once(pairs)
        if pairs.isEmpty():
            continue
        links = links.unionByName(verify(pairs, docs, items, measure))
        groups = connected_components(links)
    return (items.join(small(groups), F.col("item") == F.col("node"), "left")
            .select("doc_id", "line", "n", F.coalesce("component", "item").alias("label")))


def _nearest_centres(gathered: DataFrame, measure: Measure) -> DataFrame:
    """Each item with the centre that shares most of its prefix.

    Beyond the prefixes, two sets share at most the rest of the longer one.
    Shingles that gathered around a smaller item are not counted, so this may
    miss a link; the comparison between groups finds it.
    """
    t = measure.percent
    centres = gathered.where("item = centre").select("centre", F.col("n").alias("m"))
    size, longer = F.col("n") + F.col("m"), F.greatest("n", "m")
    likely = ((100 * F.least("n", "m") >= t * longer)
              & ((100 + t) * (F.col("shared") + F.ceil(t * longer / 100) - 1) >= t * size))
    return _once(gathered.where("item <> centre").join(centres, "centre").where(likely)
                 .groupBy(F.col("item").alias("a")).agg(F.max_by("centre", F.struct("shared", "centre")).alias("b")))


def _samples(largest: int, step: int = 3) -> list[int]:
    """How many low bits of an item's id are zero in the samples of each round."""
    return [*range((largest // SAMPLE).bit_length(), 0, -step), 0]


def _between_groups(gathered: DataFrame, groups: DataFrame, parities: DataFrame, measure: Measure, bits: int) -> DataFrame:
    """Candidates ``a`` outside the main group of a gathering and ``b`` of its
    sample, from the groups ``x`` and ``y``."""
    known = (gathered.drop("shared").join(groups.withColumnRenamed("node", "item"), "item", "left")
             .withColumn("component", F.coalesce("component", "item")))
    main = (known.groupBy("centre", "component").count().groupBy("centre")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    sampled = F.col("item").bitwiseAND((1 << bits) - 1) == 0
    apart = known.join(main, "centre").where(sampled | (F.col("component") != F.col("main"))).join(parities, "item")
    return (apart.where("component <> main").alias("a")
            .join(apart.where(sampled).alias("b"), (F.col("a.centre") == F.col("b.centre"))
                  & (F.col("a.component") != F.col("b.component")) & _may_link(measure))
            .select(F.col("a.item").alias("a"), F.col("b.item").alias("b"), F.col("a.component").alias("x"),
                    F.col("b.component").alias("y"), _apart(measure).alias("apart")))


def later_items(docs: DataFrame, measure: Measure) -> DataFrame:
    """Find the items that link to an earlier item: ``doc_id`` and ``line``.

    Items are ordered by ``doc_id``, then line.  An item counts only if its
    similarity to some earlier one was verified; links of links do not count.

    One match settles an item.  So items are first compared with a small sample
    of each large gathering, then the open ones with more, and last with all:
    in a large group of copies, few items get that far.
    """
    items, index = signatures(docs, measure)
    sizes = items.groupBy("item").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"),
                                      F.first("n").alias("n"), *(F.first(x).alias(x) for x in measure.parities))
    gathered = written(gather(index).join(sizes.drop("copies"), "item"), "gatherings")
    largest = gathered.groupBy("centre").count().agg(F.max("count")).first()[0] or 0

    def candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return (later.alias("a").join(earlier.alias("b"), (F.col("a.centre") == F.col("b.centre"))
                                      & (F.col("b.first") < F.col("a.first")) & _may_link(measure))
                .select(F.col("a.item").alias("a"), F.col("b.item").alias("b"), _apart(measure).alias("apart")))

    found, still_open = None, gathered
    for bits in _samples(largest):
        sample = gathered.where(F.col("item").bitwiseAND((1 << bits) - 1) == 0)
        nearest = candidates(still_open, sample).groupBy("a").agg(F.min(F.struct("apart", "b")).getField("b").alias("b"))
        matched = verify(fixed(nearest), docs, items, measure).select(F.col("a").alias("item"))
        found = matched if found is None else found.unionByName(matched)
        still_open = gathered.join(small(found), "item", "left_anti")
    rest = fixed(candidates(still_open, gathered).select("a", "b").distinct())
    found = found.unionByName(verify(rest, docs, items, measure).select(F.col("a").alias("item")).distinct())

    repeats = (sizes.select("item", "first", "copies").join(small(found.withColumn("matched", F.lit(True))), "item", "left")
               .where("matched or copies > 1"))
    return (items.select("item", "doc_id", "line").join(repeats, "item")
            .where(F.col("matched").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line"))


def _once(pairs: DataFrame) -> DataFrame:
    return fixed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
