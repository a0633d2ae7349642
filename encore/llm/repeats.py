"""Removal of long passages that occur earlier in the corpus.

Texts are UTF-8 bytes.  A byte goes if a string of ``length`` bytes that covers
it also starts earlier: in a document with a smaller id, or further up in the
same one.

No machine sorts all suffixes.  Every window of ``length`` bytes has a *seed*,
the least hash of the short byte strings in it.  Equal windows have equal
seeds, and neighbouring windows mostly share theirs, so a text is a chain of
short *runs*, each a string with one seed:

1. Runs are dealt by seed.  Of equal runs, all but the first go whole.
2. Different runs with one seed are edges of repeats.  Their texts are dealt by
   seed again, and a suffix array with common prefix lengths is built over
   them.  A stack scan finds the maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.shared import BROADCAST_ROWS, small, written
from encore.llm.tokens import text_slices, window_hashes

SEED_BYTES = 20
#: Most windows in a run, so that runs of periodic text stay short.
RUN_WINDOWS = 128
#: Most runs of one seed that are sorted together; more are sorted in pairs of blocks.
BLOCK_RUNS = 4096


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def runs_of(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Seed, content hash, text number, start and windows of each run of a
    slice, and whether its seed occurs in it twice, as in periodic text."""
    nothing = (np.zeros(0, np.int64),) * 5 + (np.zeros(0, bool),)
    if len(raw) < length:
        return nothing
    at = np.arange(len(raw) - SEED_BYTES + 1)
    grams = window_hashes(raw, at, at + SEED_BYTES)
    seed = _sliding_min(grams, length - SEED_BYTES + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(seed)]
    where = np.flatnonzero(np.arange(len(seed)) + length <= offsets[text + 1])
    if not len(where):
        return nothing
    seed, text = seed[where], text[where]
    new = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])])
    since = np.arange(len(where)) - np.repeat(new, np.diff(np.r_[new, len(where)]))
    new = np.flatnonzero(since % RUN_WINDOWS == 0)
    windows = np.diff(np.r_[new, len(where)])
    begin = where[new]
    content = window_hashes(raw, begin, begin + windows + length - 1)
    covered = windows + length - SEED_BYTES
    first = np.cumsum(covered) - covered
    inside = np.arange(covered.sum()) + np.repeat(begin - first, covered)
    twice = np.add.reduceat(grams[inside] == np.repeat(seed[new], covered), first, dtype=np.int64) > 1
    return seed[new].view(np.int64), content.view(np.int64), text[new], begin - offsets[text[new]], windows, twice


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches):
            seed, content, text, begin, windows, twice = runs_of(raw, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(content), batch.column("doc_id").take(pa.array(text)), pa.array(begin),
                 pa.array(windows.astype(np.int32)), pa.array(twice)],
                names=["seed", "content", "doc_id", "begin", "windows", "twice"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "seed long, content long, doc_id long, begin long, windows int, twice boolean")


def _compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted runs into later copies and first runs that need sorting:
    those of seeds with several, and those that may repeat within themselves.

    The last first run is carried over to the next batch, with whether it has
    been given out.
    """
    held, given = None, False
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        seed, content = (batch.column(x).to_numpy() for x in ("seed", "content"))
        same_seed = np.r_[False, seed[1:] == seed[:-1]]
        copy = same_seed & np.r_[False, content[1:] == content[:-1]]
        first = np.flatnonzero(~copy)
        alike = seed[first][1:] == seed[first][:-1]
        edge = np.zeros(len(seed), bool)
        edge[first[1:][alike]] = edge[first[:-1][alike]] = True
        edge[first] |= batch.column("twice").to_numpy(zero_copy_only=False)[first]
        last = first[-1]
        give = copy | edge
        if given:
            give[0] = False
        given = bool(edge[last]) or (given and last == 0)
        held = batch.slice(last, 1)
        yield batch.append_column("copy", pa.array(copy)).filter(pa.array(give)).drop_columns(["content", "twice"])


def _ranks(text: np.ndarray) -> dict[int, np.ndarray]:
    """Dense ranks of the 8, 16, ... 256 bytes from every position on."""

    def dense(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        ranks = np.empty(len(key), np.uint64)
        ranks[order] = np.cumsum(np.r_[1, key[order][1:] != key[order][:-1]])
        return ranks

    key = np.zeros(len(text), np.uint64)
    padded = np.r_[text, np.zeros(8, np.uint8)]
    for j in range(8):
        key = key << np.uint64(8) | padded[j:j + len(text)]
    ranks = {8: dense(key)}
    for size in (8, 16, 32, 64, 128):
        after = np.r_[ranks[size][size:], np.zeros(min(size, len(text)), np.uint64)]
        ranks[2 * size] = dense(ranks[size] << np.uint64(32) | after)
    return ranks


def _intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Stack scan of common prefix lengths: (length, first, last) of every
    interval of the prefix tree with a length of at least ``least``."""
    stack: list[tuple[int, int]] = []
    for i, now in enumerate([*common, 0]):
        left = i
        while stack and stack[-1][0] > now:
            size, left = stack.pop()
            yield size, left, i
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, left))


def repeated_spans(strings: list[bytes], order: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Parts of strings that occur earlier, with ``order`` the place of each
    string's first byte in the corpus.  Strings have at most 255 bytes.

    Returns string number, start and end.  Only repeats that can't be extended
    to the left in all their occurrences are followed; they hold the others.
    """
    text = np.frombuffer(b"".join(x + b"\xff" + i.to_bytes(4, "big") for i, x in enumerate(strings)), np.uint8)
    sizes = np.array([len(x) for x in strings])
    begins = np.cumsum(sizes + 5) - sizes - 5
    owner = np.repeat(np.arange(len(strings)), sizes + 5)
    rest = (begins + sizes)[owner] - np.arange(len(text))
    ranks = _ranks(text)
    suffixes = np.flatnonzero(rest >= length)
    suffixes = suffixes[np.argsort(ranks[256][suffixes])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    top = len(text) - 1
    for size in (128, 64, 32, 16, 8):
        common += size * (ranks[size][np.minimum(a + common, top)] == ranks[size][np.minimum(b + common, top)])
    open_ends = np.ones(len(a), bool)
    for _ in range(7):
        open_ends &= text[np.minimum(a + common, top)] == text[np.minimum(b + common, top)]
        common += open_ends
    common = np.minimum(common, np.minimum(rest[a], rest[b]))

    # Left extensions differ between neighbours, or a string starts here.
    before = np.where(suffixes == begins[owner[suffixes]], -1 - suffixes, text[suffixes - 1].astype(np.int64))
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    linked = np.r_[False, common >= length, False]
    low, high = np.flatnonzero(~linked[:-1] & linked[1:]), np.flatnonzero(linked[:-1] & ~linked[1:])
    various = changes[high] > changes[low]
    found = [(size, x + i, x + j) for x, y in zip(low[various].tolist(), high[various].tolist(), strict=True)
             for size, i, j in _intervals(common[x:y].tolist(), length) if changes[x + j] > changes[x + i]]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    size, low, high = np.array(found).T
    count = high - low + 1
    start = np.cumsum(count) - count
    member = suffixes[np.arange(count.sum()) + np.repeat(low - start, count)]
    place = order[owner[member]] + member - begins[owner[member]]
    later = place > np.repeat(np.minimum.reduceat(place, start), count)
    reach = np.zeros(len(text), np.int64)
    np.maximum.at(reach, member[later], np.repeat(size, count)[later])
    begin = np.flatnonzero(reach)
    end = np.maximum.accumulate(begin + reach[begin])
    new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]][:len(begin)])
    end = end[np.r_[new[1:] - 1, len(begin) - 1]] if len(begin) else end
    return owner[begin[new]], begin[new] - begins[owner[begin[new]]], end - begins[owner[begin[new]]]


def _sort_edges(length: int):
    """Find repeats among the runs of each unit; rows come sorted by unit."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        doc, begin = rows.column("doc_id").to_numpy(), rows.column("begin").to_numpy()
        order = (np.unique(doc, return_inverse=True)[1].astype(np.int64) << 40) + begin
        which, low, high = repeated_spans(rows.column("run").to_pylist(), order, length)
        return pa.RecordBatch.from_pydict({"doc_id": doc[which], "begin": begin[which] + low, "end": begin[which] + high})

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            unit = batch.column("unit").to_numpy()
            cut = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if len(unit) and (cut or (held and held[-1].column("unit")[0].as_py() != unit[0])):
                ready = [*held, batch.slice(0, cut)]
                yield spans(pa.Table.from_batches(ready))
                held, batch = [], batch.slice(cut)
            if len(batch):
                held.append(batch)
        if held:
            yield spans(pa.Table.from_batches(held))

    return walk


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that start earlier.

    Returns ``doc_id``, ``begins`` and ``ends`` of the merged spans (byte
    offsets, in order) of every document that has any.  ``doc_id`` must be
    unique; NULL and short texts have no spans.  ``length`` may be 21 to 128.
    """
    runs = (_runs(docs, length).repartition("seed").sortWithinPartitions("seed", "content", "doc_id", "begin")
            .mapInArrow(_compare_runs, "seed long, doc_id long, begin long, windows int, copy boolean"))
    runs = written(runs, "runs")
    copies = runs.where("copy").select("doc_id", "begin", (F.col("begin") + F.col("windows") + (length - 1)).alias("end"))
    edges = runs.where("not copy")

    def cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches):
            data, edge = raw.tobytes(), batch.column("edges")
            values = edge.flatten()
            row = np.repeat(np.arange(len(batch)), edge.value_lengths().to_numpy())
            begin, windows = (values.field(x).to_numpy() for x in ("begin", "windows"))
            at = offsets[row] + begin
            yield pa.RecordBatch.from_arrays(
                [values.field("seed"), batch.column("doc_id").take(pa.array(row)), pa.array(begin),
                 pa.array([data[x:y] for x, y in zip(at.tolist(), (at + windows + length - 1).tolist(), strict=True)], pa.binary())],
                names=["seed", "doc_id", "begin", "run"])

    by_doc = edges.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "begin", "windows")).alias("edges"))
    strings = (docs.select("doc_id", "text").join(by_doc, "doc_id")
               .mapInArrow(cut_out, "seed long, doc_id long, begin long, run binary"))
    crowds = small(written(edges.groupBy("seed").count().where(F.col("count") > BLOCK_RUNS)
                           .select("seed", F.ceil(F.col("count") / BLOCK_RUNS).alias("blocks")), "crowded-seeds"))
    own = F.pmod(F.xxhash64("doc_id", "begin"), F.col("blocks"))
    pairs = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != own),
                        lambda x: F.xxhash64("seed", F.least(x, own), F.greatest(x, own)))
    units = F.when(F.col("blocks").isNull(), F.array("seed")).otherwise(pairs)
    repeats = (strings.join(crowds, "seed", "left").select(F.explode(units).alias("unit"), "doc_id", "begin", "run")
               .repartition("unit").sortWithinPartitions("unit")
               .mapInArrow(_sort_edges(length), "doc_id long, begin long, end long"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for spans in batch.column("spans"):
                begin, end = (spans.values.field(x).to_numpy() for x in ("begin", "end"))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
                begins.append(begin[new])
                ends.append(end[np.r_[new[1:] - 1, len(end) - 1]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(begins, pa.list_(pa.int64())),
                                              pa.array(ends, pa.list_(pa.int64()))], names=["doc_id", "begins", "ends"])

    spans = copies.unionByName(repeats).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return written(spans.mapInArrow(merge, "doc_id long, begins array<long>, ends array<long>"), "repeated-passages")


ADDED = ["n_bytes", "n_removed", "n_spans", "kept"]


def drop_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut repeated passages out of all texts.

    Adds to all rows and columns of ``docs`` (replacing columns of these
    names): ``n_bytes`` of the text (0 for NULL), ``n_removed``, ``n_spans``
    and ``kept``, the remaining bytes end to end.  A span may start or end
    within a character, so ``kept`` is BINARY; see ``whole_characters``.
    """
    found = repeated_passages(docs, length).withColumnsRenamed({"begins": "__begins", "ends": "__ends"})
    few = (found.agg(F.sum(F.size("__begins"))).first()[0] or 0) <= BROADCAST_ROWS
    docs = docs.drop(*ADDED)
    names = docs.columns

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in text_slices(batches):
            gone = np.zeros(len(raw) + 1, np.int64)
            spans = np.zeros(len(batch), np.int64)
            for i, (begin, end) in enumerate(zip(batch.column("__begins"), batch.column("__ends"), strict=True)):
                if begin.is_valid:
                    spans[i] = len(begin)
                    np.add.at(gone, offsets[i] + begin.values.to_numpy(), 1)
                    np.add.at(gone, offsets[i] + end.values.to_numpy(), -1)
            stays = np.cumsum(gone[:-1]) == 0
            kept = np.r_[0, np.cumsum(stays)][offsets]
            data, size = raw[stays].tobytes(), np.diff(offsets)
            parts = pa.array([data[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)], pa.binary())
            columns = [batch.column(x) for x in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size), pa.array(size - np.diff(kept)), pa.array(spans), parts],
                                             names=[*names, *ADDED])

    schema = T.StructType([*docs.schema, *(T.StructField(x, T.LongType()) for x in ADDED[:3]), T.StructField("kept", T.BinaryType())])
    return docs.join(F.broadcast(found) if few else found, "doc_id", "left").mapInArrow(rows, schema)


def whole_characters(data: pd.Series) -> pd.Series:
    """Bytes as text, without the parts of characters that a cut left over."""
    return data.map(lambda x: x.decode("utf-8", "ignore"))
