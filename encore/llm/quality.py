"""Text statistics and quality rules based on compression."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import line_starts, shingles, span_hashes, text_slices, word_spans

#: What is known of prose before a table is looked at: binary logarithm of the
#: length in bytes, usual ratio of raw to compressed bytes, and how far a text's
#: ratio may lie from it.
PROSE = ((8, 1.55, 0.45), (9, 1.7, 0.4), (10, 1.9, 0.35), (11, 2.05, 0.25), (12, 2.15, 0.25), (13, 2.25, 0.3), (14, 2.35, 0.4),
         (16, 2.45, 0.6), (20, 2.6, 1.0))
#: How many texts of each length class that knowledge counts for.
PRIOR_TEXTS = 20
#: How many usual deviations a ratio may lie from the usual one.
DEVIATIONS = 4.0
CHUNK_BYTES = 4096
#: Greatest share of chunks that may lie outside the band of their length.
ODD_CHUNKS = 0.25
LEVEL = 3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice in their owner, and which are not the first."""
    order = np.lexsort((values, owners))
    same = (values[order][1:] == values[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    twice, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def text_statistics(raw: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of every text of a slice; see ``judge_quality``."""
    begin, end = word_spans(raw, offsets)
    owner = np.searchsorted(offsets, begin, "right") - 1
    texts = len(offsets) - 1
    solid = np.zeros(len(raw) + 1, np.int64)
    solid[begin] += 1
    np.subtract.at(solid, end, 1)
    inside = np.cumsum(solid[:-1]) > 0

    lines = line_starts(raw, offsets)
    line_end = np.r_[lines[1:], len(raw)]
    line_end = line_end - (raw[line_end - 1] == 10) if len(lines) else line_end[:0]
    wordy = np.zeros(len(lines), bool)
    wordy[np.searchsorted(lines, begin, "right") - 1] = True
    lines, line_end = lines[wordy], line_end[wordy]
    line_owner = np.searchsorted(offsets, lines, "right") - 1
    _, later = _repeated(span_hashes(raw, lines, line_end), line_owner)

    covered = np.zeros(len(begin), bool)
    long_enough = np.bincount(owner, minlength=texts)[owner] >= 3
    at = np.flatnonzero(long_enough)
    values, owners = shingles(span_hashes(raw, begin, end)[at], owner[at], 3)
    windows = np.flatnonzero(owner[at][:-2] == owner[at][2:]) if len(at) else at
    hit = at[windows[_repeated(values, owners)[0]]]
    for k in range(3):
        covered[hit + k] = True
    return {"n_words": np.bincount(owner, minlength=texts),
            "word_chars": _per_text(inside & ((raw & 0xC0) != 0x80), offsets),
            "n_symbols": _per_text(_SYMBOL[raw], offsets),
            "n_dup_lines": np.bincount(line_owner[later], minlength=texts),
            "n_repeat_words": np.bincount(owner[covered], minlength=texts)}


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


@dataclass(frozen=True)
class RatioLimits:
    """Least and greatest compression ratio by length, as lines between knots.

    ``at`` holds the binary logarithms of lengths in bytes.
    """

    at: tuple[float, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]

    def outside(self, size: int, ratio: float) -> bool:
        x = math.log2(size)
        return not np.interp(x, self.at, self.low) <= ratio <= np.interp(x, self.at, self.high)


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    total = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(total, total[-1] / 2)])


def fit_limits(size: np.ndarray, ratio: np.ndarray, counts: np.ndarray) -> RatioLimits:
    """Limits around the usual ratio of each length, from counted texts.

    ``size`` is the binary logarithm of the length.  Each class of half an
    octave gives a median; lines through the medians are the usual ratio, and
    the median distance from them, over a class and its neighbours, its
    deviation.  Medians ignore the odd texts that the limits are to find.

    ``PRIOR_TEXTS`` of usual prose join every class.  They decide in a small
    table and for rare lengths, and weigh nothing where there are many texts.
    """
    classes = np.arange(2 * PROSE[0][0], 2 * PROSE[-1][0] + 1)
    middle, (known, usual, width) = (classes + 0.5) / 2, np.array(PROSE).T
    apart = np.linspace(-1, 1, PRIOR_TEXTS) / (DEVIATIONS * 1.4826 / 2)
    prior = np.interp(middle, known, usual)[:, None] + np.interp(middle, known, width)[:, None] * apart
    size = np.r_[size, np.repeat(middle, PRIOR_TEXTS)]
    ratio, counts = np.r_[ratio, prior.ravel()], np.r_[counts, np.ones(prior.size)]

    own = np.clip(np.floor(2 * size).astype(int), classes[0], classes[-1])
    at = np.array([np.average(size[own == c], weights=counts[own == c]) for c in classes])
    usual = np.array([_median(ratio[own == c], counts[own == c]) for c in classes])
    apart = np.abs(ratio - np.interp(size, at, usual))
    spread = np.array([_median(apart[near], counts[near]) for near in (abs(own - c) <= 1 for c in classes)])
    spread *= DEVIATIONS * 1.4826
    return RatioLimits(tuple(at.tolist()), tuple((usual - spread).tolist()), tuple((usual + spread).tolist()))


def _chunks(text: bytes) -> list[bytes]:
    """Parts of ``CHUNK_BYTES``; a last one of less than half joins the one before."""
    cuts = list(range(0, len(text), CHUNK_BYTES))
    if len(cuts) > 1 and len(text) - cuts[-1] < CHUNK_BYTES // 2:
        cuts.pop()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def ratio_limits(docs: DataFrame) -> RatioLimits:
    """Measure which compression ratios are usual for the texts of a table.

    Whole texts and their chunks count if the text passes the base rules, and
    copies count once, so that a text found many times does not pass for the
    usual one.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for _, raw, offsets in text_slices(batches):
            data = raw.tobytes()
            failed = _base_failed(text_statistics(raw, offsets))
            texts = [data[a:b] for a, b, out in zip(offsets[:-1], offsets[1:], failed, strict=True) if not out]
            parts = texts + [y for x in texts if len(z := _chunks(x)) > 1 for y in z]
            yield pa.RecordBatch.from_pydict({"size": pa.array([len(x) for x in parts], pa.int64()),
                                              "packed": pa.array([len(compressor.compress(x)) for x in parts], pa.int64()),
                                              "sum": pa.array([zlib.crc32(x) for x in parts], pa.int64())})

    # A few thousand cells: 1/16 octave of length by 1/200 of ratio.
    cells = (docs.select("text").mapInArrow(rows, "size long, packed long, sum long").distinct()
             .groupBy(F.round(16 * F.log2("size")).alias("size"), F.round(200 * F.col("size") / F.col("packed")).alias("ratio"))
             .count().collect())
    size, ratio, counts = np.array(cells, float).reshape(-1, 3).T
    return fit_limits(size / 16, ratio / 200, counts)


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor, limits: RatioLimits) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of odd chunks, and whether both fit.

    Empty text has ratio 0 and fits.
    """
    if not text:
        return 0.0, 0.0, True
    ratio = len(text) / len(compressor.compress(text))
    outside, parts = limits.outside(len(text), ratio), _chunks(text)
    odd = float(outside) if len(parts) == 1 else sum(
        limits.outside(len(x), len(x) / len(compressor.compress(x))) for x in parts) / len(parts)
    return ratio, odd, not outside and odd <= ODD_CHUNKS


def _judge(raw: np.ndarray, offsets: np.ndarray, compressor: zstandard.ZstdCompressor, limits: RatioLimits) -> dict[str, np.ndarray]:
    counts = text_statistics(raw, offsets)
    failed = _base_failed(counts)
    data = raw.tobytes()
    ratio, odd, fits = zip(*(compression_verdict(data[a:b], compressor, limits)
                             for a, b in zip(offsets[:-1], offsets[1:], strict=True)), strict=True)
    return counts | {"base_failed": failed, "ratio": np.array(ratio), "odd_chunks": np.array(odd), "kept": ~failed & np.array(fits)}


def judge_quality(docs: DataFrame, limits: RatioLimits | None = None) -> DataFrame:
    """Count basic text statistics and judge every document.

    Returns per row of ``docs`` (``doc_id``, ``text``; others are ignored):
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line of the text),
    ``n_repeat_words`` (words in three-word windows that the text holds twice
    or more), ``base_failed`` (under 50 words, or more than half of the words
    repeat), ``ratio``, ``odd_chunks`` and ``kept``.  A document is kept if it
    passes the base rules, its compression ratio lies within the limits for its
    length, and so do the ratios of at least three quarters of its chunks.
    Repetition compresses better than usual text, noise worse.  NULL counts as
    empty text and fails.

    ``limits`` are measured on ``docs`` itself unless given, such as those of a
    large table for a small addition to it.
    """
    limits = limits or ratio_limits(docs)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch, raw, offsets in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **_judge(raw, offsets, compressor, limits)})

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, ratio double, odd_chunks double, kept boolean")


def keep_good_documents(docs: DataFrame, limits: RatioLimits | None = None) -> DataFrame:
    """Drop the documents that ``judge_quality`` rejects; columns stay.

    The text itself travels through the check, so no join is needed.
    """
    columns, limits = docs.columns, limits or ratio_limits(docs)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for batch, raw, offsets in text_slices(batches):
            yield batch.filter(pa.array(_judge(raw, offsets, compressor, limits)["kept"]))

    return docs.mapInArrow(rows, docs.schema).select(columns)
