"""Vectorised words, shingles and set signatures of whole texts.

All functions work on the raw UTF-8 bytes of an Arrow text column, a slice of
rows at a time, so memory depends on the slice (about 256 KB of text, or
one document if that is longer) and never on the table.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  Words, shingles and sets are
identified by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Any odd multiplier has an inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for slices of usual size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def release_memory() -> None:
    """Return freed memory to the system, as Python workers stay for later tasks
    beside an executor that needs it.  Not all C libraries can do so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


#: Costly objects that a worker keeps for its next task, until one reads texts without them.
KEPT: dict[str, object] = {}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, keep: bool = False
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``size`` bytes of text.

    Yields the rows, their text bytes end to end, and the ``rows + 1`` offsets
    at which each text starts.  NULL counts as empty.  Memory is released after
    the last batch, and that of ``KEPT`` objects too unless ``keep`` is set.
    """
    if not keep:
        KEPT.clear()
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(text):
            continue
        _, where, data = text.buffers()
        offsets = np.frombuffer(where, np.int64)[text.offset:text.offset + len(text) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(text):
            end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), len(text))
            yield (batch.slice(begin, end - begin), raw[offsets[begin]:offsets[end]],
                   offsets[begin:end + 1] - offsets[begin])
            begin = end
        del batch, text, data, raw, where, offsets
    release_memory()


def word_spans(raw: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross texts.

    ``space`` tells for each of the 256 bytes whether it parts words.
    """
    solid = ~space[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = ~solid
    first = solid & (gap[:-2] | edge[:-1])
    last = solid & (gap[2:] | edge[1:])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def lowered(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[raw]


def window_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rolling hashes of short windows, equal for equal bytes wherever they stand.

    They cost the same for any number of overlapping windows.  From 1,024 bytes
    on, there are texts that agree in such a hash but not in their bytes; use
    ``span_hashes`` for spans of any length.
    """
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[raw] * powers(_STEP, len(raw)), out=total[1:])
    return mix((total[end] - total[begin]) * powers(_STEP_INVERSE, len(raw) + 1)[begin])


def _eights(raw: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on as an integer; zeros follow the end."""
    return np.ndarray(len(raw) + 1, "<u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,))


#: Masks for the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _later_blocks(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the 8-byte blocks of spans after their first: the span, and the block's number."""
    count = np.maximum(end - begin - 1, 0) >> 3
    span = np.repeat(np.arange(len(begin)), count)
    return span, np.arange(len(span)) - (np.cumsum(count) - count)[span] + 1


def span_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte span of any length, equal for equal bytes."""
    eights, step = _eights(raw), np.uint64(_STEP)
    found = mix((eights[begin] & _FIRST_BYTES[np.minimum(end - begin, 8)]) + (end - begin).astype(np.uint64) * step)
    span, number = _later_blocks(begin, end)
    if len(span):
        at = begin[span] + 8 * number
        block = eights[at] & _FIRST_BYTES[np.minimum(end[span] - at, 8)]
        total = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(mix(block ^ mix(number.astype(np.uint64) * step)), out=total[1:])
        edges = np.searchsorted(span, np.arange(len(begin) + 1))
        found += total[edges[1:]] - total[edges[:-1]]
    return found


def equal_spans(raw: np.ndarray, begin: np.ndarray, end: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each span has the bytes of the span numbered ``other``."""
    eights, size = _eights(raw), end - begin
    same = size == size[other]
    same &= ((eights[begin] ^ eights[begin[other]]) & _FIRST_BYTES[np.minimum(size, 8)]) == 0
    span, number = _later_blocks(begin, end)
    inside = same[span]
    span, number = span[inside], number[inside]
    apart = eights[begin[span] + 8 * number] ^ eights[begin[other[span]] + 8 * number]
    same[span[(apart & _FIRST_BYTES[np.minimum(size[span] - 8 * number, 8)]) != 0]] = False
    return same


def distinct_spans(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number spans by their bytes: the number of each, and the first span of each number.

    Hashes only group the spans; the bytes decide.
    """
    hashes = span_hashes(raw, begin, end)
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order
    if equal_spans(raw, begin, end, first[number]).all():
        return number, first
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(raw[a:b].tobytes(), len(numbers)) for a, b in zip(begin, end, strict=True)])
    return number, np.unique(number, return_index=True)[1]


def lower_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, A-Z lower-cased."""
    begin, end = word_spans(raw, offsets)
    return begin, span_hashes(_LOWER[raw], begin, end)


def line_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every line (texts split at line feeds); empty texts have none."""
    begins = np.union1d(offsets[:-1], np.flatnonzero(raw == 10) + 1)
    return begins[begins < len(raw)]


def shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their owners, repeats included.

    ``owner`` numbers the text or line of each word and never decreases.  An
    owner with fewer words has its whole sequence as one shingle.
    """
    if not len(words):
        return words, owner
    scale = powers(0xD1342543DE82EF95, size + 1)
    begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    length = np.diff(np.r_[begin, len(words)])
    n = max(len(words) - size + 1, 0)
    full = np.flatnonzero(owner[:n] == owner[size - 1:size - 1 + n])
    value = np.zeros(len(full), np.uint64)
    for k in range(size):
        value += words[full + k] * scale[k]
    short, count = begin[length < size], length[length < size]
    rest = count.astype(np.uint64) * scale[size]
    for k in range(size - 1):
        inside = count > k
        rest[inside] += words[short[inside] + k] * scale[k]
    return mix(np.r_[value, rest]), np.r_[owner[full], owner[short]]


def in_owner_order(order: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Bring positions into the order of their owners; those of one owner keep theirs.

    Small numbers are sorted without comparisons.
    """
    found = owners[order]
    if len(found) and found.max() < 1 << 16:
        found = found.astype(np.uint16)
    return order[np.argsort(found, kind="stable")]


class Sets:
    """Distinct shingles of several owners, ordered by owner and value."""

    def __init__(self, values: np.ndarray, owners: np.ndarray):
        order = in_owner_order(np.argsort(values), owners)
        values, owners = values[order], owners[order]
        if len(values):
            new = np.r_[True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])]
            values, owners = values[new], owners[new]
        self.values, self.owners = values, owners
        self.begin = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(values) else np.zeros(0, np.int64)
        self.size = np.diff(np.r_[self.begin, len(values)]).astype(np.int64)
        #: The owner of each set.
        self.owner = owners[self.begin]

    def ids(self) -> np.ndarray:
        """A 64-bit id of each set's content, the same for equal sets."""
        if not len(self.begin):
            return np.zeros(0, np.int64)
        return mix(np.add.reduceat(mix(self.values + np.uint64(_STEP)), self.begin)).view(np.int64)

    def parities(self, bits: int) -> np.ndarray:
        """``bits`` parity bits of each set, as rows of 64-bit integers.

        A shingle flips one bit, so the number of bits in which two sets
        differ never exceeds the number of shingles that only one of them has.
        """
        which = np.repeat(np.arange(len(self.begin)), self.size) * bits
        cell = (self.values >> np.uint64(40)).astype(np.int64) % bits
        odd = np.bincount(which + cell, minlength=len(self.begin) * bits).astype(np.uint8) & 1
        return np.packbits(odd).view(np.int64).reshape(len(self.begin), bits // 64)

    def rare_first(self, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
        """The prefix of each set in rare-first order: values, set numbers,
        positions and table counts (never below the value's own count).

        Two sets whose similarity reaches ``percent`` share a value in their
        prefixes.  Equal frequencies are ordered by value, so the order is the
        same for all sets.
        """
        number = np.repeat(np.arange(len(self.begin)), self.size)
        heavy = frequency[(self.values & np.uint64(len(frequency) - 1)).astype(np.int64)]
        order = in_owner_order(in_owner_order(np.arange(len(heavy)), heavy), number)
        position = np.arange(len(order)) - np.repeat(self.begin, self.size)
        keep = position < np.repeat(self.size + 1 - -(-percent * self.size // 100), self.size)
        return self.values[order][keep].view(np.int64), number[keep], position[keep], heavy[order][keep]
