"""Byte-level BPE in matrices of pieces.

Texts are split into pieces, and each distinct piece of a slice is encoded once.
Pieces of similar length form a matrix with a row of byte tokens each.  In every
round each row merges its leftmost pair of lowest rank; rows without a pair
left leave the matrix.  Ranks of pairs come from a hash table of all pairs that
make up a token.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from encore.llm.tokens import mix, text_slices

#: How texts are split before merging; no token spans two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 20
#: Widths of the matrices.  Longer pieces, which are rare, merge one by one.
WIDTHS = (3, 5, 8, 12, 16, 24, 32, 64)
#: Most pieces that a task remembers (some 50 MB).
REMEMBERED = 300_000

NO_TOKEN = np.int32(2**31 - 1)  # neither a token nor a rank
_FREE = np.int64(-1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens with ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairTable:
    """Ranks of token pairs by open addressing, looked up for whole arrays."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        """``pairs`` holds two tokens and the rank of the token that they make."""
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        size = 1 << (2 * len(pairs) + 1).bit_length()
        self.keys, self.ranks = np.full(size, _FREE), np.full(size, NO_TOKEN)
        key = left << 32 | right
        slot, waiting = self._home(key), np.arange(len(key))
        while len(waiting):
            free = np.flatnonzero(self.keys[slot[waiting]] == _FREE)
            placed = free[np.unique(slot[waiting[free]], return_index=True)[1]]
            self.keys[slot[waiting[placed]]] = key[waiting[placed]]
            self.ranks[slot[waiting[placed]]] = rank[waiting[placed]]
            waiting = np.delete(waiting, placed)
            slot[waiting] = (slot[waiting] + 1) & (size - 1)

    @classmethod
    def of_ranks(cls, ranks: dict[bytes, int]) -> PairTable:
        """All pairs that make up a token."""
        return cls([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                    for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks])

    def _home(self, key: np.ndarray) -> np.ndarray:
        return (mix(key.view(np.uint64)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, which is the id of the merged token."""
        key = left.astype(np.int64).ravel() << 32 | right.ravel()
        slot = self._home(key)
        at = self.keys[slot]
        # Most pairs are found, or found missing, where they belong; only the others need a search.
        found = np.where(at == key, self.ranks[slot], NO_TOKEN)
        searching = np.flatnonzero((at != key) & (at != _FREE))
        slot[searching] = (slot[searching] + 1) & (len(self.keys) - 1)
        while len(searching):
            at = self.keys[slot[searching]]
            hit = at == key[searching]
            found[searching[hit]] = self.ranks[slot[searching[hit]]]
            searching = searching[~hit & (at != _FREE)]
            slot[searching] = (slot[searching] + 1) & (len(self.keys) - 1)
        return found.reshape(left.shape)


def merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge every row of a matrix of byte tokens; ``NO_TOKEN`` fills rows up."""
    result = np.full(ids.shape, NO_TOKEN)
    rows, rank = np.arange(len(ids)), pairs.find(ids[:, :-1], ids[:, 1:])
    while ids.shape[1] > 1:
        best = rank.argmin(axis=1)
        merged = rank[np.arange(len(rows)), best]
        going = merged != NO_TOKEN
        if not going.all():
            result[rows[~going], :ids.shape[1]] = ids[~going]
            rows, ids, rank, best, merged = rows[going], ids[going], rank[going], best[going], merged[going]
        if not len(rows):
            return result
        # Drop the second token of the merged pair and move up what follows.
        width, row = ids.shape[1] - 1, np.arange(len(rows))
        from_column = np.arange(width) + (np.arange(width) > best[:, None])
        ids = np.take_along_axis(ids, from_column, 1)
        ids[row, best] = merged
        rank = np.take_along_axis(rank, from_column[:, :-1], 1)
        before, after = np.flatnonzero(best > 0), np.flatnonzero(best < width - 1)
        rank[before, best[before] - 1] = pairs.find(ids[before, best[before] - 1], merged[before])
        rank[after, best[after]] = pairs.find(merged[after], ids[after, best[after] + 1])
    result[rows, :1] = ids
    return result


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge one piece with a queue of its pairs, lowest rank and leftmost first."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size))     # of the token that starts here
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue                                                  # one of the two was merged meanwhile
        end[start], end[middle], before[stop] = stop, 0, start
        for a, b in ((before[start], stop), (start, end[stop] if stop < size else 0)):
            if a >= 0 and b and piece[a:b] in ranks:
                heapq.heappush(queue, (ranks[piece[a:b]], a, b))
    return [ranks[piece[a:b]] for a, b in enumerate(end) if b]


class PieceEncoder:
    """Ids of pieces, each encoded when it is first met."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairTable):
        self.ranks, self.pairs = ranks, pairs
        self.single = np.array([ranks[bytes([x])] for x in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(((x.encode(), x) for x in pieces.difference(self.known)), key=lambda x: len(x[0]))
        for data, piece in new:
            if data in self.ranks:          # a piece that is a token needs no merges
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
        new = [x for x in new if x[1] not in self.known]
        sizes, begin = np.array([len(x) for x, _ in new], np.int64), 0
        for width in WIDTHS:
            stop = int(np.searchsorted(sizes, width, "right"))
            if stop > begin:
                self._merge(new[begin:stop], sizes[begin:stop], width)
            begin = stop
        for data, piece in new[begin:]:
            self.known[piece] = np.array(merge_long(data, self.ranks), "<i4").tobytes()

    def _merge(self, new: list[tuple[bytes, str]], sizes: np.ndarray, width: int) -> None:
        ids = np.full((len(new), width), NO_TOKEN)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(x for x, _ in new), np.uint8)]
        merged = merge_rows(ids, self.pairs)
        ends = 4 * np.cumsum((merged != NO_TOKEN).sum(axis=1))
        data = merged[merged != NO_TOKEN].astype("<i4").tobytes()
        self.known.update((piece, data[a:b]) for (_, piece), a, b in zip(new, np.r_[0, ends[:-1]].tolist(), ends.tolist(),
                                                                          strict=True))


def encode_bytes(docs: DataFrame, ranks_path: str, split: str = SPLIT) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids`` (ARRAY<INT>).

    Each match of ``split`` is encoded on its own, and text is never read as a
    special token.  NULL and empty texts have no ids.  The file at
    ``ranks_path`` is read once, where the job is started, and must hold all
    single bytes.  Other columns are ignored, and repeated rows stay.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PairTable.of_ranks(ranks)))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, encoder = regex.compile(split).findall, PieceEncoder(*shared.value)
        for batch, raw, offsets in text_slices(batches, size=SLICE_BYTES):
            data = raw.tobytes()
            texts = [pieces_of(data[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            encoder.learn(set().union(*texts))
            ids = [b"".join(map(encoder.known.__getitem__, x)) for x in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), "<i4"))],
                names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; NULL ids stay NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        vocabulary = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            # The tokens of all rows, end to end, are already the decoded bytes.
            _, where, data = vocabulary.take(ids.values).buffers()
            ends = np.frombuffer(where, np.int64)[ids.offsets.to_numpy()]
            decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), data])
            decoded = pa.compute.if_else(ids.is_valid(), decoded, None).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids array<int>, decoded binary")
