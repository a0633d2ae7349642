"""Packing of tokenised examples into training sequences.

An example takes a vector of room: tokens, one segment, and tokens that bear
loss.  An open sequence takes the example whose vector has the greatest dot
product with the room that is left.  When nothing fits whole, an example is cut
to fill the sequence, and its rest goes back to the pool.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from encore.llm.bpe import SLICE_BYTES, ChunkEncoder, shared_definition
from encore.llm.tokens import release_memory, text_slices


@dataclass(frozen=True)
class Limits:
    """Room of a sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


#: Examples to choose from; a task packs what exceeds it and keeps the rest.
POOL = 2048


class Packer:
    """Packs examples, given as (document, ids, prompt tokens), one by one."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.size = np.zeros((0, 3), np.int64)          # tokens, 1, loss tokens of each pooled piece
        self.pool: list[tuple] = []                     # document, its ids, prompt tokens, start, end
        self.waiting: list[tuple] = []

    def add(self, document, ids: np.ndarray, prompt: int = 0) -> Iterator[tuple]:
        """Take an example; yields the pieces that could be placed by now."""
        self.waiting.append((document, ids, prompt, 0, len(ids)))
        if len(self.waiting) >= POOL:
            yield from self.place(keep=POOL)

    def _pieces(self, example: tuple) -> np.ndarray:
        _, _, prompt, start, end = example
        return np.array([end - start, 1, end - max(start, min(prompt, end))], np.int64)

    def place(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until at most ``keep`` examples are left."""
        self.pool += self.waiting
        if self.waiting:
            self.size = np.concatenate([self.size, np.stack([self._pieces(x) for x in self.waiting])])
        self.waiting = []
        live = np.ones(len(self.pool), bool)
        left, open_room, offset = len(self.pool), self.room.copy(), 0
        scaled = self.size / self.room.astype(float) ** 2
        # Columns of their own are compared much faster than rows of three.
        tokens, loss = self.size[:, 0].copy(), self.size[:, 2].copy()
        while left and (left > keep or offset):
            fits = live & (tokens <= open_room[0]) & (loss <= open_room[2]) if open_room[1] else live[:0]
            score = np.where(fits, scaled @ open_room, -1.0) if fits.any() else None
            if score is not None:
                best = int(score.argmax())
                document, ids, prompt, start, end = self.pool[best]
                cut = end
                live[best] = False
                left -= 1
            else:
                best = int(np.where(live, self.size[:, 0], -1).argmax())
                document, ids, prompt, start, end = self.pool[best]
                # As many tokens as fit, of which those from the prompt's end on bear loss.
                cut = min(end, start + open_room[0], max(start, prompt) + open_room[2]) if open_room[1] else start
                if cut > start:
                    self.pool[best] = (document, ids, prompt, cut, end)
                    self.size[best] = self._pieces(self.pool[best])
                    scaled[best] = self.size[best] / self.room.astype(float) ** 2
                    tokens[best], _, loss[best] = self.size[best]
            if cut > start:
                yield document, start, ids[start:cut], len(ids), self.sequence, offset
                open_room = open_room - self._pieces((None, None, prompt, start, cut))
                offset += int(cut - start)
            if cut == start or not open_room.all():
                self.sequence, open_room, offset = self.sequence + 1, self.room.copy(), 0
        if offset:
            self.sequence += 1
        self.pool = [x for x, y in zip(self.pool, live, strict=True) if y]
        self.size = self.size[live]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(),
                   prompt: str | None = None) -> DataFrame:
    """Encode texts, end each with ``end_id`` and pack them into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before
    it), ``ids`` (little-endian 32-bit), ``doc_tokens`` (ids of the document),
    ``sequence_id`` and ``offset`` in the sequence.  With ``prompt``, the name
    of a text column, its ids come first and bear no loss; else all ids do.
    NULL and empty texts are just ``end_id``.  A sequence that its pieces do
    not fill is to be padded; each task leaves one such sequence, and others
    only where the limits on segments or loss tokens end one early.
    """
    definition = shared_definition(docs, tokenizer_path)
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    closing = np.array([end_id], "<u4").tobytes()

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True)) or [()] * len(names)
        columns[2] = [x.tobytes() for x in columns[2]]
        return pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(columns, types, strict=True)], names=names)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(definition.value)
        packer, pieces = Packer(limits, TaskContext.get().partitionId() << 32), []
        for batch, raw, offsets in text_slices(batches, size=SLICE_BYTES):
            before = [b""] * len(batch)
            if prompt:
                before = [ids for _, *texts in text_slices([batch], prompt) for ids in encoder.encode_slice(*texts)]
            pieces = []
            for document, first, ids in zip(batch.column("doc_id").to_pylist(), before,
                                            encoder.encode_slice(raw, offsets), strict=True):
                pieces += packer.add(document, np.frombuffer(first + ids + closing, "<u4"), len(first) // 4)
            if pieces:
                yield batch_of(pieces)
        encoder.forget()
        yield batch_of(list(packer.place()))
        # Nothing may hold the encoder when memory is released, or this idle worker keeps it.
        del encoder, packer, pieces
        release_memory()

    return docs.select("doc_id", "text", *([prompt] if prompt else [])).mapInArrow(
        rows, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
