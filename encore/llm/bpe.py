"""BPE encoding of whole texts with reuse of repeated chunks.

Texts are cut at spaces, where a hash of the bytes before the space says so.
Passages that documents share therefore fall into the same chunks wherever they
stand, and a task encodes a chunk only once while it remembers it.  All new chunks
of a slice are encoded together.  This holds for tokenizers whose tokens never span
white space.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from encore.llm.tokens import KEPT, mix, text_slices
from encore.llm.word_bpe import WordEncoder

WINDOW = 16             # bytes that decide on a cut
MEAN_SPACES = 64        # spaces between cuts on average; a power of two
#: About how many bytes of chunks and ids a task remembers.
REMEMBERED_CHUNKS = 16 << 20
SLICE_BYTES = 1 << 21


def chunk_cuts(raw: np.ndarray) -> np.ndarray:
    """The spaces at which the ``WINDOW`` bytes before ask for a cut."""
    at = np.flatnonzero(raw == 32)
    at = at[at >= WINDOW]
    if not len(at):
        return at
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    return at[mix(mix(eights[at - 16]) + eights[at - 8]) & np.uint64(MEAN_SPACES - 1) == 0]


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering chunks."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordEncoder(definition, self.tokenizer)
        self.forget()

    def forget(self) -> None:
        """Drop all chunks, so that an idle worker holds no memory for them."""
        self.chunks: dict[bytes, bytes] = {}
        self.held = 0

    @classmethod
    def shared(cls, definition: str) -> ChunkEncoder:
        """One encoder per worker process, kept between tasks that encode."""
        if definition not in KEPT:
            KEPT.clear()
            KEPT[definition] = cls(definition)
        return KEPT[definition]

    def encode_slice(self, raw: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Ids of every text of a slice, in order."""
        if self.held > REMEMBERED_CHUNKS:
            self.forget()
        data, edges = raw.tobytes(), np.union1d(offsets, chunk_cuts(raw))
        chunks = [data[a:b] for a, b in pairwise(edges.tolist())]
        new = list(set(chunks).difference(self.chunks))
        begins = np.cumsum([0, *(len(x) + 1 for x in new)])
        self.chunks.update(zip(new, self.words.encode(b" ".join(new), begins), strict=True))
        self.held += 2 * int(begins[-1])
        for a, b in pairwise(np.searchsorted(edges, offsets).tolist()):
            yield b"".join(map(self.chunks.__getitem__, chunks[a:b]))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    Ids are those of the tokenizer without special tokens added; NULL and empty
    texts have none.  ``tokenizer_path`` is read once, where the job is
    started.  Other columns are ignored, and repeated rows stay.
    """
    definition = shared_definition(docs, tokenizer_path)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(definition.value)
        for batch, raw, offsets in text_slices(batches, size=SLICE_BYTES, keep=True):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoder.encode_slice(raw, offsets), pa.binary())],
                                             names=["doc_id", "ids"])
        encoder.forget()

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the tokenizer's text for ``ids``, special tokens included."""
    definition = shared_definition(encoded, tokenizer_path)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkEncoder.shared(definition.value).tokenizer
        for batch in batches:
            texts = (tokenizer.decode(np.frombuffer(x.as_buffer(), "<u4").tolist(), skip_special_tokens=False)
                     if x.is_valid else None for x in batch.column("ids"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, ids binary, decoded string")


def shared_definition(df: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
