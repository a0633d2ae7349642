"""Training sequences in a fixed random order, as binary shards.

Every sequence has a slot, given by a keyed permutation of their numbers.  A
shard holds a range of slots, each with the same number of bytes, so the place
of a slot follows from its number alone and a reader can resume anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.shared import written
from encore.llm.tokens import mix

ROUNDS = 6
SHARD_SEQUENCES = 1024
#: Bits of the row number within a task in ``monotonically_increasing_id``.
_TASK_BITS = 33


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count - 1``.

    A Feistel network permutes a power of four at or above ``count``; numbers
    that land outside are put through it again until they are inside.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            turn = np.uint64((key * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (mix(right + turn) & mask)
        return left << half | right

    slots = once(numbers.astype(np.uint64))
    while (outside := slots >= count).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def whole_sequences(pieces: DataFrame, tokens: int, pad_id: int, dtype: str = "<u2") -> DataFrame:
    """Join packed pieces to sequences of ``tokens`` ids: ``doc_ids``, ``n_tokens``, ``ids``.

    ``ids`` is a zstandard frame, as sequences are stored and shuffled before
    they are written.

    ``pieces`` comes straight from the packer, which gives out the pieces of a
    sequence one after the other.  ``dtype`` is the width of stored ids.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, docs, parts = None, [], []
        compressor = zstandard.ZstdCompressor()

        def done() -> tuple:
            ids = np.concatenate([np.frombuffer(x, "<u4") for x in parts])
            full = np.full(tokens, pad_id, dtype)
            full[:len(ids)] = ids
            return docs, len(ids), compressor.compress(full.tobytes())

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            lists, sizes, data = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), pa.array(sizes, pa.int64()),
                                               pa.array(data, pa.binary())], names=["doc_ids", "n_tokens", "ids"])

        for batch in batches:
            found = []
            for sequence, doc, ids in zip(*(batch.column(x).to_pylist() for x in ("sequence_id", "doc_id", "ids")), strict=True):
                if sequence != now:
                    if parts:
                        found.append(done())
                    now, docs, parts = sequence, [], []
                docs.append(doc)
                parts.append(ids)
            if found:
                yield batch_of(found)
        if parts:
            yield batch_of([done()])

    return pieces.select("sequence_id", "doc_id", "ids").mapInArrow(rows, "doc_ids array<long>, n_tokens long, ids binary")


def write_shards(sequences: DataFrame, folder: str, key: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write ``ids`` of all rows (zstandard frames of equal content length) to ``folder`` in training order.

    ``folder`` is a URI or path that all executors reach.  File ``shard-N.bin``
    holds slots N * ``per_shard`` on, in order.  A file gets its name once it
    is whole, and a repeated task writes the same bytes again.  Returns the
    other columns with ``slot``, ``shard``, ``position`` (byte offset) and
    ``ids_crc32`` for each row; an empty table writes no files.
    """
    rows = written(sequences.withColumn("__row", F.monotonically_increasing_id()), "sequences")
    # One row per writing task.
    tasks = sorted(rows.groupBy(F.shiftright("__row", _TASK_BITS).alias("task")).count().collect())
    starts = np.cumsum([0, *(x["count"] for x in tasks)])
    before = {x.task: int(y) for x, y in zip(tasks, starts, strict=False)}
    count = int(starts[-1])

    def slot_of(row: pd.Series) -> pd.Series:
        x = row.to_numpy()
        number = np.array([before[t] for t in x >> _TASK_BITS], np.int64) + (x & ((1 << _TASK_BITS) - 1))
        return pd.Series(permute(number, count, key))

    placed = (rows.withColumn("slot", F.pandas_udf(slot_of, "long")("__row")).drop("__row")
              .withColumn("shard", F.floor(F.col("slot") / per_shard)))
    kept = [x for x in placed.columns if x != "ids"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        now, file = None, None
        decompressor = zstandard.ZstdDecompressor()

        def close() -> None:
            file.close()
            store.move(f"{root}/{unfinished}", f"{root}/shard-{now:08d}.bin")

        for batch in batches:
            positions, checks = [], []
            for shard, slot, ids in zip(*(batch.column(x).to_pylist() for x in ("shard", "slot", "ids")), strict=True):
                if shard != now:
                    if file:
                        close()
                    now, unfinished = shard, f".unfinished-{shard}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(f"{root}/{unfinished}")
                ids = decompressor.decompress(ids)
                file.write(ids)
                checks.append(zlib.crc32(ids))
                positions.append((slot - shard * per_shard) * len(ids))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in kept), pa.array(positions, pa.int64()),
                 pa.array(checks, pa.int64())],
                names=[*kept, "position", "ids_crc32"])
        if file:
            close()

    schema = T.StructType([*placed.select(kept).schema, T.StructField("position", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])
    return written(placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(write, schema), "shard-index")


def read_slots(folder: str, first: int, count: int, tokens: int, dtype: str = "<u2",
               per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Read up to ``count`` sequences from slot ``first`` on, in order."""
    store, root = fs.FileSystem.from_uri(folder)
    size = tokens * np.dtype(dtype).itemsize
    slot, end = first, first + count
    while slot < end:
        path = f"{root}/shard-{slot // per_shard:08d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as file:
            file.seek(slot % per_shard * size)
            while slot < end and (data := file.read(size)):
                yield np.frombuffer(data, dtype)
                slot += 1
                if slot % per_shard == 0:
                    break
            else:
                return
