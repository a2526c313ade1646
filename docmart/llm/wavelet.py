"""Token files: the ids of a run of documents as one wavelet matrix per shard.

A wavelet matrix stores a sequence of integers as one bit plane per bit. Each
plane holds one bit of every id, in the order left by a stable partition on the
bits before it. With a running count of ones per 512 bits, it answers without
unpacking: which id stands at a place, how often an id occurs before a place,
and where its k-th occurrence is.

A shard is one row of a Parquet table, so any store that Spark reaches will do,
and Parquet's codec compresses the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmart.llm.documents import slices
from docmart.llm.tokens import default_tokenizer, token_cache

_BLOCK_BYTES = 64  # ones are counted up to every 512th bit


class WaveletMatrix:
    """A sequence of unsigned 32-bit integers with rank and select."""

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n = len(ids)
        levels = max(1, int(ids.max()).bit_length()) if n else 1
        order = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        blocks = -(-n // (8 * _BLOCK_BYTES))
        planes = np.zeros((levels, blocks * _BLOCK_BYTES), dtype=np.uint8)
        zeros = np.zeros(levels, dtype=np.int64)
        for level in range(levels):
            ones = (order & order.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            rest = order[~ones]
            zeros[level] = len(rest)
            order = np.concatenate([rest, order[ones]])
        counts = np.bitwise_count(planes.reshape(levels, blocks, _BLOCK_BYTES)).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros((levels, blocks + 1), dtype=np.uint32)
        np.cumsum(counts, axis=1, out=ranks[:, 1:])
        return cls(n, zeros, planes, ranks)

    def parts(self) -> tuple[int, list[int], bytes, bytes]:
        """Length, zeros per plane, planes and running counts, as they are stored."""
        return self.length, self.zeros.tolist(), self.planes.tobytes(), self.ranks.tobytes()

    @classmethod
    def from_parts(cls, length: int, zeros: list[int], planes: bytes, ranks: bytes) -> WaveletMatrix:
        levels = len(zeros)
        return cls(
            length,
            np.array(zeros, dtype=np.int64),
            np.frombuffer(planes, dtype=np.uint8).reshape(levels, -1),
            np.frombuffer(ranks, dtype="<u4").reshape(levels, -1),
        )

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before bit ``end``."""
        block = end // (8 * _BLOCK_BYTES)
        first = block * _BLOCK_BYTES
        tail = int.from_bytes(self.planes[level, first : first + _BLOCK_BYTES].tobytes(), "little")
        return int(self.ranks[level, block]) + (tail & ((1 << (end - 8 * first)) - 1)).bit_count()

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th (from 0) ``bit`` of a plane."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * 8 * _BLOCK_BYTES - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * _BLOCK_BYTES
        bits = np.unpackbits(self.planes[level, first : first + _BLOCK_BYTES], bitorder="little")
        return 8 * first + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def access(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        found = 0
        for level in range(len(self.zeros)):
            ones = self._ones(level, place)
            bit = self._ones(level, place + 1) - ones
            found = found << 1 | bit
            place = int(self.zeros[level]) + ones if bit else place - ones
        return found

    def _narrow(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) lie after the last plane."""
        levels = len(self.zeros)
        if token < 0 or token >> levels:
            return 0, 0
        for level in range(levels):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> (levels - 1 - level) & 1:
                start, end = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        first, last = self._narrow(token, start, self.length if end is None else end)
        return last - first

    def find(self, token: int, k: int = 0) -> int | None:
        """Place of the k-th (from 0) occurrence of ``token``, or None."""
        first, last = self._narrow(token, 0, self.length)
        if not 0 <= k < last - first:
            return None
        place = first + k
        for level in reversed(range(len(self.zeros))):
            if token >> (len(self.zeros) - 1 - level) & 1:
                place = self._select(level, 1, place - int(self.zeros[level]))
            else:
                place = self._select(level, 0, place)
        return place

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the partitions from the last plane to the first."""
        levels = len(self.zeros)
        order = np.zeros(self.length, dtype=np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            before = np.empty_like(order)
            before[~ones] = order[: self.zeros[level]]
            before[ones] = order[self.zeros[level] :] | order.dtype.type(1 << (levels - 1 - level))
            order = before
        return order.astype("<u4")


SHARD_SCHEMA = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "zeros array<long>, planes binary, ranks binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 20,
) -> None:
    """Encode every text and write the ids, in ascending doc_id order, as token files.

    Each document ends with ``end_id``; a null or empty text is that id alone. A
    shard takes documents until it holds ``shard_tokens`` ids; a longer document
    gets a shard of its own. Rows without doc_id come first. Rows that share a
    doc_id stay separate documents, side by side. An empty table gives no shards.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_cache(tokenizer_path), TaskContext.get().partitionId()
        written, held, doc_ids, starts, size = 0, [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), dtype="<u4"))
            length, zeros, planes, ranks = matrix.parts()
            row = (part, written, length, doc_ids, starts, zeros, planes, ranks)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], type=t) for v, t in zip(row, _SHARD_TYPES)], names=_SHARD_NAMES
            )

        for batch in slices(batches, "text"):
            ids = encoder.encode(batch.column("text").to_pylist())
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids):
                doc_ids.append(doc_id)
                starts.append(size)
                held += (own, end)
                size += len(own) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    written, held, doc_ids, starts, size = written + size, [], [], [], 0
        if size:
            yield shard()

    order = ["doc_id", F.xxhash64("text")]
    laid = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    laid.mapInArrow(build, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


_SHARD_TYPES = [
    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
    pa.list_(pa.int64()), pa.binary(), pa.binary(),
]
_SHARD_NAMES = [field.split()[0] for field in SHARD_SCHEMA.split(", ")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one. ``ids`` are
    little-endian unsigned 32-bit integers with the end id.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix.from_parts(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).ids()
                starts = np.array(row["doc_starts"], dtype=np.int64)
                ends = np.append(starts[1:], row["n_tokens"])
                offsets = np.append(starts, row["n_tokens"]) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(starts), type=pa.int64()),
                        pa.array(row["doc_ids"], type=pa.int64()),
                        pa.array(starts + row["part_start"]),
                        pa.array(ends - starts),
                        pa.Array.from_buffers(
                            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                        ).cast(pa.binary()),
                    ],
                    names=["part", "doc_id", "start", "n_tokens", "ids"],
                )

    documents = shards.mapInArrow(unpack, "part long, doc_id long, start long, n_tokens long, ids binary")
    # one row for each written partition, however many documents there are
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")
    )
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
