"""Packing by powers of two: training sequences that never cross documents.

A document of n tokens is cut into pieces whose lengths are the powers of two
that make up n (with as many pieces of the greatest length as fit). Each piece
is a sequence of its own, and sequences of equal length form a bucket: a
training step takes a batch from one bucket, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from docmart.llm.documents import slices
from docmart.llm.tokens import default_tokenizer, token_cache

_PART_BITS, _COUNT_BITS = 24, 33


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, longest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, longest: int = 2048
) -> DataFrame:
    """Sequences of power-of-two length, one row each.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (always 0, as each piece fills its sequence),
    bucket (log2 of the length) and ids (little-endian unsigned 32-bit).

    sequence_id is unique and begins with the bucket, so sorting by it brings
    sequences of equal length together; it depends on how the input is split into
    partitions. ``longest`` must be a power of two. Every document ends with
    ``end_id``; a null or empty text gives one piece with that id alone. Repeated
    rows are packed each for itself, and an empty table gives no sequences.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    tokenizer_path = tokenizer_path or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, made = token_cache(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(
                batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())
            ):
                ids, start = ids + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    bucket = length.bit_length() - 1
                    sequence = (bucket << _PART_BITS | part) << _COUNT_BITS | made
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, len(ids) // 4, sequence, 0, bucket, piece))
                    start, made = start + length, made + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA)


_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, bucket int, ids binary"
)
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]
_TYPES = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
