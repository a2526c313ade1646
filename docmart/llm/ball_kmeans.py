"""Vector codes of a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from k-means over whole numbers, so results don't depend on how rows
are spread. Parts that share an entry form a ball around it. An entry can be nearer to a
part than its own only if it is at most twice as far from the own entry as the part is.
So the radius of a ball names the entries that matter to it at all, parts in its stable
core stay without being compared, and each ring around that core has a few candidates only.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docmart.llm.components import discard, stored
from docmart.session import work_dir

_BATCH = 1 << 20  # components handled at once
_STATE = "parts binary, entries binary, totals array<long>, error long"


class VectorCodes(NamedTuple):
    """``rows`` are the input rows with code (entry numbers as bytes, one per part) and error
    (squared distance to them) in place of the vector. ``codebooks`` has shape (parts,
    entries, components)."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first one of equals, and its squared distance."""
    best, error = np.zeros(len(parts), dtype=np.int64), ((parts - entries[0]) ** 2).sum(axis=1)
    for i in range(1, len(entries)):
        distance = ((parts - entries[i]) ** 2).sum(axis=1)
        nearer = distance < error
        best[nearer], error[nearer] = i, distance[nearer]
    return best, error


def nearest_in_rings(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest``, given for each part an entry that is likely to be near."""
    best, error = own.copy(), ((parts - entries[own]) ** 2).sum(axis=1)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    for i in np.unique(own):
        ball = np.flatnonzero(own == i)
        distance = error[ball]
        # the ball's neighbours, from the inner ring out; equals may lie exactly on the border
        neighbours = np.flatnonzero(apart[i] <= 4 * distance.max())
        neighbours = neighbours[neighbours != i]
        neighbours = neighbours[np.argsort(apart[i][neighbours], kind="stable")]
        for j in neighbours:
            outside = apart[i, j] <= 4 * distance
            ball, distance = ball[outside], distance[outside]
            other = ((parts[ball] - entries[j]) ** 2).sum(axis=1)
            nearer = (other < error[ball]) | ((other == error[ball]) & (j < best[ball]))
            best[ball[nearer]], error[ball[nearer]] = j, other[nearer]
    return best, error


def _assigned(parts: np.ndarray, codebooks: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all parts (rows, parts), and the error of each row."""
    found = [
        nearest(parts[:, p], entries) if own is None else nearest_in_rings(parts[:, p], entries, own[:, p])
        for p, entries in enumerate(codebooks)
    ]
    return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)


def _totals(parts: np.ndarray, own: np.ndarray, n_entries: int) -> np.ndarray:
    """For every entry of every part: how many parts it has, and their sum."""
    totals = np.zeros((parts.shape[1], n_entries, 1 + parts.shape[2]), dtype=np.int64)
    for p in range(parts.shape[1]):
        np.add.at(totals[p, :, 1:], own[:, p], parts[:, p])
        totals[p, :, 0] = np.bincount(own[:, p], minlength=n_entries)
    return totals.ravel()


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as its bytes."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, *shape)


def _whole_numbers(column: pa.Array, scale: int, bound: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale
    return np.clip(np.floor(values), -bound, bound).astype(np.int64)


def vector_codes(
    vectors: DataFrame, column: str = "embedding", order: str = "vec_id",
    n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> VectorCodes:
    """Compress the vectors in ``column`` to one entry number for each of ``n_parts`` equal parts.

    Components become floor(scale * x). Each codebook starts as the parts of the first
    ``n_entries`` rows by ``order`` (at most 256), fewer if there are fewer. In each round all
    parts go to the nearest entry, the lower number if equal, and entries become the floored
    mean of their parts; an entry without parts stays.

    Rows whose vector is null, or holds a null or a number that isn't finite, are left out,
    and so are those whose length differs from that of the first vector. That length must
    be a multiple of ``n_parts``. Components so large that errors would not fit 64 bits
    count as the largest that does (8,192 for 64 components). Other input columns stay, but
    for any named code or error. No vectors give no rows and empty codebooks.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-codes")
    others = [c for c in vectors.columns if c not in (column, "code", "error")]
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.struct(*others).alias("row"), F.col(column).alias("vector")
    )
    in_order = kept.orderBy(f"row.{order}", "vector").select("vector")
    first = in_order.first()
    length = len(first.vector) if first else 0
    if length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    if not length:
        rows = kept.limit(0).selectExpr("row.*", "cast(null as binary) as code", "0L as error")
        return VectorCodes(rows, np.zeros((n_parts, 0, 0), np.int64))
    kept = kept.where(F.size("vector") == length)
    firsts = in_order.where(F.size("vector") == length).limit(n_entries).toArrow()["vector"].combine_chunks()
    shape, bound = (n_parts, length // n_parts), isqrt((1 << 58) // length) // 2
    codebooks = _whole_numbers(firsts, scale, bound).reshape(-1, *shape).transpose(1, 0, 2).copy()

    def assign(codebooks: np.ndarray):
        """Put all parts to their nearest entries; the first row of a batch holds its totals."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, most) for b in batches for i in range(0, b.num_rows, most)):
                if "vector" in batch.schema.names:
                    parts, own = _whole_numbers(batch["vector"], scale, bound).reshape(-1, *shape), None
                else:
                    parts = _matrix(batch["parts"], np.int32, *shape).astype(np.int64)
                    own = _matrix(batch["entries"], np.uint8, n_parts).astype(np.int64)
                entries, error = _assigned(parts, codebooks, own)
                totals = [_totals(parts, entries, codebooks.shape[1])] + [None] * (batch.num_rows - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"],
                        _binary(parts.reshape(-1, length).astype(np.int32)),
                        _binary(entries.astype(np.uint8)),
                        pa.array(totals, type=pa.list_(pa.int64())),
                        pa.array(error),
                    ],
                    names=["row", "parts", "entries", "totals", "error"],
                )

        most = max(1, _BATCH // length)
        return run

    state = StructType([kept.schema["row"], *StructType.fromDDL(_STATE)])
    rows = kept
    for step in range(rounds + 1):
        rows = stored(rows.mapInArrow(assign(codebooks), state), folder, f"round-{step}")
        if step:
            discard(spark, f"{folder}/round-{step - 1}")
        if step < rounds:
            codebooks = _means(rows, codebooks)
    return VectorCodes(rows.select("row.*", F.col("entries").alias("code"), "error"), codebooks)


def _means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The floored mean of each entry's parts; one number per component reaches the driver."""
    sums = rows.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total"))
    totals = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), dtype=np.int64)
    found = sums.toArrow()
    totals.reshape(-1)[found["pos"].to_numpy()] = found["total"].to_numpy()
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)
