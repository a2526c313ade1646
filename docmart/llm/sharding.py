"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a 64-bit hash to shards. It starts with one shard for
everything; only a shard over the byte limit is split, on one more bit, so shards
stay where they are when others grow. The directory is built from byte counts per
prefix, not from rows, and has about as many entries as there are shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.documents import unused

_STEP = 12  # bits counted at once below a prefix that is still too large


def build_directory(hashed: DataFrame, limit: int) -> list[tuple[int, int, int]]:
    """Shards as (depth, prefix, bytes), in order of prefix, for rows of (hash, size).

    Each pass counts the bytes of up to 2**12 longer prefixes for every prefix that is
    still over ``limit``, and then splits bit by bit. A shard ends above the limit only
    if all its rows have the same hash.
    """
    done: list[tuple[int, int, int]] = []
    open_prefixes, depth = None, 0
    while open_prefixes is None or open_prefixes:
        step = min(_STEP, 64 - depth)
        deeper = F.shiftrightunsigned("hash", 64 - depth - step)
        rows = hashed
        if open_prefixes is not None:
            frame = hashed.sparkSession.createDataFrame([(p,) for p in open_prefixes], "parent long")
            rows = hashed.join(frame, F.shiftrightunsigned("hash", 64 - depth) == frame.parent, "left_semi")
        counted = rows.groupBy(deeper.alias("prefix")).agg(F.sum("size").alias("size")).collect()
        levels = [{r.prefix % (1 << 64): r.size for r in counted}]
        for _ in range(step):
            above: dict[int, int] = {}
            for prefix, size in levels[-1].items():
                above[prefix >> 1] = above.get(prefix >> 1, 0) + size
            levels.append(above)
        # from the shortest prefixes down: what fits is a shard, what doesn't is split
        split = levels[-1]
        for up in range(step, -1, -1):
            fits = {p: s for p, s in split.items() if s <= limit or depth + step - up == 64}
            done += [(depth + step - up, p, s) for p, s in fits.items()]
            rest = split.keys() - fits.keys()
            if up:
                split = {p: s for p, s in levels[up - 1].items() if p >> 1 in rest}
        depth += step
        open_prefixes = sorted(p - (1 << 64) if p >> 63 else p for p in rest)
    return sorted(done, key=lambda e: e[1] << (64 - e[0]))


def with_shard(docs: DataFrame, limit: int) -> DataFrame:
    """Add ``shard`` (from 0, in order of prefix), ``shard_depth`` (bits of its prefix) and
    ``n_bytes`` (UTF-8 bytes of the text, at least 1) to documents.

    The hash covers doc_id and text, so copies of a text under other ids spread out. No
    shard holds more than ``limit`` bytes, with two exceptions: a single longer text is a
    shard of its own, and rows that agree in both columns stay together. A null text
    counts as one byte. Columns that already have these names are replaced. An empty
    table gives no rows.
    """
    added = ["shard", "shard_depth", "n_bytes"]
    docs = docs.drop(*added)
    size = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("long")
    hashed = docs.select(F.xxhash64("doc_id", "text").alias("hash"), size.alias("size"))
    directory = build_directory(hashed, limit)
    firsts = np.array([prefix << (64 - depth) for depth, prefix, _ in directory], dtype=np.uint64)
    depths = np.array([depth for depth, _, _ in directory], dtype=np.int32)

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            found = np.searchsorted(firsts, hashes.to_numpy().view(np.uint64), side="right") - 1
            yield pa.StructArray.from_arrays([pa.array(found), pa.array(depths[found])], names=["shard", "depth"])

    place = F.arrow_udf(look_up, "shard long, depth int")
    found = unused("place", docs.columns)
    placed = docs.withColumn(found, place(F.xxhash64("doc_id", "text"))).withColumn("n_bytes", size)
    return placed.withColumns({"shard": F.col(f"{found}.shard"), "shard_depth": F.col(f"{found}.depth")}).drop(found)


def write_shards(docs: DataFrame, path: str, limit: int) -> None:
    """Write each shard of ``with_shard`` as one Parquet folder ``shard=<number>``."""
    with_shard(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)
