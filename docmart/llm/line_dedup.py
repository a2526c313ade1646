"""Drop lines that many documents share, such as menus and notices.

Lines that occur in enough documents are indexed by minimal perfect hashing: every line has
a place of its own in gapless arrays of fingerprints and counts, found from a few bits per
line. The index is built in shards by hash. Documents look their lines up in these arrays,
so neither lines nor texts are shuffled for a join.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docmart.llm.components import stored
from docmart.llm.documents import slices
from docmart.llm.wordhash import mix
from docmart.session import work_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SHARD_LINES = 1 << 18
_INDEX_BYTES = 128 << 20  #: index that documents look lines up in at once
_INDEX = "shard long, n_lines long, sizes array<long>, bits binary, fingerprints binary, counts binary"


def line_keys(text: str | None) -> list[bytes]:
    """What the lines of a text are compared by: lower-cased A-Z, without white space at the ends."""
    return [line.strip(WHITE_SPACE) for line in (text or "").encode().lower().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each key, as rows: one finds its place, the other is its fingerprint."""
    return np.frombuffer(b"".join(hashlib.blake2b(k, digest_size=16).digest() for k in keys), np.uint64).reshape(-1, 2)


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def _document_counts(min_chars: int):
    """How many documents of a batch have each line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", limit=8 << 20):
            counts: Counter[bytes] = Counter()
            for text in batch["text"].to_pylist():
                counts.update(set(line_keys(text)))
            counts = {k: n for k, n in counts.items() if _long_enough(k, min_chars)}
            hashes = _hashes(list(counts)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(list(counts.values()), type=pa.int64())],
                names=["place", "fingerprint", "n"],
            )

    return run


class PerfectHash(NamedTuple):
    """A minimal perfect hash function over distinct 64-bit keys.

    Each level has about as many bits as keys that are left. A key that is alone on its bit
    sets it and is done; the others go on to the next level. The number of bits set before a
    key's own is its place.
    """

    sizes: np.ndarray  #: bits of each level
    words: np.ndarray  #: all levels, one after the other, 64 bits in a word
    before: np.ndarray  #: bits set before each word

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = [np.zeros(0, bool)]
        while len(keys):
            size = 64 * (len(keys) // 64 + 1)
            at = _bit(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls.of(np.array([len(x) for x in levels[1:]]), np.packbits(np.concatenate(levels), bitorder="little"))

    @classmethod
    def of(cls, sizes: np.ndarray, bits: np.ndarray) -> PerfectHash:
        words = bits.view(np.uint64)
        return cls(sizes, words, np.cumsum([0, *np.bitwise_count(words)], dtype=np.int64)[:-1])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; another key gets any place, or -1."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist(), 1):
            at = start + _bit(keys[left], level, size)
            word, shift = self.words[at >> 6], (at & 63).astype(np.uint64)
            is_set = (word >> shift) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[left[is_set]] = (self.before[at >> 6] + np.bitwise_count(below))[is_set]
            left, start = left[~is_set], start + size
        return found


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of arrays for each shard of lines, which come sorted by shard."""
    waiting: list[np.ndarray] = []

    def finish() -> pa.RecordBatch:
        shard, keys, fingerprints, counts = np.concatenate(waiting, axis=1)
        order = PerfectHash.build(keys.view(np.uint64))
        places = order.places(keys.view(np.uint64))
        in_place = np.empty((2, len(keys)), np.int64)
        in_place[:, places] = fingerprints, np.minimum(counts, 0xFFFF)
        row = {
            "shard": shard[0], "n_lines": len(keys), "sizes": order.sizes.tolist(), "bits": order.words.tobytes(),
            "fingerprints": in_place[0].tobytes(), "counts": in_place[1].astype(np.uint16).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("shard", "place", "fingerprint", "n")])
        for part in np.split(rows, np.flatnonzero(np.diff(rows[0])) + 1, axis=1):
            if part.shape[1]:
                if waiting and waiting[0][0, 0] != part[0, 0]:
                    yield finish()
                    waiting.clear()
                waiting.append(part)
    if waiting:
        yield finish()


def line_index(docs: DataFrame, at_least: int = 10, min_chars: int = 1) -> DataFrame:
    """Shards of the lines found in ``at_least`` documents or more.

    One row per shard: shard, n_lines, and the arrays of its hash function, its fingerprints
    and its counts (documents, up to 65,535). A line counts once per document, and is compared
    as ``line_keys`` says. Lines under ``min_chars`` code points are left out.
    """
    folder = work_dir(docs.sparkSession, "line-index")
    counted = docs.select("text").mapInArrow(_document_counts(min_chars), "place long, fingerprint long, n long")
    common = stored(
        counted.groupBy("place", "fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least), folder, "common"
    )
    shards = common.count() // _SHARD_LINES + 1
    sharded = common.withColumn("shard", F.pmod("place", F.lit(shards)))
    # a shard is one task's work, and has about the same size at any scale
    sharded = sharded.repartition(min(shards, 10_000), "shard").sortWithinPartitions("shard")
    return stored(sharded.mapInArrow(_build_shards, _INDEX), folder, "shards")


class LineCounts:
    """Some shards of the index, to look lines up in."""

    def __init__(self, rows: list[dict], n_shards: int):
        self.rows, self.n_shards = rows, n_shards

    @cached_property
    def _shards(self) -> list[tuple]:
        kinds = {"bits": np.uint8, "fingerprints": np.uint64, "counts": np.uint16}
        arrays = [{c: np.frombuffer(r[c], kind) for c, kind in kinds.items()} for r in self.rows]
        return [
            (r["shard"], PerfectHash.of(np.array(r["sizes"]), a["bits"]), a["fingerprints"], a["counts"])
            for r, a in zip(self.rows, arrays)
        ]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """In how many documents each line was found; 0 if it isn't indexed here."""
        hashes, found = _hashes(keys), np.zeros(len(keys), np.int64)
        owners = hashes[:, 0].view(np.int64) % self.n_shards
        for shard, order, fingerprints, counts in self._shards:
            rows = np.flatnonzero(owners == shard)
            places = order.places(hashes[rows, 0])
            same = (places >= 0) & (fingerprints[places] == hashes[rows, 1])
            found[rows[same]] = counts[places[same]]
        return found


def _without(lines: Broadcast, at_least: int):
    """Take common lines out of every text that has lines left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", limit=8 << 20):
            texts, before = batch["text"].to_pylist(), batch["n_dropped"].to_pylist()
            keys = [line_keys(t) if t is not None else [] for t in texts]
            distinct = list(set().union(*keys))
            counts = lines.value.find(distinct)
            common = {distinct[i] for i in np.flatnonzero(counts >= at_least)}
            dropped = [sum(k in common for k in own) for own in keys]
            for i, n in enumerate(dropped):
                if n:
                    kept = [line for line, key in zip(texts[i].split("\n"), keys[i]) if key not in common]
                    texts[i] = "\n".join(kept) if kept else None
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(texts, type=pa.string()), batch["n_lines"], pa.array([a + b for a, b in zip(before, dropped)])],
                names=["row", "text", "n_lines", "n_dropped"],
            )

    return run


def drop_common_lines(docs: DataFrame, index: DataFrame, at_least: int = 10) -> DataFrame:
    """Take every line out of ``text`` that ``index`` counts in ``at_least`` documents or more.

    ``index`` comes from ``line_index``, with the same number or a lower one. Adds n_lines
    (lines before) and n_dropped. A null text counts as one empty line, so it becomes the
    empty text; so does a text that loses all its lines. Repeated rows are documents of their
    own. Other columns stay, but for any with these two names. An empty table gives no rows.

    The index reaches all executors ``_INDEX_BYTES`` at a time (about 12 million lines). A
    larger one takes several passes, each over the texts that the one before has stored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "common-lines")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    text = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    rows = docs.select(
        F.struct(*others).alias("row"), text.alias("text"), n_lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")
    )
    size = sum(F.octet_length(c) for c in ("bits", "fingerprints", "counts"))
    sizes = index.select("shard", size.alias("size")).orderBy("shard").collect()
    n_shards = sizes[-1].shard + 1 if sizes else 0
    groups, filled = [], _INDEX_BYTES
    for shard, size in sizes:
        if filled + size > _INDEX_BYTES:
            groups.append([])
            filled = 0
        groups[-1].append(shard)
        filled += size
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    for number, group in enumerate(groups):
        if number:
            rows = stored(rows, folder, f"pass-{number}")
        part = index.where(F.col("shard").between(group[0], group[-1])).toArrow().to_pylist()
        lines = spark.sparkContext.broadcast(LineCounts(part, n_shards))
        rows = rows.mapInArrow(_without(lines, at_least), schema)
    return rows.select("row.*", F.coalesce("text", F.lit("")).alias("text"), "n_lines", "n_dropped")
