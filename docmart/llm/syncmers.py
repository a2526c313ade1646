"""Text fingerprints from closed syncmers, with positions.

A run of K characters is a closed syncmer if its smallest inner run of S characters
(by hash) is the first or the last one. That depends on the K characters alone, so
shared passages yield the same anchors wherever they stand and whatever surrounds
them. A fingerprint keeps the anchors with the smallest hashes, each with its place: a
fixed share of all, so that passages shared by long texts show, and some at least;
two texts are alike as far as they share anchors in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.documents import slices
from docmart.llm.wordhash import mix

K, S = 16, 8
ANCHORS = 48  #: anchors kept for a text at least, if it has as many
_ALWAYS = (1 << 32) // 32  # anchors with smaller hashes are always kept
_PART_ROWS = 20_000


class Fingerprint(NamedTuple):
    """Anchor hashes in ascending order, with the first place of each."""

    hashes: np.ndarray
    places: np.ndarray

    def __str__(self) -> str:
        order = np.argsort(self.places, kind="stable")
        return " ".join(f"{p:x}.{h:08x}" for p, h in zip(self.places[order].tolist(), self.hashes[order].tolist()))


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers of a text.

    A text of fewer than K characters is one anchor; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(codes):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    if len(codes) < K:
        digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=4).digest()
        return np.zeros(1, dtype=np.int64), np.frombuffer(digest, dtype="<u4").astype(np.uint64)
    hashes, width, inner = mix(codes + np.uint64(1)), 1, None
    while width < K:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
        if width == S:
            inner = mix(hashes)
    # smallest of every K - S + 1 neighbouring inner hashes, from spans of doubling length
    span, low = 1, inner
    while 2 * span <= K - S + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = K - S + 1 - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    places = np.flatnonzero((inner[: len(low)] == low) | (inner[K - S :] == low))
    return places, mix(hashes[places]) >> np.uint64(32)


def fingerprint(text: str) -> Fingerprint:
    """One in 32 syncmers, those with the smallest hashes, but at least ANCHORS. Equal texts have equal fingerprints."""
    places, hashes = syncmers(text)
    if not len(places) and text:  # no run has its smallest part at an edge
        places, hashes = np.zeros(1, dtype=np.int64), mix(np.array([len(text)], dtype=np.uint64)) >> np.uint64(32)
    hashes, first = np.unique(hashes, return_index=True)
    n = max(ANCHORS, int(np.searchsorted(hashes, _ALWAYS)))
    return Fingerprint(hashes[:n], places[first[:n]])


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Estimated share (0 to 1) of two texts' anchors that they have in common.

    Both fingerprints are cut to the range of hashes that both cover, which is a
    sample of all anchors of either text. Of the shared anchors the longest chain counts
    that stands in the same order in both texts, however far insertions move it.
    """
    if not len(a.hashes) or not len(b.hashes):
        return float(len(a.hashes) == len(b.hashes))
    limit = min((max(int(f.hashes[-1]), _ALWAYS - 1) for f in (a, b) if len(f.hashes) >= ANCHORS), default=None)
    in_a, in_b = ((f.hashes <= limit).sum() if limit is not None else len(f.hashes) for f in (a, b))
    shared, i, j = np.intersect1d(a.hashes[:in_a], b.hashes[:in_b], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    ends: list[int] = []  # smallest place at which a chain of each length can end
    for place in b.places[j][np.argsort(a.places[i])].tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return float(2 * len(ends) / (in_a + in_b))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each row's follower by doc_id is in its partition.

    Ranges of doc_id become parts, and the first row of each part is copied to the
    end of the part before it (that of the first part to the end of the last). Rows
    come sorted by part and doc_id, copies (``guest``) last.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    keyed = docs.select("doc_id", "text", order.alias("_order"))
    rows = keyed.count()
    n = min(10_000, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // _PART_ROWS))
    shares = [i / n for i in range(n)]
    # quantiles are values that occur, so each bound is the first doc_id of its part
    found = keyed.agg(F.min("_order"), F.percentile_approx("_order", shares, 100 * n)).first() if rows else (0, [])
    bounds = np.unique(np.array([found[0], *found[1]], dtype=np.int64))
    last = len(bounds) - 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_order").to_numpy()
            part = np.searchsorted(bounds, ids, side="right") - 1
            first = np.flatnonzero(bounds[part] == ids)
            before = np.where(part[first] > 0, part[first] - 1, last)
            for chosen, where, guest in ((np.arange(len(ids)), part, False), (first, before, True)):
                if len(chosen):
                    moved = batch.take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [*moved.columns, pa.array(where, type=pa.int64()), pa.array([guest] * len(chosen))],
                        names=[*batch.schema.names, "part", "guest"],
                    )

    dealt = keyed.mapInArrow(parts, "doc_id long, text string, _order long, part long, guest boolean")
    return dealt.repartition("part").sortWithinPartitions("part", "guest", "_order", F.xxhash64("text"))


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its neighbour's, and a mixture of the two.

    The edited text has its last half (rounded down, in code points) replaced by as
    much of the beginning of the next document by doc_id; the last is followed by the
    first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. A null text is empty, and two empty texts are alike.
    Rows without doc_id come first; rows that share one follow each other, ordered by
    text hash. An empty table gives no rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in slices(batches, "text"):
            for doc_id, text, part, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "guest"))):
                text = text or ""
                own = fingerprint(text)
                if held and held[0] == part:
                    _, before, its_id, its_own = held
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    mixed = fingerprint(edited)
                    rows.append((
                        its_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), str(its_own), str(mixed),
                        likeness(its_own, mixed), likeness(its_own, own),
                    ))
                held = None if guest else (part, text, doc_id, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)
                rows = []

    return with_next_text(docs).mapInArrow(compare, _SCHEMA)


_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]
_TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
