"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each hash function is evaluated once per shingle and gives two signature values:
the minimum and the maximum. Half as many evaluations thus fill a signature of the
same length. Signature values are joined into bands, and documents that share a
band are candidates.

Links are found without listing all pairs of a group. In every shared band each
document is compared with its leaders, and the confirmed links are joined to
components. What is left are bands that still hold several components, mostly of
documents that share a long passage. An exact join finds all links between these: with
shingles in one order for all, rarest first, two sets that are alike enough must meet in
the first few shingles of both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.components import connected_components, stored
from docmart.llm.documents import SIEVE_MASK, sieve, slices
from docmart.llm.wordhash import Words, combine, mix, scan_words
from docmart.session import work_dir

WIDTH = 5  #: words in a shingle
BANDS, ROWS = 40, 5  #: at a similarity of 0.75, 2 in 100,000 pairs share no band
_HASHES = BANDS * ROWS // 2
_CELL = 1000  # rows of one shingle that are compared in one place
_MARGIN = 0.17  # five standard errors of the similarity that 200 signature values suggest


def _shingles(words: Words) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    runs = combine(words.hashes, WIDTH)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        n = last - first
        own = runs[first : last - WIDTH + 1] if n >= WIDTH else combine(words.hashes[first:last], n) if n else runs[:0]
        sets.append(np.unique(own))
    return sets


_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:_HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[_HASHES:] >> np.uint64(32)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the low byte of every signature value, of each non-empty set by row."""
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((2 * _HASHES, len(sets)), dtype=np.uint64)
    for i in range(_HASHES):
        permuted = values * _FACTORS[i] + _TERMS[i]
        signature[i] = np.minimum.reduceat(permuted, firsts)
        signature[_HASHES + i] = np.maximum.reduceat(permuted, firsts)
    rows = signature.reshape(BANDS, ROWS, len(sets))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(len(sets), dtype=np.uint64)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    return keys.T.view(np.int64), signature.T.astype(np.uint8)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = _shingles(scan_words(batch.column("text")))
        full = [i for i, s in enumerate(sets) if len(s)]
        keys, marks = map(iter, signatures([sets[i] for i in full]) if full else ((), ()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], type=pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], type=pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], type=pa.list_(pa.int64())),
                pa.array([next(marks).tobytes() if len(s) else None for s in sets], type=pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "set_key", "bands", "marks"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = _shingles(scan_words(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([s.view(np.int64) for s in sets], type=pa.list_(pa.int64()))],
            names=["node", "shingles"],
        )


def _with_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row of a sorted partition with the first row of its band.

    The first and the last band may go on in other partitions, so their leaders are paired
    with themselves: even a row that is alone here stays a member of its band.
    """
    key = leader = None
    for batch in batches:
        keys, nodes = batch.column("key").to_numpy(), batch.column("node").to_numpy()
        if not len(keys):
            continue
        first = np.append(True, keys[1:] != keys[:-1])
        leaders = nodes[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        if keys[0] == key:
            run = np.searchsorted(keys, key, side="right")
            leaders[:run] = leader
        met = leaders != nodes
        met[0] |= key is None
        key, leader = keys[-1], leaders[-1]
        yield _led(keys[met], leaders[met], nodes[met])
    if key is not None:
        yield _led([key], [leader], [leader])


def _led(keys: np.ndarray, leaders: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in (keys, leaders, nodes)], names=["key", "a", "b"])


def _marks(column: pa.Array) -> np.ndarray:
    """One row of signature bytes for each document."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * _HASHES)


def _may_link(marks_a: np.ndarray, marks_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs are worth a full comparison, by their signatures and the sizes of their sets."""
    alike = (marks_a == marks_b).mean(axis=1) >= percent / 100 - _MARGIN
    return alike & (100 * np.minimum(sizes_a, sizes_b) >= percent * np.maximum(sizes_a, sizes_b))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that are worth a full comparison."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                marks = [_marks(batch.column(c)) for c in ("marks_a", "marks_b")]
                sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
                yield batch.select(["a", "b"]).filter(pa.array(_may_link(*marks, *sizes, percent)))

    of = lambda end: nodes.select(
        F.col("node").alias(end), F.col("marks").alias(f"marks_{end}"), F.col("n_shingles").alias(f"size_{end}")
    )
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(choose, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are alike enough, counted exactly."""
    of = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    return (
        pairs.join(of("a"), "a").join(of("b"), "b")
        .select("a", "b", shared.alias("shared"), sizes.alias("sizes"))
        .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
    )


def _shared_between(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, by its low bits; 0 if they all belong to one component."""
    counts = (
        sets.select("component", F.explode("shingles").alias("shingle"))
        .groupBy(F.col("shingle").bitwiseAND(F.lit(SIEVE_MASK)).cast("int").alias("bits"))
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("bits", "n").toArrow()
    )
    table = np.zeros(SIEVE_MASK + 1, dtype=np.int64)
    table[counts.column("bits").to_numpy()] = counts.column("n").to_numpy()
    return table


def _parities(shingles: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets, whether an odd number of its shingles falls on each of 512 bits.

    A shingle that only one of two sets has changes one bit, and common ones none, so two
    sets differ in at least as many shingles as in bits.
    """
    spots = row * _BITS + (shingles >> 40 & _BITS - 1)
    odd = (np.bincount(spots, minlength=n * _BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, _BITS), axis=1).view(np.int64)


def _with_prefixes(often: np.ndarray, percent: int):
    """List the shingles of each set that can be the first one it shares with a set alike enough.

    ``most`` is the size up to which the other set can be alike if that shingle is the first.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = part.column("shingles")
                shingles, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(sizes)), sizes)
                parities = _parities(shingles, row, len(sizes))
                counts = often[shingles & SIEVE_MASK]
                order = np.lexsort((shingles, counts, row))
                left = np.cumsum(sizes)[row] - np.arange(len(row))  # shingles from this one on
                most = (100 + percent) * left // percent - sizes[row]
                chosen = (counts[order] > 0) & (100 * most >= percent * sizes[row])
                row, columns = row[chosen], [shingles[order][chosen], most[chosen]]
                own = part.select(["node", "component"]).take(pa.array(row)).columns
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(sizes[row]), *map(pa.array, columns), *map(pa.array, parities[row].T)],
                    names=["node", "component", "size", "shingle", "most", *_MARKS],
                )

    return choose


def _in_cells(rows: DataFrame) -> DataFrame:
    """Deal the rows of each shingle out to cells, sorted by size, so that any two of them meet in one.

    A frequent shingle's rows are split into parts, with a cell for each part (side 0)
    and one for every two parts (sides 1 and 2).
    """
    frequent = rows.groupBy("shingle").agg(F.ceil(2 * F.count("*") / _CELL).alias("parts")).where("parts > 2")
    split = rows.join(F.broadcast(frequent), "shingle", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    cell = F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("cell")
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side")
    dealt = split.select(cell, side, "node", "component", "size", "most", *_MARKS)
    return dealt.repartition("cell").sortWithinPartitions("cell", "size")


def _meetings(batches: Iterator[pa.RecordBatch], every: bool, percent: int = 75) -> Iterator[pa.RecordBatch]:
    """Pair the rows of each cell that belong to different components and can be alike enough.

    For every two components only the pair with the fewest unlike bits for its size is given, and
    whether there are others. With ``every``, each set counts as a component of its own here.
    """
    kept = None
    for batch in chain(batches, [None]):
        rows = [] if kept is None else [kept]
        if batch is not None:
            if not batch.num_rows:
                continue
            rows.append(np.stack([batch.column(n).to_numpy() for n in _CELL_COLUMNS]).astype(np.int64))
        if not rows:
            return
        rows = np.concatenate(rows, axis=1)
        # the last cell may go on in the next batch
        whole = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1]))
        kept, (cells, sides, nodes, components, sizes, most) = rows[:, whole:], rows[:6, :whole]
        parities = np.ascontiguousarray(rows[6:, :whole].T).view(np.uint64)
        found, apart, first = [], 0, np.flatnonzero(most >= sizes)
        while len(first):
            apart += 1
            first = first[first + apart < whole]
            second = first + apart
            # sizes ascend in a cell, so what is too large now stays so
            near = (cells[first] == cells[second]) & (sizes[second] <= most[first])
            first, second = first[near], second[near]
            met = (most[second] >= sizes[first]) & (components[first] != components[second])
            met &= (sides[first] != sides[second]) | (sides[first] == 0)
            one, other = first[met], second[met]
            unlike = np.bitwise_count(parities[one] ^ parities[other]).sum(axis=1, dtype=np.int64)
            both = sizes[one] + sizes[other]
            # sets that differ in more shingles than this are not alike enough
            can = (100 + percent) * unlike <= (100 - percent) * both
            share = 1_000_000 * unlike[can] // both[can]
            found.append(_pairs(nodes, nodes if every else components, share, one[can], other[can]))
        if found:
            yield _merged_pairs(np.concatenate(found, axis=1))


def _pairs(nodes: np.ndarray, components: np.ndarray, unlike: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Rows of component_a, component_b, unlike, a, b and 0, in order of components."""
    swap = components[one] > components[other]
    one, other = np.where(swap, other, one), np.where(swap, one, other)
    return np.stack([components[one], components[other], unlike, nodes[one], nodes[other], np.zeros_like(one)])


def _merged_pairs(pairs: np.ndarray) -> pa.RecordBatch:
    """The most alike pair of every two components; the last row says if there is another."""
    pairs = pairs[:, np.lexsort(pairs[:5][::-1])]
    first = np.append(True, (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0))[: pairs.shape[1]]
    starts = np.flatnonzero(first)
    best = pairs[:, starts]
    if len(starts):
        differs = (pairs[3:5] != best[3:5, np.cumsum(first) - 1]).any(axis=0)
        best[5] = np.maximum.reduceat(differs.astype(np.int64), starts)
    return pa.RecordBatch.from_arrays(list(map(pa.array, best)), names=_PAIR_COLUMNS)


_BITS = 512
_MARKS = [f"marks_{i}" for i in range(_BITS // 64)]
_CELL_COLUMNS = ["cell", "side", "node", "component", "size", "most", *_MARKS]
_PAIR_COLUMNS = ["component_a", "component_b", "unlike", "a", "b", "others"]


def _between_components(sets: DataFrame, folder: str, percent: int, step: int, every: bool) -> DataFrame:
    """The pairs of sets from different components that can be alike enough: a, b, others.

    Without ``every`` it is the likeliest pair for every two components, and ``others`` is 1
    if they have more. ``sets`` has columns node, component and shingles.
    """
    schema = "node long, component long, size long, shingle long, most long, " + ", ".join(f"{m} long" for m in _MARKS)
    prefixes = stored(sets.mapInArrow(_with_prefixes(_shared_between(sets), percent), schema), folder, f"prefixes-{step}")
    met = _in_cells(prefixes).mapInArrow(partial(_meetings, every=every, percent=percent), ", ".join(f"{c} long" for c in _PAIR_COLUMNS))
    pair = F.struct("a", "b")
    best = met.groupBy("component_a", "component_b").agg(
        F.min(F.struct("unlike", "a", "b")).alias("best"),
        F.greatest(F.max("others"), (F.min(pair) != F.max(pair)).cast("long")).alias("others"),
    )
    return best.select("best.a", "best.b", "others")


def _apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a leader and a member that no chain of links joins yet."""
    return _with_components(met.select("a", "b").distinct(), groups).where("component_a != component_b").select("a", "b")


def _with_components(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Name the component of both ends of each pair."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"component_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b")


def _merged(groups: DataFrame, links: DataFrame, folder: str, step: int) -> DataFrame:
    """The components of all nodes once ``links`` join those they connect.

    Only links between components are followed, so a step costs what it adds.
    """
    ends = F.col("component_a").alias("a"), F.col("component_b").alias("b")
    between = stored(_with_components(links, groups).select(*ends).distinct(), folder, f"between-{step}")
    roots = connected_components(groups.sparkSession, between).select(
        F.col("node").alias("component"), F.col("component").alias("root")
    )
    merged = groups.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return stored(merged, folder, f"groups-{step}")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per document: doc_id, text_key (xxhash64 of its text),
    n_shingles, component_id (the smallest doc_id of its group) and kept (whether it
    is that document). Shingles are runs of five words, lower-cased A-Z; a shorter
    text is one shingle. A text without words, or null, has none, links with nothing
    and is kept. Documents with equal shingle sets are linked without being compared.
    Rows without doc_id get a group like all others, but are kept only where no
    member of it has a doc_id. Repeated rows get equal results.
    """
    folder = work_dir(docs.sparkSession, "near-duplicates")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(
        keyed.mapInArrow(
            _sketch, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, marks binary"
        ),
        folder, "sketches",
    )
    # documents with equal sets form one node
    nodes = stored(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_key")).alias("source"),
            F.any_value("bands").alias("bands"),
            F.any_value("marks").alias("marks"),
            F.any_value("n_shingles").alias("n_shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        folder, "nodes",
    )
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    # Where documents have little in common but one passage, the smallest set is the most like all others, so it leads.
    # A range partition splits a band that very many documents share.
    order = ["key", "n_shingles", "node"]
    met = stored(
        banded.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_with_leader, "key long, a long, b long"),
        folder, "met",
    )
    members = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(
        nodes.join(members, "node").select("node", F.col("source.doc_id").alias("id"), F.col("source.text_key").alias("key")),
        folder, "wanted",
    )
    partners = sieve(wanted, "key")
    may_match = F.arrow_udf(lambda keys: pa.array(partners[keys.to_numpy() & SIEVE_MASK]), "boolean")
    texts = keyed.where(may_match("text_key")).join(wanted, keyed.doc_id.eqNullSafe(wanted.id) & (keyed.text_key == wanted.key))
    sets = stored(
        texts.dropDuplicates(["node"]).select("node", "text").mapInArrow(_full_sets, "node long, shingles array<long>"),
        folder, "sets",
    )
    # at first one leader for each document; bands that this leaves apart come later
    pairs = stored(met.where("a != b").groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), folder, "pairs-0")
    links = stored(_confirmed(_likely(pairs, nodes, percent), sets, percent), folder, "links-0")
    groups = _merged(wanted.select("node", F.col("node").alias("component")), links, folder, 0)
    others = _likely(_apart(met, groups), nodes, percent).join(pairs, ["a", "b"], "left_anti")
    links = stored(_confirmed(stored(others, folder, "pairs-1"), sets, percent), folder, "links-1")
    groups = _merged(groups, links, folder, 1)
    members = met.select("key", F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node")
    several = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = stored(members.join(several, "key", "left_semi").select("node", "component").distinct(), folder, "unsettled")
    # one pair joins most components that belong together; only what stays apart is compared in full
    for step, every in ((2, False), (3, True)):
        own = unsettled.join(sets, "node")
        pairs = stored(_between_components(own, folder, percent, step, every), folder, f"pairs-{step}")
        links = stored(_confirmed(pairs.select("a", "b"), sets, percent), folder, f"links-{step}")
        groups = _merged(groups, links, folder, step)
        apart = _with_components(pairs.where("others = 1").select("a", "b"), groups).where("component_a != component_b")
        apart = apart.select(F.explode(F.array("component_a", "component_b")).alias("component")).distinct()
        unsettled = groups.join(unsettled.select("node"), "node", "left_semi").join(apart, "component", "left_semi")
    named = nodes.join(groups, "node", "left").select("set_key", "first_id", F.coalesce("component", "node").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "group").select("set_key", "component_id")
    return sketches.join(found, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents of which ``near_duplicates`` keeps one per group, each row once.

    Where a whole group lacks doc_ids, each of its distinct texts stays.
    """
    folder = work_dir(docs.sparkSession, "kept")
    kept = near_duplicates(docs, percent).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    kept = stored(kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "copies"), folder, "rows")
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_key"])
    found = docs.join(kept, same, "left_semi")
    # only a table that repeats whole rows needs another shuffle of its texts
    return found if kept.where("copies > 1").isEmpty() else found.dropDuplicates(["doc_id", "text"])
