"""The trie of all conversation prefixes: which contexts conversations share, and what sharing them saves.

Each conversation becomes one key, the digests of its turns in order. Keys are
sorted into range shards. A shard numbers its digests, inserts its distinct keys
into a ternary search tree, medians first so that siblings stay balanced, and walks
the tree without recursion. Only nodes on the path to a shard's first or last key
can also occur in another shard, so these alone are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.components import stored
from docmart.session import work_dir

_DIGEST = 16  #: bytes that stand for a turn, and for a node
_SHARD_TURNS = 1 << 18
ROOT = b"\0" * _DIGEST

_PARTS = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long, last_chars long, open boolean, ends array<long>"
)
_MERGED = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix:

    - node, parent: identities of the prefix and of the one without its last turn (null for the root)
    - depth: number of turns
    - conv_id, parent_conv_id: smallest member of the node and of its parent
    - n_convs, n_children, n_leaves: members, child nodes, childless nodes in the subtree
    - saved_chars: characters that need not be processed again if every prefix in the subtree is processed once

    ``ends`` lists the conversations that end at a node, in ascending blocks: node, conv_ids.
    """

    nodes: DataFrame
    ends: DataFrame


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turns' digests back to back, and their lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        # collect_list leaves nulls out
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")).alias("key"),
        F.transform("turns", lambda t: t["chars"]).alias("chars"),
    )


def _medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


class TernaryTree:
    """A ternary search tree over sequences of numbers. Node 0 stands for the empty prefix.

    A node is linked to siblings with lower and higher symbols, and to the first of its
    children. Nodes are created after their parents.
    """

    def __init__(self) -> None:
        self.symbol, self.low, self.high, self.child = [-1], [0], [0], [0]
        self.parent, self.depth = [-1], [0]

    def _add(self, symbol: int, parent: int) -> int:
        for column, value in ((self.symbol, symbol), (self.low, 0), (self.high, 0), (self.child, 0), (self.parent, parent)):
            column.append(value)
        self.depth.append(self.depth[parent] + 1)
        return len(self.symbol) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Add what is missing of a sequence; returns the node of each of its prefixes."""
        symbols, low, high, child = self.symbol, self.low, self.high, self.child
        path, parent = [0], 0
        for symbol in sequence:
            links, at = child, parent
            while node := links[at]:
                if symbol == symbols[node]:
                    break
                links, at = (low if symbol < symbols[node] else high), node
            else:
                node = links[at] = self._add(symbol, parent)
            path.append(node)
            parent = node
        return path


def _shard_nodes(keys: list[bytes], chars: list[list[int]], members: list[list[int]]) -> pa.RecordBatch:
    """All nodes of one shard, given its distinct keys in order and who has them.

    Nodes on the path to the first or last key are left open: what lies below their open
    children isn't counted in them yet.
    """
    digests = np.frombuffer(b"".join(keys), dtype=f"S{_DIGEST}")
    names, symbols = np.unique(digests, return_inverse=True)
    symbols, bounds = symbols.tolist(), np.cumsum([0, *(len(k) // _DIGEST for k in keys)]).tolist()
    tree = TernaryTree()
    ends: dict[int, list[int]] = {}
    last_chars, opened = {0: 0}, {0}
    for i in _medians_first(len(keys)):
        path = tree.insert(symbols[bounds[i] : bounds[i + 1]])
        ends[path[-1]] = members[i]
        last_chars.update(zip(path[1:], chars[i]))
        if i in (0, len(keys) - 1):
            opened.update(path)
    size, parent = len(tree.symbol), tree.parent
    convs, leaves, children, saved = ([0] * size for _ in range(4))
    first: list[int | None] = [None] * size
    # children come after their parents, so that going backwards every subtree is complete
    for node in range(size - 1, -1, -1):
        if own := ends.get(node):
            convs[node] += len(own)
            first[node] = own[0] if first[node] is None else min(first[node], own[0])
        above = parent[node]
        if node not in opened:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * last_chars[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            convs[above] += convs[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
    ids, names = [ROOT] * size, [n.ljust(_DIGEST, b"\0") for n in names.tolist()]
    for node in range(1, size):
        ids[node] = hashlib.blake2b(ids[parent[node]] + names[tree.symbol[node]], digest_size=_DIGEST).digest()
    columns = [
        ids,
        [None, *(ids[p] for p in parent[1:])],
        tree.depth,
        first,
        [None if p in opened or p < 0 else first[p] for p in parent],
        convs, children, leaves, saved,
        [last_chars[n] for n in range(size)],
        [n in opened for n in range(size)],
        [ends.get(n) for n in range(size)],
    ]
    types = [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.bool_(), pa.list_(pa.int64())]
    names = [field.split()[0] for field in _PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard of sorted keys."""
    keys: list[bytes] = []
    chars: list[list[int]] = []
    members: list[list[int]] = []
    for batch in batches:
        for key, conv_id, lengths in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), batch["chars"]):
            if not keys or key != keys[-1]:
                keys.append(key)
                chars.append(lengths.as_py())
                members.append([])
            members[-1].append(conv_id)
    if keys:
        nodes = _shard_nodes(keys, chars, members)
        yield from (nodes.slice(i, 10_000) for i in range(0, nodes.num_rows, 10_000))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete open nodes, deepest first, by what their open children add."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["node"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_chars"] += saved + (row["n_convs"] - 1) * row.pop("last_chars")
            if row["depth"]:
                above = below.setdefault(row["parent"], [0, 0, 0])
                for i, n in enumerate((1, row["n_leaves"], row["saved_chars"])):
                    above[i] += n
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                (field.split()[0], pa.binary() if field.endswith("binary") else pa.int64()) for field in _MERGED.split(", ")
            ]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of all conversations.

    ``turns`` has columns conv_id, turn, role and text; others are ignored. Turns are
    ordered by ``turn``, null first, and by content where that is equal, so repeated rows
    are repeated turns. A null role or text is empty. ``conversations`` may name (by
    conv_id) conversations without any turn, which are members of the root only. Rows
    without conv_id form one conversation, which counts as -1. An empty table has no nodes.

    Two turns are the same if role and text are; 128-bit digests stand for them. The
    digests of a single conversation must fit into a task, its texts need not.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "prefix-trie")
    keys = stored(_keys(turns, conversations).fillna({"conv_id": -1}), folder, "keys")
    n_turns = keys.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // _SHARD_TURNS)
    # the conversation is part of the order, so that many equal ones can span shards
    parts = stored(
        keys.repartitionByRange(shards, "key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_build, _PARTS),
        folder, "parts",
    )
    opened = parts.where("open").groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")),
        F.any_value("last_chars").alias("last_chars"),
    )
    # two paths per shard at most, whatever the number of conversations
    merged = stored(opened.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_close, _MERGED), folder, "merged")
    tops = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    closed = parts.where("not open").drop("open", "ends", "last_chars")
    nodes = (
        closed.unionByName(merged, allowMissingColumns=True).join(tops, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
        .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    )
    return PrefixTrie(nodes, parts.where("ends is not null").select("node", F.col("ends").alias("conv_ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversations that end at each node: node, ends_sha256."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            found = []
            for own, conv_ids in zip(batch["node"].to_pylist(), batch["conv_ids"]):
                if own != node:
                    if running:
                        found.append((node, running.hexdigest()))
                    node, running = own, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(",".join(map(str, conv_ids.as_py())).encode())
            yield _digests(found)
        if running:
            yield _digests([(node, running.hexdigest())])

    # a node's blocks follow each other, so only one of them is held at a time
    blocks = ends.withColumn("first", F.col("conv_ids")[0]).repartition("node").sortWithinPartitions("node", "first")
    return blocks.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate((pa.binary(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=["node", "ends_sha256"])
