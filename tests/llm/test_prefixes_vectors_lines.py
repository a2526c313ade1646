"""Conversation prefixes, vector codes and common lines against plain Python. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from docmart.llm import line_dedup, prefix_trie, queries
from docmart.llm.ball_kmeans import nearest, nearest_in_rings, vector_codes
from docmart.llm.line_dedup import PerfectHash, drop_common_lines, line_index
from tests.llm.odd_rows import no_documents, odd_documents

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """{prefix: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, ends)} of {conv_id: [(role, text)]}"""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    found = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in below if p}
        children = sum(len(p) == len(prefix) + 1 for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = sorted(i for i in ids if len(conversations[i]) == len(prefix))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        found[prefix] = (min(ids), len(prefix), parent, len(ids), children, sum(p not in parents for p in below), saved, digest)
    return found


@pytest.mark.parametrize("shards", [1, 8, 23])
def test_prefixes(spark, shards):
    drawn = random.Random(shards)
    conversations = {i: [(drawn.choice("ab"), "x" * drawn.randrange(3)) for _ in range(drawn.randrange(6))] for i in range(150)}
    conversations |= {1000 + i: [("a", "same"), ("b", "again"), ("a", "ünd")] for i in range(100)}
    rows = [(i, d, role, text or None, "extra") for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    drawn.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(r) for r in queries.shared_prefixes(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(got) == Counter(plain_trie(conversations).values())


def test_prefixes_of_odd_turns(spark):
    rows = [(1, None, None, "first", None), (1, 0, "a", None, None), (1, 0, "a", None, None), (2, 5, "", "first", None), (None, 1, "a", "b", None)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children) for r in nodes) == [
        (0, -1, 3, 2), (1, -1, 1, 0), (1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 1, 0),
    ]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0


def plain_codes(vectors, n_parts=8, n_entries=16, rounds=6):
    """(codes by id, errors by id, codebooks) in plain Python numbers"""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // n_parts
    parts = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:n_entries]] for p in range(n_parts)]
    for step in range(rounds + 1):
        found = {
            i: [min((sum((a - b) ** 2 for a, b in zip(x, entry)), n) for n, entry in enumerate(book)) for x, book in zip(own, books)]
            for i, own in parts.items()
        }
        for p in range(n_parts if step < rounds else 0):
            for n in range(len(books[p])):
                if own := [parts[i][p] for i in parts if found[i][p][1] == n]:
                    books[p][n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: bytes(n for _, n in f) for i, f in found.items()}, {i: sum(d for d, _ in f) for i, f in found.items()}, books


def test_vector_codes(spark):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet"))
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    codes, errors, books = plain_codes(rows)
    found = vector_codes(vectors)
    got = found.rows.collect()
    assert {r.vec_id: bytes(r.code) for r in got} == codes and {r.vec_id: r.error for r in got} == errors
    assert found.codebooks.tolist() == books and "embedding" not in found.rows.columns


def test_vector_codes_of_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label int, parts string, code string"
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0] * 3]
    rows = [(i, v, None, "p", "c") for i, v in enumerate([[-0.5, 3e38], [-0.5, 3e38], [0.25, 0.0], *odd])]
    found = vector_codes(spark.createDataFrame([*rows, rows[2]], schema), n_parts=2, n_entries=2)
    assert found.rows.columns == ["vec_id", "label", "parts", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.parts) for r in found.rows.collect()) == [
        (0, b"\1\1", "p"), (1, b"\1\1", "p"), (2, b"\0\0", "p"), (2, b"\0\0", "p"),
    ]
    assert vector_codes(spark.createDataFrame([], schema)).rows.count() == 0


def test_rings_hold_every_nearest_entry():
    drawn = np.random.default_rng(5)
    for spread in (3, 50, 4000):
        parts, entries = drawn.integers(-spread, spread, (3000, 4)), drawn.integers(-spread, spread, (16, 4))
        entries[7] = entries[3]
        for own in (drawn.integers(0, 16, 3000), nearest(parts, entries)[0]):
            for a, b in zip(nearest(parts, entries), nearest_in_rings(parts, entries, own)):
                assert (a == b).all()


def plain_lines(texts, at_least, min_chars=1):
    """(lines, dropped lines, what stays) of each text"""
    lower = lambda s: re.sub("[A-Z]+", lambda m: m[0].lower(), s)
    keys = [[lower(x).strip(" \t\n\x0b\x0c\r") for x in (t or "").split("\n")] for t in texts]
    often = Counter(k for own in keys for k in set(own) if len(k) >= min_chars)
    drop = {k for k, n in often.items() if n >= at_least}
    return [
        (len(own), sum(k in drop for k in own), "\n".join(x for x, k in zip((t or "").split("\n"), own) if k not in drop))
        for t, own in zip(texts, keys)
    ]


@pytest.mark.parametrize("min_chars,index_bytes", [(1, 1 << 20), (0, 1), (6, 1)])
def test_common_lines(spark, monkeypatch, min_chars, index_bytes):
    monkeypatch.setattr(line_dedup, "_INDEX_BYTES", index_bytes)
    monkeypatch.setattr(line_dedup, "_SHARD_LINES", 40)
    real = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    drawn = random.Random(2)
    lines = ["", " ", "Menu", "menu\t", "MENÜ", "menü", "\x1cmenu", "日本", *(f"line {i}" for i in range(90))]
    made = spark.createDataFrame([(i, "\n".join(drawn.choices(lines, k=9))) for i in range(400)], "doc_id long, text string")
    for docs in (real, made):
        rows = docs.collect()
        expected = dict(zip([r.doc_id for r in rows], plain_lines([r.text for r in rows], 3, min_chars)))
        found = drop_common_lines(docs, line_index(docs, 3, min_chars), 3)
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()} == expected


def test_common_lines_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = drop_common_lines(docs, line_index(docs, 2), 2)
    assert sorted(found.columns) == sorted([*docs.columns, "n_lines", "n_dropped"])
    texts = [r.text for r in docs.collect()]
    assert sorted((r.n_lines, r.n_dropped, r.text) for r in found.collect()) == sorted(plain_lines(texts, 2))
    assert drop_common_lines(no_documents(spark), line_index(no_documents(spark))).count() == 0


def test_perfect_hash_has_no_gaps():
    for n in (0, 1, 64, 5000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
        assert sorted(PerfectHash.build(keys).places(keys).tolist()) == list(range(n))
