"""Near-duplicate groups against a comparison of all pairs."""

import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from docmart.llm import neardup
from docmart.llm.components import connected_components
from docmart.llm.neardup import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string"


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_all_pairs(rows):
    """{doc_id: (number of shingles, smallest reachable doc_id)}"""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 75 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (small + large - both):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_comparison_of_all_pairs(spark, size):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet"))
    expected = by_all_pairs([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert found(near_duplicates(docs)) == expected


def test_odd_rows(spark):
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join(base[i : i + 40]) for i in range(0, 12, 2)]  # only neighbours are alike enough
    rows = [(i + 10, t, None) for i, t in enumerate(chain)]
    rows += [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "Two words", "x"), (5, "two\tWORDS", "x")]
    rows += [(None, "one text without an id here", "x"), (6, "One text without an id here", "x"), (7, "a b c d e f", "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    result = near_duplicates(docs)
    assert result.count() == len(rows)
    expected = by_all_pairs([r[:2] for r in rows if r[0]])
    assert {k: v for k, v in found(result).items() if k} == expected
    assert {expected[i][1] for i in range(10, 16)} == {10}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 10]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 99), (200, 101), (150, 200), (7, 7)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(51)} | {99: 99, 100: 99, 101: 101, 150: 101, 200: 101}
    assert {r.node: r.component for r in found.collect()} == expected


def test_links_among_documents_that_share_a_passage(spark):
    # made up: the passage alone leaves two documents just too different, a few more words in common link them
    passage = [f"p{i}" for i in range(174)]
    texts = [passage + [f"s{i // 2}x{j}" for j in range(4)] + [f"o{i}x{j}" for j in range(26)] for i in range(700)]
    rows = [(i * 389 % 700, " ".join(words), None) for i, words in enumerate(texts)]
    expected = by_all_pairs([r[:2] for r in rows])
    assert len({group for _, group in expected.values()}) == 350
    assert found(near_duplicates(spark.createDataFrame(rows, SCHEMA))) == expected


def meet(cells, every):
    schema = ", ".join(f"{c} long" for c in neardup._PAIR_COLUMNS)
    return cells.mapInArrow(partial(neardup._meetings, every=every), schema).collect()


def test_frequent_shingles_are_split_and_still_meet(spark, monkeypatch):
    monkeypatch.setattr(neardup, "_CELL", 10)
    marks = [f"id % {i + 3} as {m}" for i, m in enumerate(neardup._MARKS)]
    rows = spark.range(60).selectExpr("id as node", "id % 50 as component", "100L as size", "7L as shingle", "110L as most", *marks)
    cells = neardup._in_cells(rows)
    assert cells.groupBy("cell").count().agg({"count": "max"}).first()[0] < 60
    pairs = [(r.a, r.b) for r in meet(cells, True)]
    assert sorted(set(pairs)) == [(a, b) for a in range(60) for b in range(a + 1, 60) if b - a != 50]
    assert len(pairs) == len(set(pairs))
    met = {(r.component_a, r.component_b) for r in meet(cells, False)}
    assert met == {(a, b) for a in range(50) for b in range(a + 1, 50)}


def test_rows_of_a_cell_meet_once_and_across_batches():
    def batch(*rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=neardup._CELL_COLUMNS)

    same, other = (7,) * 8, (7,) * 7 + (8,)
    batches = [
        batch((1, 0, 14, 14, 60, 70, *same), (1, 0, 13, 13, 80, 100, *same), (1, 0, 10, 10, 100, 120, *other)),
        batch((1, 0, 11, 10, 100, 120, *same), (1, 0, 12, 12, 110, 90, *same), (2, 0, 15, 15, 80, 100, *same)),
        batch((2, 0, 13, 13, 80, 100, *same), (3, 0, 13, 13, 80, 100, *same)),
    ]
    # 10 and 11 are one component, 14 is too small, 12 shares too little with sets of its size, 15 is in another cell
    found = [tuple(p.values()) for b in neardup._meetings(iter(batches), True) for p in b.to_pylist()]
    assert sorted(f[3:5] for f in found) == [(10, 13), (11, 13), (13, 15)]
    found = [tuple(p.values()) for b in neardup._meetings(iter(batches), False) for p in b.to_pylist()]
    assert sorted(found) == [(10, 13, 0, 11, 13, 1), (13, 15, 0, 13, 15, 0)]


def test_sets_with_too_many_different_shingles_are_not_paired():
    # random sets: each two share a passage, but only neighbours of a pair are alike enough
    random = np.random.default_rng(5)
    draw = lambda n: random.integers(-(2**63), 2**63 - 1, n)
    passage, sets = draw(60), []
    for _ in range(40):
        own = np.append(passage, draw(60))
        sets += [own, np.append(own[:-8], draw(8))]
    row = np.repeat(np.arange(len(sets)), 120)
    bits = neardup._parities(np.concatenate(sets), row, len(sets))
    head = [(1, 0, i, i, 120, 140) for i in range(len(sets))]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in [*zip(*head), *bits.T]], names=neardup._CELL_COLUMNS)
    found = [(p["a"], p["b"]) for b in neardup._meetings(iter([batch]), True) for p in b.to_pylist()]
    assert sorted(found) == [(i, i + 1) for i in range(0, 80, 2)]


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_bands_may_be_split_anywhere(spark, partitions):
    # made up: two texts that differ in one word, and a few others
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words), None), (2, " ".join([*words[:100], "other", *words[101:]]), None)]
    rows += [(i, f"text {i} has nothing in common {i * 7} with {i * 31}", None) for i in range(3, 9)]
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert found(near_duplicates(spark.createDataFrame(rows, SCHEMA))) == by_all_pairs([r[:2] for r in rows])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
