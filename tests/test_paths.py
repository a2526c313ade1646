"""Frequent action sequences, compared with every subsequence of every session."""

import random
from collections import defaultdict
from itertools import combinations

from docmart.operators.paths import frequent_paths

_SCHEMA = "session_id string, actions array<string>"


def _expected(rows, least):
    holders = defaultdict(set)
    for session, actions in rows:
        actions = [a for a in actions or [] if a is not None]
        for n in range(1, len(actions) + 1):
            for path in combinations(actions, n):
                holders[path].add(session)
    return {p: (len(s), len(holders.get((*p, "purchase"), ()))) for p, s in holders.items() if len(p) > 1 and len(s) >= least}


def _found(df):
    rows = df.collect()
    assert len({tuple(r.path) for r in rows}) == len(rows)
    return {tuple(r.path): (r.sessions, r.purchased_after) for r in rows}


def test_same_paths_as_by_listing_all(spark):
    rng = random.Random(5)
    names = ["login", "search", "Search", "view", "purchase", None]
    rows = [(f"s{i % 90}", rng.choices(names, k=rng.randrange(10))) for i in range(110)]  # some sessions exported twice
    rows += rows[:20] + [("s1", None), ("none", [None]), (None, ["login", "view"])]
    found = _found(frequent_paths(spark.createDataFrame(rows, _SCHEMA), "purchase", "0.05", 4))
    total = len({s for s, actions in rows if any(actions or [])})
    assert found == _expected(rows, max(4, -(-total * 5 // 100)))
    assert any(len(path) > 3 for path in found)


def test_long_paths_and_empty_tables(spark):
    steps = [f"step {i}" for i in range(7)]
    long = spark.createDataFrame([(str(i), steps) for i in range(10)], _SCHEMA)
    assert _found(frequent_paths(long, "step 6"))[tuple(steps)] == (10, 0)
    assert frequent_paths(long.limit(0), "purchase").count() == 0
