"""Ranks of pages in a small graph."""

import pytest
from pyspark.sql import functions as F

from docmart.operators.graph import page_rank


def test_moves_are_made_once_for_all_steps(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        made.add(1)
        return n

    moves = spark.createDataFrame([("/a", "/b", 2), ("/b", "/a", 1), ("/a", "/a", 2)], "from_page string, to_page string, n long")
    ranks = {r.page_path: r.rank for r in page_rank(moves.select("from_page", "to_page", counted("n").alias("transitions"))).collect()}
    # b = 0.075 + 0.85 * a / 2 and a + b = 1
    assert ranks == pytest.approx({"/a": 0.925 / 1.425, "/b": 0.5 / 1.425}, rel=1e-4)
    assert made.value == 3
