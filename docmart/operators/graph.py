"""Page importance as the stationary distribution of the transition graph.

Power iteration with DataFrames: each step joins the edge list (weights
normalised by each page's outgoing total) with the current ranks and sums
the contributions per target page; rank held by pages without outgoing
edges is spread evenly, as is the 0.15 teleport share. Ranks are frozen
with a reliable checkpoint every step so the plan does not grow, and the
loop stops once no rank moves by more than ``tolerance`` relative to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.session import checkpoint_root

DAMPING = 0.85


def page_rank(
    transitions: DataFrame,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """Ranks of every page of a (from_page, to_page, transitions) edge list.

    A step changes each rank by at most 0.85 times the previous step's
    change, so stopping at a relative change below ``tolerance`` leaves an
    error of a few times ``tolerance``.
    """
    checkpoint_root(transitions.sparkSession)
    edges = transitions.select(
        F.col("from_page").alias("u"), F.col("to_page").alias("v"), F.col("transitions").cast("double").alias("t")
    ).checkpoint(eager=True)  # so that the moves are made once
    out_weight = edges.groupBy("u").agg(F.sum("t").alias("w"))
    nodes = (
        edges.select(F.col("u").alias("page")).union(edges.select(F.col("v").alias("page"))).distinct()
    )
    nodes = nodes.join(out_weight.withColumnRenamed("u", "page"), "page", "left").select(
        "page", (F.col("w").isNull()).alias("dangling")
    ).checkpoint(eager=True)
    n = nodes.count()
    weights = (
        edges.join(out_weight, "u").select("u", "v", (F.col("t") / F.col("w")).alias("p")).checkpoint(eager=True)
    )
    ranks = nodes.select("page", "dangling", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_iterations + 1):
        dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (
            weights.join(ranks.select(F.col("page").alias("u"), "rank"), "u")
            .groupBy("v")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        updated = ranks.join(flow.withColumnRenamed("v", "page"), "page", "left").select(
            "page",
            "dangling",
            F.col("rank").alias("_old"),
            (
                F.lit((1 - DAMPING) / n)
                + F.lit(DAMPING) * (F.coalesce("inflow", F.lit(0.0)) + dangling_mass / F.lit(n))
            ).alias("rank"),
        ).checkpoint(eager=True)
        if i % check_every == 0:
            change = updated.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
            ranks = updated.drop("_old")
            if change is not None and change < tolerance:
                break
        else:
            ranks = updated.drop("_old")
    else:
        raise RuntimeError(f"page ranks did not settle in {max_iterations} steps")
    return ranks.select(F.col("page").alias("page_path"), "rank")
