"""Sequences of actions that many sessions share.

A sequence is grown by one action at a time. Every session keeps only what is left after
the earliest match of a sequence, so the actions found there are all that may follow it,
and only sequences that are frequent enough grow further.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.session import checkpoint_root


def _holders(sessions: DataFrame) -> DataFrame:
    """Action lists with the number of sessions that they stand for: holder, weight, rest.

    Sessions with equal lists become one row. Only a session whose exports differ keeps a
    row for each list; they share a holder, so that it counts once.
    """
    actions = F.filter("actions", lambda a: a.isNotNull()).alias("rest")
    lists = sessions.select("session_id", actions).where(F.size("rest") > 0).distinct()
    exports = lists.groupBy("session_id").agg(F.count("*").alias("n"), F.min("rest").alias("rest"))
    alike = exports.where("n = 1").groupBy("rest").agg(F.count("*").alias("weight"))
    differing = exports.where("n > 1").select(F.col("session_id").alias("of"))
    several = lists.join(differing, F.col("session_id").eqNullSafe(F.col("of")), "left_semi")
    return alike.select(F.concat(F.lit("actions "), F.to_json("rest")).alias("holder"), "weight", "rest").unionByName(
        several.select(
            F.concat(F.lit("session "), F.to_json(F.array("session_id"))).alias("holder"), F.lit(1).alias("weight"), "rest"
        )
    )


def _sessions(rows: DataFrame, *by: str) -> DataFrame:
    """Distinct sessions behind ``rows``, by the given columns."""
    return rows.groupBy(*by, "holder").agg(F.max("weight").alias("weight")).groupBy(*by).agg(F.sum("weight").alias("sessions"))


def frequent_paths(sessions: DataFrame, goal: str, min_share: str = "0.01", min_sessions: int = 10) -> DataFrame:
    """Sequences of two or more actions in many sessions, and how often ``goal`` follows.

    A session holds a sequence if one of its rows has these actions in this order, with any
    others between them. A sequence counts as frequent if at least ``min_share`` of the
    sessions with an action hold it, and at least ``min_sessions``. There is no greatest
    length: a search takes one step more than the longest frequent sequence has actions.

    Returns path, sessions, and purchased_after: sessions in which ``goal`` follows the path.
    """
    checkpoint_root(sessions.sparkSession)
    matches = _holders(sessions).withColumn("path", F.array().cast("array<string>")).checkpoint()
    total = _sessions(matches, "path").agg(F.coalesce(F.sum("sessions"), F.lit(0))).first()[0]
    enough = F.col("sessions") >= max(min_sessions, ceil(Fraction(min_share) * total))
    steps = []
    while not steps or not matches.isEmpty():
        longer = matches.select("*", F.explode(F.array_distinct("rest")).alias("action"))
        steps.append(_sessions(longer, "path", "action").checkpoint())
        after = F.expr("slice(rest, array_position(rest, action) + 1, size(rest))")
        matches = longer.join(steps[-1].where(enough), ["path", "action"]).select(
            "holder", "weight", after.alias("rest"), F.array_append("path", F.col("action")).alias("path")
        ).where(F.size("rest") > 0).checkpoint()
    counted = reduce(DataFrame.unionByName, steps)
    reached = counted.where(F.col("action") == goal).select("path", F.col("sessions").alias("purchased_after"))
    found = counted.where(enough & (F.size("path") > 0)).select(F.array_append("path", F.col("action")).alias("path"), "sessions")
    return found.join(reached, "path", "left").select(
        "path", "sessions", F.coalesce("purchased_after", F.lit(0)).cast("long").alias("purchased_after")
    )
