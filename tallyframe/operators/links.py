"""The weight of every node of a directed, weighted graph under a random walk.

At each step the walk follows one of the node's links, picked by weight, or with the
chance ``1 - follow``, and always at a node without links, jumps to any node. A
node's strength is the share of time that the walk spends there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root


def link_strength(nodes: DataFrame, links: DataFrame, follow: float = 0.85, error: float = 5e-4) -> DataFrame:
    """``node`` and ``strength`` for every row of ``nodes``; strengths sum to 1.

    ``nodes`` has one row per ``node``; ``links`` has ``source``, ``target`` and ``weight``, one row
    per pair, all of them among the nodes. Each strength is within the share ``error`` of the
    exact solution. A round that moves the strengths by ``d`` in total leaves less than
    ``d * follow / (1 - follow)`` to come, and no strength is below ``(1 - follow) / n``, so
    the rounds end when the first is small enough against the second; their number grows
    with the logarithm of ``n / error``. All joins are by sorting, since a broadcast in each
    round would send the strengths of all nodes through the driver again and again.
    """
    work_root(nodes.sparkSession)
    n = nodes.count()
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    steps = links.join(total.hint("merge"), "source").select("source", "target", (follow * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    # what is not passed on is dealt out evenly; it is one number, kept apart from the rows
    state, even = nodes.select("node", F.lit(0.0).alias("passed")).checkpoint(), 1.0 / n if n else 0.0
    while n:
        strength = state.select(F.col("node").alias("source"), (F.col("passed") + even).alias("strength"))
        received = steps.join(strength.hint("merge"), "source").groupBy("target").agg(F.sum(F.col("share") * F.col("strength")).alias("received"))
        after = state.join(received.hint("merge"), state["node"] == received["target"], "left")
        after = after.select("node", F.coalesce("received", F.lit(0.0)).alias("passed"), F.col("passed").alias("before")).checkpoint()
        given, changed = after.agg(F.sum("passed"), F.sum(F.abs(F.col("passed") - F.col("before")))).first()
        state, even = after.select("node", "passed"), (1 - given) / n
        # the part dealt out evenly changes by no more than the passed one
        moved = 2 * changed
        if moved * follow / (1 - follow) <= error * (1 - follow) / n:
            break
    return state.select("node", (F.col("passed") + even).alias("strength"))
