"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached, for every node in ``links``.

    ``links`` has two columns of one type, in any order and with repeats; rows
    with a NULL are dropped. Each round ties the larger neighbours of every node
    to its smallest neighbour, then all its smaller neighbours to the smallest of
    them, until nothing changes and every component is a star around its smallest
    node. That takes about as many rounds as the logarithm of the longest chain.
    Rounds are checkpointed in the shared folder, so a lost executor costs a
    re-read.
    """
    work_root(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))).distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        near = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(near, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        near = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(near, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        pairs = small.where("node != root").distinct().checkpoint()
