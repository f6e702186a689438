"""A rank over the whole table that does not gather all rows into one task.

``rank().over(Window.orderBy(v))`` has no partition key, so Spark moves every
row into a single partition. Here the rank of a value is computed as one plus
the number of rows with a strictly better value:

1. the distinct values are counted (a partial aggregation);
2. Spark's range partitioner cuts them into ``ranges`` partitions of about
   equal size, in rank order, and each value is tagged with its partition
   (its range); the tagged values are checkpointed, which fixes the ranges
   for both uses below;
3. inside a range, a running sum over the distinct values (a window
   partitioned by range) counts the better rows of the same range;
4. the row counts of the ranges, at most ``ranges`` rows, give how many rows
   lie in better ranges (a running sum over that small table, broadcast);
5. the rank of each distinct value is joined back to the rows.

No step handles more than one range of distinct values in a task; equal
values are counted once per range, so a value shared by many rows is no
burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import work_root


def global_rank(
    df: DataFrame,
    value: str,
    name: str = "rank",
    descending: bool = True,
    ranges: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name``: SQL ``rank()`` of ``value`` over all rows of ``df``.

    Equal values share a rank and the next rank skips. ``value`` must not be
    NULL. ``ranges`` defaults to the session's shuffle partition count, which
    adaptive execution may coalesce (merging neighbouring ranges) when the
    data is small.

    The input is read twice (for the distinct values and for the final
    join). With ``materialize`` it is first written once as a reliable
    checkpoint in the session's shared checkpoint folder, which cuts its
    lineage: an expensive input (such as an aggregation of a large table) is
    computed once, and a lost executor costs a re-read rather than a
    recomputation.
    """
    spark = df.sparkSession
    work_root(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    better = F.desc(value) if descending else F.asc(value)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    spread = counts.repartitionByRange(ranges, better) if ranges else counts.repartitionByRange(better)
    ranged = spread.withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)

    before = Window.partitionBy("__range").orderBy(better).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("__above", F.coalesce(F.sum("__n").over(before), F.lit(0)))

    sizes = ranged.groupBy("__range").agg(F.sum("__n").alias("__size"))
    prior = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__range", F.coalesce(F.sum("__size").over(prior), F.lit(0)).alias("__offset")
    )
    ranks = within.join(F.broadcast(offsets), "__range").select(
        F.col(value).alias("__value"),
        (F.col("__above") + F.col("__offset") + 1).cast("int").alias(name),
    )
    joined = df.join(ranks, df[value] == F.col("__value"), "inner")
    return joined.select(*[df[c] for c in df.columns], F.col(name))
