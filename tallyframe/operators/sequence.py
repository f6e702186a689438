"""Order-dependent values per key (previous row, running sums) without one
task per key.

A window partitioned by a key sends every row of that key to one task, so a
key holding a large share of the rows becomes a straggler. Both operators here
accept a ``segment``: a non-NULL value that never decreases along the order
within a key, such as the year of a date. The window then runs per (key,
segment), and values that cross a segment boundary are stitched together from
a small table with one row per (key, segment).

``segment="ranges"`` derives the segments from the data with Spark's range
partitioner over (key, order): every segment holds about the same number of
rows, so even one key with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import work_root

Order = Sequence["str | Column"]


def range_segments(df: DataFrame, key: str, order: Order, parts: int | None = None) -> DataFrame:
    """Add ``__seg``: the number of the range of (key, order) a row falls in.

    Ranges are cut by Spark's range partitioner into pieces of about equal
    size: ``parts`` of them, or by default the session's shuffle partition
    count, which adaptive execution may coalesce (merging neighbouring ranges,
    so the numbers stay in order) when the data is small. The tagged rows are
    checkpointed in the shared checkpoint folder, which fixes the ranges for
    every later use of them.
    """
    spark = df.sparkSession
    work_root(spark)
    cols = [F.col(key), *[F.col(c) if isinstance(c, str) else c for c in order]]
    spread = df.repartitionByRange(parts, *cols) if parts else df.repartitionByRange(*cols)
    return spread.withColumn("__seg", F.spark_partition_id()).checkpoint(eager=True)


def _segmented(df: DataFrame, key: str, order: Order, segment) -> DataFrame:
    if isinstance(segment, str) and segment == "ranges":
        # Partitioning the tagged rows by range of segment number, one
        # partition per segment, satisfies the clustering on (key, segment)
        # that the windows and the per-segment totals need, so it replaces
        # their hash shuffle; it keeps one segment per task, where hashing
        # segment numbers could stack several segments into one task, and an
        # explicit count keeps adaptive execution from merging them.
        tagged = range_segments(df, key, order)
        # one number from the checkpointed tags: how many segments there are
        segments = (tagged.agg(F.max("__seg")).first()[0] or 0) + 1
        return tagged.repartitionByRange(segments, F.col("__seg"))
    return df.withColumn("__seg", segment)


def previous_row(
    df: DataFrame,
    key: str,
    order: Order,
    carry: Sequence[str],
    segment: Column | str | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: the value of the row that
    comes just before in ``order`` among rows of the same ``key``; NULL on the
    first row of a key. Also adds ``__has_prev``.

    ``order`` holds column names or sort expressions (``F.desc(...)``). Without
    a ``segment`` this is a plain ``lag`` over ``partitionBy(key)``. With one,
    the lag runs per (key, segment), and the first row of a segment takes the
    last row of the nearest earlier segment of the same key.
    """
    if segment is None:
        w = Window.partitionBy(key).orderBy(*order)
        return df.select(
            "*",
            *[F.lag(c).over(w).alias(prefix + c) for c in carry],
            F.lag(F.lit(True)).over(w).isNotNull().alias("__has_prev"),
        )

    seg = _segmented(df, key, order, segment)
    w = Window.partitionBy(key, "__seg").orderBy(*order)
    local = seg.select(
        "*",
        *[F.lag(c).over(w).alias("__local_" + c) for c in carry],
        F.lag(F.lit(True)).over(w).isNotNull().alias("__local_has"),
        F.lead(F.lit(True)).over(w).isNull().alias("__is_tail"),
    )
    # the last row of each segment, read off the same windowed rows (one
    # shuffle serves both uses), then the tail of the previous segment
    tails = local.where(F.col("__is_tail")).select(
        F.col(key).alias("__tkey"),
        F.col("__seg").alias("__tseg"),
        F.struct(*[F.col(c).alias("__c_" + c) for c in carry]).alias("__last"),
    )
    w_seg = Window.partitionBy("__tkey").orderBy("__tseg")
    before = tails.select("__tkey", "__tseg", F.lag("__last").over(w_seg).alias("__before"))
    joined = local.join(
        before,
        local[key].eqNullSafe(F.col("__tkey")) & (local["__seg"] == F.col("__tseg")),
        "left",
    )
    has_prev = F.col("__local_has") | F.col("__before").isNotNull()
    return joined.select(
        *[local[c] for c in df.columns],
        *[
            F.when(F.col("__local_has"), F.col("__local_" + c))
            .otherwise(F.col("__before")["__c_" + c])
            .alias(prefix + c)
            for c in carry
        ],
        has_prev.alias("__has_prev"),
    )


def running_sum(
    df: DataFrame,
    key: str,
    order: Order,
    value: str,
    name: str,
    segment: Column | str | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that
    come strictly before in ``order`` (0 for the first row). Rows tied in
    ``order`` are taken one after another, so give ``order`` a total order
    when ties must not matter.

    With a ``segment`` the sum runs per (key, segment), and each segment adds
    the totals of the earlier segments of its key, summed over a table with
    one row per (key, segment).
    """
    if segment is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)))

    seg = _segmented(df, key, order, segment)
    w = Window.partitionBy(key, "__seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = seg.withColumn("__local", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = seg.groupBy(key, "__seg").agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(key).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("__okey"),
        F.col("__seg").alias("__oseg"),
        F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"),
    )
    joined = local.join(
        offsets,
        local[key].eqNullSafe(F.col("__okey")) & (local["__seg"] == F.col("__oseg")),
        "inner",
    )
    return joined.select(
        *[local[c] for c in df.columns], (F.col("__local") + F.col("__offset")).alias(name)
    )
