"""Per-group statistics attached to rows, group winners and extremes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_condition(left: DataFrame, keys: Sequence[str], renamed: Sequence[str], null_safe: bool):
    conds = []
    for key, other in zip(keys, renamed):
        conds.append(left[key].eqNullSafe(F.col(other)) if null_safe else left[key] == F.col(other))
    return conds


def attach_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    null_safe: bool = True,
) -> DataFrame:
    """Add per-group aggregates to every row of ``df``.

    This is ``agg(...).over(Window.partitionBy(keys))`` without the window: the
    aggregate is computed with a partial (map-side) aggregation, so a group
    holding a large share of the rows is never gathered into one task, and
    the small result is joined back (adaptive execution broadcasts it when it
    is small, and splits skewed partitions otherwise). With ``null_safe`` a
    NULL key is a group value like any other.
    """
    renamed = [f"__key{i}" for i in range(len(keys))]
    grouped = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    grouped = grouped.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)], *list(aggs)
    )
    joined = df.join(grouped, _key_condition(df, keys, renamed, null_safe), "inner")
    return joined.select(*[df[c] for c in df.columns], *[F.col(n) for n in aggs])


def keep_group_max(
    df: DataFrame, keys: Sequence[str], measure: str, null_safe: bool = True
) -> DataFrame:
    """Rows whose ``measure`` equals the largest value of their group; all ties kept.

    Equivalent to ``rank() == 1`` ordered by ``measure`` descending, computed as a
    grouped maximum joined back on the keys and the value, so no sort is needed.
    """
    renamed = [f"__key{i}" for i in range(len(keys))]
    best = df.groupBy(*keys).agg(F.max(measure).alias("__best"))
    best = best.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "__best")
    cond = _key_condition(df, keys, renamed, null_safe) + [df[measure] == F.col("__best")]
    return df.join(best, cond, "inner").select(*[df[c] for c in df.columns])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    method: str = "rank",
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` ranks of each group under ``order``.

    ``method`` is ``rank`` (ties share a rank, the next skips), ``dense_rank``
    (no gaps) or ``row_number`` (exactly ``n`` rows; give ``order`` a total
    order). The rank is kept as column ``name``. Spark pre-limits each group
    before the shuffle, so use this on aggregated tables.
    """
    ranker = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, ranker().over(w)).where(F.col(name) <= n)


def extremes(
    df: DataFrame,
    measure: str,
    high: str = "best",
    low: str = "worst",
    label: str = "kind",
) -> DataFrame:
    """Every row tied at the maximum (labelled ``high``) and at the minimum (``low``).

    One row can appear under both labels. The two extreme values form a
    two-row table, which is broadcast and equi-joined on the measure.
    """
    bounds = df.agg(F.max(measure).alias("__high"), F.min(measure).alias("__low")).select(
        F.inline(
            F.array(
                F.struct(F.lit(high).alias(label), F.col("__high").alias("__value")),
                F.struct(F.lit(low).alias(label), F.col("__low").alias("__value")),
            )
        )
    )
    joined = df.join(F.broadcast(bounds), df[measure] == F.col("__value"), "inner")
    return joined.select(F.col(label), *[df[c] for c in df.columns])
