"""Join forms that stay balanced when one key holds many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_outer_join(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
    """Full outer join of ``left`` and ``right`` on the equi-join condition ``on``.

    Adaptive execution can split a skewed key for inner, left, right, semi and
    anti joins but not for a full outer join, so this is built from a left
    outer join plus the right rows that match nothing (an anti join). The
    result has all columns of ``left`` then all of ``right``.
    """
    matched = left.join(right, on, "left")
    unmatched = right.join(left, on, "left_anti")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    return matched.unionByName(unmatched.select(*filler, *[unmatched[c] for c in right.columns]))
