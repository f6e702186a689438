"""Two-sided views of pairwise records, such as a match seen by each team."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def both_sides(
    df: DataFrame,
    first: Mapping[str, str],
    second: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per participant of each input row.

    ``first`` maps output names to the columns that describe the row from its
    first participant's side, ``second`` maps the same output names to the
    columns seen from the other side. Columns in ``keep`` are copied to both
    rows. Both views come from a single scan (``inline`` of a two-element
    array), not from a union of two scans.
    """
    names = list(first)
    if list(second) != names:
        raise ValueError("both sides must name the same output columns")
    views = F.array(
        F.struct(*[F.col(first[n]).alias(n) for n in names]),
        F.struct(*[F.col(second[n]).alias(n) for n in names]),
    )
    return df.select(*keep, F.inline(views))
