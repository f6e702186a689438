"""Predicates on goal and match columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counted_goal(own_goal: Column) -> Column:
    """True when a goal counts for its scorer.

    The own-goal flag is raw text. A goal counts when the flag is NULL or reads
    ``false`` or ``0`` in any letter case; every other value, including ``NA``,
    marks a goal that is not credited to the scorer.
    """
    return own_goal.isNull() | F.lower(own_goal).isin("false", "0")


def final_stage(tournament: Column, name: str) -> Column:
    """Matches of a tournament proper: the lower-cased name contains ``name``
    and does not contain ``qualification``. No trimming is applied."""
    lowered = F.lower(tournament)
    return lowered.contains(name) & ~lowered.contains("qualification")


def tournament_is(tournament: Column, name: str) -> Column:
    """Exact match of the lower-cased tournament name (no trimming)."""
    return F.lower(tournament) == F.lit(name)
