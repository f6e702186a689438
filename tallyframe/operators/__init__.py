"""Reusable relational building blocks.

They are written so that no single task has to hold a whole group: statistics
of a group are aggregated (partially, before the shuffle) and joined back to
the rows, windows only ever run over pre-aggregated tables, and a global rank
is computed over balanced value ranges instead of one ordered partition.
"""

from .groups import attach_group_aggregates, extremes, keep_group_max, top_per_group
from .ranking import global_rank
from .sequence import previous_row, range_segments, running_sum
from .sides import both_sides
from .joins import full_outer_join

__all__ = [
    "attach_group_aggregates",
    "keep_group_max",
    "top_per_group",
    "extremes",
    "global_rank",
    "previous_row",
    "range_segments",
    "running_sum",
    "both_sides",
    "full_outer_join",
]
