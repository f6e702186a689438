"""Column expressions shared by several analyses; all evaluate inside the JVM."""

from .goals import counted_goal, final_stage, tournament_is
from .text import blank_line, line_tokens, word_total

__all__ = [
    "counted_goal",
    "final_stage",
    "tournament_is",
    "line_tokens",
    "blank_line",
    "word_total",
]
