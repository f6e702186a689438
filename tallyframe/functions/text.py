"""Tokenising of text lines.

A line splits into words at every single space (U+0020) after its trailing
spaces are removed. Leading and doubled spaces therefore give empty words, an
empty line is one empty word, and a non-empty line of only spaces has no words.
Tabs, punctuation and letter case stay inside the words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_line(line: Column) -> Column:
    """True for the empty line and for lines made only of spaces."""
    return F.rtrim(line) == F.lit("")


def line_tokens(line: Column) -> Column:
    """The words of a line as an array of strings (see the module rule)."""
    only_spaces = (line != F.lit("")) & blank_line(line)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ", -1)
    )


def word_total(line: Column) -> Column:
    """Number of non-empty words of a line: its runs of non-space characters."""
    trimmed = F.trim(line)
    return F.when(trimmed == F.lit(""), F.lit(0)).otherwise(F.size(F.split(trimmed, " +", -1)))
