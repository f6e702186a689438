"""Stretches of words that repeat with a fixed period, and their removal.

A run is a stretch of consecutive words in which words one period apart are equal,
that holds at least two periods and that no neighbouring word extends. Its period is
the smallest one that it has.

Runs are found with a dictionary of basic factors: for each power of two ``m``, a
number for every string of ``m`` words that names it among its equals. Occurrences of
one factor that follow each other within half its length form an arithmetic
progression, whose step is the factor's own period. A run with a period from ``m`` to
``2 * m - 1`` shows at its first word as the distance to a later progression: to its
first member, or from the last member of the one to the last of the other. At most
three progressions begin within that reach, so candidates stay linear in the text for
each length. One comparison of factors tells whether a candidate begins a run; the few
that do are extended to the right by factors of falling length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import add_columns
from .words import Words, mix

RUNS = "array<struct<start:long,length:long,period:long>>"


def _renumber(values: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names for the ``values`` at positions ``at`` of ``size``: equal for equal values that
    occur twice or more, and a negative number of its own everywhere else. Also the
    positions that share a name."""
    names = -1 - np.arange(size)
    _, which, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[which] > 1
    names[at[shared]] = which[shared]
    return names, at[shared]


def _candidates(names: np.ndarray, at: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances from ``m`` to ``2 * m - 1`` at which runs may begin."""
    order = np.argsort(names[at], kind="stable")
    place, name = at[order], names[at[order]]
    same = name[1:] == name[:-1]
    head = np.flatnonzero(np.concatenate([[True], ~same | (place[1:] - place[:-1] > m // 2)]))
    tail = np.append(head[1:], len(place)) - 1
    group = np.repeat(np.arange(len(head)), tail - head + 1)
    starts, steps = [], []
    for ahead in (1, 2, 3):
        later = np.minimum(group + ahead, len(head) - 1)
        known = (group + ahead < len(head)) & (name[head[later]] == name)
        for step in (place[head[later]] - place, place[tail[later]] - place[tail[group]]):
            good = known & (step >= m) & (step < 2 * m)
            starts.append(place[good])
            steps.append(step[good])
    return np.concatenate(starts), np.concatenate(steps)


def find_runs(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of all runs of at least ``least`` words, by first word
    and period. ``words`` holds a hash for every word of all texts, and ``text`` the number
    of the text it is in; no run crosses from one text to the next."""
    size = len(words)
    names, at = _renumber(mix(words + mix(text.astype(np.uint64))), np.arange(size), size)
    levels, found, m = [names], [np.zeros((2, 0), np.int64)], 1
    while len(at):
        start, step = _candidates(names, at, m)
        fits = start + 2 * step <= size
        start, step = start[fits], step[fits]
        shift = start + step
        begins = (names[start] == names[shift]) & (names[shift - m] == names[shift + step - m])
        # where the word before fits the period too, the run begins earlier
        before = np.maximum(start - 1, 0)
        begins &= (start == 0) | (levels[0][before] != levels[0][before + step])
        found.append(np.stack([start[begins], step[begins]]))
        at = at[at + m < size]
        at = at[names[at + m] >= 0]
        pair = names[at] * np.int64(size) + names[at + m]
        names, at = _renumber(pair, at, size)
        levels.append(names)
        m *= 2
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    end = start + 2 * period
    for level in range(len(levels) - 1, -1, -1):
        # a factor repeats as often as its run has room for it, so the longest may fit more than once
        while True:
            inside = end < size
            more = np.zeros(len(end), bool)
            more[inside] = levels[level][end[inside]] == levels[level][end[inside] - period[inside]]
            if not more.any():
                break
            end[more] += 1 << level
    # a multiple of the smallest period gives the same stretch
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)] & (end - start >= least)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _columns(texts: list[bytes], least: int) -> list[pa.Array]:
    words = Words(texts)
    start, length, period = find_runs(words.hashes, words.text, least)
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    which = words.text[start]
    bounds = np.searchsorted(which, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.first[which], length, period)], ["start", "length", "period"])
    raw = words.buffer.tobytes()
    left = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        here = a + np.flatnonzero(kept[a:b])
        left.append(b" ".join([raw[i:j] for i, j in zip(words.starts[here].tolist(), words.ends[here].tolist())]))
    return [pa.ListArray.from_arrays(pa.array(bounds), runs), pa.array(left, pa.binary()).cast(pa.string())]


def collapse_runs(docs: DataFrame, least: int = 12, carry: list[str] | None = None) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists the runs of at least ``least`` words by first word and period; words are
    numbered from 0 and separated by ASCII white space. ``collapsed`` is the text with
    only the first period of each run, its words joined by one space. A NULL text has no
    words. Words are told apart by 64-bit hashes. Each row is worked on by itself, so
    repeated rows and ids change nothing; memory grows with the longest text.
    """
    return add_columns(docs, f"runs {RUNS}, collapsed string", lambda texts: _columns(texts, least), carry=carry)
