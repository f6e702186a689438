"""Words of many texts at once, as numpy arrays of positions and hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and depend on the bytes alone, so
they are equal in every task and every run.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
#: A random value for each byte, and the odd base of the polynomial hash.
_VALUE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASE = int(_RANDOM.integers(0, 1 << 63, dtype=np.uint64)) * 2 + 1
_powers = {}

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 21), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:size]


class Words:
    """The words of ``texts``.

    ``starts`` and ``ends`` are byte positions in ``buffer``, which holds all
    texts with a line feed before and after each; ``first[i]`` is the number of
    words before text ``i`` (one entry more than texts) and ``begin[i]`` the
    position where text ``i`` starts.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        raw = b"\n" + b"\n".join(texts) + b"\n"
        self.buffer = np.frombuffer(raw.lower() if lower else raw, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.begin = np.concatenate([[1], 1 + np.cumsum(sizes)])
        self.space = SPACE[self.buffer]
        edges = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.begin)

    @cached_property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.begin) - 1), np.diff(self.first))

    @cached_property
    def _sums(self) -> np.ndarray:
        out = np.zeros(len(self.buffer) + 1, np.uint64)
        np.cumsum(_VALUE[self.buffer] * _power(_BASE, len(self.buffer)), out=out[1:])
        return out

    def segment_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes between each pair of positions."""
        inverse = _power(pow(_BASE, -1, 1 << 64), len(self.buffer) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.segment_hashes(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all windows of ``size`` words in one text, and a hash of each window."""
        count = max(len(self.starts) - size + 1, 0)
        total = np.zeros(count, np.uint64)
        for i, power in enumerate(_power(_BASE, size).tolist()):
            total += self.hashes[i : i + count] * np.uint64(power)
        inside = np.flatnonzero(self.text[:count] == self.text[size - 1 : size - 1 + count])
        return inside, mix(total[inside])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value per word."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def bytes_per_text(self, marked: np.ndarray) -> np.ndarray:
        """The number of marked bytes of each text; ``marked`` has a flag per byte of ``buffer``."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[self.begin[1:] - 1] - sums[self.begin[:-1]]
