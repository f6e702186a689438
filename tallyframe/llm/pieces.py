"""Token ids of texts by way of their distinct pieces.

A piece is text between white space. The vocabularies used here split words at
white space, so the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from .words import Words

#: Pieces that a worker remembers.
PIECES = 800_000
#: Bytes of text whose distinct pieces are looked up together. For a moment, the arrays
#: of positions and hashes take many times as much memory.
TEXT_BYTES = 1 << 19
_MARKS = ".,;:!?*#%&$|"


def plain_words(piece: str) -> tuple[str, str] | None:
    """A piece as one lower-case word and the marks after it; either may be empty.

    This is how the vocabulary files split Latin letters with marks behind them,
    the most common pieces by far. Other pieces give None.
    """
    body = piece.rstrip(_MARKS)
    lower = body.lower()
    if not body or (lower.isalpha() and max(lower) < "ɐ"):
        return lower, piece[len(body):]
    return None


class PieceTable:
    """Remembers the ids of pieces; ``learn`` gives those of new ones, as little-endian
    32-bit integers. After ``limit`` pieces it forgets all and begins anew.

    Pieces are told apart by their 64-bit hashes. A few large arrays hold these in order and
    the ids, which takes much less memory than an object for each piece."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]], limit: int = PIECES):
        self.learn, self.limit = learn, limit
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.ends = np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def add(self, hashes: np.ndarray, places: np.ndarray, found: list[bytes]) -> None:
        """Remember the ids of new pieces; ``places`` says where their hashes belong."""
        ends = len(self.ids) + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        starts = np.concatenate([[len(self.ids)], ends[:-1]])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts, self.ends = np.insert(self.starts, places, starts), np.insert(self.ends, places, ends)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text starts and ends in it."""
        words = Words(texts)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.searchsorted(self.hashes, hashes, "right") == at
        if new.any():
            raw, places = memoryview(words.buffer), first[new]
            pieces = [str(raw[a:b], "utf-8") for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
            self.add(hashes[new], at[new], self.learn(pieces))
            at = np.searchsorted(self.hashes, hashes)
        begins, counts = self.starts[at], (self.ends[at] - self.starts[at])[which]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begins[which] - bounds[:-1], counts) + np.arange(bounds[-1])
        return self.ids[places], bounds[words.first]
