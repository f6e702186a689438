"""Byte-pair encoding with an automaton compiled from the merge list.

The automaton reads tokens. It accepts a sequence of tokens exactly when
byte-pair encoding would produce that sequence, so encoding a word means finding
the only accepted path that spells it, and decoding means writing the labels of
the path.

Construction starts from one state that every single-byte token leads back to,
and adds one gadget for each merge ``(u, v) -> uv``, in merge order:

* the state after ``u`` is replaced by a copy without the arc ``v``, because
  ``u v`` no longer stays two tokens;
* wherever ``u`` could be read, ``uv`` can be read too, and leads where ``v`` led.

All arcs of one token lead to one state, so a merge adds at most one state. A
state is stored as its difference from the state that it was copied from: the
arc it lost and when. :meth:`MergeAutomaton.arc` reads an arc through these
differences and keeps it in a transition table.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from .batches import binary_slices, slices
from .pieces import TEXT_BYTES, PieceTable, plain_words

#: Entries that a worker keeps in each of its tables of words and transitions.
TABLE_ENTRIES = 600_000
_SHIFT = 20
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a vocabulary and its merges.

    ``labels`` gives the bytes of each token id and whether the token ends a
    word; ``merges`` lists pairs of token ids with the id that they form.
    """

    def __init__(self, labels: dict[int, tuple[bytes, bool]], merges: list[tuple[int, int, int]]):
        self.inner = {b: t for t, (b, ends) in labels.items() if not ends}
        self.final = {b: t for t, (b, ends) in labels.items() if ends}
        self.longest = max(map(len, [*self.inner, *self.final]), default=1)
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made: dict[int, int] = {}
        self.cut: dict[int, int] = {}
        self.table: dict[int, bool] = {}
        formed = {uv for _, _, uv in merges}
        usable = {t for t in labels if t not in formed}
        for time, (u, v, uv) in enumerate(merges):
            if u in usable and v in usable and uv not in usable and self._reads(u, v):
                self.left[uv], self.right[uv], self.made[uv] = u, v, time
                usable.add(uv)
                self.cut[u << _SHIFT | v] = time
        self.inner = {b: t for b, t in self.inner.items() if t in usable}
        self.final = {b: t for b, t in self.final.items() if t in usable}

    def _reads(self, last: int, token: int) -> bool:
        limit, state = _NEVER, last
        while state is not None:  # the state after `last`, then those it was copied from
            arc, grown = token, _NEVER
            while arc is not None:  # the token, then the tokens it grew from at its left
                lost = self.cut.get(state << _SHIFT | arc)
                if lost is not None and lost < limit and lost <= grown:
                    return False
                grown, arc = self.made.get(arc, -1), self.left.get(arc)
            limit, state = self.made.get(state, -1), self.right.get(state)
        return True

    def arc(self, last: int, token: int) -> bool:
        """Whether the state after token ``last`` has an arc for ``token``."""
        key = last << _SHIFT | token
        known = self.table.get(key)
        if known is None:
            if len(self.table) >= TABLE_ENTRIES:
                self.table.clear()
            known = self.table[key] = self._reads(last, token)
        return known

    def path(self, word: bytes) -> list[int]:
        """The token ids of a word: the only accepted path that spells it.

        Longer tokens are tried first. Each start of the word has one accepted
        path at most, so a position that led nowhere is never tried again, and
        the time is proportional to the length of the word.
        """
        size, path, ends, dead = len(word), [], [0], set()
        end = min(size, self.longest)
        while ends[-1] < size:
            start = ends[-1]
            while end > start:
                if end not in dead:
                    token = self.final.get(word[start:]) if end == size else self.inner.get(word[start:end])
                    if token is not None and (not path or self.arc(path[-1], token)):
                        break
                end -= 1
            if end > start:
                path.append(token)
                ends.append(end)
                end = min(size, end + self.longest)
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                dead.add(start)
                path.pop()
                end = ends.pop() - 1
        return path


class WordEncoder:
    """The automaton of a vocabulary file, with the file's own rules for splitting words.

    Each distinct word runs through the automaton once per worker.
    """

    def __init__(self, path: str):
        with open(os.path.expandvars(path), encoding="utf-8") as file:
            text = file.read()
        spec = json.loads(text)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        if not suffix:
            raise ValueError("the vocabulary must mark the ends of words")
        vocab, symbols = model["vocab"], byte_symbols()
        value = {s: b for b, s in enumerate(symbols)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {}
        for token, number in vocab.items():
            if token not in added:
                ends = token.endswith(suffix)
                body = token[: -len(suffix)] if ends else token
                labels[number] = bytes(value[c] for c in body), ends
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.names = {number: token for token, number in vocab.items()} | {n: t for t, n in added.items()}
        self.added = added
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        library = Tokenizer.from_str(text)
        self.normalize = library.normalizer.normalize_str
        self.presplit = library.pre_tokenizer.pre_tokenize_str
        self.value = value
        self.spelled: dict[bytes, bytes] = {}
        self.pieces = PieceTable(self.learn)

    def words(self, piece: str) -> Iterator[bytes]:
        """The words of a piece as UTF-8, split as the vocabulary file says."""
        plain = plain_words(piece)
        if plain:
            yield from (word.encode() for word in plain if word)
        else:
            for word, _ in self.presplit(self.normalize(piece)):
                yield bytes(map(self.value.__getitem__, word))

    def ids(self, word: bytes) -> bytes:
        found = self.spelled.get(word)
        if found is None:
            if len(self.spelled) >= TABLE_ENTRIES:
                self.spelled.clear()
            found = self.spelled[word] = np.array(self.automaton.path(word), "<u4").tobytes()
        return found

    def learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        found = []
        for piece in pieces:
            ids = b""
            for part in self.split.split(piece):
                if part in self.added:
                    ids += self.added[part].to_bytes(4, "little")
                elif part:
                    ids += b"".join(map(self.ids, self.words(part)))
            found.append(ids)
        return found


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def _with(schema: StructType, name: str, kind) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [StructField(name, kind)])


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [(n, batch.column(i)) for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([*(c for _, c in keep), values], [*(n for n, _ in keep), name])


def encode(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add ``name``: the token ids of ``text`` as binary, four little-endian bytes per id
    (``numpy.frombuffer(ids, "<u4")``).

    ``tokenizer`` is the path of a vocabulary file that every worker can read;
    environment variables in it are filled in on the worker. The ids are those
    that the tokenizers library gives without added special tokens; special
    tokens written out in a text take their own id. A NULL or empty text has no
    ids. Every row is kept, repeated rows too; an existing column ``name`` is
    replaced and all others pass through.
    """

    def run(batches):
        table = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text, TEXT_BYTES):
                ids, bounds = table.pieces.encode(part[text].cast(pa.binary()).fill_null(b"").to_pylist())
                yield _replace(part, name, binary_slices(ids, bounds))

    return docs.mapInArrow(run, _with(docs.schema, name, BinaryType()))


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the labels of the token ids in ``ids`` (see :func:`encode`),
    separated by spaces, special tokens included.

    The vocabulary's own label is written, with its mark at the end of a word. A
    NULL or empty ``ids`` gives the empty string.
    """

    def run(batches):
        names = encoder(tokenizer).names
        labels = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        for batch in batches:
            for part in slices(batch, ids):
                raw = part[ids].fill_null(b"").to_pylist()
                out = [" ".join(labels[np.frombuffer(r, "<u4")].tolist()) for r in raw]
                yield _replace(part, name, pa.array(out, pa.string()))

    return docs.mapInArrow(run, _with(docs.schema, name, StringType()))


def token_count(ids: str = "token_ids"):
    """The number of ids in a column made by :func:`encode`."""
    return (F.octet_length(ids) / 4).cast("long")
