"""Groups of near-duplicate documents by the Hamming distance of fingerprints.

A fingerprint has 64 bits. Each bit is the majority of that bit over the hashes
of all shingles of a document. Documents link when their fingerprints differ in
few bits, and a group is everything that links reach.

Fingerprints that differ in at most ``k`` bits agree in full in one of ``k + 1``
blocks of bits. Every distinct fingerprint goes to a task once per block, with
that block turned to the front. There the sorted fingerprints are a binary trie,
which is joined with itself from the nodes below the front block: pairs of nodes
are descended together, each step adds the bits in which their paths differ, and
a pair over the limit is dropped with everything below it. A task returns a
spanning forest of the links it finds, so dense groups stay linear in size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns
from .components import components

#: Node pairs that are descended at once; more wait on a stack.
_PAIRS = 1 << 18


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, count)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return int(np.packbits(bits.sum(0, dtype=np.uint32) * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, carry: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long) to every document.

    ASCII letters are lower-cased and words are separated by ASCII white space.
    A document with fewer than ``shingle`` words is one shingle; one without
    words, or with a NULL text, has fingerprint 0.
    """
    compute = lambda texts: [pa.array([_fingerprint(t, shingle) for t in texts], pa.int64())]
    return add_columns(docs, "fingerprint long", compute, carry=carry)


def _descend(trie: np.ndarray, start: int, limit: int):
    """Pairs of positions in the sorted array ``trie`` whose values agree in the first
    ``start`` bits and differ in at most ``limit`` bits."""
    size = len(trie)
    top = trie >> np.uint64(64 - start)
    lo = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])) if size else np.zeros(0, np.int64)
    hi = np.append(lo[1:], size)[: len(lo)]
    many = hi - lo > 1
    waiting = [(start, lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int8))]
    while waiting:
        depth, a0, a1, b0, b1, errors = waiting.pop()
        if not len(a0):
            continue
        if len(a0) > _PAIRS:
            half = len(a0) // 2
            waiting += [(depth, *(x[part] for x in (a0, a1, b0, b1, errors))) for part in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            close = np.bitwise_count(trie[a] ^ trie[b]) <= limit
            yield a[close], b[close]
            a0, a1, b0, b1, errors = (x[~single] for x in (a0, a1, b0, b1, errors))
        if depth == 64 or not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64(2 * int(bit) - 1)
        am, bm = (np.searchsorted(trie, (trie[x] & above) | bit) for x in (a0, b0))
        same = a0 == b0
        down = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1)]
        down.append(tuple(x[~same] for x in (am, a1, b0, bm, errors + 1)))
        joined = [np.concatenate(x) for x in zip(*down)]
        alive = (joined[1] > joined[0]) & (joined[3] > joined[2]) & (joined[4] <= limit)
        alive &= (joined[0] != joined[2]) | (joined[1] - joined[0] > 1)
        waiting.append((depth + 1, *(x[alive] for x in joined)))


def _forest(size: int, pairs) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches through ``pairs``."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            ends = root[a], root[b]
            apart = ends[0] != ends[1]
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(*ends)[apart], np.minimum(*ends)[apart])
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def links(prints: DataFrame, limit: int = 3) -> DataFrame:
    """``a`` and ``b``: links that join all fingerprints (column ``fingerprint``, no NULL)
    that are at most ``limit`` bits apart, directly or through others."""
    edges = np.linspace(0, 64, limit + 2).round().astype(int)

    def run(batches):
        turned = {b: [] for b in range(limit + 1)}
        for batch in batches:
            block, value = batch["block"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            for b in turned:
                turned[b].append(value[block == b])
        for b, parts in turned.items():
            left, width = int(edges[b]), int(edges[b + 1] - edges[b])
            value = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            if left:
                value = (value << np.uint64(left)) | (value >> np.uint64(64 - left))
            value.sort()
            root = _forest(len(value), _descend(value, width, limit))
            linked = np.flatnonzero(root != np.arange(len(value)))
            pair = np.stack([value[linked], value[root[linked]]])
            if left:
                pair = (pair >> np.uint64(left)) | (pair << np.uint64(64 - left))
            yield pa.RecordBatch.from_arrays([pa.array(p.view(np.int64)) for p in pair], ["a", "b"])

    blocks = F.array(*(
        F.struct(F.lit(b).alias("block"), F.expr(f"shiftrightunsigned(fingerprint, {64 - edges[b + 1]}) & {(1 << int(edges[b + 1] - edges[b])) - 1}L").alias("key"))
        for b in range(limit + 1)
    ))
    dealt = prints.select("fingerprint", F.inline(blocks)).repartition("block", "key")
    return dealt.select("block", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included; it is NULL if no document of the group has an id.
    Equal fingerprints link at distance 0, so empty documents form one group.
    """
    prints = fingerprints(docs, shingle, carry=["doc_id"]).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(distinct, limit)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.select("fingerprint", "root").join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
