"""Groups of near-duplicate documents by the share of word sequences they have in common.

Documents are sets of shingles. Sets that could be similar are found by chosen paths:
each of several trees branches the sets by the least hash of their shingles under one
hash function, so two sets take the same branch as often as they are similar. Nodes
with few sets are compared exhaustively; larger ones branch again, by two further
functions. A pair at the least similarity stays together in one tree with a chance of
0.79 or more at 0.85 and three more levels, so all eight trees miss it with one of
3 in a million.

In a small node, sketches of 32 short hashes rule out nearly all pairs. Only the sets
that are left are built again from their texts and compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .batches import add_columns, binary_slices, gather
from .components import components
from .simhash import _forest
from .words import Words, mix

#: Hash functions, and the trees that begin with one of them each.
_FUNCTIONS, _TREES = 32, 8
_RANDOM = np.random.Generator(np.random.PCG64(85)).integers(0, 1 << 64, (2, _FUNCTIONS), np.uint64) | np.uint64(1)
#: Sets that a small node holds at most, and levels at which a larger one branches again.
#: After them it is compared in blocks.
_NODE, _LEVELS = 4096, 3
#: Rows of a key that are broadcast at most; a longer table is joined by a shuffle.
_BROADCAST = 1_000_000
#: Pairs of sketches that are compared at once.
_PAIRS = 1 << 17


def _shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all shingles, text after text, and where each text's begin (one entry more than texts)."""
    words = Words(texts, lower=True)
    count = np.diff(words.first)
    which, hashes = [], []
    for length in range(1, size + 1):
        first, value = words.windows(length)
        text = words.text[first]
        chosen = slice(None) if length == size else count[text] == length
        which.append(text[chosen])
        hashes.append(value[chosen])
    text, value = np.concatenate(which), np.concatenate(hashes)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _signatures(texts: list[bytes], size: int) -> list[pa.Array]:
    values, bounds = _shingles(texts, size)
    full = np.flatnonzero(np.diff(bounds))
    least = np.zeros((len(texts), _FUNCTIONS), np.uint64)
    if len(full):
        for i, (mask, factor) in enumerate(_RANDOM.T):
            least[full, i] = np.minimum.reduceat((values ^ mask) * factor, bounds[full])
    least = mix(least)
    branches = mix(least[:, :: _FUNCTIONS // _TREES] + np.arange(_TREES, dtype=np.uint64)).view(np.int64)
    sketch = binary_slices(least.astype(np.uint16).ravel(), np.arange(len(texts) + 1) * _FUNCTIONS)
    nodes = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * _TREES), pa.array(branches.ravel()))
    return [pa.array(np.diff(bounds)), pa.array(_set_keys(values, bounds)), sketch, nodes]


def _whole_sets(texts: list[bytes], size: int) -> list[pa.Array]:
    values, bounds = _shingles(texts, size)
    return [pa.array(_set_keys(values, bounds)), binary_slices(values, bounds)]


def _measured(keys: DataFrame) -> tuple[DataFrame, int]:
    """A checkpoint of ``keys``, marked for a broadcast if it is small enough, and its number of rows."""
    keys = keys.checkpoint()
    count = keys.count()
    return (F.broadcast(keys) if count <= _BROADCAST else keys), count


def _small_nodes(level: DataFrame) -> DataFrame:
    """All sets with a node that is small enough, after branching the others."""
    finished = []
    for depth in range(_LEVELS + 1):
        large, count = _measured(level.groupBy("node").agg(F.count("*").alias("held")).where(F.col("held") > _NODE))
        finished.append(level.join(large, "node", "left_anti").select("node", "set_key", "n_shingles", "sketch"))
        if not count:
            return _union(finished)
        held = level.join(large, "node")
        if depth < _LEVELS:
            # the next two hash functions of the tree, two bytes of the sketch each
            nexts = [f"substring(sketch, 2 * ((tree * {_FUNCTIONS // _TREES} + {2 * depth + i}) % {_FUNCTIONS}) + 1, 2)" for i in (1, 2)]
            nodes = F.array(*(F.xxhash64("node", F.lit(i), F.expr(value)) for i, value in enumerate(nexts)))
        else:
            # blocks of half a node's size, of which every two meet in one node
            held = held.withColumn("blocks", F.ceil(2 * F.col("held") / _NODE)).withColumn("block", F.expr("pmod(xxhash64(set_key), blocks)"))
            nodes = F.transform(F.expr("sequence(0L, blocks - 1)"), lambda b: F.xxhash64("node", F.least("block", b), F.greatest("block", b)))
        # written, so that the whole first level is not built again for each further one
        level = held.select("tree", F.explode(nodes).alias("node"), "set_key", "n_shingles", "sketch").checkpoint()
    return _union([*finished, level.select("node", "set_key", "n_shingles", "sketch")])


def _union(tables: list[DataFrame]) -> DataFrame:
    whole, *others = tables
    for table in others:
        whole = whole.unionByName(table)
    return whole


def _families(percent: int, limit: int):
    """Sets of one node that may be similar, with a name for the family that they form there.

    A family of more than ``limit`` sets is cut into blocks, of which every two form a family.
    """
    # far below the share of equal hashes that similar sets have
    least = int(_FUNCTIONS * (percent / 100 - 0.35))

    def pairs(node, size, sketch):
        left = np.arange(len(node))
        for ahead in range(1, len(node)):
            left = left[left + ahead < len(node)]
            left = left[node[left] == node[left + ahead]]
            if not len(left):
                return
            for a in np.array_split(left, len(left) // _PAIRS + 1):
                b = a + ahead
                fits = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                a, b = a[fits], b[fits]
                near = (sketch[a] == sketch[b]).sum(1) >= least
                yield a[near], b[near]

    def run(batches):
        rows = gather(batches)
        if rows is None:
            return
        node = rows["node"].to_numpy()
        order = np.argsort(node, kind="stable")
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(-1, _FUNCTIONS)[order]
        key = rows["set_key"].to_numpy()[order]
        root = _forest(len(node), pairs(node[order], rows["n_shingles"].to_numpy()[order], sketch))
        name = np.zeros(len(node), np.uint64)
        np.add.at(name, root, mix(key.view(np.uint64)))
        held = np.bincount(root, minlength=len(node))[root]
        blocks = np.where(held > limit, -(-2 * held // limit), 1)
        blocks[held == 1] = 0
        row = np.repeat(np.arange(len(node)), blocks)
        other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        block = key[row] % blocks[row]
        two = (np.minimum(block, other) << 32) + np.maximum(block, other)
        family = mix(name[root[row]] + mix(two.astype(np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(family), pa.array(key[row])], ["family", "set_key"])

    return run


def _joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest position that each set reaches through sets of enough similarity."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    begin = np.cumsum(size) - size
    known, which = np.unique(np.concatenate(sets), return_inverse=True)
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        # sets that already belong together need no comparison
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        if len(others):
            mark = np.zeros(len(known), np.int32)
            mark[which[begin[i] : begin[i] + size[i]]] = 1
            common = np.add.reduceat(mark[which], begin)[others]
            near = others[100 * common >= percent * (size[i] + size[others] - common)]
            met = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, met)] = met[0]
    return root


def _compare(percent: int):
    def run(batches):
        rows = gather(batches)
        if rows is None:
            return
        family, key, data = rows["family"].to_numpy(), rows["set_key"].to_numpy(), rows["shingles"]
        order = np.argsort(family, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            root = _joined([np.frombuffer(data[i].as_py(), np.uint64) for i in members.tolist()], percent)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(key[members[linked]]), pa.array(key[members[root[linked]]])], ["a", "b"])

    return run


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 85, limit: int = 1000) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ASCII letters are lower-cased, words are separated by ASCII white space, and a
    document is the set of its sequences of ``shingle`` words, or its whole sequence if it
    has fewer words. Two documents link when at least ``percent`` of all their shingles are
    in both. ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included; it is NULL if no document of the group has an id. ``kept``
    tells whether it is the document's own. A document without words, or with a NULL text,
    links with nothing.

    Rows with equal texts link like any others, whatever their ids. ``limit`` is the number of
    different sets that one comparison takes, and changes only how the work is dealt. A family
    of more sets that are all alike is compared in blocks, which takes time with the square
    of its size, spread over tasks. Sets and shingles are told apart by 64-bit hashes.
    """
    work_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("body"))
    columns = "n_shingles long, set_key long, sketch binary, nodes array<long>"
    signed = add_columns(rows, columns, lambda texts: _signatures(texts, shingle), carry=["doc_id", "body"]).checkpoint()
    details = F.any_value(F.struct("n_shingles", "sketch", "nodes", "body")).alias("set")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"), details).select("set_key", "least", "set.*").checkpoint()

    level = sets.select("set_key", "n_shingles", "sketch", F.posexplode("nodes").alias("tree", "node"))
    dealt = _small_nodes(level).repartition("node")
    families = dealt.mapInArrow(_families(percent, limit), "family long, set_key long").distinct().checkpoint()
    bodies, _ = _measured(sets.join(families.select("set_key").distinct(), "set_key", "left_semi").select("body"))
    texts = rows.join(bodies, "body", "left_semi").select("text")
    whole = add_columns(texts, "set_key long, shingles binary", lambda t: _whole_sets(t, shingle), carry=[]).dropDuplicates(["set_key"])
    links = families.join(whole, "set_key").repartition("family").mapInArrow(_compare(percent), "a long, b long")

    roots = components(links).withColumnRenamed("node", "set_key")
    placed = sets.select("set_key", "least").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select("set_key", "component_id")
    linked = signed.where("n_shingles > 0").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
