"""The tree of all conversation beginnings, with what sharing them would save.

Every distinct sequence of first turns is a node. Nodes are found by truncation: from
the deepest turn upwards, conversations that end at a depth are merged with the nodes
that survive from below, each node is counted, and its last turn is stripped, which
leaves the key of its parent to merge by at the next depth. One such descent finds
the nodes and adds up what lies below them.

Conversations are dealt to tasks in the order of their turns, so a subtree lies in
neighbouring rows and each task peels its own range. Only the beginnings of the first
and last conversation of a range can go on in another task. They come back as partial
sums, a few rows for each task, and are peeled once more together.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .batches import gather
from .words import mix

#: What a node has collected: members, smallest member, children, childless nodes and savings below.
_SUMS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["depth", "key", "parent", "size", *_SUMS]
_NONE = np.iinfo(np.int64).max
_FOUND = "part string, " + ", ".join(f"{c} long" for c in [*_NODE, "parent_conv_id"]) + ", ends string"


def _paths(batches):
    """Replace the hashes of single turns by those of all turns up to each."""
    for batch in batches:
        turns = batch["path"]
        values = turns.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))])
        place = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ mix(place.astype(np.uint64) + np.uint64(1))))])
        keys = mix(sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))).view(np.int64)
        path = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], path, batch["sizes"]], ["conv_id", "path", "sizes"])


def _peel(rows: dict[str, np.ndarray], unfinished: np.ndarray) -> dict[str, np.ndarray]:
    """Merge rows of equal keys into nodes, from the deepest up, and give each node's sums to its parent.

    Nodes with a key in ``unfinished`` keep what they have so far and give nothing. The
    parent's smallest member is given where the parent is finished.
    """
    order = np.argsort(rows["depth"], kind="stable")
    rows = {c: v[order] for c, v in rows.items()}
    deepest = int(rows["depth"][-1]) if len(order) else -1
    edges = np.searchsorted(rows["depth"], np.arange(deepest + 2))
    levels, given = [], {c: np.zeros(0, np.int64) for c in _NODE}
    for depth in range(deepest, -1, -1):
        here = {c: np.concatenate([v[edges[depth] : edges[depth + 1]], given[c]]) for c, v in rows.items()}
        keys, first, which = np.unique(here["key"], return_index=True, return_inverse=True)
        node = {c: here[c][first] for c in ("depth", "key", "parent", "size")}
        for c in _SUMS:
            node[c] = np.full(len(keys), _NONE if c == "conv_id" else 0)
            (np.minimum if c == "conv_id" else np.add).at(node[c], which, here[c])
        done = node["done"] = ~np.isin(keys, unfinished)
        node["n_leaves"][done & (node["n_children"] == 0)] = 1
        node["saved_tokens"][done] += ((node["n_convs"] - 1) * node["size"])[done]
        levels.append(node)
        given = {c: node[c][done] for c in _SUMS} | {"key": node["parent"][done]}
        given["n_children"] = np.ones(done.sum(), np.int64)
        given |= {c: np.zeros(done.sum(), np.int64) for c in ("depth", "parent", "size")}
    for node, above in zip(levels, [*levels[1:], None]):
        node["parent_conv_id"] = np.full(len(node["key"]), _NONE)
        if above is not None:
            place = np.searchsorted(above["key"], node["parent"])
            node["parent_conv_id"] = np.where(above["done"][place], above["conv_id"][place], _NONE)
    return {c: np.concatenate([node[c] for node in levels]) for c in [*_NODE, "parent_conv_id", "done"]}


def _batch(part, nodes: dict[str, np.ndarray], ends) -> pa.RecordBatch:
    """Rows of ``_FOUND``; the largest integer stands for NULL."""
    columns = [pa.array(nodes[c], mask=nodes[c] == _NONE) for c in [*_NODE, "parent_conv_id"]]
    return pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *columns, pa.array(ends, pa.string())], ["part", *_NODE, "parent_conv_id", "ends"])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _peel_range(batches):
    """The nodes of one task's conversations, which come in the order of their turns."""
    rows = gather(batches)
    if rows is None:
        return
    rows = rows.combine_chunks()
    ids = rows["conv_id"].to_numpy()
    paths = rows["path"].combine_chunks()
    depth = paths.value_lengths().to_numpy().astype(np.int64)
    keys = paths.flatten().to_numpy()
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    bounds = np.concatenate([[0], np.cumsum(depth)])
    last = np.where(depth > 0, np.append(keys, 0)[bounds[1:] - 1], 0)
    new = np.flatnonzero(np.concatenate([[True], (last[1:] != last[:-1]) | (depth[1:] != depth[:-1])]))
    until = np.append(new[1:], len(ids))

    # one row for each turn of each distinct conversation, and the root
    count = depth[new]
    turn = np.repeat(bounds[new] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    level = turn - np.repeat(bounds[new], count)
    nodes = {c: np.zeros(len(turn), np.int64) for c in _NODE}
    nodes |= {"depth": level + 1, "key": keys[turn], "size": sizes[turn], "conv_id": np.full(len(turn), _NONE)}
    nodes["parent"] = np.where(level > 0, keys[turn - 1], 0)
    at = np.cumsum(count) - 1
    nodes = {c: np.append(v, _NONE if c == "conv_id" else 0) for c, v in nodes.items()}
    at[count == 0] = len(turn)
    nodes["n_convs"][at] = until - new
    nodes["conv_id"][at] = ids[new]

    border = np.unique(np.concatenate([[0], keys[bounds[0] : bounds[1]], keys[bounds[-2] : bounds[-1]]]))
    found = _peel(nodes, border)
    members = {k: (a, b) for k, a, b in zip(last[new].tolist(), new.tolist(), until.tolist())}
    text = lambda span: ",".join(map(str, ids[span[0] : span[1]].tolist())) if span else ""
    done = found.pop("done")
    ends = [_digest(text(members.get(k))) if d else None for k, d in zip(found["key"].tolist(), done.tolist())]
    yield _batch(np.where(done, "node", "border"), found, ends)
    pieces = [(k, members[k]) for k in border.tolist() if k in members]
    listed = {c: np.zeros(len(pieces), np.int64) for c in [*_NODE, "parent_conv_id"]}
    listed["key"] = np.array([k for k, _ in pieces], np.int64)
    listed["conv_id"] = np.array([ids[a] for _, (a, _) in pieces], np.int64)
    yield _batch(["members"] * len(pieces), listed, [text(span) for _, span in pieces])


def _peel_borders(batches):
    rows = gather(batches)
    if rows is not None:
        found = _peel({c: rows[c].fill_null(_NONE).to_numpy() for c in _NODE}, np.zeros(0, np.int64))
        del found["done"]
        yield _batch(["node"] * len(found["key"]), found, [None] * len(found["key"]))


def _join_members(batches):
    """Digests of member lists whose parts come one after another; no list is held as a whole."""
    rows = ((k, text) for batch in batches for k, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()))
    for key, parts in groupby(rows, lambda row: row[0]):
        digest, comma = hashlib.sha256(), b""
        for _, text in parts:
            digest.update(comma + text.encode())
            comma = b","
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "listed"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations``.

    ``conversations`` has ``conv_id`` (long) and ``turns``, an array of structs with at
    least ``role`` and ``text``, of which a NULL counts as empty. Conversations without
    turns, also with a NULL for an array, end at the root; rows without an id are left
    out, and a repeated id counts once for each row.

    A node is named by its smallest member ``conv_id`` and its ``depth``, and its parent by
    ``parent_conv_id``. ``n_convs`` counts its members, ``n_children`` the nodes one turn
    deeper, ``n_leaves`` the childless nodes of its subtree. ``saved_tokens`` sums over the
    subtree the bytes of each node's last text for all members but one. ``ends_sha256`` is
    the digest of the ids of members that end here, ascending and joined by commas.
    Beginnings are told apart by 64-bit hashes. Memory grows with the longest conversation.
    """
    work_root(conversations.sparkSession)
    text = lambda t: F.coalesce(t["text"], F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    hashed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.transform(turns, lambda t: F.xxhash64(F.coalesce(t["role"], F.lit("")), text(t))).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    paths = hashed.mapInArrow(_paths, "conv_id long, path array<long>, sizes array<long>").checkpoint()
    dealt = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = dealt.mapInArrow(_peel_range, _FOUND).checkpoint()

    lists = found.where("part = 'members'").select("key", "conv_id", "ends")
    listed = lists.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_join_members, "key long, listed string")
    border = found.where("part = 'border'").coalesce(1).mapInArrow(_peel_borders, _FOUND)
    border = border.join(listed, "key", "left").withColumn("ends", F.coalesce("listed", F.lit(_digest("")))).drop("listed").checkpoint()

    nodes = found.where("part = 'node'")
    above = border.select(F.col("key").alias("parent"), F.col("conv_id").alias("least"))
    below = nodes.where("parent_conv_id IS NULL").join(above, "parent").withColumn("parent_conv_id", F.col("least"))
    every = nodes.where("parent_conv_id IS NOT NULL").unionByName(below.drop("least")).unionByName(border)
    return every.select("conv_id", "depth", "parent_conv_id", *(c for c in _SUMS if c != "conv_id"), F.col("ends").alias("ends_sha256"))
