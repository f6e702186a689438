"""Removal of byte strings that occurred earlier in the corpus.

A byte goes when it lies in a string of some least length that also starts earlier:
when the longest previous factor at the string's start reaches that length. The
first copy stays. Building the suffix order of a whole corpus would take many times
its size, so only suffixes that can have such a factor are sorted:

1. Of all short substrings in a string of the least length, the one with the
   smallest hash is its seed. Equal strings have equal seeds in equal places. Every
   seed is dealt by its hash, with a hash of the bytes around it that one string
   could cover.
2. If the same seed with the same bytes around it occurred earlier, all of these
   bytes repeat. If a seed occurs in one place only, nothing there does. Copies that
   a task already finds in the text it reads are settled there, so that a string
   found everywhere does not send all its places to one task.
3. Seeds with different bytes around them are left, mostly where a copy starts, ends
   or was edited. The suffixes near them are put in order. The longest previous
   factor of a suffix is shared with the nearest one above or below it in that order
   that starts earlier in the corpus, so it is long enough if one of these two agrees
   with it for the least length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .batches import gather, run_folder, slices
from .words import Words, mix

_LAST = np.uint64((1 << 64) - 1)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) of each value and the ``width - 1`` after it."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.concatenate([pick(values[:-step], values[step:]), values[-step:]])
        size += step
    return values


def _seeds(texts: list[bytes], least: int, seed: int):
    """Text number, place in the text, hash, and hash of the surroundings of every seed."""
    words = Words(texts)
    lengths, size = np.diff(words.begin), len(words.buffer)
    text = np.repeat(np.arange(len(texts)), lengths)
    begin, end = words.begin[:-1][text], words.begin[1:][text] - 1
    place = np.arange(1, size)
    hashes = np.full(size - 1, _LAST)
    whole = np.flatnonzero(place + seed <= end)
    hashes[whole] = words.segment_hashes(place[whole], place[whole] + seed)
    smallest = _slide(hashes, least - seed + 1, np.minimum)
    smallest[place + least > end] = 0
    largest = _slide(smallest[::-1], least - seed + 1, np.maximum)[::-1]
    found = np.flatnonzero((hashes == largest) & (largest > 0) & (hashes < _LAST))
    at, low = place[found], np.maximum(begin[found], place[found] - least + seed)
    around = words.segment_hashes(low, np.minimum(end[found], at + least)) + (at - low).astype(np.uint64)
    return text[found], at - begin[found], hashes[found], np.maximum(around, 1)  # 0 marks a settled copy


def _later_copies(hashes, around, doc, at) -> np.ndarray:
    """Which seeds have a copy with the same surroundings at an earlier place."""
    order = np.lexsort((at, doc, around, hashes))
    same = (np.diff(hashes[order]) == 0) & (np.diff(around[order]) == 0)
    first = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    first = order[first]
    later[order] = (doc[order] != doc[first]) | (at[order] != at[first])
    return later


def _long_factors(suffixes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which suffixes, cut to one length, have a previous factor of that length: a smaller
    place before or after them in suffix order, with no other suffix between."""
    order = np.argsort(suffixes, kind="stable")
    agree = suffixes[order[1:]] == suffixes[order[:-1]]
    near = np.concatenate([agree, [False]]) | np.concatenate([[False], agree])
    # steps between suffixes that differ are larger than any place, so minima stay within equal ones
    step = np.cumsum(np.concatenate([[0], ~agree]))[near] * (int(place.max()) + 1)
    order = order[near]
    above = np.minimum.accumulate(place[order] - step) + step
    below = np.minimum.accumulate((place[order] + step)[::-1])[::-1] - step
    found = np.zeros(len(suffixes), bool)
    found[order] = np.minimum(above, below) < place[order]
    return found


def repeated_spans(docs: DataFrame, by_doc: DataFrame, least: int) -> DataFrame:
    """``doc`` and ``spans``, an array of ``low`` and ``high``, for documents with repeated bytes.

    ``docs`` has ``doc`` (long, no NULL) and ``text``, and ``by_doc`` holds the same
    rows partitioned by ``doc``. The spans of a document overlap.
    """
    spark = docs.sparkSession
    seed = max(least * 3 // 10, 1)
    reach = least - seed

    def scan(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, at, hashes, around = _seeds(part["text"].cast(pa.binary()).fill_null(b"").to_pylist(), least, seed)
                doc = part["doc"].to_numpy()[text]
                if not len(doc):
                    continue
                # a settled copy has no surroundings left to compare, and any task can take it
                settled = _later_copies(hashes, around, doc, at)
                elsewhere = mix(around + at.astype(np.uint64) + doc.view(np.uint64))
                hashes, around = np.where(settled, elsewhere, hashes), np.where(settled, np.uint64(0), around)
                columns = hashes.view(np.int64), around.view(np.int64), doc, at.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "around", "doc", "at"])

    def sort_out(batches):
        table = gather(batches)
        if table is None:
            return
        columns = [table[c].to_numpy() for c in ("seed", "around", "doc", "at")]
        settled = columns[1] == 0
        done = [c[settled] for c in columns]
        order = np.lexsort([c[~settled] for c in columns[::-1]])
        hashes, around, doc, at = (c[~settled][order] for c in columns)
        new_seed = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        new = new_seed | np.concatenate([[True], around[1:] != around[:-1]])[: len(hashes)]
        group = np.cumsum(new_seed) - 1
        several = (np.bincount(group, new) > 1)[group]
        # a repeated row
        same = ~new & np.concatenate([[False], (doc[1:] == doc[:-1]) & (at[1:] == at[:-1])])[: len(hashes)]
        keep = np.flatnonzero((~new | several) & ~same)
        rows = [
            np.concatenate([done[2], doc[keep]]), np.concatenate([done[3], at[keep]]),
            np.concatenate([np.zeros_like(done[0]), np.where(new, hashes, 0)[keep]]),
            np.concatenate([np.zeros(len(done[0]), bool), new[keep]]),
        ]
        order = np.lexsort((rows[1], rows[0]))
        yield pa.RecordBatch.from_arrays([pa.array(r[order]) for r in rows], ["doc", "at", "seed", "open"])

    def surroundings(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = row["text"].encode()
                cuts = [(s["seed"], s["at"], max(s["at"] - reach, 0)) for s in row["seeds"]]
                yield pa.RecordBatch.from_pydict({
                    "seed": pa.array([c[0] for c in cuts], pa.int64()),
                    "doc": pa.array([row["doc"]] * len(cuts), pa.int64()),
                    "at": pa.array([c[1] for c in cuts], pa.int32()),
                    "bytes": pa.array([raw[low : at + least] for _, at, low in cuts], pa.binary()),
                })

    def compare(batches):
        table = gather(batches)
        if table is None:
            return
        doc, at = table["doc"].to_numpy(), table["at"].to_numpy().astype(np.int64)
        pieces = table["bytes"].to_pylist()
        low = np.maximum(at - reach, 0)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin = np.cumsum(size) - size
        raw = np.frombuffer(b"".join(pieces) + bytes(least), np.uint8)
        views = np.lib.stride_tricks.sliding_window_view(raw, least)
        by_place = np.lexsort((at, doc))
        place = np.empty(len(at), np.int64)
        place[by_place] = np.cumsum(np.concatenate([[0], (np.diff(doc[by_place]) != 0) | (np.diff(at[by_place]) != 0)]))
        repeats = np.zeros((len(at), reach + 3), bool)
        for back in range(reach + 1):  # strings that start this many bytes before their seed
            start = at - low - back
            rows = np.flatnonzero((start >= 0) & (start + least <= size))
            if not len(rows):
                continue
            suffixes = np.ascontiguousarray(views[begin[rows] + start[rows]]).view(f"S{least}").ravel()
            repeats[rows[_long_factors(suffixes, place[rows])], back + 1] = True
        row, edge = np.nonzero(np.diff(repeats, axis=1))
        row, first, last = row[::2], edge[::2], edge[1::2] - 1
        columns = doc[row], (at[row] - last).astype(np.int32), (at[row] - first + least).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "low", "high"])

    seeds = docs.mapInArrow(scan, "seed long, around long, doc long, at int").repartition("seed")
    # written as a table, which takes a fraction of the space of a checkpoint
    found = f"{run_folder(spark, 'repeats')}/seeds"
    seeds.mapInArrow(sort_out, "doc long, at int, seed long, open boolean").write.parquet(found)
    sorted_out = spark.read.parquet(found)
    left = sorted_out.where("open").groupBy("doc").agg(F.collect_list(F.struct("at", "seed")).alias("seeds"))
    # all columns of by_doc, as in the other join: Spark only shares a shuffle of the same columns
    cut = by_doc.join(left, "doc").select(*by_doc.columns, "seeds").mapInArrow(surroundings, "seed long, doc long, at int, bytes binary")
    compared = cut.repartition("seed").mapInArrow(compare, "doc long, low int, high int")
    copied = sorted_out.where("not open").select("doc", F.greatest(F.col("at") - reach, F.lit(0)).alias("low"), (F.col("at") + least).alias("high"))
    return copied.unionByName(compared).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number in ``doc`` that tells apart different texts with the same id.

    Numbers follow the order of ``doc_id``, then of a hash of the text. Ids that are all
    different are such numbers already; otherwise the texts are shuffled once more.
    """
    ids = rows.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("n > 1 or doc_id is null").isEmpty():
        return rows.withColumn("doc", F.col("doc_id"))
    key = ["no_id", "id", "body"]
    rows = rows.select("*", F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("body"))
    order = [F.desc("no_id"), "id", "body"]
    numbers = rows.select(*key).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    numbers = numbers.withColumn("doc", F.monotonically_increasing_id()).checkpoint()
    return rows.join(numbers, key).select("doc_id", "text", "doc")


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs) for every row of ``docs`` (``doc_id``, ``text``).

    Texts are taken as UTF-8; a cut can fall inside a character. A string counts
    as a repeat when it starts earlier in the same document or occurs in one with
    a smaller ``doc_id`` (NULL comes first). What repeats is judged on the input.
    Different texts with the same ``doc_id``, or without one, are documents of their
    own, in the order of a hash of the text; rows that repeat both are one document
    and are cut alike. A NULL text is empty, and texts shorter than ``least`` bytes
    stay whole.
    """
    work_root(docs.sparkSession)
    rows = _numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    # a column that can't be NULL gets no filter in the joins, so one shuffle of the texts serves both
    rows = rows.withColumn("doc", F.coalesce("doc", F.lit(0)))
    by_doc = rows.repartition("doc")
    spans = repeated_spans(rows, by_doc, least)

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for text, spans in zip(part["text"].cast(pa.binary()).to_pylist(), part["spans"].to_pylist()):
                    marks = np.zeros(len(text) + 1, np.int32)
                    if spans:
                        ends = np.array([(s["low"], s["high"]) for s in spans]).clip(max=len(text))
                        np.add.at(marks, ends[:, 0], 1)
                        np.subtract.at(marks, ends[:, 1], 1)
                    gone = np.cumsum(marks)[:-1] > 0
                    runs = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])))
                    out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), runs))
                kept, *numbers = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    joined = by_doc.join(spans, "doc", "left").select(*by_doc.columns, "spans")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
