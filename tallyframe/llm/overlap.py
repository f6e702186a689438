"""Documents that contain benchmark items, in order or rearranged.

An item counts as contained when tiles cover enough of its words. Tiles are runs
of words that the document and the item share; the longest is taken first, and no
word is used twice. A passage whose sentences were moved around is covered just
as well as one in its first order.

Windows of as many words as the shortest tile are the seeds. A filter of fixed
size over the items' seeds drops most text in the scan of the documents. An item
that must share r of its s seeds shares one of any s - r + 1, so candidate pairs come
from a join on that many of its rarest seeds: a phrase that stands in most items and
documents makes no pairs. Documents that share the same passages are compared once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .batches import add_columns, slices
from .words import Words

#: Bits of the seed hash that address each of the three parts of the filter.
_BITS = 21


def tile(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles of at least ``least`` words as (start in text, start in item, length).

    Shared runs come from equal hashes of windows of ``least`` words, computed as
    the window rolls along. The longest run goes first, then the one that is
    earliest in the item and in the text; what is left of a run after parts of
    it were used competes again.
    """
    windows = {}
    for i, window in enumerate(_rolling(item, least)):
        windows.setdefault(window, []).append(i)
    seeds = {(a, i) for a, window in enumerate(_rolling(text, least)) for i in windows.get(window, ())}
    queue = []
    for a, i in seeds:
        if (a - 1, i - 1) not in seeds:
            length = least
            while (a + length - least + 1, i + length - least + 1) in seeds:
                length += 1
            queue.append((-length, i, a))
    heapq.heapify(queue)
    text_used, item_used, tiles = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    while queue:
        length, i, a = heapq.heappop(queue)
        free = ~(text_used[a : a - length] | item_used[i : i - length])
        if free.all():
            tiles.append((a, i, -length))
            text_used[a : a - length] = item_used[i : i - length] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]))).reshape(-1, 2)
        for start, end in edges.tolist():
            if end - start >= least:
                heapq.heappush(queue, (start - end, i + start, a + start))
    return tiles


def _rolling(words: np.ndarray, size: int) -> list[int]:
    """A polynomial hash of each window of ``size`` word hashes."""
    base, mask = 0x9E3779B97F4A7C15, (1 << 64) - 1
    drop = pow(base, size, 1 << 64)
    value, found, numbers = 0, [], words.tolist()
    for i, word in enumerate(numbers):
        value = (value * base + word) & mask
        if i >= size:
            value = (value - numbers[i - size] * drop) & mask
        if i >= size - 1:
            found.append(value)
    return found


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Three tables of flags; a seed is in the filter if each has its flag set.

    The tables have a fixed size. With very many items they fill up, and more
    text goes on to the join, which decides.
    """
    parts = F.array(*(
        F.expr(f"{i << _BITS} + (shiftrightunsigned(seed, {i * _BITS}) & {(1 << _BITS) - 1})") for i in range(3)
    ))
    flags = np.zeros(3 << _BITS, bool)
    places = seeds.select(F.explode(parts).alias("place")).distinct()
    flags[places.toArrow()["place"].to_numpy()] = True  # at most one row per flag
    return flags


def candidates(passages: DataFrame, items: DataFrame, least: int, coverage: float) -> DataFrame:
    """Pairs of ``key`` and ``item`` whose ``seeds`` overlap enough for tiles to cover the
    item, and some others: every pair shares one of the item's rarest seeds.

    ``items`` has ``item``, ``words`` and ``seeds``, and ``passages`` has ``key`` and ``seeds``.
    """
    seeds = items.select("item", F.size("words").alias("item_words"), F.explode("seeds").alias("seed"))
    # Tiles of at least `least` words that cover c words hold at least c / least seeds.
    held = passages.select("key", F.explode("seeds").alias("seed"))
    common = seeds.join(held.groupBy("seed").agg(F.count("*").alias("n")), "seed", "left")
    by_rarity = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "seed")))
    needed = F.ceil(F.col("item_words") * coverage / least - 1e-9).cast("int")
    rarest = common.groupBy("item", "item_words").agg(by_rarity.alias("seeds")).select(
        "item", F.explode(F.slice("seeds", 1, F.greatest(F.size("seeds") - F.greatest(needed, F.lit(1)) + 1, F.lit(0)))).alias("s")
    ).where("s.n > 0").select("item", "s.seed")
    return held.join(rarest, "seed").select("key", "item").distinct()


def contained_items(
    docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where tiles of at least ``least`` words cover
    at least ``coverage`` of the item's words, with ``matched_words`` and ``item_words``.

    Words are separated by ASCII white space and ASCII letters are lower-cased.
    Items with fewer than ``least`` words are never found, nor are NULL texts.
    Repeated documents and items are reported once per distinct pair of ids; a
    pair found in several ways has its largest ``matched_words``.
    """
    work_root(docs.sparkSession)

    def item_words(texts):
        words = Words(texts, lower=True)
        firsts, seeds = words.windows(least)
        return [
            _lists(words.hashes, np.diff(words.first)),
            _lists(seeds, np.bincount(words.text[firsts], minlength=len(texts))),
        ]

    bench = add_columns(items.select("item_id", "text"), "words array<long>, seeds array<long>", item_words, carry=["item_id"])
    bench = bench.where("size(seeds) > 0").select("item_id", "words", "seeds", F.xxhash64("words").alias("item")).checkpoint()
    items_once = bench.dropDuplicates(["item"]).select("item", "words", "seeds")
    flags = docs.sparkSession.sparkContext.broadcast(_seed_filter(items_once.select(F.explode("seeds").alias("seed"))))

    def shared(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"].cast(pa.binary()).fill_null(b"").to_pylist(), lower=True)
                firsts, hashes = words.windows(least)
                places = [(hashes >> np.uint64(i * _BITS)) % np.uint64(1 << _BITS) + np.uint64(i << _BITS) for i in range(3)]
                hit = flags.value[places[0]] & flags.value[places[1]] & flags.value[places[2]]
                firsts, hashes = firsts[hit], hashes[hit]
                for text in np.unique(words.text[firsts]).tolist():
                    own = words.text[firsts] == text
                    inside = np.unique((firsts[own][:, None] + np.arange(least)).ravel())
                    # a zero keeps words apart that do not follow each other in the text
                    gaps = np.flatnonzero(np.diff(inside) > 1) + 1
                    passage = np.insert(words.hashes[inside], gaps, np.uint64(0)).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"].slice(text, 1),
                        "passage": pa.array([passage.tolist()], pa.list_(pa.int64())),
                        "seeds": pa.array([np.unique(hashes[own]).view(np.int64).tolist()], pa.list_(pa.int64())),
                    })

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(shared, f"doc_id {kind}, passage array<long>, seeds array<long>")
    found = found.withColumn("key", F.xxhash64("passage")).checkpoint()
    passages = found.groupBy("key").agg(F.any_value("passage").alias("passage"), F.any_value("seeds").alias("seeds"))

    pairs = candidates(passages, items_once, least, coverage)

    def compare(batches):
        for batch in batches:
            matched = []
            for passage, own, words, seeds in zip(*(batch[c] for c in ("passage", "own", "words", "seeds"))):
                passage, own, words, seeds = (x.values.to_numpy() for x in (passage, own, words, seeds))
                enough = np.isin(seeds, own).sum() * least >= len(words) * coverage
                matched.append(sum(t[2] for t in tile(passage, words, least)) if enough else 0)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["item"], pa.array(matched, pa.int64())], ["key", "item", "matched_words"])

    tiled = (
        pairs.join(passages.select("key", "passage", F.col("seeds").alias("own")), "key").join(items_once, "item")
        .select("key", "item", "passage", "own", "words", "seeds").mapInArrow(compare, "key long, item long, matched_words long")
    )
    result = tiled.join(bench.select("item", "item_id", F.size("words").cast("long").alias("item_words")), "item")
    result = result.where(F.col("matched_words") >= coverage * F.col("item_words"))
    return (
        found.select("key", "doc_id").join(result, "key")
        .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))
    )
