"""Keep or reject each document by simple rules and by a likelihood ratio.

The ratio compares two multinomials over hashed n-grams: that of documents
labelled as good, and that of the whole corpus. A document's score is the mean
log-ratio of its n-grams. It is kept when the score reaches a threshold that
lies between what n-grams of good and of bad labelled documents score on average.
All of this follows from one table of counts with a row per bucket.

A few toxic words barely move the mean of a long text. N-grams that are found in
many toxic documents therefore have a log-ratio of their own, against the labelled
documents that are not toxic, and a text is judged by its two strongest ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns, slices
from .words import Words

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WINDOW = 5
#: Labelled toxic documents that an n-gram must be in to tell toxic texts.
_LEAST_TOXIC = 5


@dataclass
class ToxicModel:
    """Sorted hashes of n-grams, how many toxic and other labelled documents hold each, the
    numbers of these documents, and the score from which a text is toxic."""

    grams: np.ndarray
    toxic: np.ndarray
    other: np.ndarray
    documents: tuple[int, int]
    threshold: float = np.inf

    def scores(self, words: Words, longest: int, label: np.ndarray | None = None) -> np.ndarray:
        """The sum of the two largest log-ratios of each text's n-grams.

        ``label`` tells for labelled texts whether they are toxic. A text is then
        taken out of the counts that it is scored with.
        """
        text, gram = _held(words, longest, self.grams)
        toxic, other = self.toxic[gram], self.other[gram]
        if label is not None:
            toxic, other = toxic - label[text], other - ~label[text]
        ratio = np.log((toxic + 1) / (self.documents[0] + 2)) - np.log((other + 1) / (self.documents[1] + 2))
        ratio = np.where(toxic >= _LEAST_TOXIC, np.maximum(ratio, 0), 0)
        order = np.lexsort((-ratio, text))
        text, ratio = text[order], ratio[order]
        strongest = np.arange(len(text)) - np.searchsorted(text, text) < 2
        return np.bincount(text[strongest], ratio[strongest], len(words.begin) - 1)


@dataclass
class RatioModel:
    """Log-ratio of each bucket of hashed n-grams, the score that a kept document reaches,
    and what tells toxic texts."""

    ratio: np.ndarray
    threshold: float
    longest: int
    toxic: ToxicModel


def _buckets(words: Words, longest: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram of 1 to ``longest`` words."""
    found = [words.windows(n) for n in range(1, longest + 1)]
    firsts = np.concatenate([f for f, _ in found])
    return words.text[firsts], (np.concatenate([h for _, h in found]) % np.uint64(count)).astype(np.int64)


def _distinct(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct n-grams."""
    found = [words.windows(n) for n in range(1, longest + 1)]
    text, hashes = words.text[np.concatenate([f for f, _ in found])], np.concatenate([h for _, h in found])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(hashes) != 0)])[: len(hashes)]
    return text[new], hashes[new]


def _held(words: Words, longest: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text number and the place in ``grams`` of an n-gram of the text."""
    pairs = [np.zeros(0, np.int64)]
    for n in range(1, longest + 1 if len(grams) else 1):
        firsts, hashes = words.windows(n)
        place = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
        hit = grams[place] == hashes
        pairs.append(words.text[firsts[hit]] * len(grams) + place[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(grams), 1))


def _fit_toxic(rows: DataFrame, longest: int) -> ToxicModel:
    """Learn from labelled documents (``text``, ``toxic``) which n-grams tell toxic ones.

    The threshold is where the fewest labelled documents, each scored without its
    own counts, are on the wrong side. Without toxic ones every text passes.
    """

    def texts(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield Words(part["text"].cast(pa.binary()).fill_null(b"").to_pylist()), part["toxic"].to_numpy(zero_copy_only=False)

    def find(batches):
        for words, label in texts(batches):
            text, hashes = _distinct(words, longest)
            gram, which = np.unique(hashes, return_inverse=True)
            counts = [np.bincount(which[label[text] == kind], minlength=len(gram)) for kind in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), *map(pa.array, counts)], ["gram", "toxic", "other"])

    sizes = {row.toxic: row.n for row in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    documents = sizes.get(True, 0), sizes.get(False, 0)
    # Most n-grams are as frequent in other texts. About as many of these as there are toxic
    # ones show that, and only n-grams that may be much rarer there are counted in all of them.
    share = max(documents[1] // max(documents[0], 1), 1)
    some = rows.where(F.col("toxic") | (F.pmod(F.xxhash64("text"), F.lit(share)) == 0))
    found = some.mapInArrow(find, "gram long, toxic long, other long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    rarer = F.col("toxic") * documents[1] > F.col("other") * (4 * share * documents[0])
    found = found.where((F.col("toxic") >= _LEAST_TOXIC) & rarer).toArrow()  # bounded by the labelled documents
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, toxic, other = grams[order], found["toxic"].to_numpy()[order], np.zeros(len(grams), np.int64)
    if not len(grams):
        return ToxicModel(grams, toxic, other, documents)

    def count(batches):
        held = np.zeros(len(grams), np.int64)
        for words, _ in texts(batches):
            held += np.bincount(_held(words, longest, grams)[1], minlength=len(grams))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["place", "n"])

    counted = rows.where("not toxic").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    other[counted["place"].to_numpy()] = counted["n"].to_numpy()
    model = ToxicModel(grams, toxic, other, documents)

    def place(batches):
        for words, label in texts(batches):
            steps = np.ceil(model.scores(words, longest, label) * 10).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(label)], ["step", "toxic"])

    steps = rows.mapInArrow(place, "step long, toxic boolean").groupBy("step").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")
    ).collect()  # a row per tenth of a score
    table = np.zeros((2, max(row.step for row in steps) + 2), np.int64)
    for row in steps:
        table[:, row.step] = row.toxic, row.other
    # wrong[i]: toxic documents up to step i, and others above it
    wrong = np.cumsum(table[0]) + table[1].sum() - np.cumsum(table[1])
    best = np.flatnonzero(wrong == wrong.min())
    if best[-1] < len(wrong) - 1:  # otherwise no threshold is better than none
        model.threshold = float(best[0] + best[-1] + 1) / 20
    return model


def fit(
    docs: DataFrame, labels: DataFrame, buckets: int = 1 << 16, longest: int = 2, max_labels: int = 200_000, slack: float = 1 / 3
) -> RatioModel:
    """Count hashed n-grams of up to ``longest`` words over all of ``docs``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) marks some documents: good
    ones have quality 1 and are not toxic, bad ones have quality 0. Toxic ones of
    any quality teach which n-grams tell toxic texts. At most
    ``max_labels`` labelled rows are used, taken in the order of a hash of their
    id; the corpus counts cover every document. The threshold lies ``slack`` of the
    way from the mean score of good n-grams to that of bad ones. Without good or bad labelled
    documents nothing tells them apart, and every score passes.
    """
    toxic = F.coalesce("toxic", F.lit(0)) != 0
    kind = F.when((F.col("quality") == 1) & ~toxic, 1).when(F.col("quality") == 0, 2)
    # bounded by max_labels, so each task can hold it
    marked = (
        labels.select("doc_id", kind.alias("kind"), toxic.alias("toxic")).where("doc_id is not null and (kind is not null or toxic)")
        .groupBy("doc_id").agg(F.max("kind").alias("kind"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )

    def run(batches):
        counts = np.zeros((3, buckets), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"].cast(pa.binary()).fill_null(b"").to_pylist())
                text, bucket = _buckets(words, longest, buckets)
                kinds = part["kind"].fill_null(0).to_numpy(zero_copy_only=False)[text]
                counts[0] += np.bincount(bucket, minlength=buckets)
                for k in (1, 2):
                    counts[k] += np.bincount(bucket[kinds == k], minlength=buckets)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["bucket", "every", "good", "bad"])

    rows = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id", "left").select("text", "kind")
    sums = rows.mapInArrow(run, "bucket long, every long, good long, bad long").groupBy("bucket").agg(
        *(F.sum(c).alias(c) for c in ("every", "good", "bad"))
    )
    table = np.zeros((3, buckets))
    for row in sums.collect():  # at most one row per bucket
        table[:, row.bucket] = row.every, row.good, row.bad
    every, good_counts, bad_counts = table
    ratio = np.log((good_counts + 1) / (good_counts.sum() + buckets)) - np.log((every + 1) / (every.sum() + buckets))
    threshold = -np.inf
    if good_counts.any() and bad_counts.any():
        means = [ratio @ counts / counts.sum() for counts in (good_counts, bad_counts)]
        threshold = float(means[0] + slack * (means[1] - means[0]))
    labelled = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic")
    return RatioModel(ratio.astype(np.float32), threshold, longest, _fit_toxic(labelled, longest))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside windows of five words that the text holds twice or more."""
    firsts, hashes = words.windows(_WINDOW)
    order = np.lexsort((hashes, words.text[firsts]))
    same = (np.diff(hashes[order]) == 0) & (np.diff(words.text[firsts[order]]) == 0)
    twice = firsts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else firsts
    edge = np.bincount(twice, minlength=len(words.starts) + _WINDOW) - np.bincount(twice + _WINDOW, minlength=len(words.starts) + _WINDOW)
    return words.per_text(np.cumsum(edge)[: len(words.starts)] > 0)


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(words.buffer == 10)
    starts, ends = breaks[:-1] + 1, breaks[1:]
    held = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(words.begin, starts, "right") - 1
    hashes = words.segment_hashes(starts, ends)
    order = np.lexsort((hashes, text))
    same = (np.diff(hashes[order]) == 0) & (np.diff(text[order]) == 0)
    return np.bincount(text[order[1:][same]], minlength=len(words.begin) - 1)


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, kept boolean"
)


def judge(docs: DataFrame, model: RatioModel, carry: list[str] | None = None) -> DataFrame:
    """Add counts, the mean log-ratio and the verdict ``kept`` to every document.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    five-word windows that occur again in the text. ``ratio`` is the mean
    log-ratio of the n-grams, NULL for a text without words. Toxic texts are not
    kept. A NULL text is an empty one, and repeated rows are judged alike. ``carry`` names the columns
    to keep, by default all; those named like a new column are replaced.
    """

    def compute(texts):
        words = Words(texts)
        count = np.diff(words.first)
        heads = ~words.space & ((words.buffer & 0xC0) != 0x80)
        repeated = _repeated_words(words)
        failed = (count < 10) | (100 * repeated > 20 * count)
        text, bucket = _buckets(words, model.longest, len(model.ratio))
        sums = np.bincount(text, model.ratio[bucket], minlength=len(count))
        ratio = sums / np.maximum(np.bincount(text, minlength=len(count)), 1)
        toxic = model.toxic.scores(words, model.longest) >= model.toxic.threshold
        return [
            count, words.bytes_per_text(heads), words.bytes_per_text(_SYMBOL[words.buffer]),
            _repeated_lines(words), repeated, failed,
            pa.array(ratio, mask=count == 0), ~failed & (ratio >= model.threshold) & ~toxic,
        ]

    return add_columns(docs, COLUMNS, compute, carry=carry)
