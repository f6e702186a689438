"""Log-probability of texts under a log-bilinear neural language model.

Words fall into classes: each of the most frequent words is one, and all others
are grouped by their last two bytes. The model predicts the next class from the
last few classes. It adds up their vectors, each scaled by weights for its
distance, and the product with the vector of every class gives its score. A word's
probability is that of its class times its share of the class, which comes from
counts over the whole training text.

Training uses noise-contrastive estimation: tell each class from classes drawn by
frequency. Every task trains on the text it holds from the same start, and the
weighted mean of the results is the model. Scores are normalised over all classes
with one matrix product per block of tokens.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import work_root
from .batches import slices
from .words import Words

#: Classes of single frequent words (the first is the end of a text) and of word endings.
TOP, ENDINGS = 256, 256
CLASSES = TOP + ENDINGS
#: Earlier tokens that the model sees, and the length of its vectors.
CONTEXT, WIDTH = 5, 16
#: Words whose counts are sent to every task; the counts of rarer ones are joined.
SHARED_WORDS = 1 << 20
#: Tokens of one training step, and noise classes that each of them is told from.
_BLOCK, _NOISE = 1024, 64
#: Tokens that are scored at once: their scores stay in the processor's cache.
_ROWS = 256
#: Stands for the end of a text where words are told by their hash.
_END = 0


@dataclass
class Counts:
    """What the training text holds: tokens, distinct tokens, and per class the same two
    numbers; the hash and count of shared words; the hashes of the top words in order."""

    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_distinct: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    top: np.ndarray
    least: int

    def classify(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return TOP + endings
        order = np.argsort(self.top)
        place = np.minimum(np.searchsorted(self.top, hashes, sorter=order), len(self.top) - 1)
        return np.where(self.top[order[place]] == hashes, order[place], TOP + endings)


@dataclass
class Model:
    """Vectors of the classes as context (with one more for the start of a text) and as
    prediction, the bias of each, and the weights of each distance."""

    seen: np.ndarray
    next: np.ndarray
    bias: np.ndarray
    scale: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.seen, self.next, self.bias, self.scale]


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, an end after each text included, and the number
    of tokens before each text."""
    words = Words(texts, lower=True)
    before = np.where(words.ends - words.starts > 1, words.buffer[words.ends - 2], 0)
    tail = words.buffer[words.ends - 1].astype(np.int64) * 37 + before
    after = words.first[1:]
    return np.insert(words.hashes, after, _END), np.insert(tail % ENDINGS, after, 0), words.first + np.arange(len(words.first))


def _binary(part: pa.RecordBatch) -> list[bytes]:
    return part["text"].cast(pa.binary()).fill_null(b"").to_pylist()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash), ``ending`` and ``n`` over all tokens of ``text``."""

    def run(batches):
        held = np.zeros((0,), [("word", "u8"), ("ending", "i8"), ("n", "i8")])
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, _ = _tokens(_binary(part))
                word, first, n = np.unique(hashes, return_index=True, return_counts=True)
                new = np.empty(len(word), held.dtype)
                new["word"], new["ending"], new["n"] = word, endings[first], n
                held = np.concatenate([held, new])
                if len(held) > SHARED_WORDS:
                    yield _table(held)
                    held = held[:0]
        yield _table(held)

    def _table(held):
        word, first, which = np.unique(held["word"], return_index=True, return_inverse=True)
        n = np.bincount(which, held["n"], len(word)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (word.view(np.int64), held["ending"][first], n)], ["word", "ending", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return rows.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def summarise(counts: DataFrame, shared: int = SHARED_WORDS) -> Counts:
    """Totals of a table made by :func:`count_words`, with the counts of at most ``shared`` words."""
    top = counts.orderBy(F.col("word") != _END, F.desc("n"), "word").limit(TOP).collect()
    heads = np.array([row.word for row in top], np.int64)
    table = np.zeros((2, CLASSES), np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("m")).collect():
        table[:, TOP + row.ending] = row.n, row.m
    for i, row in enumerate(top):
        table[:, i] = row.n, 1
        table[:, TOP + row.ending] -= table[:, i]
    # the smallest count whose words, with all more frequent ones, are few enough to share;
    # counts over 10,000 are taken together from one power of two to the next
    step = F.when(F.col("n") > 10_000, F.expr("shiftleft(1L, int(log2(n)))")).otherwise(F.col("n"))
    frequencies = counts.groupBy(F.greatest(step, F.least("n", F.lit(10_000))).alias("n")).agg(F.count("*").alias("m")).collect()
    least, room = np.iinfo(np.int64).max, shared
    for row in sorted(frequencies, key=lambda row: -row.n):
        if row.m > room:
            break
        least, room = row.n, room - row.m
    sent = counts.where(F.col("n") >= int(least)).select("word", "n").toArrow()
    words, n = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    order = np.argsort(words)
    return Counts(int(table[0].sum()), int(table[1].sum()), table[0], table[1], words[order], n[order], heads.view(np.uint64), least)


def _contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes at each distance before every token; ``CLASSES`` before the start of a text."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    out = np.full((CONTEXT, len(classes)), CLASSES)
    for i in range(CONTEXT):
        out[i, i + 1 :] = np.where(place[i + 1 :] > i, classes[: -i - 1], CLASSES)
    return out


def _totals(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each row number."""
    places = (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(places, values.ravel(), count * WIDTH).reshape(count, WIDTH)


def _guess(scaled: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The sum of the context vectors, given the vectors scaled for each distance."""
    total = scaled[0][before[0]]
    for i in range(1, CONTEXT):
        total += scaled[i][before[i]]
    return total


def _train(model: Model, squares: list[np.ndarray], classes, contexts, noise: np.ndarray, rng, rate: float) -> None:
    """One pass over some tokens, with steps scaled by past gradients."""
    offset = np.log(_NOISE * noise).astype("f4")
    draws = np.searchsorted(np.cumsum(noise), rng.random((len(classes) // _BLOCK + 1, _NOISE))).clip(max=CLASSES - 1)
    scaled, room = np.empty((CONTEXT, *model.seen.shape), "f4"), np.empty((_BLOCK, _NOISE), "f4")
    for step, start in enumerate(range(0, len(classes), _BLOCK)):
        target, before, drawn = classes[start : start + _BLOCK], contexts[:, start : start + _BLOCK], draws[step]
        guess = _guess(np.multiply(model.seen[None], model.scale[:, None], out=scaled), before)
        real = 1 / (1 + np.exp(offset[target] - model.bias[target] - (guess * model.next[target]).sum(1))) - 1
        fake = np.matmul(guess, -model.next[drawn].T, out=room[: len(target)])
        fake += offset[drawn] - model.bias[drawn]
        np.reciprocal(np.add(np.exp(fake, out=fake), 1, out=fake), out=fake)
        back = (real[:, None] * model.next[target] + fake @ model.next[drawn]).astype(float)
        seen = [_totals(b, back, CLASSES + 1) for b in before]  # per distance, for both factors of the scaled vectors
        slopes = [
            sum(total * scale for total, scale in zip(seen, model.scale)),
            _totals(target, real[:, None] * guess, CLASSES) + _totals(drawn, fake.T @ guess, CLASSES),
            np.bincount(target, real, CLASSES) + np.bincount(drawn, fake.sum(0), CLASSES),
            np.stack([(total * model.seen).sum(0) for total in seen]),
        ]
        for value, slope, square in zip(model.parts(), slopes, squares):
            slope /= len(target)
            square += slope * slope
            value -= (rate * slope / np.sqrt(square + 1e-8)).astype(value.dtype)


def train(docs: DataFrame, counts: Counts, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit the model to every text of ``docs``."""
    rng = np.random.default_rng(seed)
    noise = (counts.class_tokens + 0.5) / (counts.class_tokens + 0.5).sum()
    start = Model(
        rng.normal(0, 0.1, (CLASSES + 1, WIDTH)).astype("f4"), rng.normal(0, 0.1, (CLASSES, WIDTH)).astype("f4"),
        np.log(noise).astype("f4"), np.full((CONTEXT, WIDTH), 1 / CONTEXT, "f4"),
    )
    known = replace(counts, words=counts.words[:0], counts=counts.counts[:0])

    def run(batches):
        model, draw, seen = Model(*(p.copy() for p in start.parts())), np.random.default_rng(seed), 0
        squares = [np.full(p.shape, 1e-4) for p in model.parts()]
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, first = _tokens(_binary(part))
                classes = known.classify(hashes, endings)
                _train(model, squares, classes, _contexts(classes, first), noise, draw, rate)
                seen += len(classes)
        if seen:
            yield _row(seen, model.parts())

    def mean(batches):
        total, sums = 0, [np.zeros(p.shape) for p in start.parts()]
        for batch in batches:
            for row in batch.to_pylist():
                total += row["tokens"]
                for part, value in zip(sums, _parts(row["raw"])):
                    part += row["tokens"] * value
        if total:
            yield _row(total, [p / total for p in sums])

    def _row(tokens, parts):
        raw = b"".join(p.astype("f4").tobytes() for p in parts)
        return pa.RecordBatch.from_pydict({"tokens": pa.array([tokens]), "raw": pa.array([raw], pa.binary())})

    def _parts(raw):
        flat, at = np.frombuffer(raw, "f4"), 0
        for part in start.parts():
            yield flat[at : at + part.size].reshape(part.shape)
            at += part.size

    trained = docs.select("text").mapInArrow(run, "tokens long, raw binary")
    rows = trained.repartition(8).mapInArrow(mean, "tokens long, raw binary").collect()  # eight models at most
    total = sum(row.tokens for row in rows)
    if not total:
        return start
    return Model(*(sum(row.tokens * p for row, p in zip(rows, parts)) / total for parts in zip(*(list(_parts(r.raw)) for r in rows))))


def _class_scores(model: Model, classes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each token's class."""
    out = np.empty(len(classes))
    scaled = (model.seen[None] * model.scale[:, None]).astype("f4")
    after = np.concatenate([model.next.T, model.bias[None]]).astype("f4")
    # reused for every block: memory that is new each time costs more than the sums
    guess, scores = np.ones((_ROWS, WIDTH + 1), "f4"), np.empty((_ROWS, CLASSES), "f4")
    for start in range(0, len(classes), _ROWS):
        target, before = classes[start : start + _ROWS], contexts[:, start : start + _ROWS]
        size = len(target)
        guess[:size, :WIDTH] = _guess(scaled, before)
        block = np.matmul(guess[:size], after, out=scores[:size])
        own = block[np.arange(size), target]
        out[start : start + _ROWS] = own - np.log(np.einsum("tc->t", np.exp(block, out=block)))
    return out


def score(docs: DataFrame, train_on: str, shared: int = SHARED_WORDS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a model of some of them.

    ``train_on`` is a SQL condition that picks the training documents; where it is
    NULL the document is not among them. A text is its words in ASCII lower case
    and one end token; a NULL text is empty. Returns per row ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training text
    holds), ``train_tokens``, and two sums of decimal logarithms: ``base_score``
    from smoothed word frequencies alone, and ``score`` from the model. Repeated
    rows get a score each.
    """
    work_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(train_on), F.lit(False)).alias("used"))
    training = rows.where("used")
    table = count_words(training).checkpoint()
    counts = summarise(table, shared)
    model = train(training, counts)
    sent = docs.sparkSession.sparkContext.broadcast((counts, model))
    rest_base = np.log10(counts.tokens + 0.5 * (counts.distinct + 1))
    # a class has one more type, for all its words that the training text lacks
    in_class = np.log10(counts.class_tokens + 0.5 * (counts.class_distinct + 1))
    in_class[: len(counts.top)] = np.log10(np.maximum(counts.class_tokens[: len(counts.top)], 1) + 0.5)

    def run(batches):
        counts, model = sent.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, first = _tokens(_binary(part))
                classes = counts.classify(hashes, endings)
                place = np.minimum(np.searchsorted(counts.words, hashes), max(len(counts.words) - 1, 0))
                found = counts.words[place] == hashes if len(counts.words) else np.zeros(len(hashes), bool)
                share = np.where(found, np.log10(np.where(found, counts.counts[place], 1) + 0.5), 0) if found.any() else np.zeros(len(hashes))
                scores = _class_scores(model, classes, _contexts(classes, first)) / np.log(10) - in_class[classes]
                sums = lambda x: np.add.reduceat(x, first[:-1])
                size = np.diff(first)
                open_ = np.concatenate([[0], np.cumsum(~found)])[first].astype(np.int32)
                rare = pa.ListArray.from_arrays(open_, pa.array(hashes[~found].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["used"], *map(pa.array, (size, sums(found.astype(np.int64)), sums(share), sums(scores))), rare], names
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "used", "n_tokens", "known", "share", "model", "rare"]
    scored = rows.mapInArrow(
        run, f"doc_id {kind}, used boolean, n_tokens long, known long, share double, model double, rare array<long>"
    )
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    seldom = table.where(F.col("n") < int(counts.least)).select("word", "n")
    rare = rare.join(seldom, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_share"),
    )
    both = scored.join(rare, "row", "left")
    share = F.col("share") + F.coalesce("rare_share", F.lit(0.0))
    return both.select(
        "doc_id", (~F.col("used")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (share - F.col("n_tokens") * float(rest_base)).alias("base_score"),
        (share + F.col("model")).alias("score"),
    )
