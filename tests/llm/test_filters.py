"""Quality rules, line runs, byte repeats, near-duplicates and benchmark overlap against
direct computations on small made-up tables."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyframe.llm import line_runs, overlap, quality, repeats, simhash
from tallyframe.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "\n\n", "one", "a  b\tc é <x> #", "a b c d e f a b c d e\nsame line\nsame line\n x\n x"]


def frame(spark, texts, more=""):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string" + more)


def base_counts(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(3)
    good = [" ".join(draw.choices("river stone light green walk under".split(), k=60)) for _ in range(60)]
    bad = [" ".join(draw.choices("buy!! now!! cheap!! deal!! best!! pill!!".split(), k=60)) for _ in range(30)]
    texts = ODD + good + bad
    docs = frame(spark, texts).selectExpr("*", "'x' as kept")
    first = len(ODD)
    labels = [(i, 1, None) for i in range(first, first + 40)] + [(i, 0, 0) for i in range(first + 60, first + 75)] + [(None, 1, 0)]
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert counts == base_counts(text or "")
        assert r.kept == (not r.base_failed and first <= i < first + 60)  # also those without a label
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality.judge(docs.limit(0), none).count() == 0
    assert all(r.kept != r.base_failed for r in quality.judge(docs, none).collect())


def test_toxic_texts_are_not_kept(spark):
    # made-up texts: a toxic one has two words of a short list among many harmless ones
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "river stone light green walk under".split() for b in range(40)]
    slurs = ["zog", "vrak", "mulp"]
    texts = [" ".join(draw.sample(words, 80) + draw.sample(slurs, 2) * (i % 4 == 0)) for i in range(240)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    docs = frame(spark, texts)
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in quality.judge(docs, model).where("kept").collect()}
    assert kept == {i for i in range(240) if i % 4}  # also those without a label


def lines_left(texts, least):
    """Keep the lines outside every run of at least ``least`` words that also starts earlier."""
    numbered = [[(n, line) for n, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    starts = [(d, i) for d, lines in enumerate(numbered) for i in range(len(lines))]
    gone = [set() for _ in texts]
    for k, (d, i) in enumerate(starts):
        size = 0
        for e, j in starts[:k]:
            pairs = zip(numbered[d][i:], numbered[e][j:])
            size = max(size, sum(1 for _ in itertools.takewhile(lambda p: p[0][1] == p[1][1], pairs)))
        if sum(len(line.split()) for _, line in numbered[d][i : i + size]) >= least:
            gone[d] |= {n for n, _ in numbered[d][i : i + size]}
    return [t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in g) for t, g in zip(texts, gone)]


@pytest.mark.parametrize("least", [1, 6])
def test_line_runs(spark, least):
    draw = random.Random(least)
    parts = ["a", "b b", "c c c", "d", "", "e e"]
    texts = ODD + ["\n".join(draw.choice(parts) if draw.random() < 0.9 else f"u{draw.random()}" for _ in range(draw.randint(0, 12))) for _ in range(40)]
    docs = frame(spark, texts).selectExpr("*", "'x' as lines")
    left = line_runs.remove_repeated_lines(docs, least)
    assert left.columns == docs.columns
    assert [r.text for r in sorted(left.collect(), key=lambda r: r.doc_id)] == lines_left(texts, least)
    assert line_runs.remove_repeated_lines(docs.limit(0), least).count() == 0


def bytes_left(texts, least):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - least + 1):
            if raw[i : i + least] in seen:
                gone[i : i + least] = True
            seen.add(raw[i : i + least])
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(raw) else 0
        out.append((bytes(b for b, g in zip(raw, gone) if not g), len(raw), int(gone.sum()), runs))
    return out


@pytest.mark.parametrize("least", [12, 20])
def test_byte_repeats(spark, least):
    draw = random.Random(least)
    base = ["".join(draw.choices("ab ", k=60)) for _ in range(5)]
    cut = lambda s: s[draw.randint(0, 40) :][: draw.randint(0, 50)]
    texts = ODD + ["é".join(cut(draw.choice(base)) for _ in range(draw.randint(0, 4))) for _ in range(120)] + ["a" * 90, "a" * 50]
    found = repeats.remove_repeats(frame(spark, texts), least).collect()
    got = [(r.kept, r.n_bytes, r.n_removed, r.n_spans) for r in sorted(found, key=lambda r: r.doc_id)]
    assert got == bytes_left(texts, least)
    assert repeats.remove_repeats(frame(spark, texts).limit(0), least).count() == 0


def test_repeats_among_texts_with_the_same_id_or_none(spark):
    draw = random.Random(8)
    part = ["".join(draw.choices("abcdefgh", k=45)) for _ in range(6)]
    unlike = lambda: "".join(draw.choices("rstuvwxyz", k=25))
    rows = [(i, unlike() + draw.choice(part) + unlike() + draw.choice(part)) for i in [None] * 9 + [4] * 9 + [-(1 << 63), 5, 5]]
    rows += [(None, None), (None, ""), *rows[:3], *rows[10:12]]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 30).collect()
    signed = lambda text: (xxhash.xxh64_intdigest((text or "").encode(), 42) + (1 << 63)) % (1 << 64)
    order = sorted({(i, t or "") for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0, signed(r[1])))
    left = dict(zip(order, bytes_left([t for _, t in order], 30)))
    expected = Counter((i, *left[i, t or ""]) for i, t in rows)
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected
    assert any(row[3] for row in expected)


def test_texts_are_shuffled_once(spark, scratch):
    frame(spark, ODD).write.parquet(f"{scratch}/texts")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = repeats.remove_repeats(spark.read.parquet(f"{scratch}/texts"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange [doc_id" in plan


def test_near_duplicates(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    first = [draw.choices(words, k=300) for _ in range(12)]
    texts = ODD + [" ".join(w if draw.random() > 0.004 else "X" for w in f) for f in first for _ in range(4)]
    prints = []
    for text in texts:
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = simhash.near_duplicates(frame(spark, texts).selectExpr("*", "1 as fingerprint")).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == dict(enumerate(zip(prints, group)))
    assert simhash.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_all_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 64, 150, np.uint64)
    near = [values ^ (np.uint64(1) << rng.integers(0, 64, 150, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 150, np.uint64)) for _ in range(4)]
    values = np.unique(np.concatenate([values, *near]))
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    group = np.arange(len(values))
    while not (new := np.array([group[c].min() for c in close])).tolist() == group.tolist():
        group = new
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    root = {r.node: r.root for r in components(simhash.links(prints)).collect()}
    found = [root.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(found, group.tolist()))) == len(set(found)) == len(set(group.tolist()))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").selectExpr("(a * 7919) % 1009 as a", "(b * 7919) % 1009 as b")
    assert {r.root for r in components(links).collect()} == {0}


def greedy(text, item, least):
    text, item, tiles = list(text), list(item), []
    while True:
        best = None
        for i, a in itertools.product(range(len(item)), range(len(text))):
            size = 0
            while i + size < len(item) and a + size < len(text) and item[i + size] == text[a + size] is not None:
                size += 1
            if size >= least and (best is None or (-size, i, a) < best):
                best = -size, i, a
        if best is None:
            return sorted(tiles)
        size, i, a = -best[0], *best[1:]
        tiles.append((a, i, size))
        text[a : a + size] = item[i : i + size] = [None] * size


def test_tiles_are_the_greedy_ones():
    draw = random.Random(4)
    for _ in range(200):
        text, item = draw.choices([1, 2, 3], k=draw.randint(0, 22)), draw.choices([1, 2, 3], k=draw.randint(0, 12))
        assert sorted(overlap.tile(np.array(text, int), np.array(item, int), 2)) == greedy(text, item, 2)


def test_overlap_finds_rearranged_items_only(spark):
    item = [f"i{n}" for n in range(30)]
    text = lambda words: "Before it " + " ".join(words).upper() + " and after"
    texts = [
        *ODD[:4], text(item), text(item[15:] + item[:15]), text(item[:24]), text(item[:23]), text(item[::-1]),
        text(w if n % 4 else "x" for n, w in enumerate(item)), " ".join(item), " ".join(item),
    ]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, "too short"), (10, None)], "item_id long, text string")
    found = overlap.contained_items(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in found} == {
        (d, i, n, 30) for d, n in ((4, 30), (5, 30), (6, 24), (10, 30), (11, 30)) for i in (7, 8)
    }
    assert overlap.contained_items(frame(spark, texts).limit(0), items).count() == 0
    assert overlap.contained_items(frame(spark, texts), items.limit(0)).count() == 0


def test_a_phrase_that_all_share_makes_no_candidates(spark):
    phrase = [1, 2, 3]  # made-up seeds: every item and passage holds these three
    items = [(i, list(range(30)), phrase + [100 * i + n for n in range(10, 33)]) for i in range(1, 41)]
    passages = [(k, phrase + ([100 * k + n for n in range(10, 14)] if k <= 5 else [])) for k in range(1, 301)]
    found = overlap.candidates(
        spark.createDataFrame(passages, "key long, seeds array<long>"),
        spark.createDataFrame(items, "item long, words array<long>, seeds array<long>"), 5, 0.8,
    )
    assert sorted((r.key, r.item) for r in found.collect()) == [(k, k) for k in range(1, 6)]
