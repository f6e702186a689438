"""Language model scores on held-out text, and web archives read back."""

import glob
import gzip
import hashlib
import math
import random
from collections import Counter

import pytest

from tallyframe.llm import scoring, warc


@pytest.mark.parametrize("shared", [1 << 20, 10])
def test_scores(spark, shared):
    # made-up languages: the words of one predict more words of the same
    draw = random.Random(6)
    tongues = [[f"{a}{i}{a}" for i in range(12)] for a in "xyz"]
    texts = [None, "", "New words only"] + [" ".join(draw.choices(t, k=300)) for t in tongues * 250]
    rows = list(enumerate(texts)) + [(None, "x1x y1y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score")
    found = {r.doc_id: r for r in scoring.score(docs, "doc_id % 5 != 2", shared).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i is not None and i % 5 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        r = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i is None or i % 5 == 2, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(base)
    held = [r for i, r in found.items() if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)  # less negative is better


def test_scores_without_training_documents(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score(docs, "doc_id > 5").collect()}
    assert (found[1].n_tokens, found[1].n_known, found[1].train_tokens, found[2].n_tokens) == (4, 0, 0, 1)
    assert all(math.isfinite(r.score) and r.base_score == pytest.approx(0) for r in found.values())
    assert scoring.score(docs.where("doc_id > 5"), "true").count() == 0


def test_words_sent_to_tasks_keep_their_limit(spark):
    counts = spark.createDataFrame([(i + 1, 0, 20_000 + i) for i in range(10)] + [(99, 0, 70_000)], "word long, ending long, n long")
    assert len(scoring.summarise(counts, shared=5).words) == 1
    assert len(scoring.summarise(counts, shared=11).words) == 11


def test_class_of_a_short_word_is_its_own():
    hashes, endings, _ = scoring._tokens([b"a\ta\na a", b"a"])
    assert len(set(endings[hashes != 0].tolist())) == 1


def test_archives_and_index(spark, scratch):
    page = "<p>" + "é" * 60
    rows = [(3, "http://b.org/x", page), (1, "https://www.B.org/a?q", page), (2, None, page), (5, "http://a.b.org:8080/\n", "short"),
            (4, "http://[odd", "short"), (6, "http://b.org/x", None), (None, "http://b.org/x", page), (1, "http://b.org/x", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/warc")
    found = warc.capture_index(spark, f"{scratch}/warc", f"{scratch}/runs").collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    wanted = []
    for number, _, html in rows:
        raw = (html or "").encode()
        first = 1 if html == page and number not in (None, 1) else None
        wanted.append((number, len(raw), hashlib.sha256(raw).hexdigest(), "response" if first is None else "revisit", first))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    files = {path: open(path, "rb").read() for path in glob.glob(f"{scratch}/warc/part-*")}
    assert b"".join(gzip.decompress(raw) for raw in files.values()).count(b"WARC/1.0\r\n") == len(rows)
    for r in found:  # each record can be read on its own
        raw = next(raw for path, raw in files.items() if r.file.endswith(path))[r.offset : r.offset + r.length]
        assert r.url.encode() in gzip.decompress(raw)


def test_long_archives_are_cut_into_files(spark, scratch):
    pages = spark.range(60).selectExpr("id as page_id", "'http://a.org' as url", "repeat(cast(id as string), 300) as html")
    warc.write_archives(pages.coalesce(1), f"{scratch}/cut", piece_bytes=2000, file_pieces=2)
    assert len(glob.glob(f"{scratch}/cut/part-*")) > 3
    found = warc.index_runs(spark, f"{scratch}/cut").collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == [(i, 300 * len(str(i))) for i in range(60)]


def test_merge_of_sorted_runs():
    draw = random.Random(8)
    for _ in range(100):
        runs = [sorted(draw.choices(range(9), k=draw.randint(0, 6))) for _ in range(draw.randint(0, 9))]
        keys = [(k,) for run in runs for k in run]
        ends = [sum(map(len, runs[:i])) for i in range(len(runs) + 1)]
        assert warc.merge_runs(keys, list(zip(ends, ends[1:]))) == sorted(range(len(keys)), key=lambda i: (keys[i], i))
