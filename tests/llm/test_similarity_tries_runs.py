"""Similar documents, conversation tries and periodic runs against plain versions of each."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyframe.llm.chosen_path import similar_documents
from tallyframe.llm.periodic import collapse_runs
from tallyframe.llm.prefix_trie import prefix_trie
from tallyframe.llm.queries import collapse_digests


def _shingles(text, size=3):
    words = (text or "").lower().split()
    whole = {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or whole


def _groups(rows, percent):
    """Smallest id that each document reaches, by comparing all pairs."""
    sets, root = [_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return [(d, len(s), min(rows[k][0] for k in range(len(rows)) if root[k] == r)) for (d, _), s, r in zip(rows, sets, root)]


def _made_up_texts():
    """Made up: families of edited copies around the limit, exact copies and odd texts."""
    pick = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "two one", "a a a a", "A a  a"]
    for _ in range(12):
        base = [f"w{pick.randrange(500)}" for _ in range(pick.choice([20, 80, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(len(copy))] = "edit"
            texts += [" ".join(copy)] * pick.choice([1, 1, 2])
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


def test_similar_documents_match_all_pairs(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_key", F.lit("clash"))
    for limit in (1000, 4):  # with 4, families are compared in blocks
        found = similar_documents(docs, percent=85, limit=limit).collect()
        assert sorted(r[:3] for r in found) == sorted(_groups(rows, 85))
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_similar_documents_without_ids_and_with_repeated_ones(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, "a b c d"), (None, "x y z"), (5, "a b c d"), (5, "q r s t"), (5, "q r s t"), (7, long), (8, long + " end")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_shingles, r.component_id or 0) for r in found) == [
        (0, 1, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5), (5, 2, 5), (7, 29_998, 7), (8, 29_999, 7),
    ]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _trie(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for i, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, depth == len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
    least = {node: min(i for i, _ in held) for node, held in members.items()}
    ends = {node: ",".join(str(i) for i, last in sorted(held) if last) for node, held in members.items()}
    return sorted(
        (least[n], len(n), least[n[:-1]] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(ends[n].encode()).hexdigest())
        for n in members
    )


def test_prefix_trie_matches_a_dictionary(spark):
    # made-up conversations with few different turns, one of them long
    pick = random.Random(4)
    turn = lambda: (pick.choice(["user", "tool", ""]), pick.choice(["yes", "no", "ürgent"]))
    rows = [(i, tuple(turn() for _ in range(pick.randrange(6)))) for i in range(-20, 400)]
    rows += [(i, (("user", "same"),) * 300) for i in range(1000, 1100)]
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    found = prefix_trie(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _trie(rows)


def test_prefix_trie_of_odd_rows(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, None), (4, []), (None, [("a", "b")]), (9, [(None, "b")]), (7, [("", "b"), (None, None)])]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(4, 0), (7, 1), (7, 2)}
    assert (found[4, 0].n_convs, found[4, 0].parent_conv_id, found[7, 1].n_convs) == (4, None, 2)
    assert found[4, 0].ends_sha256 == hashlib.sha256(b"4,4").hexdigest()


def _runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_collapsed_runs_match_all_periods(spark):
    pick, rows = random.Random(5), [(0, None), (1, ""), (2, " one ")]
    for i in range(600):
        words = pick.choices("abcde"[: pick.choice([1, 2, 3, 5])], k=pick.randrange(70))
        if words and i % 2:
            period, begin = pick.randrange(1, len(words) + 1), pick.randrange(len(words))
            words = [words[k] if k < begin else words[(begin + (k - begin) % period) % len(words)] for k in range(len(words))]
        rows.append((i + 3, " \n".join(words)))
    for least in (2, 12):
        found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"), least=least).collect()
        for row in found:
            words = (row.text or "").split()
            runs = _runs(words, least)
            assert [tuple(r) for r in row.runs] == runs
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_longest_run_of_a_very_long_text(spark):
    period = " ".join(str(i) for i in range(7_000))
    rows = [(1, " ".join(["start", *[period] * 9, "0 1 2"])), (1, "a b c"), (None, "x " * 100_000)]
    found = {(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in collapse_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 1, 63_003, 7_000, 9_000), (0, None, None, None, None), (1, 0, 100_000, 1, 100_000_000)}
