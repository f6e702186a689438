"""Encoding against the tokenizers library, decoding, and the packed files."""

import glob
import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import bpe, token_files
from tallyframe.llm.pieces import PieceTable
from tallyframe.llm.queries import TOKENIZER

# Made-up texts: special tokens written out, marks, odd white space and scripts.
TEXTS = [
    None, "", " \n\t ", "Hello, World's end... <|endoftext|> x <|ENDOFTEXT|>", "it'll''s 12,5 foo12 a\x85b \x1c",
    "İstanbul ΟΔΟΣ Éé é 日本語 ☃☃", "a" * 30_000, "same text", "same text",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.expandvars(TOKENIZER))


def texts():
    draw = random.Random(5)
    letters = "abcdeinthrstou'. é1Aß\n"
    return TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(300)]


def test_encode_and_decode_agree_with_the_library(spark, library):
    rows = [(i, t, "old") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_automaton_accepts_one_path_per_word():
    # a=0 b=1 ab=2 aa=3 aba=4, with the merges (a, b), (a, a), (ab, a) in this order; 5 and 6 end a word
    labels = {0: (b"a", False), 1: (b"b", False), 2: (b"ab", False), 3: (b"aa", False), 4: (b"aba", False)}
    labels |= {5: (b"a", True), 6: (b"b", True)}
    automaton = bpe.MergeAutomaton(labels, [(0, 1, 2), (0, 0, 3), (2, 0, 4)])
    assert automaton.path(b"aaaa") == [3, 0, 5]
    assert automaton.path(b"abab") == [4, 6]
    assert not automaton.arc(0, 1) and not automaton.arc(0, 0) and automaton.arc(3, 0)


def test_remembered_pieces_take_little_memory_and_are_learned_once():
    learned = []

    def learn(pieces):
        learned.extend(pieces)
        return [np.array([int(p), len(p)][: int(p) % 3], "<u4").tobytes() for p in pieces]

    table = PieceTable(learn, limit=50_000)
    table.encode([b"1"])
    learned.clear()
    tracemalloc.start()
    for start in range(0, 40_000, 10_000):
        texts = [f"{i} {max(i - 5_000, 0)}".encode() for i in range(start, start + 10_000)]
        ids, bounds = table.encode(texts)
        expected = [[x for p in t.decode().split() for x in [int(p), len(p)][: int(p) % 3]] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert sorted(map(int, learned)) == [0, *range(2, 40_000)]
    learned.clear()
    del ids, bounds, texts, expected
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 64 * 40_000


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert (token_files.unpack(packed, 1001, bits) == ids).all()


@pytest.mark.parametrize("file_blocks", [128, 2])
def test_token_files_keep_order_and_places(spark, scratch, library, file_blocks):
    rows = [(i if i else None, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, f"{scratch}/out", TOKENIZER, end_id=2, block_ids=500, file_blocks=file_blocks)
    assert (len(glob.glob(f"{scratch}/out/part-*")) > 5) == (file_blocks == 2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/out").collect()}
    start = 0
    for number, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[number]
        assert (row.start, row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(none, TOKENIZER), TOKENIZER).count() == 0
    token_files.write_token_files(none, f"{scratch}/out", TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/out").count() == 0


def test_file_contents_are_not_shuffled(spark, scratch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/out", TOKENIZER, end_id=2)
    plan = token_files.read_token_files(spark, f"{scratch}/out")._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
