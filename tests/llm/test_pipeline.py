"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random

import corpus_pipeline


def test_documents_without_an_id_of_their_own(spark, scratch):
    # made-up texts that share no passages
    draw = random.Random(8)
    a, b, c, d, item = (" ".join(f"{x}{draw.random()}" for _ in range(60)) for x in "abcde")
    docs = spark.createDataFrame(
        [(None, a), (None, b), (1, b), (2, c), (2, d), (2, d), (None, item), (3, f"{item} end"), (4, None)], "doc_id long, text string"
    )
    spark.createDataFrame([(1, item), (2, d)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert rows(one.where("not startswith(text, 'e') or text is null")) == sorted([(None, a), (1, b), (2, c), (2, d), (4, None)], key=str)
    clean = corpus_pipeline.drop_benchmark_items(spark, docs, scratch)
    assert rows(clean) == sorted([(None, a), (None, b), (1, b), (2, c), (4, None)], key=str)
