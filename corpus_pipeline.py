"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame. Stages are written as Parquet and read
again, so a later one never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import bpe, line_runs, overlap, quality, simhash
from tallyframe.llm.batches import read, run_folder
from tallyframe.llm.queries import TOKENIZER


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.fit(docs, read(spark, folder, "labels"))
    return quality.judge(docs, model).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take later copies of repeated line runs out of the texts, and drop documents
    that have no words left."""
    left = line_runs.remove_repeated_lines(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells documents apart by id and text. No part of it is NULL, so
    joins find documents without an id too; those come last."""
    parts = F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("body")
    return docs.withColumn("row", F.struct(*parts))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    One without an id is kept only if no other of its group has one. Different texts
    with the same id are documents of their own.
    """
    rows = _with_key(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle=3, limit=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also those without an id; other texts
    with the same id stay."""
    rows = _with_key(docs)
    found = overlap.contained_items(rows.select(F.col("row").alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    ids = bpe.encode(docs, TOKENIZER).drop("text", "n_chars")
    return ids.withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table of documents."""
    docs, out = read(spark, folder, "documents"), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
