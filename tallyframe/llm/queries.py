"""The operators applied to whole tables of a folder.

Each function takes the session and the folder and returns the operator's
result, with digests in place of long texts and id lists, so that results can be
compared and stored cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, chat, chosen_path, line_runs, overlap, periodic, quality, repeats, scoring, simhash, token_files, warc
from .batches import read, run_folder

#: The vocabulary that the queries encode with.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and give each
    document's place, length and checksum."""
    out = run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, folder, "documents"), out, TOKENIZER, end_id=2)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; per document the number of ids and digests
    of the ids and of the decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, TOKENIZER).select("doc_id", "token_ids")
    return bpe.decode(encoded, TOKENIZER).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, judged against the labelled ones."""
    docs = read(spark, folder, "documents")
    model = quality.fit(docs, read(spark, folder, "labels"))
    return quality.judge(docs, model, carry=["doc_id"])


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, limit=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and give digests of the turns and of the
    text that counts for the loss."""
    rows = chat.format_conversations(turns).select(
        "conv_id", chat.formatted_text().alias("formatted"), chat.loss_text().alias("loss")
    )
    rows = rows.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read their capture index back."""
    out = run_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), f"{out}/warc")
    return warc.capture_index(spark, f"{out}/warc", f"{out}/runs").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return overlap.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated runs of lines from all documents; per document the lines and
    characters that are left, and a digest of the text."""
    left = line_runs.remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text", "n_chars"))
    return left.select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.char_length("text").cast("long").alias("n_chars"),
        (F.char_length("text") < F.col("n_chars")).alias("changed"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def run_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of four fifths of them, dealt by a checksum of the id."""
    return scoring.score(read(spark, folder, "documents"), train_on="crc32(string(doc_id)) % 5 != 1")


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all byte strings of 100 bytes that occurred earlier; per document what went
    and a digest of what stays."""
    left = repeats.remove_repeats(read(spark, folder, "documents"), least=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by the share of three-word sequences that documents have in common."""
    return chosen_path.similar_documents(read(spark, folder, "documents"), shingle=3, percent=85)


def collapse_digests(docs: DataFrame) -> DataFrame:
    """Collapse periodic runs of words; per document the longest run, and digests of all
    runs and of the words that stay."""
    found = periodic.collapse_runs(docs, least=12, carry=["doc_id"])
    # the longest run; of equal ones the first, then the one with the smaller period
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("early"), (-r["period"]).alias("small"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.early")).alias("start"),
        F.col("best.length"),
        (-F.col("best.small")).alias("period"),
        F.expr("1000 * best.length div -best.small").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
