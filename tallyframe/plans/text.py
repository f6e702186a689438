"""Analyses of text lines: counts, searches, word counts, per-document stats.

Table ``note_lines``: doc_id, line_no, line; ``(doc_id, line_no)`` is the file
order. Words follow :func:`tallyframe.functions.text.line_tokens`: split at
every single space after dropping trailing spaces, so the empty word counts
too. Word counts explode lines into words and aggregate partially before the
shuffle, so a very common word never gathers in one task unaggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_line, line_tokens, word_total
from ..operators.groups import top_per_group
from ..sources.tables import read_table


def line_summary(lines: DataFrame) -> DataFrame:
    """Number of lines (blank and repeated ones included) and the line with the
    smallest (doc_id, line_no)."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by("line", F.struct("doc_id", "line_no")).alias("first_line"),
    )


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("Java", "the")) -> DataFrame:
    """For each needle, the lines containing it as a case-sensitive substring
    (inside longer words too). One pass over the lines for all needles."""
    counts = lines.agg(
        *[F.count_if(F.col("line").contains(n)).alias(f"__n{i}") for i, n in enumerate(needles)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias("needle"), F.col(f"__n{i}").alias("n_lines"))
            for i, n in enumerate(needles)
        ]
    )
    return counts.select(F.inline(pairs))


def max_words_per_line(lines: DataFrame) -> DataFrame:
    """The largest number of words on one line."""
    return lines.agg(F.max(F.size(line_tokens(F.col("line")))).cast("int").alias("max_words"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (the empty word included)."""
    words = lines.select(F.explode(line_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_lookup(lines: DataFrame, word: str | None = "Java", n: int | None = 2) -> DataFrame:
    """Word counts of the words equal to ``word`` or occurring exactly ``n``
    times; either condition may be left out with ``None``."""
    conds = []
    if word is not None:
        conds.append(F.col("word") == F.lit(word))
    if n is not None:
        conds.append(F.col("n") == F.lit(n))
    if not conds:
        raise ValueError("give a word, a count, or both")
    cond = conds[0] if len(conds) == 1 else conds[0] | conds[1]
    return word_count(lines).where(cond)


def top_words(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by word in code-point order."""
    counts = word_count(lines).where(F.col("word") != F.lit(""))
    return counts.orderBy(F.desc("n"), "word").limit(k)


def document_text_stats(lines: DataFrame) -> DataFrame:
    """Per document: lines, blank lines, non-empty words and the longest line
    in characters."""
    return lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank_line(F.col("line"))).alias("blank_lines"),
        F.sum(word_total(F.col("line"))).cast("bigint").alias("words"),
        F.max(F.length("line")).alias("longest_line"),
    )


def repeated_lines_per_document(lines: DataFrame) -> DataFrame:
    """Non-blank lines whose exact text occurs more than once in a document,
    with the number of copies and the first line number.

    Most lines are unique, so the text is not shuffled for all of them: a
    first aggregation over (doc_id, 64-bit hash of the line) finds the
    documents and hashes seen more than once, a few bytes per line; only
    lines with such a hash are then grouped by their exact text. A hash
    collision only adds a candidate, which the exact count removes.
    """
    keyed = lines.where(~blank_line(F.col("line"))).withColumn("__hash", F.xxhash64("line"))
    seen_twice = (
        keyed.groupBy("doc_id", "__hash")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("doc_id", "__hash")
    )
    candidates = keyed.join(seen_twice, ["doc_id", "__hash"], "left_semi")
    return (
        candidates.groupBy("doc_id", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") > 1)
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "note_lines")



def search_lines(lines: DataFrame, needle: str = "Java") -> DataFrame:
    """Every line that contains ``needle``, with its position and the lines around it.

    ``lines`` comes from :func:`tallyframe.sources.files.numbered_lines`.
    """
    return lines.where(F.col("line").contains(needle)).select(
        F.col("line_no").alias("position"), "line", "previous_line", "next_line"
    )

def run_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`line_summary`."""
    return line_summary(_lines(spark, folder))


def run_count_lines_containing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`count_lines_containing`."""
    return count_lines_containing(_lines(spark, folder))


def run_max_words_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`max_words_per_line`."""
    return max_words_per_line(_lines(spark, folder))


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`word_count`."""
    return word_count(_lines(spark, folder))


def run_word_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`word_lookup`."""
    return word_lookup(_lines(spark, folder))


def run_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_words`."""
    return top_words(_lines(spark, folder))


def run_document_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`document_text_stats`."""
    return document_text_stats(_lines(spark, folder))


def run_repeated_lines_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`repeated_lines_per_document`."""
    return repeated_lines_per_document(_lines(spark, folder))


# DuckDB form of the tokenising rule.
_TOKENS = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

LINE_SUMMARY_SQL = """
SELECT count(*) AS n_lines,
       (SELECT line FROM note_lines ORDER BY doc_id, line_no LIMIT 1) AS first_line
FROM note_lines
"""

COUNT_LINES_CONTAINING_SQL = """
SELECT 'Java' AS needle, count(*) FILTER (WHERE contains(line, 'Java')) AS n_lines FROM note_lines
UNION ALL
SELECT 'the', count(*) FILTER (WHERE contains(line, 'the')) FROM note_lines
"""

MAX_WORDS_PER_LINE_SQL = f"""
SELECT CAST(max(len({_TOKENS})) AS INTEGER) AS max_words FROM note_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM note_lines)
GROUP BY word
"""

WORD_LOOKUP_SQL = f"""
SELECT word, n
FROM (SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM note_lines) GROUP BY word)
WHERE word = 'Java' OR n = 2
"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM note_lines)
WHERE word <> ''
GROUP BY word
ORDER BY n DESC, word
LIMIT 50
"""

DOCUMENT_TEXT_STATS_SQL = f"""
SELECT doc_id, count(*) AS lines,
       count(*) FILTER (WHERE rtrim(line, ' ') = '') AS blank_lines,
       CAST(sum(len(list_filter({_TOKENS}, lambda x: x <> ''))) AS BIGINT) AS words,
       CAST(max(length(line)) AS INTEGER) AS longest_line
FROM note_lines
GROUP BY doc_id
"""

REPEATED_LINES_PER_DOCUMENT_SQL = """
SELECT doc_id, line, count(*) AS copies, min(line_no) AS first_line_no
FROM note_lines
WHERE rtrim(line, ' ') <> ''
GROUP BY doc_id, line
HAVING count(*) > 1
"""


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document that tell it apart, with ``rank``, count ``n`` and ``score``.

    A word scores its count in the document times the natural logarithm of all documents
    over those that contain it, rounded to six decimals. Ties go to the smaller word, and
    words of every document are left out. Words are what stands between spaces; rows with
    the same document and line number are copies.

    The join on the word has a hot key for each common one; adaptive execution splits
    such a key, since the other side holds one row per word.
    """
    total = lines.select("doc_id").distinct().count()
    once = lines.dropDuplicates(["doc_id", "line_no"])
    words = once.select("doc_id", F.explode(F.split("line", " ")).alias("word")).where("word != ''")
    counts = words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") < total)
    score = F.round(F.col("n") * F.log(F.lit(total) / F.col("d")), 6)
    scored = counts.join(spread, "word").select("doc_id", "word", "n", score.alias("score"))
    best = top_per_group(scored, ["doc_id"], [F.desc("score"), F.asc("word")], k, method="row_number")
    return best.select("doc_id", "rank", "word", "n", "score")


def run_document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table from ``folder`` and run :func:`document_keywords`."""
    return document_keywords(read_table(spark, folder, "note_lines"))


DOCUMENT_KEYWORDS_SQL = """
WITH once AS (SELECT doc_id, line_no, min(line) AS line FROM note_lines GROUP BY doc_id, line_no),
words AS (SELECT doc_id, unnest(string_split(line, ' ')) AS word FROM once),
counts AS (SELECT doc_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY doc_id, word),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
total AS (SELECT count(DISTINCT doc_id) AS docs FROM note_lines),
scored AS (
    SELECT doc_id, word, n, round(n * ln(docs / d), 6) AS score
    FROM counts JOIN spread USING (word), total WHERE d < docs
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored QUALIFY rank <= 10
"""
