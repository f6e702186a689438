"""Removal of runs of lines that occurred earlier in the corpus.

Documents are sequences of line ids. Suffixes of these sequences are ranked by
prefix doubling: the rank by 2n lines follows from the pair of ranks by n lines
at the start and n lines further on, so each round is one sort of distinct pairs,
which Spark's range partitioner spreads over the cluster.

Suffixes that share their first lines are neighbours in this order and form a
longest-common-prefix interval. The interval of any number of lines is known by
two ranks, of the largest power of two at its start and at its end. Its first
occurrence in the corpus stays, and the lines of all later ones are removed.

A repeated run must hold a least number of words. Every line of such a run lies
in a shortest run with enough words that starts, or ends, inside it. Looking up
these shortest runs therefore finds all lines of all longer ones, and the number
of rounds depends on the least number of words alone. Lines that occur once
cannot be repeated and are left out before the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import work_root

_DOC = ["doc_id", "body"]


def _rank(rows: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Add ``name``, the place of (``first``, ``second``) among all distinct pairs."""
    spread = rows.select(first, second).distinct().repartitionByRange(first, second)
    spread = spread.withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = spread.groupBy("part").count()  # one row per partition
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = spread.join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        first, second, (F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(first, second))).alias(name)
    )
    return rows.join(places, [first, second])


def repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id``, ``body`` (a hash of the text) and ``lines``, the sorted numbers from 0 of
    the lines to remove, for every document that has such lines."""
    work_root(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("body"), "text").where("text is not null")
    lines = texts.select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select(
        *_DOC, "line", F.xxhash64("content").alias("id"), F.regexp_count("content", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    ).where("words > 0").checkpoint()
    many = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")

    # Numbering the lines with words before dropping those that occur once keeps the gaps.
    in_doc = Window.partitionBy(*_DOC).orderBy("line")
    numbered = lines.dropDuplicates([*_DOC, "line"]).withColumn("at", F.row_number().over(in_doc))
    kept = numbered.join(many, "id", "left_semi")
    kept = kept.withColumn("stretch", F.col("at") - F.row_number().over(in_doc))
    in_stretch = Window.partitionBy(*_DOC, "stretch")
    kept = kept.withColumn("end", F.sum("words").over(in_stretch.orderBy("line")))
    ahead = in_stretch.orderBy(F.col("end") - F.col("words")).rangeBetween(0, least_words - 1)
    behind = in_stretch.orderBy("end").rangeBetween(1 - least_words, 0)
    enough = lambda frame: F.when(F.sum("words").over(frame) >= least_words, F.count("*").over(frame))
    rows = kept.select(
        *_DOC, "stretch", "line", "at", F.col("id").alias("rank0"), enough(ahead).alias("ahead"), enough(behind).alias("behind")
    ).checkpoint()
    longest = rows.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 1

    depth = longest.bit_length() - 1
    for k in range(depth):
        later = F.lead(f"rank{k}", 1 << k).over(in_stretch.orderBy("line"))
        rows = _rank(rows.withColumn("later", F.coalesce(later, F.lit(0))), f"rank{k}", "later", f"rank{k + 1}")
        rows = rows.drop("later").checkpoint()

    ranks = F.array(*(F.col(f"rank{k}").cast("long") for k in range(depth + 1))).alias("ranks")
    stretches = rows.groupBy(*_DOC, "stretch").agg(
        F.sort_array(F.collect_list(F.struct("at", "line", "ahead", "behind", ranks))).alias("rows")
    )

    def intervals(side, start):
        """The shortest runs on one side of each line, with the two ranks that tell them."""

        def interval(row):
            level = F.floor(F.log2(row["n"]) + 1e-9).cast("int")
            rank = lambda at: F.get(F.get("rows", at)["ranks"], level)
            return F.struct(
                row["start"].alias("start"), row["n"].alias("count"), rank(row["start"]).alias("head"),
                rank(row["start"] + row["n"] - F.pow(F.lit(2), level).cast("int")).alias("tail"),
            )

        sizes = F.transform("rows", lambda r, i: F.struct(start(i, r[side]).cast("int").alias("start"), r[side].cast("int").alias("n")))
        return F.transform(F.filter(sizes, lambda row: row["n"].isNotNull()), interval)

    runs = F.concat(intervals("ahead", lambda i, n: i), intervals("behind", lambda i, n: i - n + 1))
    runs = stretches.select(*_DOC, F.col("rows")["line"].alias("numbers"), F.explode(runs).alias("run")).select(
        *_DOC, F.expr("slice(numbers, run.start + 1, run.count)").alias("lines"), "run.count", "run.head", "run.tail"
    ).withColumn("place", F.struct(*_DOC, F.get("lines", F.lit(0)).alias("line"))).checkpoint()
    firsts = runs.groupBy("count", "head", "tail").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(firsts, ["count", "head", "tail"]).where("not place <=> first")
    return later.select(*_DOC, F.explode("lines").alias("line")).groupBy(*_DOC).agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def remove_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with the later copies of repeated runs of lines taken out of ``text``.

    A run is any number of lines in a row, blank ones aside, with ``least_words``
    words or more. A line goes when it lies in a run that also starts earlier: in
    a document with a smaller ``doc_id`` (NULL comes first), or further up in the
    same one. What repeats is judged on the input, not on what is left. Rows with
    the same ``doc_id`` and text are one document and are changed alike; rows that
    share only the id are ordered by a hash of the text. A NULL text stays NULL,
    and a text that loses all its lines becomes empty. All columns are kept.
    """
    found = repeated_lines(docs, least_words).select(
        F.col("doc_id").alias("__doc"), F.col("body").alias("__body"), F.col("lines").alias("__lines")
    )
    same = docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__body"))
    lines = F.split(docs["text"], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__lines"))
    text = F.when(F.col("__lines").isNull(), docs["text"]).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return docs.join(found, same, "left").select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
