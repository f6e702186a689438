"""Scans of CSV and text files, literal tables, and the CSV sink.

CSV files carry a header line. Column names from headers are mapped to
``snake_case`` so that analyses can address them the same way whatever the
source: ``"Model Year"`` becomes ``model_year``, ``"VIN (1-10)"`` becomes
``vin_1_10``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import previous_row, range_segments, running_sum


def snake_case(header: str) -> str:
    """Lower-case a header and join its words with underscores."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def _rename_headers(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({c: snake_case(c) for c in df.columns})


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; every column is read as text.

    Quoted fields may contain commas and doubled quotes. Nothing is inferred, so
    the scan makes a single pass and never turns a column into another type
    because of one odd value; callers convert with ``try_cast``.
    """
    df = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    return _rename_headers(df)


def csv_scan_inferred(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """CSV with a header and inferred column types.

    Inference costs an extra pass over the files. ``null_value`` is read as NULL
    so that a column of numbers with a few ``NA`` markers still infers as numeric.
    """
    df = spark.read.csv(
        path, header=True, escape='"', inferSchema=True, nullValue=null_value
    )
    return _rename_headers(df)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``(file_name, line)`` rows, one per line."""
    return _scan_lines(spark, path).select("file_name", "line")


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), place.alias("__place"), F.col("value").alias("line")
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files at ``path`` as one text, in the order of file names:
    ``doc_id`` (0), ``line_no`` from 1, ``line``, and the neighbours ``previous_line`` and
    ``next_line`` (NULL at the ends).

    Only a line feed ends a line. Files are read in pieces by many tasks; the place
    of a line is its file, the start of its piece and its order there. Numbers come
    from counts over balanced ranges of places, so no task sees all lines.
    """
    lines = _scan_lines(spark, path).select(F.lit(0).cast("bigint").alias("doc_id"), "__place", "line", F.lit(1).alias("__one"))
    ranged, segment = range_segments(lines, "doc_id", ["__place"]), F.col("__seg")
    numbered = running_sum(ranged, "doc_id", ["__place"], "__one", "lines_before", segment=segment)
    numbered = previous_row(numbered, "doc_id", ["__place"], ["line"], segment=segment, prefix="previous_").drop("__has_prev")
    numbered = previous_row(numbered, "doc_id", [F.desc("__place")], ["line"], segment=-segment, prefix="next_")
    return numbered.select("doc_id", (F.col("lines_before") + 1).alias("line_no"), "line", "previous_line", "next_line")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A small table from literal rows and a declared schema (Spark DDL)."""
    return spark.createDataFrame(list(rows), schema)


def write_mode(replace: bool) -> str:
    """Spark save mode: replace a folder only when the caller asks for it."""
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header line.

    An existing folder is an error unless ``replace`` is set, in which case
    its earlier output is replaced. NULL is written as an empty field and the
    empty string as ``""``, so a read with the same header gives back the
    same rows. Leading and trailing spaces inside values are kept.
    ``single_file`` moves the final rows into one task with a shuffle (the
    work before it stays parallel) and writes one part file, which only suits
    results of bounded size.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(write_mode(replace))
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Marks a quoted empty field while reading: Spark would otherwise read it as
# NULL, because NULL is also written as the empty text.
_EMPTY_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    An unquoted empty field is NULL and a quoted one (``""``) the empty string,
    so the rows written come back unchanged.
    """
    df = spark.read.csv(path, header=True, schema=schema, escape='"', emptyValue=_EMPTY_MARK)
    return df.select(
        *[
            F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
            if t == "string"
            else F.col(c)
            for c, t in df.dtypes
        ]
    )
