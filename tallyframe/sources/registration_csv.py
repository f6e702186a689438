"""Parsing of raw registration CSV lines into typed registration rows.

Input rows are ``(file_name, line_no, line)``: the lines of extract files, each
file starting with a header line. A data line holds the 17 registration
fields in the order of the header below, comma-separated; a field containing
a comma is double-quoted, with quotes inside doubled. Parsing is done with
column expressions (a full-line pattern for the shape, then Spark's CSV
parser for the fields), so it runs in the JVM with no Python worker.

A line is good when it has exactly 17 fields and each integer field is empty,
``NA`` or a decimal integer that fits its type, with the vehicle id present.
Empty fields and ``NA`` in integer fields become NULL; text fields keep their
text, spaces included, and only the empty text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import write_mode
from .tables import TABLE_SCHEMAS, conform

# Header names of the 17 fields of an extract file, in file order.
REGISTRATION_HEADER = [
    "VIN (1-10)",
    "County",
    "City",
    "State",
    "Postal Code",
    "Model Year",
    "Make",
    "Model",
    "Electric Vehicle Type",
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility",
    "Electric Range",
    "Base MSRP",
    "Legislative District",
    "DOL Vehicle ID",
    "Vehicle Location",
    "Electric Utility",
    "2020 Census Tract",
]
HEADER_LINE = ",".join(REGISTRATION_HEADER)

REGISTRATION_COLUMNS = [
    (part.split()[0], part.split()[1]) for part in TABLE_SCHEMAS["ev_registrations"].split(", ")
]
# The folder that an ingested line is written to, and all columns of both folders.
OUTCOME = "outcome"
GOOD, BAD = "registration", "quarantine"
INGESTED_SCHEMA = (
    f"file_name string, line_no int, line string, reason string, {TABLE_SCHEMAS['ev_registrations']}, {OUTCOME} string"
)

# One field: quoted (inner quotes doubled) or unquoted without quotes or
# commas. Possessive quantifiers keep the match linear on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_SHAPE = rf"^{_FIELD}(?:,{_FIELD}){{{len(REGISTRATION_HEADER) - 1}}}\z"
_INTEGER = r"^-?[0-9]+\z"  # ``$`` would also match before a final line break
_RAW_SCHEMA = ", ".join(f"{name} string" for name, _ in REGISTRATION_COLUMNS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` (``registration`` or ``quarantine``), ``reason`` (why a line
    is bad: the first failed check, NULL for good lines) and the 17 typed
    registration columns to data lines (headers and empty lines already removed).

    The full-line pattern decides the shape: exactly 17 fields, each either
    unquoted without quotes or commas, or quoted with inner quotes doubled.
    Lines of that shape are then split by Spark's CSV parser (``from_csv``),
    once per line, into 17 text fields that are checked and converted.
    """
    shaped = lines.select(
        "file_name",
        "line_no",
        "line",
        F.col("line").rlike(_SHAPE).alias("__shape"),
        F.from_csv(F.col("line"), _RAW_SCHEMA, _CSV_OPTIONS).alias("__raw"),
    )
    typed = []
    failures = [(~F.col("__shape"), "not 17 well-formed fields")]
    for name, kind in REGISTRATION_COLUMNS:
        text = F.col("__raw")[name]
        if kind == "string":
            typed.append(F.nullif(text, F.lit("")).alias(name))
            continue
        if name == "dol_vehicle_id":
            failures.append((text.isNull() | (text == F.lit("")), "vehicle id missing"))
        missing = text.isNull() | (text == F.lit("")) | (text == F.lit("NA"))
        number = text.try_cast(kind)
        ok = missing | (text.rlike(_INTEGER) & number.isNotNull())
        failures.append((~F.coalesce(ok, F.lit(False)), f"{name} is not an integer of its range"))
        typed.append(F.when(missing, F.lit(None).cast(kind)).otherwise(number).alias(name))
    reason = F.when(failures[0][0], F.lit(failures[0][1]))
    for failed, why in failures[1:]:
        reason = reason.when(F.coalesce(failed, F.lit(True)), F.lit(why))
    return shaped.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        *typed,
        F.when(reason.isNull(), F.lit(GOOD)).otherwise(F.lit(BAD)).alias(OUTCOME),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and header lines, a header being any line equal to the
    first line of its file.

    The first line number of each file comes from a hash aggregation over the
    two narrow columns file_name and line_no; the header texts (one row per
    file) are then fetched by joining those numbers back, and joined to the
    lines. Taking the text with ``min_by`` directly would need a sort-based
    aggregation over every line.
    """
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("__first"))
    first = first.withColumnRenamed("file_name", "__file")
    headers = (
        lines.join(first, (lines["file_name"] == F.col("__file")) & (lines["line_no"] == F.col("__first")))
        .select(F.col("file_name").alias("__hfile"), F.col("line").alias("__header"))
        .distinct()
    )
    joined = lines.join(headers, lines["file_name"] == F.col("__hfile"), "inner")
    return joined.where(
        (F.col("line") != F.lit("")) & (F.col("line") != F.col("__header"))
    ).select(*lines.columns)


def sorted_lines(classified: DataFrame) -> DataFrame:
    """Classified lines as they are written: only bad lines keep their text."""
    return classified.withColumn("line", F.when(F.col(OUTCOME) == BAD, F.col("line")))


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(OUTCOME) == GOOD).select(
        "file_name", "line_no", *[name for name, _ in REGISTRATION_COLUMNS]
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(OUTCOME) == BAD).select("file_name", "line_no", "line", "reason")


def parse_registration_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed registration rows and quarantined lines."""
    classified = classify_lines(data_lines(lines))
    return good_rows(classified), bad_lines(classified)


def ingest_registration_csv(
    spark: SparkSession, lines: DataFrame, path: str, replace: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write parsed registrations and quarantined lines to ``path`` as Parquet and
    return both read back.

    Lines are classified and written in one pass. Registrations go to the folder
    ``outcome=registration`` and bad lines (file_name, line_no, line, reason) to
    ``outcome=quarantine``; a folder is missing when nothing belongs there. With
    ``replace`` earlier output is replaced; otherwise an existing folder is an error.
    """
    classified = sorted_lines(classify_lines(data_lines(lines)))
    classified.write.mode(write_mode(replace)).partitionBy(OUTCOME).parquet(path)
    written = spark.read.schema(INGESTED_SCHEMA).parquet(path)
    return good_rows(written), bad_lines(written)


def read_registration_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Registrations from extract CSV files (with their header line) as typed
    rows with the ``ev_registrations`` columns.

    Files are read by Spark's CSV reader with every column as text: quoted
    fields may hold commas, and the header names map to the columns by
    position. Values are then converted with ``try_cast``, so a malformed
    number becomes NULL. For a line-by-line check that sends bad lines to a
    quarantine, parse the lines with :func:`ingest_registration_csv` instead.
    """
    raw = spark.read.csv(path, header=True, escape='"', inferSchema=False, enforceSchema=False)
    if len(raw.columns) != len(REGISTRATION_COLUMNS):
        raise ValueError(
            f"expected {len(REGISTRATION_COLUMNS)} columns in {path}, found {len(raw.columns)}"
        )
    named = raw.toDF(*[name for name, _ in REGISTRATION_COLUMNS])
    return conform(named, "ev_registrations")
