"""Tables delivered as CSV files with a header line.

Columns are matched by header name (``Home Team`` is ``home_team``). Every field is
read as text first, so one odd value never changes the type of a column; then it is
turned into the declared type. An empty field and ``NA`` in a column that is not
text are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import csv_scan_strings, write_mode
from .tables import TABLE_SCHEMAS, conform, table_path


def read_csv_table(
    spark: SparkSession, path: str, name: str, aside: str | None = None, replace: bool = False
) -> DataFrame:
    """Table ``name`` from the CSV files at ``path``.

    Rows with a value that its column's type cannot hold are left out when
    ``aside`` names a folder: they are written there as text, all fields as they
    were delivered. Without ``aside`` such a value is NULL. With ``replace``
    earlier rows in that folder are replaced.
    """
    kinds = dict(part.split(" ", 1) for part in TABLE_SCHEMAS[name].split(", "))
    raw = csv_scan_strings(spark, path).select(*kinds)
    if aside is None:
        return conform(raw, name)
    unreadable = F.lit(False)
    for column, kind in kinds.items():
        if kind != "string":
            value = F.col(column)
            known = value.isNotNull() & (value != "NA")
            unreadable = unreadable | F.coalesce(known & value.try_cast(kind).isNull(), F.lit(False))
    raw.where(unreadable).write.mode(write_mode(replace)).parquet(aside)
    return conform(raw.where(~unreadable), name)


def import_csv_tables(spark: SparkSession, source: str, folder: str, names: list[str]) -> None:
    """Turn ``<source>/<name>.csv`` (a file or a folder of files) into the Parquet table
    ``<folder>/<name>.parquet``, for every given table."""
    for name in names:
        read_csv_table(spark, f"{source.rstrip('/')}/{name}.csv", name).write.parquet(table_path(folder, name))
