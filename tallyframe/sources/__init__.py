"""Readers and writers: declared-schema table scans, CSV and text files, raw CSV lines."""

from .tables import TABLE_SCHEMAS, conform, read_table, table_path
from .files import csv_scan_inferred, csv_scan_strings, literal_table, text_scan, write_csv

__all__ = [
    "TABLE_SCHEMAS",
    "conform",
    "read_table",
    "table_path",
    "csv_scan_strings",
    "csv_scan_inferred",
    "text_scan",
    "literal_table",
    "write_csv",
]
