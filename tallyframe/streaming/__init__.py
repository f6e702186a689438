"""Incremental versions of analyses on Structured Streaming.

Each job reads a table as a stream of Parquet files, keeps running aggregates
in Spark's state store (checkpointed, so a restarted job resumes where it
stopped) and writes each micro-batch's changed groups to its own folder
``batch_id=<n>`` of an output table. A replayed batch rewrites the same folder,
so output is exactly once. The current result is the latest row of every
group; see :func:`latest_rows`. :func:`compact` writes that result as a
snapshot so that readers of a long-running job do not aggregate every batch.
"""

from .jobs import (
    compact,
    hat_tricks_stream,
    ingest_registration_csv_stream,
    latest_rows,
    registrations_by_county_stream,
    segment_spend_stream,
    stream_table,
    word_count_stream,
)

__all__ = [
    "compact",
    "stream_table",
    "latest_rows",
    "hat_tricks_stream",
    "registrations_by_county_stream",
    "word_count_stream",
    "segment_spend_stream",
    "ingest_registration_csv_stream",
]
