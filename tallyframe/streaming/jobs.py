"""Streaming jobs and the reader of their output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.goals import counted_goal, final_stage
from ..functions.text import line_tokens
from ..operators.groups import attach_group_aggregates
from ..plans.matches import MATCH_KEYS, in_matches
from ..sources.registration_csv import (
    HEADER_LINE,
    INGESTED_SCHEMA,
    OUTCOME,
    bad_lines,
    classify_lines,
    good_rows,
    sorted_lines,
)
from ..sources.tables import TABLE_SCHEMAS


def stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in folder ``source``.

    ``glob`` picks files, or folders of part files, by name; it defaults to
    ``<name>*.parquet`` so that a folder of several tables streams only this
    one. New files that appear later, in the folder or in a table's folder of
    part files, are picked up by the next run of the job.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{glob or f'{name}*.parquet'}")


def _batch_writer(
    output: str, shape: Callable[[DataFrame], DataFrame] | None = None, partition_by: Sequence[str] = ()
):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shape(batch) if shape else batch
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{output}/batch_id={batch_id}")

    return write


def _start(
    updates: DataFrame,
    write,
    checkpoint: str,
    available_now: bool,
    mode: str = "update",
    every: str = "10 seconds",
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``: once over all
    available input (``available_now``) or every ``every`` until stopped."""
    writer = updates.writeStream.outputMode(mode).foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _read_or_none(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _log_since_snapshot(spark: SparkSession, output: str, schema: str) -> DataFrame | None:
    """Rows of the newest snapshot (tagged with the batch it covers) and of
    the batches written after it."""
    log = _read_or_none(spark, f"{schema}, batch_id bigint", output)
    snaps = _read_or_none(spark, f"{schema}, upto bigint", f"{output}{SNAPSHOT_SUFFIX}")
    if snaps is None:
        return log
    # one number, read from the folder names; as a literal it prunes the
    # folders of older snapshots and batches from both scans
    newest = snaps.agg(F.max("upto")).first()[0]
    if newest is None:
        return log
    base = snaps.where(F.col("upto") == newest).select(
        *[c for c in snaps.columns if c != "upto"], F.col("upto").alias("batch_id")
    )
    if log is None:
        return base
    return base.unionByName(log.where(F.col("batch_id") > newest))


def _latest(log: DataFrame, schema: str, keys: Sequence[str], one_per_key: bool) -> DataFrame:
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in columns if c not in keys]
    if one_per_key:
        # one row per key and batch, so each column's value at the latest batch
        # comes from the same row; per-column max_by keeps numeric buffers
        # fixed-width, which lets Spark use a hash aggregation
        latest = log.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])
        return latest.select(*columns)
    marked = attach_group_aggregates(log, keys, {"__last": F.max("batch_id")})
    return marked.where(F.col("batch_id") == F.col("__last")).select(*columns)


def latest_rows(
    spark: SparkSession, output: str, schema: str, keys: Sequence[str], one_per_key: bool = True
) -> DataFrame:
    """The current result of a streaming job: for every group ``keys`` the rows
    of the latest batch that wrote it (NULL keys are group values). Reads the
    newest snapshot written by :func:`compact`, if any, and the batches after it.
    """
    log = _log_since_snapshot(spark, output, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    return _latest(log, schema, keys, one_per_key)


SNAPSHOT_SUFFIX = "_snapshots"


def compact(
    spark: SparkSession, output: str, schema: str, keys: Sequence[str], one_per_key: bool = True
) -> int | None:
    """Write the current result of a streaming job as a snapshot, so that
    readers no longer aggregate every batch written so far.

    The snapshot goes to a new folder ``<output>_snapshots/upto=<n>``, ``n``
    being the last batch it covers; nothing is deleted or replaced (folders of
    older batches and snapshots may be removed by whoever owns the table).
    Returns ``n``, or None when there is nothing to compact. Run it between
    runs of the job, or while it runs: batches after ``n`` are still read.
    """
    log = _read_or_none(spark, f"{schema}, batch_id bigint", output)
    if log is None:
        return None
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    target = f"{output}{SNAPSHOT_SUFFIX}/upto={upto}"
    if _read_or_none(spark, schema, target) is not None:
        return upto
    covered = _log_since_snapshot(spark, output, schema).where(F.col("batch_id") <= upto)
    _latest(covered, schema, keys, one_per_key).write.mode("errorifexists").parquet(target)
    return upto


# ------------------------------------------------------------------ jobs

HAT_TRICK_SCHEMA = (
    "date date, home_team string, away_team string, team string, scorer string, "
    "goals bigint, tournament string, country string"
)
HAT_TRICK_GROUP = [*MATCH_KEYS, "team", "scorer"]


def hat_tricks_stream(
    goals: DataFrame,
    results: DataFrame,
    output: str,
    checkpoint: str,
    tournament: str = "continental championship",
    min_goals: int = 3,
    available_now: bool = True,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Keep hat-tricks of a tournament's final stage up to date while goals
    arrive; ``results`` is a static table.

    Counted goals of final-stage matches (a stream-static semi join) are
    aggregated per (match, team, scorer) in the state store, with no
    watermark, so late goals still count. ``results`` is taken as fixed: a
    goal whose match has no result row when the goal is processed is not
    revisited if that result is added later. Each batch joins the groups
    that changed and reached ``min_goals`` to the final-stage results.
    """
    stage = results.where(final_stage(F.col("tournament"), tournament)).select(
        *MATCH_KEYS, "tournament", "country"
    )
    # only goals of final-stage matches enter the state store
    counts = (
        in_matches(goals.where(counted_goal(F.col("own_goal"))), stage)
        .groupBy(*HAT_TRICK_GROUP)
        .agg(F.count(F.lit(1)).alias("goals"))
    )

    def shape(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("goals") >= min_goals)
            .join(stage, MATCH_KEYS, "inner")
            .select(*HAT_TRICK_GROUP, "goals", "tournament", "country")
        )

    return _start(counts, _batch_writer(output, shape), checkpoint, available_now, every=every)


def read_hat_tricks(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, HAT_TRICK_SCHEMA, HAT_TRICK_GROUP, one_per_key=False)


REGISTRATION_COUNT_SCHEMA = "county string, make string, n bigint"


def registrations_by_county_stream(
    vehicles: DataFrame, output: str, checkpoint: str, available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Running registrations per (county, make)."""
    counts = vehicles.groupBy("county", "make").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, _batch_writer(output), checkpoint, available_now, every=every)


def read_registrations_by_county(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, REGISTRATION_COUNT_SCHEMA, ["county", "make"])


WORD_COUNT_SCHEMA = "word string, n bigint"


def word_count_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Running occurrences of every word (same words as the batch word count)."""
    counts = (
        lines.select(F.explode(line_tokens(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _start(counts, _batch_writer(output), checkpoint, available_now, every=every)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, WORD_COUNT_SCHEMA, ["word"])


SEGMENT_SPEND_SCHEMA = (
    "gender string, age string, city_category string, purchases bigint, total_purchase bigint"
)


def segment_spend_stream(
    purchases: DataFrame, output: str, checkpoint: str, available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Running purchases and total amount per (gender, age, city_category)."""
    totals = purchases.groupBy("gender", "age", "city_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("purchase").cast("bigint").alias("total_purchase"),
    )
    return _start(totals, _batch_writer(output), checkpoint, available_now, every=every)


def read_segment_spend(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, SEGMENT_SPEND_SCHEMA, ["gender", "age", "city_category"])


HOURLY_EVENTS_SCHEMA = "hour timestamp_ntz, event_type string, n bigint"


def hourly_events_stream(
    events: DataFrame,
    output: str,
    checkpoint: str,
    late: str = "2 days",
    available_now: bool = True,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Events per hour and type, for events that arrive up to ``late`` after newer ones.

    An hour leaves the state once the newest event is ``late`` past it, so the state holds
    a bounded number of hours; its last count stays in the table. Events that come even
    later are dropped, as are those without a time.
    """
    # a watermark needs a point in time; taking the stored time as UTC keeps hours apart in any session zone
    parts = "year(ts), month(ts), day(ts), hour(ts)"
    known = events.where(F.col("ts").isNotNull()).select(
        "event_type", F.expr(f"make_timestamp_ntz({parts}, 0, 0)").alias("hour"), F.expr(f"make_timestamp({parts}, 0, 0, 'UTC')").alias("at")
    )
    counts = known.withWatermark("at", late).groupBy("at", "hour", "event_type").agg(F.count(F.lit(1)).alias("n"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("hour", "event_type", "n")

    return _start(counts, _batch_writer(output, shape), checkpoint, available_now, every=every)


def read_hourly_events(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, HOURLY_EVENTS_SCHEMA, ["hour", "event_type"])


def ingest_registration_csv_stream(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Parse newly arriving raw registration lines as they come.

    Each batch is written once to ``<output>/batch_id=<n>``, with its good rows and
    its bad lines in folders of their own. Lines are stateless, so nothing is
    kept between batches. A line is a header when it is the first
    line of its file or equals the standard header line; header and empty
    lines are skipped.
    """

    def shape(batch: DataFrame) -> DataFrame:
        data = batch.where(
            (F.col("line") != F.lit(""))
            & (F.col("line_no") != 1)
            & (F.col("line") != F.lit(HEADER_LINE))
        )
        return sorted_lines(classify_lines(data))

    write = _batch_writer(output, shape, partition_by=[OUTCOME])
    return _start(lines, write, checkpoint, available_now, mode="append", every=every)


def _ingested(spark: SparkSession, output: str) -> DataFrame:
    try:
        return spark.read.schema(f"{INGESTED_SCHEMA}, batch_id bigint").parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], INGESTED_SCHEMA)


def read_ingested_registrations(spark: SparkSession, output: str) -> DataFrame:
    return good_rows(_ingested(spark, output))


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    return bad_lines(_ingested(spark, output))
