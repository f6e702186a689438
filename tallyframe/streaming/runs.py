"""Run a streaming job over the tables of a folder until every file present
has been processed, then return its current result.

The job's checkpoint and output live under the session's shared checkpoint
folder, keyed by the source folder, so running again resumes from the
checkpoint: files already processed are not counted twice and new files are
added. A stateful job keeps the number of state partitions that
``spark.sql.shuffle.partitions`` gives when it first starts, so set that for the
size the stream will reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..workspace import job_folder
from . import jobs


# Version of the jobs' state and output layout; a change to a job's streaming
# plan gets a new number so that it never resumes from an incompatible
# checkpoint.
LAYOUT = "v3"

# Files that one micro-batch takes at most: a failure repeats no more than that,
# and a run goes on until every file present has been read.
FILES_PER_BATCH = 1000


def _paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = job_folder(spark, f"{job}/{LAYOUT}", folder)
    return f"{base}/table", f"{base}/checkpoint"


def run_hat_tricks_stream(spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the goals of ``folder`` into the hat-trick table and return it."""
    output, checkpoint = _paths(spark, "hat_tricks_stream", folder)
    goals = jobs.stream_table(spark, folder, "goal_scorers", max_files_per_trigger=max_files)
    results = read_table(spark, folder, "match_results")
    jobs.hat_tricks_stream(goals, results, output, checkpoint).awaitTermination()
    return jobs.read_hat_tricks(spark, output)


def run_registrations_by_county_stream(spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the registrations of ``folder`` into the county counts and return them."""
    output, checkpoint = _paths(spark, "registrations_by_county_stream", folder)
    vehicles = jobs.stream_table(spark, folder, "ev_registrations", max_files_per_trigger=max_files)
    jobs.registrations_by_county_stream(vehicles, output, checkpoint).awaitTermination()
    return jobs.read_registrations_by_county(spark, output)


def run_word_count_stream(spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the text lines of ``folder`` into the word counts and return them."""
    output, checkpoint = _paths(spark, "word_count_stream", folder)
    lines = jobs.stream_table(spark, folder, "note_lines", max_files_per_trigger=max_files)
    jobs.word_count_stream(lines, output, checkpoint).awaitTermination()
    return jobs.read_word_count(spark, output)


def run_segment_spend_stream(spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the purchases of ``folder`` into the segment totals and return them."""
    output, checkpoint = _paths(spark, "segment_spend_stream", folder)
    purchases = jobs.stream_table(spark, folder, "retail_purchases", max_files_per_trigger=max_files)
    jobs.segment_spend_stream(purchases, output, checkpoint).awaitTermination()
    return jobs.read_segment_spend(spark, output)


def run_ingest_registration_csv_stream(spark: SparkSession, folder: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the raw extract lines of ``folder`` into typed rows and return them."""
    output, checkpoint = _paths(spark, "ingest_registration_csv_stream", folder)
    lines = jobs.stream_table(spark, folder, "ev_registration_csv", max_files_per_trigger=max_files)
    jobs.ingest_registration_csv_stream(lines, output, checkpoint).awaitTermination()
    return jobs.read_ingested_registrations(spark, output)


# What each job's table holds once every file has arrived (DuckDB SQL).
HAT_TRICKS_STREAM_SQL = """
WITH per_match AS (
    SELECT date, home_team, away_team, team, scorer, count(*) AS goals
    FROM goal_scorers
    WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
    GROUP BY date, home_team, away_team, team, scorer
)
SELECT p.date, p.home_team, p.away_team, p.team, p.scorer, p.goals, r.tournament, r.country
FROM per_match p
JOIN match_results r
  ON r.date = p.date AND r.home_team = p.home_team AND r.away_team = p.away_team
WHERE p.goals >= 3
  AND contains(lower(r.tournament), 'continental championship')
  AND NOT contains(lower(r.tournament), 'qualification')
"""

REGISTRATIONS_BY_COUNTY_STREAM_SQL = """
SELECT county, make, count(*) AS n FROM ev_registrations GROUP BY county, make
"""

WORD_COUNT_STREAM_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM note_lines)
GROUP BY word
"""

SEGMENT_SPEND_STREAM_SQL = """
SELECT gender, age, city_category, count(*) AS purchases,
       CAST(sum(purchase) AS BIGINT) AS total_purchase
FROM retail_purchases
GROUP BY gender, age, city_category
"""
