"""Streaming jobs: the final table equals the batch answer, and a rerun after
new files arrive adds them without losing or double-counting rows."""

import os
import subprocess
import sys

import duckdb
import pytest

from tallyframe.sources.tables import read_table, table_path
from tallyframe.streaming import jobs, runs

from .conftest import data_dir
from .oracle import assert_same

CASES = [
    (runs.run_hat_tricks_stream, runs.HAT_TRICKS_STREAM_SQL),
    (runs.run_registrations_by_county_stream, runs.REGISTRATIONS_BY_COUNTY_STREAM_SQL),
    (runs.run_word_count_stream, runs.WORD_COUNT_STREAM_SQL),
    (runs.run_segment_spend_stream, runs.SEGMENT_SPEND_STREAM_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_equals_batch(spark, run, sql):
    folder = f"{data_dir()}/odd"
    assert_same(run(spark, folder), sql, folder)
    # a second run resumes from the checkpoint and finds nothing new
    assert_same(run(spark, folder), sql, folder)


def _split_into_arrivals(src_folder, name, dest, parts):
    """Copy a table into ``dest`` as ``parts`` files holding consecutive rows."""
    con = duckdb.connect()
    src = table_path(src_folder, name)
    total = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    step = -(-total // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"staging-{i}", f"{name}-{i}.parquet")
        os.makedirs(os.path.dirname(path))
        con.execute(
            f"COPY (SELECT * EXCLUDE (file_row_number) FROM read_parquet('{src}', file_row_number=true) "
            f"WHERE file_row_number >= {i * step} AND file_row_number < {(i + 1) * step}) "
            f"TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return files


def test_word_count_resumes_after_stop(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    arrivals = _split_into_arrivals(f"{data_dir()}/odd", "note_lines", scratch, 3)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for path in arrivals:
        os.link(path, os.path.join(source, os.path.basename(path)))
        lines = jobs.stream_table(spark, source, "note_lines", max_files_per_trigger=1)
        jobs.word_count_stream(lines, output, checkpoint).awaitTermination()
    folder = f"{data_dir()}/odd"
    assert_same(jobs.read_word_count(spark, output), runs.WORD_COUNT_STREAM_SQL, folder)


def test_hat_tricks_keep_late_goals_across_restarts(spark, scratch):
    folder = f"{data_dir()}/odd"
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    arrivals = _split_into_arrivals(folder, "goal_scorers", scratch, 4)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    results = read_table(spark, folder, "match_results")
    for path in arrivals:
        os.link(path, os.path.join(source, os.path.basename(path)))
        goals = jobs.stream_table(spark, source, "goal_scorers")
        jobs.hat_tricks_stream(goals, results, output, checkpoint).awaitTermination()
    assert_same(jobs.read_hat_tricks(spark, output), runs.HAT_TRICKS_STREAM_SQL, folder)


def test_ingest_stream_matches_batch_parse(spark, scratch):
    from tallyframe.sources.registration_csv import parse_registration_lines

    folder = f"{data_dir()}/odd"
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for path in _split_into_arrivals(folder, "ev_registration_csv", scratch, 2):
        os.link(path, os.path.join(source, os.path.basename(path)))
    output, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    lines = jobs.stream_table(spark, source, "ev_registration_csv", max_files_per_trigger=1)
    jobs.ingest_registration_csv_stream(lines, output, checkpoint).awaitTermination()
    good, bad = parse_registration_lines(read_table(spark, folder, "ev_registration_csv"))
    got = jobs.read_ingested_registrations(spark, output)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, good.collect()), key=str)
    got_bad = jobs.read_quarantined_lines(spark, output)
    assert got_bad.count() == bad.count()


def test_compaction_keeps_results_across_later_batches(spark, scratch):
    folder = f"{data_dir()}/odd"
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    arrivals = _split_into_arrivals(folder, "retail_purchases", scratch, 3)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    keys = ["gender", "age", "city_category"]
    assert jobs.compact(spark, output, jobs.SEGMENT_SPEND_SCHEMA, keys) is None
    for i, path in enumerate(arrivals):
        os.link(path, os.path.join(source, os.path.basename(path)))
        purchases = jobs.stream_table(spark, source, "retail_purchases")
        jobs.segment_spend_stream(purchases, output, checkpoint).awaitTermination()
        if i < 2:
            upto = jobs.compact(spark, output, jobs.SEGMENT_SPEND_SCHEMA, keys)
            assert upto == i
            assert jobs.compact(spark, output, jobs.SEGMENT_SPEND_SCHEMA, keys) == upto
    assert_same(jobs.read_segment_spend(spark, output), runs.SEGMENT_SPEND_STREAM_SQL, folder)


def test_compaction_of_multi_row_groups(spark, scratch):
    folder = f"{data_dir()}/odd"
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    arrivals = _split_into_arrivals(folder, "goal_scorers", scratch, 2)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    results = read_table(spark, folder, "match_results")
    for path in arrivals:
        os.link(path, os.path.join(source, os.path.basename(path)))
        goals = jobs.stream_table(spark, source, "goal_scorers")
        jobs.hat_tricks_stream(goals, results, output, checkpoint).awaitTermination()
        jobs.compact(spark, output, jobs.HAT_TRICK_SCHEMA, jobs.HAT_TRICK_GROUP, one_per_key=False)
    assert_same(jobs.read_hat_tricks(spark, output), runs.HAT_TRICKS_STREAM_SQL, folder)


def test_stream_over_an_empty_folder_gives_an_empty_result(spark, scratch):
    source = os.path.join(scratch, "empty")
    os.makedirs(source)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    lines = jobs.stream_table(spark, source, "note_lines")
    jobs.word_count_stream(lines, output, checkpoint).awaitTermination()
    result = jobs.read_word_count(spark, output)
    assert result.columns == ["word", "n"] and result.count() == 0


def test_continuous_run_picks_up_files_as_they_arrive(spark, scratch):
    folder = f"{data_dir()}/odd"
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    arrivals = _split_into_arrivals(folder, "retail_purchases", scratch, 2)
    output, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    os.link(arrivals[0], os.path.join(source, os.path.basename(arrivals[0])))
    purchases = jobs.stream_table(spark, source, "retail_purchases")
    query = jobs.segment_spend_stream(purchases, output, checkpoint, available_now=False, every="1 second")
    try:
        query.processAllAvailable()
        os.link(arrivals[1], os.path.join(source, os.path.basename(arrivals[1])))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(jobs.read_segment_spend(spark, output), runs.SEGMENT_SPEND_STREAM_SQL, folder)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_streams_read_tables_stored_as_part_files(spark, scratch, run, sql):
    odd = f"{data_dir()}/odd"
    for name in ("goal_scorers", "match_results", "ev_registrations", "note_lines", "retail_purchases"):
        read_table(spark, odd, name).repartition(3).write.parquet(table_path(scratch, name))
    assert_same(run(spark, scratch), sql, odd)


def test_a_part_file_added_later_is_read(spark, scratch):
    folder = f"{data_dir()}/odd"
    table = table_path(os.path.join(scratch, "source"), "note_lines")
    os.makedirs(table)
    for path in _split_into_arrivals(folder, "note_lines", scratch, 2):
        os.link(path, os.path.join(table, "part-" + os.path.basename(path)))
        result = runs.run_word_count_stream(spark, os.path.dirname(table), max_files=1)
    assert_same(result, runs.WORD_COUNT_STREAM_SQL, folder)


RESTART = """
import sys
from pyspark.sql import SparkSession
from tallyframe.streaming import runs
from tallyframe.workspace import job_folder
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.conf.set("spark.sql.shuffle.partitions", "3")
spark.sparkContext.setCheckpointDir(sys.argv[1])
total = runs.run_word_count_stream(spark, sys.argv[2]).selectExpr("sum(n)").first()[0]
base = job_folder(spark, "word_count_stream/" + runs.LAYOUT, sys.argv[2])
state = spark.sparkContext._jvm.java.io.File(base.removeprefix("file:") + "/checkpoint/state/0")
batches = spark.read.parquet(base + "/table").select("batch_id").distinct().count()
print("RESULT", total, batches, sum(f.isDirectory() and f.getName().isdigit() for f in state.listFiles()))
"""


def test_a_restarted_application_finds_its_checkpoint(scratch):
    folder = f"{data_dir()}/odd"
    library = os.path.dirname(os.path.dirname(runs.__file__))
    # an empty settings folder, so that only the context names the checkpoint folder
    settings = os.path.join(scratch, "settings")
    os.makedirs(settings)
    env = os.environ | {"PYTHONPATH": os.path.dirname(library), "SPARK_CONF_DIR": settings}
    said = [
        subprocess.run([sys.executable, "-c", RESTART, scratch, folder], env=env, capture_output=True, text=True, check=True)
        for _ in range(2)
    ]
    first, second = (next(x for x in s.stdout.splitlines() if x.startswith("RESULT")) for s in said)
    assert first == second
    assert first.split()[2:] == ["1", "3"]  # one batch in all, and the caller's number of state partitions
