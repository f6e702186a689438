"""Where jobs write: the configured checkpoint folder, one stable folder per source."""

import glob
import os

from tallyframe.plans import matches
from tallyframe.sources.tables import read_table
from tallyframe.workspace import job_folder, work_root

from .conftest import data_dir


def test_job_folders_are_stable_and_distinct(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a = job_folder(spark, "job", "/data/x")
    assert a == job_folder(spark, "job", "/data/x/")
    assert a != job_folder(spark, "job", "/data/y")
    assert a.startswith(root)


def test_export_writes_one_csv_file_with_a_header(spark, scratch):
    folder = f"{data_dir()}/sf0.01"
    path = os.path.join(scratch, "top_scorers")
    rows = matches.export_top_scorers_csv(
        spark, read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results"), path
    ).collect()
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "scorer,team,goals,rank,year,tournament,country"
    assert len(lines) == len(rows) + 1
