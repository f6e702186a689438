"""The command-line entry runs a named analysis into a new Parquet folder."""

import os

import pytest

from tallyframe.__main__ import find, main

from .conftest import data_dir


def test_find_resolves_analyses_and_streams():
    assert find("hat_tricks").__name__ == "run_hat_tricks"
    assert find("word_count_stream").__name__ == "run_word_count_stream"
    with pytest.raises(SystemExit):
        find("no_such_analysis")


def test_csv_files_become_tables(spark, scratch):
    # a made-up list of staff
    with open(os.path.join(scratch, "staff.csv"), "w", encoding="utf-8") as file:
        file.write("Name,Birth Year,Faculty,Sector,Salary\nAda,1971,BIOL,Retail,950\n")
    main(["import_csv", scratch, f"{scratch}/tables", "staff"])
    main(["sector_salary_summary", f"{scratch}/tables", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").first().max_salary == 950.0


def test_main_writes_a_new_folder_and_refuses_an_existing_one(spark, scratch):
    out = os.path.join(scratch, "word_count")
    main(["word_count", f"{data_dir()}/sf0.01", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["word_count", f"{data_dir()}/sf0.01", out])
