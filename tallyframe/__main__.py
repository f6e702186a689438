"""Run one analysis over a folder of tables and write its result as Parquet.

    python -m tallyframe <analysis> <tables folder> <output folder>
    python -m tallyframe import_csv <folder of CSV files> <tables folder> <table> ...

``<analysis>`` is the name of a ``run_<analysis>`` function of a module in
``tallyframe.plans`` or of ``tallyframe.streaming.runs``, for example
``hat_tricks``, ``buyer_spend_ranking`` or ``word_count_stream``. The output
folder must not exist yet; nothing already there is replaced. ``import_csv``
turns ``<table>.csv``, a file with a header line or a folder of such files, into the
Parquet table that the analyses read.
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession

from tallyframe.sources.csv_tables import import_csv_tables

MODULES = [
    "tallyframe.plans.matches",
    "tallyframe.plans.staff",
    "tallyframe.plans.enrolment",
    "tallyframe.plans.retail",
    "tallyframe.plans.buyers",
    "tallyframe.plans.events",
    "tallyframe.plans.text",
    "tallyframe.plans.vehicles",
    "tallyframe.streaming.runs",
]


def find(analysis: str):
    for name in MODULES:
        run = getattr(importlib.import_module(name), f"run_{analysis}", None)
        if run is not None:
            return run
    raise SystemExit(f"no analysis named {analysis!r}")


def main(argv: list[str]) -> None:
    if len(argv) > 3 and argv[0] == "import_csv":
        spark = SparkSession.builder.appName("tallyframe-import").getOrCreate()
        return import_csv_tables(spark, argv[1], argv[2], argv[3:])
    if len(argv) != 3:
        raise SystemExit(__doc__)
    analysis, tables, output = argv
    run = find(analysis)
    spark = SparkSession.builder.appName(f"tallyframe-{analysis}").getOrCreate()
    run(spark, tables).write.mode("errorifexists").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
