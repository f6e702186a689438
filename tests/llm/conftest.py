"""Python workers import the library from the folder that holds it."""

import pathlib

import pytest


@pytest.fixture(autouse=True)
def importable(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(pathlib.Path(__file__).resolve().parents[2])
