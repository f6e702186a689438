"""Declared schemas of the tables the analyses read, and a reader that applies them.

Tables are Parquet, stored either as one file ``<folder>/<name>.parquet`` or as a
folder of part files under the same name; ``spark.read.parquet`` reads both.
Passing the schema up front spares Spark from opening file footers to infer it,
which matters when a table is split into many thousands of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and types of every table, in stored order (Spark DDL).
TABLE_SCHEMAS: dict[str, str] = {
    "match_results": (
        "date date, home_team string, away_team string, home_score int, away_score int, "
        "tournament string, city string, country string, neutral boolean"
    ),
    "goal_scorers": (
        "date date, home_team string, away_team string, team string, scorer string, "
        "minute int, own_goal string, penalty boolean"
    ),
    "ev_registrations": (
        "vin_prefix string, county string, city string, state string, postal_code string, "
        "model_year int, make string, model string, vehicle_type string, "
        "cafv_eligibility string, electric_range int, base_msrp int, "
        "legislative_district int, dol_vehicle_id bigint, vehicle_location string, "
        "electric_utility string, census_tract bigint"
    ),
    "ev_registration_csv": "file_name string, line_no int, line string",
    "retail_purchases": (
        "user_id bigint, product_id string, gender string, age string, occupation int, "
        "city_category string, stay_in_current_city_years string, marital_status int, "
        "product_category int, purchase int"
    ),
    "note_lines": "doc_id bigint, line_no int, line string",
    "staff": "name string, birth_year int, faculty string, sector string, salary double",
    "enrolled_students": "name string, student_id string, programme string, study_year int",
    "elective_choices": "course_id int, course_name string, student_id string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns are bound by name)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of table ``name`` from ``df`` (by name) and convert
    text columns to the declared types.

    Conversions use ``try_cast``, so a malformed number, date or flag becomes
    NULL instead of failing the job, which ANSI mode would do with a plain
    cast. Columns already of the declared type are left as they are.
    """
    parts = [part.split(" ", 1) for part in TABLE_SCHEMAS[name].split(", ")]
    current = dict(df.dtypes)
    cols = []
    for column, kind in parts:
        value = F.col(column)
        if current.get(column) != kind:
            value = value.try_cast(kind)
        cols.append(value.alias(column))
    return df.select(*cols)
