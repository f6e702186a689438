"""Scans and sinks: CSV round trips, header scans, the text scan."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.matches import penalty_share_by_scorer, team_match_record
from tallyframe.plans.text import line_summary, search_lines
from tallyframe.sources import (
    csv_scan_inferred,
    csv_scan_strings,
    literal_table,
    read_table,
    text_scan,
    write_csv,
)
from tallyframe.sources.csv_tables import import_csv_tables, read_csv_table
from tallyframe.sources.files import numbered_lines, read_csv, snake_case

from .conftest import data_dir


def test_csv_round_trip_keeps_nulls_spaces_quotes_and_commas(spark, scratch):
    # made-up rows that exercise CSV quoting
    rows = [
        ("a ", None, 1),
        ("", "x, y", None),
        (' "q" ', "tail ", 3),
        ("Ünïcode", "line", -4),
    ]
    schema = "s string, t string, n bigint"
    df = literal_table(spark, rows, schema)
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    try:
        write_csv(df, path)
        raise AssertionError("an existing folder must not be replaced unasked")
    except Exception as err:
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()
    write_csv(df, path, replace=True)  # asked for: the second write replaces the first
    back = read_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_header_scans_of_written_registrations(spark, scratch):
    vehicles = read_table(spark, f"{data_dir()}/sf0.01", "ev_registrations")
    path = os.path.join(scratch, "csv")
    write_csv(vehicles, path)
    as_text = csv_scan_strings(spark, path)
    assert as_text.columns == vehicles.columns
    assert all(t == "string" for _, t in as_text.dtypes)
    typed = as_text.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in vehicles.dtypes]
    )
    assert typed.exceptAll(vehicles).count() == 0 and vehicles.exceptAll(typed).count() == 0
    inferred = dict(csv_scan_inferred(spark, path).dtypes)
    assert inferred["model_year"] == "int" and inferred["dol_vehicle_id"] in ("int", "bigint")


def test_text_scan_returns_every_line(spark, scratch):
    lines = read_table(spark, f"{data_dir()}/sf0.01", "note_lines").select("line")
    path = os.path.join(scratch, "text")
    lines.write.text(path)
    back = text_scan(spark, path)
    assert back.columns == ["file_name", "line"]
    assert back.select("line").exceptAll(lines).count() == 0
    assert lines.exceptAll(back.select("line")).count() == 0


def test_snake_case_headers():
    assert snake_case("VIN (1-10)") == "vin_1_10"
    assert snake_case("Clean Alternative Fuel Vehicle (CAFV) Eligibility") == (
        "clean_alternative_fuel_vehicle_cafv_eligibility"
    )
    assert snake_case("2020 Census Tract") == "2020_census_tract"


def test_conform_turns_text_scans_into_declared_types(spark, scratch):
    from tallyframe.sources import conform

    results = read_table(spark, f"{data_dir()}/odd", "match_results")
    path = os.path.join(scratch, "results")
    write_csv(results, path)
    typed = conform(csv_scan_strings(spark, path), "match_results")
    assert typed.dtypes == results.dtypes
    assert typed.exceptAll(results).count() == 0 and results.exceptAll(typed).count() == 0
    # made-up malformed values become NULL instead of failing
    bad = literal_table(spark, [("2001-13-45", "x", "y", "three", "1", "t", "c", "h", "maybe")], ", ".join(
        f"{c} string" for c in results.columns))
    row = conform(bad, "match_results").first()
    assert (row.date, row.home_score, row.away_score, row.neutral) == (None, None, 1, None)


def test_registration_extracts_round_trip(spark, scratch):
    from tallyframe.sources.registration_csv import REGISTRATION_HEADER, read_registration_extracts

    vehicles = read_table(spark, f"{data_dir()}/odd", "ev_registrations")
    path = os.path.join(scratch, "extracts")
    write_csv(vehicles.toDF(*REGISTRATION_HEADER), path)
    back = read_registration_extracts(spark, path)
    assert back.dtypes == vehicles.dtypes
    assert back.exceptAll(vehicles).count() == 0 and vehicles.exceptAll(back).count() == 0


def test_registration_extracts_reject_other_layouts(spark, scratch):
    import pytest

    from tallyframe.sources.registration_csv import read_registration_extracts

    path = os.path.join(scratch, "narrow")
    write_csv(literal_table(spark, [("a", "b")], "x string, y string"), path)
    with pytest.raises(ValueError):
        read_registration_extracts(spark, path)


def test_csv_table_sets_unreadable_rows_aside(spark, scratch):
    # made-up export: NA scores, a date that is none, and a score that is no number
    lines = [
        "Date,Home Team,Away Team,Home Score,Away Score,Tournament,City,Country,Neutral",
        '2001-02-03,Alden,"Brisk, North",1,NA,Cup,C,H,FALSE',
        "2001-02-30,Alden,Brisk,1,0,Cup,C,H,TRUE",
        "2001-02-04,Alden,Brisk,one,0,Cup,C,H,TRUE",
        "2001-02-05, Alden,Brisk,,2,NA,,H,",
    ]
    path = os.path.join(scratch, "match_results.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    rows = read_csv_table(spark, path, "match_results", aside=f"{scratch}/aside").collect()
    day = datetime.date(2001, 2, 3)
    assert tuple(rows[0]) == (day, "Alden", "Brisk, North", 1, None, "Cup", "C", "H", False)
    assert tuple(rows[1])[1:] == (" Alden", "Brisk", None, 2, "NA", None, "H", None) and len(rows) == 2
    aside = spark.read.parquet(f"{scratch}/aside").collect()
    assert sorted((r.date, r.home_score) for r in aside) == [("2001-02-04", "one"), ("2001-02-30", "1")]
    assert read_csv_table(spark, path, "match_results").where("date is null").count() == 1
    import_csv_tables(spark, scratch, f"{scratch}/tables", ["match_results"])
    assert team_match_record(read_table(spark, f"{scratch}/tables", "match_results")).count() > 0


@pytest.mark.parametrize("flag,counts", [("FALSE", 1), ("0", 1), ("", 1), ("TRUE", 0), ("NA", 0), ("1", 0)])
def test_own_goal_spellings_in_csv(spark, scratch, flag, counts):
    path = os.path.join(scratch, "goals.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(f"date,home_team,away_team,team,scorer,minute,own_goal,penalty\n2001-02-03,A,B,A,p,NA,{flag},FALSE\n")
    assert penalty_share_by_scorer(read_csv_table(spark, path, "goal_scorers")).count() == counts


def test_text_files_are_numbered_in_the_order_of_their_names(spark, scratch):
    texts = {"b.txt": "third\r\n\n fifth ", "a.txt": "first\nsecond\n", "c.txt": "last\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    lines = numbered_lines(spark, scratch)
    wanted = ["first", "second", "third\r", "", " fifth ", "last"]
    got = sorted((r.line_no, r.line, r.previous_line, r.next_line) for r in lines.collect())
    assert got == list(zip(range(1, 7), wanted, [None, *wanted], [*wanted[1:], None]))
    assert tuple(line_summary(lines).first())[-1] == "first"
    assert {r.position for r in search_lines(lines, "th").collect()} == {3, 5}
