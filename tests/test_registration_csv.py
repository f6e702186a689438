"""The CSV line parser against a line-by-line parse with Python's csv module."""

import csv

import duckdb
import pytest

from tallyframe.plans import vehicles
from tallyframe.sources.registration_csv import (
    REGISTRATION_COLUMNS,
    ingest_registration_csv,
    parse_registration_lines,
)
from tallyframe.sources.tables import TABLE_SCHEMAS, table_path

from .conftest import data_dir


def brute_force(rows):
    """Parse (file_name, line_no, line) rows one at a time."""
    firsts = {}
    for f, n, line in rows:
        if f not in firsts or n < firsts[f][0]:
            firsts[f] = (n, line)
    good, bad = [], []
    for f, n, line in rows:
        if line == "" or line == firsts[f][1]:
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=True), None)
        ok = fields is not None and len(fields) == len(REGISTRATION_COLUMNS)
        # csv accepts a quote inside an unquoted field; the file format does not
        ok = ok and all('"' not in raw or (raw.startswith('"') and raw.endswith('"'))
                        for raw in _raw_fields(line))
        values = []
        if ok:
            for (name, kind), text in zip(REGISTRATION_COLUMNS, fields):
                if kind == "string":
                    values.append(text if text != "" else None)
                    continue
                if text in ("", "NA"):
                    if name == "dol_vehicle_id" and text == "":
                        ok = False
                    values.append(None)
                    continue
                body = text[1:] if text.startswith("-") else text
                limit = 2**31 if kind == "int" else 2**63
                if not (body.isascii() and body.isdigit()) or not (-limit <= int(text) < limit):
                    ok = False
                    break
                values.append(int(text))
        if ok:
            good.append((f, n, *values))
        else:
            bad.append((f, n, line))
    return good, bad


def _raw_fields(line):
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_brute_force(spark, scale):
    folder = f"{data_dir()}/{scale}"
    rows = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{table_path(folder, 'ev_registration_csv')}')"
    ).fetchall()
    want_good, want_bad = brute_force(rows)
    lines = spark.read.parquet(table_path(folder, "ev_registration_csv"))
    good, bad = parse_registration_lines(lines)
    assert sorted(map(tuple, good.collect()), key=_key) == sorted(want_good, key=_key)
    assert sorted((tuple(r)[:3] for r in bad.collect()), key=_key) == sorted(want_bad, key=_key)
    assert bad.where("reason is null").count() == 0


def test_edge_lines(spark):
    # made-up extract lines: a header, a good line with quoted commas and
    # doubled quotes, and lines broken in each way the format allows
    header = ",".join(["h"] * 17)
    ok = 'V1,"County, North",City ,WN,98000,NA,MAKE,"say ""hi""",BEV,E,,0,,51,POINT (1 2),U1||U2,5'
    rows = [
        ("f", 1, header),
        ("f", 2, ok),
        ("f", 3, header),
        ("f", 4, ""),
        ("f", 5, "#--- interrupted ---"),
        ("f", 6, ok + ","),
        ("f", 7, ok.replace(",51,", ",,")),
        ("f", 8, ok.replace(",98000,NA,", ",98000,20x1,")),
        ("f", 9, 'V1,"open quote,City'),
        ("f", 10, ok.replace(",51,", ",99999999999999999999,")),
        ("f", 11, ok + "\r"),
        ("f", 12, ok + "\n"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = parse_registration_lines(lines)
    got = good.collect()
    assert [r.line_no for r in got] == [2]
    r = got[0]
    assert (r.county, r.city, r.model, r.model_year, r.electric_range, r.dol_vehicle_id) == (
        "County, North", "City ", 'say "hi"', None, None, 51,
    )
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert sorted(reasons) == [5, 6, 7, 8, 9, 10, 11, 12]
    assert reasons[5] == reasons[6] == reasons[9] == "not 17 well-formed fields"
    assert reasons[7] == "vehicle id missing"
    assert reasons[8] == "model_year is not an integer of its range"
    assert reasons[10] == "dol_vehicle_id is not an integer of its range"


def test_ingest_writes_both_outputs(spark, scratch):
    folder = f"{data_dir()}/sf0.01"
    n_good = vehicles.run_ingest_registration_csv(spark, folder).count()
    # a rerun replaces both outputs; a DataFrame read before it is stale
    again = vehicles.run_ingest_registration_csv(spark, folder)
    assert again.count() == n_good > 0
    assert again.select("file_name", "line_no").distinct().count() == n_good


def test_ingest_without_bad_lines(spark, scratch):
    # made-up extract: a header and one good line
    rows = [("f", 1, ",".join(["h"] * 17)), ("f", 2, "V1,C,T,WN,1,2020,M,K,BEV,E,1,0,1,51,P,U,5")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = ingest_registration_csv(spark, lines, f"{scratch}/out")
    assert [r.dol_vehicle_id for r in good.collect()] == [51] and bad.count() == 0


def test_ingest_keeps_the_text_of_bad_lines_only(spark, scratch):
    folder = f"{data_dir()}/odd"
    lines = spark.read.parquet(table_path(folder, "ev_registration_csv"))
    want_good, want_bad = parse_registration_lines(lines)
    good, bad = ingest_registration_csv(spark, lines, f"{scratch}/out")
    assert good.exceptAll(want_good).count() == want_good.exceptAll(good).count() == 0
    assert bad.exceptAll(want_bad).count() == want_bad.exceptAll(bad).count() == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.where("outcome = 'registration' and line is not null").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_register(spark, scale):
    folder = f"{data_dir()}/{scale}"
    lines, register = (
        duckdb.connect().execute(f"SELECT {columns} FROM read_parquet('{table_path(folder, name)}')").fetchall()
        for name, columns in (("ev_registration_csv", "file_name, line_no, line"), ("ev_registrations", "*"))
    )
    vehicle = [name for name, _ in REGISTRATION_COLUMNS].index("dol_vehicle_id")
    old = {row[vehicle]: row for row in register}
    new = {row[2 + vehicle]: row[2:] for row in sorted(brute_force(lines)[0], key=lambda row: row[:2])}
    new.pop(None, None)
    wanted = {i: (*row, "kept") for i, row in old.items()} | {i: (*row, "replaced" if i in old else "added") for i, row in new.items()}
    for _ in range(2):  # a rerun leaves the same register
        rows = vehicles.run_merge_registration_extracts(spark, folder).collect()
        assert len(rows) == len(wanted) and {row.dol_vehicle_id: tuple(row) for row in rows} == wanted


def test_merge_parses_each_line_once(spark):
    register = spark.createDataFrame([], TABLE_SCHEMAS["ev_registrations"])
    lines = spark.createDataFrame([], TABLE_SCHEMAS["ev_registration_csv"])
    plan = vehicles.merge_registration_extracts(register, lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("csv") == 1
