"""Property tests: generated inputs against plain Python versions of the rules."""

import csv

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.text import blank_line, line_tokens, word_total
from tallyframe.operators import global_rank
from tallyframe.sources.registration_csv import REGISTRATION_COLUMNS, classify_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MORE = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# text over a small alphabet with the characters the rules care about
lines = st.lists(st.text(alphabet=" a\tB,é", max_size=12), min_size=1, max_size=60)


def python_tokens(line):
    trimmed = line.rstrip(" ")
    if line != "" and trimmed == "":
        return []
    return trimmed.split(" ")


@MORE
@given(lines)
def test_tokens_follow_the_split_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(
        line_tokens(F.col("line")).alias("t"), word_total(F.col("line")).alias("w"), blank_line(F.col("line")).alias("b")
    ).collect()
    for text, row in zip(texts, got):
        assert row.t == python_tokens(text)
        assert row.w == sum(1 for tok in python_tokens(text) if tok != "")
        assert row.b == (text.rstrip(" ") == "")


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=80), st.integers(1, 6))
def test_global_rank_is_sql_rank(spark, values, ranges):
    df = spark.createDataFrame(list(enumerate(values)), "id int, v long")
    got = {r.id: r.rank for r in global_rank(df, "v", ranges=ranges, materialize=False).collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if w > v)


field = st.one_of(
    st.sampled_from(["", "NA", "12", "-3", "x y", " pad ", "2019"]),
    st.text(alphabet='ab ,"', max_size=6),
)


def render(fields, quote_mask):
    out = []
    for text, quoted in zip(fields, quote_mask):
        if quoted or "," in text or '"' in text:
            out.append('"' + text.replace('"', '""') + '"')
        else:
            out.append(text)
    return ",".join(out)


def python_parse(line):
    """The good-line rule, written directly: 17 well-formed fields, integer
    fields empty, NA or an integer in range, a vehicle id present."""
    pieces, buf, quoted, i, shaped = [], "", False, 0, True
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                buf += '"'
                i += 1
            elif ch == '"':
                quoted = False
                if i + 1 < len(line) and line[i + 1] != ",":
                    shaped = False
            else:
                buf += ch
        elif ch == '"':
            if buf != "":
                shaped = False
            quoted = True
        elif ch == ",":
            pieces.append(buf)
            buf = ""
        else:
            buf += ch
        i += 1
    if quoted:
        shaped = False
    pieces.append(buf)
    if not shaped or len(pieces) != len(REGISTRATION_COLUMNS):
        return None
    values = []
    for (name, kind), text in zip(REGISTRATION_COLUMNS, pieces):
        if kind == "string":
            values.append(text if text != "" else None)
            continue
        if name == "dol_vehicle_id" and text == "":
            return None
        if text in ("", "NA"):
            values.append(None)
            continue
        body = text[1:] if text.startswith("-") else text
        limit = 2**31 if kind == "int" else 2**63
        if not (body.isascii() and body.isdigit()) or not -limit <= int(text) < limit:
            return None
        values.append(int(text))
    return values


@MORE
@given(
    st.lists(
        st.tuples(
            st.lists(field, min_size=15, max_size=18),
            st.lists(st.booleans(), min_size=18, max_size=18),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_line_parser_matches_a_direct_parse(spark, generated):
    rows = [("f", i, render(fields, mask)) for i, (fields, mask) in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for _, n, line in rows:
        want = python_parse(line)
        row = got[n]
        assert (row["outcome"] == "registration") == (want is not None), line
        if want is not None:
            assert [row[name] for name, _ in REGISTRATION_COLUMNS] == want, line
    # csv from the standard library agrees on the fields of every good line
    for _, n, line in rows:
        if got[n]["outcome"] == "registration":
            parsed = next(csv.reader([line]))
            assert len(parsed) == len(REGISTRATION_COLUMNS)


staff_rows = st.lists(
    st.tuples(
        st.sampled_from(["ann", "bo", "cy"]),
        st.integers(1990, 1992),
        st.sampled_from(["F1", "F2"]),
        st.sampled_from(["IT", "HR", "OPS"]),
        st.sampled_from([100.0, 150.0, 200.0, 250.0]),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(staff_rows)
def test_salary_rank_and_gap_follow_their_rules(spark, rows):
    from collections import Counter

    from tallyframe.plans import staff
    from tallyframe.sources.tables import TABLE_SCHEMAS

    df = spark.createDataFrame(rows, TABLE_SCHEMAS["staff"])
    want_rank = Counter(
        row + (1 + sum(1 for o in rows if o[3] == row[3] and o[4] > row[4]),) for row in rows
    )
    got_rank = Counter(tuple(r) for r in staff.salary_rank_in_sector(df).collect())
    assert got_rank == want_rank

    want_gap = Counter()
    for sector in {r[3] for r in rows}:
        ordered = sorted((r for r in rows if r[3] == sector), key=lambda r: (r[4], r[0], r[1], r[2]))
        for i, row in enumerate(ordered):
            gap = ordered[i + 1][4] - row[4] if i + 1 < len(ordered) else 0.0
            want_gap[row + (gap,)] += 1
    got_gap = Counter(tuple(r) for r in staff.salary_gap_to_next(df).collect())
    assert got_gap == want_gap
