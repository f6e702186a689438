"""Small built cases for the rules that are easy to get wrong.

All names, teams and amounts below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tallyframe.functions.text import line_tokens
from tallyframe.plans import enrolment, matches, retail, staff, text, vehicles
from tallyframe.sources.tables import TABLE_SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def d(s):
    return dt.date.fromisoformat(s)


# ------------------------------------------------------------------ staff

STAFF = [
    ("Ada", 1971, "BIOL", "Retail", 950.0),
    ("Bo", 1971, "BIOL", "Retail", 950.0),
    ("Cy", 1983, "CHEM", "Retail", 1450.0),
    ("Di", 1971, "CHEM", "Retail", 2050.0),
    ("Ed", 1983, "BIOL", "Energy", 3100.0),
    ("Flo", 1983, "LAWS", "Energy", 3100.0),
    ("Gus", 1960, "LAWS", "Media", 700.0),
]


def test_staff_small_case(spark):
    df = table(spark, "staff", STAFF)
    rank = {r.name: r.salary_rank for r in staff.salary_rank_in_sector(df).collect()}
    cohort = {r.name: r.cohort for r in staff.sector_birth_year_cohort(df).collect()}
    mean = {r.name: r.faculty_avg_salary for r in staff.faculty_average_salary(df).collect()}
    gap = {r.name: r.salary_gap for r in staff.salary_gap_to_next(df).collect()}
    assert rank == {"Ada": 3, "Bo": 3, "Cy": 2, "Di": 1, "Ed": 1, "Flo": 1, "Gus": 1}
    assert cohort == {"Ada": 3, "Bo": 3, "Cy": 1, "Di": 3, "Ed": 2, "Flo": 2, "Gus": 1}
    biol = (950 + 950 + 3100) / 3
    assert mean == {"Ada": biol, "Bo": biol, "Cy": 1750.0, "Di": 1750.0, "Ed": biol, "Flo": 1900.0, "Gus": 1900.0}
    assert gap == {"Ada": 0.0, "Bo": 500.0, "Cy": 600.0, "Di": 0.0, "Ed": 0.0, "Flo": 0.0, "Gus": 0.0}


def test_gap_is_to_the_next_row_not_the_next_salary(spark):
    rows = [("a", 1990, "F", "S", 100.0), ("b", 1990, "F", "S", 100.0), ("c", 1990, "F", "S", 150.0)]
    got = {r.name: r.salary_gap for r in staff.salary_gap_to_next(table(spark, "staff", rows)).collect()}
    assert got == {"a": 0.0, "b": 50.0, "c": 0.0}


def test_gap_with_copies_of_the_last_row(spark):
    rows = [("a", 1990, "F", "S", 100.0)] + [("b", 1990, "F", "S", 100.0)] * 4 + [("c", 1990, "F", "S", 150.0)]
    got = sorted((r.name, r.salary_gap) for r in staff.salary_gap_to_next(table(spark, "staff", rows)).collect())
    assert got == [("a", 0.0), ("b", 0.0), ("b", 0.0), ("b", 0.0), ("b", 50.0), ("c", 0.0)]


def test_rank_skips_after_ties_and_keeps_copies(spark):
    rows = [("a", 1990, "F", "S", 300.0)] * 2 + [("b", 1991, "F", "S", 200.0)]
    got = sorted(r.salary_rank for r in staff.salary_rank_in_sector(table(spark, "staff", rows)).collect())
    assert got == [1, 1, 3]


# ------------------------------------------------------------------ enrolment

def test_roster_join_sizes(spark):
    students = table(spark, "enrolled_students", [(f"n{i}", f"{i}/20", "P", 1) for i in range(10, 17)])
    electives = table(
        spark,
        "elective_choices",
        [(7, "Optics", "12/20"), (7, "Optics", "12/20"), (8, "Logic", "10/20"), (8, "Logic", "99/20"), (9, "Ethics", ""),
         (9, "Ethics", ""), (9, "Ethics", "16/20"), (9, "Ethics", "10/20")],
    )
    sizes = {how: enrolment.roster(students, electives, how).count() for how in ("inner", "left", "right", "full")}
    assert sizes == {"inner": 5, "left": 9, "right": 8, "full": 12}
    full = enrolment.roster(students, electives, "full").collect()
    assert sorted(r.student_id for r in full if r.course_id == 9) == ["", "", "10/20", "16/20"]
    without = {r.student_id for r in enrolment.students_without_electives(students, electives).collect()}
    assert without == {"11/20", "13/20", "14/20", "15/20"}
    counts = {r.course_id: (r.choices, r.students) for r in enrolment.course_enrolment_counts(students, electives).collect()}
    assert counts == {7: (2, 1), 8: (2, 1), 9: (4, 2)}


# ------------------------------------------------------------------ text

def test_tokens(spark):
    df = spark.createDataFrame([("a ",), ("",), ("  ",), (" a  b ",), ("x\ty",)], "line string")
    got = [r.t for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a"], [""], [], ["", "a", "", "b"], ["x\ty"]]


def test_text_stats_on_edge_lines(spark):
    rows = [(1, 1, "Java and JavaScript"), (1, 2, ""), (1, 3, "   "), (1, 4, "other  the"), (1, 5, "other  the")]
    lines = table(spark, "note_lines", rows)
    assert {r.needle: r.n_lines for r in text.count_lines_containing(lines).collect()} == {"Java": 1, "the": 2}
    assert text.max_words_per_line(lines).first().max_words == 3
    stats = text.document_text_stats(lines).first()
    assert (stats.lines, stats.blank_lines, stats.words, stats.longest_line) == (5, 2, 7, 19)
    words = {r.word: r.n for r in text.word_count(lines).collect()}
    assert words[""] == 3 and words["the"] == 2
    rep = text.repeated_lines_per_document(lines).collect()
    assert [(r.line, r.copies, r.first_line_no) for r in rep] == [("other  the", 2, 4)]
    assert text.line_summary(lines).first().first_line == "Java and JavaScript"


# ------------------------------------------------------------------ matches

def _result(date, home, away, hs, as_, tournament="World Cup", country="H1"):
    return (d(date), home, away, hs, as_, tournament, "C", country, False)


def _goal(date, home, away, team, scorer, own=None):
    return (d(date), home, away, team, scorer, 10, own, False)


def test_goal_flags(spark):
    flags = [None, "FALSE", "0", "true", "1", "NA"]
    goals = table(spark, "goal_scorers", [_goal("2000-06-01", "A", "B", "A", "p", f) for f in flags])
    results = table(spark, "match_results", [_result("2000-06-01", "A", "B", 6, 0, "Continental Championship")])
    got = matches.hat_tricks(goals, results).collect()
    assert [(r.scorer, r.goals) for r in got] == [("p", 3)]


def test_top_scorers_tie_rules(spark):
    results, goals = [], []
    for i, scorer in enumerate(["A", "B", "C"]):
        date = f"2002-06-{10 + i:02d}"
        results.append(_result(date, "Alden", "Brisk", 5, 0))
        goals += [_goal(date, "Alden", "Brisk", "Alden", scorer)] * 5
    g, r = table(spark, "goal_scorers", goals), table(spark, "match_results", results)
    default = sorted((x.scorer, x.rank) for x in matches.top_scorers(g, r).collect())
    assert default == [("A", 1), ("B", 2)]
    shared = sorted((x.scorer, x.rank) for x in matches.top_scorers(g, r, keep_ties=True).collect())
    assert shared == [("A", 1), ("B", 1), ("C", 1)]


def test_co_hosted_edition_splits_totals(spark):
    results = [
        _result("2002-06-01", "Alden", "Brisk", 3, 0, country="H1"),
        _result("2002-06-02", "Alden", "Corran", 3, 0, country="H2"),
        _result("2002-06-03", "Dunmere", "Brisk", 4, 0, country="H1"),
    ]
    goals = [_goal("2002-06-01", "Alden", "Brisk", "Alden", "A")] * 3 + [_goal("2002-06-02", "Alden", "Corran", "Alden", "A")] * 3
    goals += [_goal("2002-06-03", "Dunmere", "Brisk", "Dunmere", "B")] * 4
    got = sorted(
        (x.scorer, x.country, x.goals, x.rank)
        for x in matches.top_scorers(table(spark, "goal_scorers", goals), table(spark, "match_results", results)).collect()
    )
    assert got == [("A", "H1", 3, 2), ("A", "H2", 3, 2), ("B", "H1", 4, 1)]


def test_defeat_gaps_cut_off_and_null_scores(spark):
    rows = [
        _result("1979-12-01", "Alden", "Brisk", 0, 1),
        _result("1980-01-01", "Alden", "Corran", 0, 2),
        _result("1980-01-31", "Dunmere", "Alden", 3, 1, "Friendly"),
        _result("1980-03-01", "Alden", "Eskar", None, 2, "Friendly"),
    ]
    got = matches.longest_gaps_between_defeats(table(spark, "match_results", rows)).collect()
    assert [(r.team, r.lost_to, r.prev_lost_to, r.days) for r in got] == [("Alden", "Dunmere", "Corran", 30)]
    diff = {r.opponent: r.goal_diff for r in matches.goal_difference_by_opponent(table(spark, "match_results", rows), "Alden").collect()}
    assert diff == {"Brisk": -1, "Corran": -2, "Dunmere": -2, "Eskar": -2}


def test_defeat_gaps_cross_years(spark):
    rows = [_result("1990-12-30", "Alden", "Brisk", 0, 1), _result("1992-01-02", "Alden", "Corran", 0, 1)]
    got = matches.longest_gaps_between_defeats(table(spark, "match_results", rows), since="1990-01-01").collect()
    assert [(r.prev_loss_date, r.loss_date, r.days) for r in got] == [(d("1990-12-30"), d("1992-01-02"), 368)]


def test_best_and_worst_can_be_the_same_opponent(spark):
    rows = [_result("2000-01-01", "Alden", "Brisk", 2, 0)]
    got = sorted((r.kind, r.opponent, r.goal_diff) for r in matches.best_worst_opponents(table(spark, "match_results", rows), "Alden").collect())
    assert got == [("best", "Brisk", 2), ("worst", "Brisk", 2)]
    assert matches.best_worst_opponents(table(spark, "match_results", rows), "Nowhere").count() == 0


# ------------------------------------------------------------------ vehicles

def _vehicle(county, model, year=2020, make="M"):
    return ("V", county, "City", "WN", "1", year, make, model, "BEV", "E", 100, 0, 1, 1, None, None, None)


def test_model_share_threshold_is_strict(spark):
    rows = [_vehicle("Few", "Q")] * 4 + [_vehicle("More", "Q")] * 3 + [_vehicle("More", "R")] * 5
    df = table(spark, "ev_registrations", rows)
    got = [(r.county, r.total, r.model_total, r.pct) for r in vehicles.model_share_by_county(df, "Q", 4).collect()]
    assert got == [("More", 8, 3, 37.5)]
    assert [tuple(r) for r in vehicles.top_county_for_model(df, "Q", 4).collect()] == [("More", 37.5)]


def test_newest_oldest_ignores_null_means_and_breaks_ties_by_name(spark):
    rows = [_vehicle("B", "Q", 2020), _vehicle("A", "Q", 2020), _vehicle("Z", "Q", 2010), _vehicle("N", "Q", None)]
    got = sorted(tuple(r) for r in vehicles.newest_oldest_county(table(spark, "ev_registrations", rows)).collect())
    assert got == [("newest", "A", 2020.0), ("oldest", "Z", 2010.0)]


def test_utilities_count_each_distinct_name_once(spark):
    rows = [_vehicle("C", "Q")[:15] + ("U1||U2||U1", None), _vehicle("C", "Q")[:15] + ("U2, Inc", None)]
    got = {r.utility: r.n for r in vehicles.registrations_per_utility(table(spark, "ev_registrations", rows)).collect()}
    assert got == {"U1": 1, "U2": 1, "U2, Inc": 1}


# ------------------------------------------------------------------ retail

def _purchase(user, product, gender, age="26-35", city="A", ms=0, occ=1, cat=1, amount=100):
    return (user, product, gender, age, occ, city, "1", ms, cat, amount)


def test_ties_multiply_in_favourites(spark):
    rows = [
        _purchase(1, "P1", "F", cat=1),
        _purchase(1, "P2", "F", cat=2),
    ]
    got = retail.occupation_favourites(table(spark, "retail_purchases", rows)).collect()
    assert len(got) == 4


def test_one_gender_segment(spark):
    rows = [_purchase(1, "P1", "M", amount=100), _purchase(2, "P1", "M", amount=300), _purchase(3, "P1", "f")]
    df = table(spark, "retail_purchases", rows)
    gap = retail.gender_spend_gap(df).collect()
    assert [(r.male_avg, r.female_avg, r.gap) for r in gap] == [(200.0, None, None)]
    assert retail.gender_spend_gap_both(df).count() == 0


def test_single_top_product_breaks_ties_by_id_null_last(spark):
    rows = [_purchase(1, None, "F"), _purchase(1, "P9", "F"), _purchase(1, "P3", "F")]
    got = retail.single_top_product_by_occupation(table(spark, "retail_purchases", rows)).collect()
    assert [(r.product_id, r.n) for r in got] == [("P3", 1)]


def test_labels_and_null_product_winner(spark):
    rows = [_purchase(1, None, "F"), _purchase(1, None, "F"), _purchase(1, "P1", None)]
    df = table(spark, "retail_purchases", rows)
    got = sorted((r.gender, str(r.product_id)) for r in retail.top_product_labelled(df).collect())
    assert got == [("Muskarci", "P1"), ("Zene", "None")]
    assert retail.top_segment_per_product_join(df).where("product_id is null").count() == 0
    assert retail.top_segment_per_product(df).where("product_id is null").count() == 1


def test_raw_line_counts_agree_with_typed_counts_on_clean_lines(spark):
    typed = [_vehicle(f"C{i % 3}", "Q", make="KESTREL")[:2] + (f"City{i % 4}",) + _vehicle("C", "Q", make="KESTREL")[3:] for i in range(12)]
    vehicles_df = table(spark, "ev_registrations", typed)
    lines = spark.createDataFrame(
        [("f", i + 1, ",".join("" if v is None else str(v) for v in row)) for i, row in enumerate(typed)],
        TABLE_SCHEMAS["ev_registration_csv"],
    )
    from_lines = {r.value: r.n for r in vehicles.top_cities_in_raw_lines(lines, "KESTREL", 2, 5).collect()}
    from_rows = {r.city: r.n for r in vehicles.cities_by_make(vehicles_df, "KESTREL").collect()}
    assert from_lines == from_rows


def test_raw_line_counts_differ_where_the_line_misleads(spark):
    # made-up lines: the make text inside another field, and a quoted comma
    rows = [
        ("f", 1, "V1,C1,Town,WN,1,2020,OTHER,KESTREL-LIKE,BEV"),
        ("f", 2, 'V2,"C2, North",Town,WN,1,2020,KESTREL,K1,BEV'),
        ("f", 3, "V3,C3,Town,WN,1,2020,KESTREL,K1,BEV"),
        ("f", 4, "KESTREL,short"),
    ]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["ev_registration_csv"])
    got = {r.value: r.n for r in vehicles.top_cities_in_raw_lines(lines, "KESTREL", 2, 5).collect()}
    assert got == {"Town": 2, " North\"": 1}


def test_conflicting_results_count_versions(spark):
    rows = [
        _result("2001-05-05", "Alden", "Brisk", 1, 0),
        _result("2001-05-05", "Alden", "Brisk", 1, 0),
        _result("2001-05-06", "Alden", "Corran", 2, 2),
        _result("2001-05-06", "Alden", "Corran", None, 2),
        _result("2001-05-06", "Alden", "Corran", 2, 2),
    ]
    got = [tuple(r) for r in matches.conflicting_results(table(spark, "match_results", rows)).collect()]
    assert got == [(d("2001-05-06"), "Alden", "Corran", 3, 2)]


def test_unbeaten_runs_count_matches_between_defeats(spark):
    rows = [
        _result("2000-01-01", "Alden", "Brisk", 0, 1),  # defeat
        _result("2000-02-01", "Alden", "Corran", 2, 2),
        _result("2000-03-01", "Alden", "Dunmere", None, 1),  # played, never a defeat
        _result("2000-04-01", "Eskar", "Alden", 0, 3),
        _result("2000-05-01", "Alden", "Brisk", 1, 4),  # defeat after three unbeaten matches
        _result("2000-06-01", "Alden", "Corran", 0, 1),  # defeat straight after
    ]
    got = matches.longest_unbeaten_runs(table(spark, "match_results", rows)).collect()
    alden = [(r.lost_to, r.prev_lost_to, r.unbeaten_matches) for r in got if r.team == "Alden"]
    assert alden == [("Brisk", "Brisk", 3), ("Corran", "Brisk", 0)]
    eskar = [r for r in got if r.team == "Eskar"]
    assert eskar == []
