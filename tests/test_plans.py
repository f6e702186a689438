"""Properties of the physical plans that matter on large inputs."""

import pytest

from tallyframe.plans import enrolment, matches, retail, staff, text, vehicles

from .conftest import data_dir

RUNS = [
    getattr(module, name)
    for module in (matches, staff, enrolment, retail, text, vehicles)
    for name in dir(module)
    if name.startswith("run_")
    and name not in ("run_export_top_scorers_csv", "run_orphan_goals", "run_ingest_registration_csv")
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__ for r in RUNS])
def test_no_python_evaluation(spark, run):
    plan = plan_of(run(spark, f"{data_dir()}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "run",
    [
        matches.run_longest_gaps_between_defeats,
        retail.run_product_revenue_top_k,
        text.run_top_words,
        vehicles.run_top_cities_in_raw_lines,
        vehicles.run_top_county_for_model,
        vehicles.run_newest_oldest_county,
    ],
)
def test_top_k_is_a_partial_top_k(spark, run):
    assert "TakeOrderedAndProject" in plan_of(run(spark, f"{data_dir()}/sf0.01"))


@pytest.mark.parametrize(
    "run",
    [
        staff.run_sector_birth_year_cohort,
        staff.run_faculty_average_salary,
        staff.run_top_earners_per_faculty,
        retail.run_top_product_by_occupation,
        retail.run_top_segment_per_product,
    ],
)
def test_group_statistics_use_no_window(spark, run):
    assert "Window" not in plan_of(run(spark, f"{data_dir()}/sf0.01"))


def test_filters_reach_the_scan(spark):
    folder = f"{data_dir()}/sf0.01"
    assert "EqualTo(make,KESTREL)" in plan_of(vehicles.run_cities_by_make(spark, folder))
    assert "GreaterThanOrEqual(date,1990-01-01)" in plan_of(matches.run_top_scorers(spark, folder))
    assert "EqualTo(marital_status,0)" in plan_of(retail.run_singles_average_spend(spark, folder))
    assert "StringContains(line,KESTREL)" in plan_of(vehicles.run_top_cities_in_raw_lines(spark, folder))


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(vehicles.run_model_share_by_county(spark, f"{data_dir()}/sf0.01"))
    assert "ReadSchema: struct<county:string,model:string>" in plan


def test_rank_filters_are_limited_before_the_shuffle(spark):
    from tallyframe.plans import retail as r

    for run in (r.run_top_products_per_category, matches.run_top_scorers):
        assert plan_of(run(spark, f"{data_dir()}/sf0.01")).count("WindowGroupLimit") == 2


def test_two_sided_views_read_only_the_columns_used(spark):
    plan = plan_of(matches.run_team_match_record(spark, f"{data_dir()}/sf0.01"))
    assert "ReadSchema: struct<home_team:string,away_team:string,home_score:int,away_score:int>" in plan
