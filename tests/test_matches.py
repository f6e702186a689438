import numpy as np
import pytest

from tallyframe.plans import matches as m
from tallyframe.sources.tables import read_table

from .conftest import data_dir
from .oracle import assert_same, duckdb_rows

CASES = [
    (m.run_hat_tricks, m.HAT_TRICKS_SQL),
    (m.run_top_scorers, m.TOP_SCORERS_SQL),
    (m.run_longest_gaps_between_defeats, m.LONGEST_GAPS_BETWEEN_DEFEATS_SQL),
    (m.run_goal_difference_by_opponent, m.GOAL_DIFFERENCE_BY_OPPONENT_SQL),
    (m.run_best_worst_opponents, m.BEST_WORST_OPPONENTS_SQL),
    (m.run_team_match_record, m.TEAM_MATCH_RECORD_SQL),
    (m.run_head_to_head_record, m.HEAD_TO_HEAD_RECORD_SQL),
    (m.run_scorer_career_goals, m.SCORER_CAREER_GOALS_SQL),
    (m.run_orphan_goals, m.ORPHAN_GOALS_SQL),
    (m.run_export_top_scorers_csv, m.TOP_SCORERS_SQL),
    (m.run_top_scorers_shared_ranks, m.TOP_SCORERS_SHARED_RANKS_SQL),
    (m.run_top_scorers_across_hosts, m.TOP_SCORERS_ACROSS_HOSTS_SQL),
    (m.run_conflicting_results, m.CONFLICTING_RESULTS_SQL),
    (m.run_longest_unbeaten_runs, m.LONGEST_UNBEATEN_RUNS_SQL),
    (m.run_goals_by_match_period, m.GOALS_BY_MATCH_PERIOD_SQL),
    (m.run_penalty_share_by_scorer, m.PENALTY_SHARE_BY_SCORER_SQL),
    (m.run_comeback_wins, m.COMEBACK_WINS_SQL),
    (m.run_reattach_lost_goals, m.REATTACH_LOST_GOALS_SQL),
    (m.run_title_holders, m.TITLE_HOLDERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_agree_with_sql(spark, run, sql, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(run(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_strength_is_close_to_the_exact_solution(spark, scale):
    folder = f"{data_dir()}/{scale}"
    _, matches = duckdb_rows("SELECT home_team, away_team, home_score, away_score FROM match_results", folder)
    teams = sorted({team for match in matches for team in match[:2]})
    lost = np.zeros((len(teams), len(teams)))
    for home, away, ours, theirs in matches:
        if None not in (ours, theirs) and ours != theirs:
            loser, winner = (away, home) if ours > theirs else (home, away)
            lost[teams.index(winner), teams.index(loser)] += 1
    share = np.where(lost.sum(0) > 0, lost / np.maximum(lost.sum(0), 1), 1 / len(teams))
    exact = np.linalg.solve(np.eye(len(teams)) - 0.85 * share, np.full(len(teams), 0.15 / len(teams)))
    found = {r.team: r for r in m.run_team_strength(spark, folder).collect()}
    assert sorted(found) == teams
    assert max(abs(found[t].strength / x - 1) for t, x in zip(teams, exact)) < 1e-3
    assert [(found[t].wins, found[t].defeats) for t in teams] == list(zip(lost.sum(1), lost.sum(0)))


def test_teams_without_a_decided_match_are_rated(spark):
    rows = [("A", "B", 1, 1), ("B", "C", None, 2), ("C", "A", 2, 0)]
    results = spark.createDataFrame(rows, "home_team string, away_team string, home_score int, away_score int")
    found = {r.team: r.strength for r in m.team_strength(results).collect()}
    assert found["A"] == pytest.approx(found["B"]) and found["C"] > found["A"]
    assert sum(found.values()) == pytest.approx(1)
    assert m.team_strength(results.limit(0)).count() == 0


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_results_near_lost_goals_do_not_pass_through_the_driver(spark):
    goals, results = (read_table(spark, f"{data_dir()}/sf0.01", name) for name in ("goal_scorers", "match_results"))
    assert "Broadcast" not in plan(m.match_dates(goals, results))


def test_strengths_do_not_pass_through_the_driver(spark, monkeypatch):
    results = read_table(spark, f"{data_dir()}/sf0.01", "match_results")
    kind, plans = type(results), []
    checkpoint = kind.checkpoint

    def noted(rows):
        kept = checkpoint(rows)
        plans.append(plan(rows))
        return kept

    monkeypatch.setattr(kind, "checkpoint", noted)
    rated = m.team_strength(results)
    rated.collect()
    assert len(plans) > 4 and not any("Broadcast" in p for p in [*plans, plan(rated)])


def test_a_title_passes_from_range_to_range(spark):
    folder = f"{data_dir()}/odd"
    found = m.title_holders(read_table(spark, folder, "match_results"), ranges=7)
    assert_same(found, m.TITLE_HOLDERS_SQL, folder)
    assert m.title_holders(read_table(spark, folder, "match_results").limit(0)).count() == 0


def test_goals_are_written_with_the_date_of_their_match(spark, scratch):
    keys = "cast(date as date) as date, home_team, away_team"
    results = spark.createDataFrame(
        [("2020-01-02", "A", "B"), ("2020-01-02", "A", "B"), ("2020-01-04", "A", "B"), ("2020-03-01", "C", "D")],
        "date string, home_team string, away_team string",
    ).selectExpr(*keys.split(", "))
    days = ["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-05", "2020-02-29", "2020-01-06"]
    goals = spark.createDataFrame(
        [(day, *(("C", "D") if day == "2020-02-29" else ("A", "B")), day) for day in days],
        "date string, home_team string, away_team string, scorer string",
    ).selectExpr(*keys.split(", "), "scorer")
    lost = m.reattach_lost_goals(goals, results, f"{scratch}/goals")
    text = lambda date: date and date.isoformat()
    right = {"2020-01-01": "2020-01-02", "2020-01-03": None, "2020-01-05": "2020-01-04", "2020-02-29": "2020-03-01", "2020-01-06": None}
    assert {r.scorer: text(r.match_date) for r in lost.collect()} == right
    written = {r.scorer: text(r.date) for r in spark.read.parquet(f"{scratch}/goals").collect()}
    assert written == {day: right.get(day) or day for day in days}
