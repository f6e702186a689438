"""Analyses of international match results and goal scorers.

Tables: ``match_results`` (one row per match, keyed by date, home_team and
away_team, a key that is not unique) and ``goal_scorers`` (one row per goal).
Names are compared exactly as stored: letter case, trailing spaces and Unicode
normal form all matter. Repeated result rows are kept, so a goal joined to a
repeated result counts once per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.goals import counted_goal, final_stage, tournament_is
from ..operators.groups import extremes, top_per_group
from ..operators.links import link_strength
from ..operators.sequence import previous_row, range_segments, running_sum
from ..operators.sides import both_sides
from ..sources.files import read_csv, write_csv, write_mode
from ..sources.tables import read_table
from ..workspace import job_folder, work_root

MATCH_KEYS = ["date", "home_team", "away_team"]


def goals_per_match(goals: DataFrame) -> DataFrame:
    """Counted goals per (date, home_team, away_team, team, scorer) as ``goals``.

    Own goals are dropped (see :func:`counted_goal`); a NULL scorer is a group.
    """
    return (
        goals.where(counted_goal(F.col("own_goal")))
        .groupBy(*MATCH_KEYS, "team", "scorer")
        .agg(F.count(F.lit(1)).alias("goals"))
    )


def in_matches(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals of the given matches only (a semi join on the match key).

    The match key is part of every per-match grouping, so reducing goals to
    the selected matches before counting gives the same counts while the
    aggregation only sees goals that can survive the later join.
    """
    return goals.join(matches.select(*MATCH_KEYS), MATCH_KEYS, "left_semi")


def team_sides(results: DataFrame) -> DataFrame:
    """Each match once from each side: date, team, opponent, team_score,
    opponent_score, tournament."""
    return both_sides(
        results,
        {"team": "home_team", "opponent": "away_team", "team_score": "home_score", "opponent_score": "away_score"},
        {"team": "away_team", "opponent": "home_team", "team_score": "away_score", "opponent_score": "home_score"},
        keep=["date", "tournament"],
    )


# ---------------------------------------------------------------- hat-tricks

def hat_tricks(
    goals: DataFrame,
    results: DataFrame,
    tournament: str = "continental championship",
    min_goals: int = 3,
) -> DataFrame:
    """Players with at least ``min_goals`` counted goals in one match of a
    tournament's final stage, paired with every result row of that match.

    Both inputs are reduced before the join: results to final-stage matches,
    goals to those matches and then to per-match counts that reach the
    threshold.
    """
    stage = results.where(final_stage(F.col("tournament"), tournament)).select(
        *MATCH_KEYS, "tournament", "country"
    )
    scored = goals_per_match(in_matches(goals, stage)).where(F.col("goals") >= min_goals)
    return scored.join(stage, MATCH_KEYS, "inner").select(
        *MATCH_KEYS, "team", "scorer", "goals", "tournament", "country"
    )


def run_hat_tricks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`hat_tricks`."""
    return hat_tricks(read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results"))


HAT_TRICKS_SQL = """
WITH per_match AS (
    SELECT date, home_team, away_team, team, scorer, count(*) AS goals
    FROM goal_scorers
    WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
    GROUP BY date, home_team, away_team, team, scorer
)
SELECT p.date, p.home_team, p.away_team, p.team, p.scorer, p.goals, r.tournament, r.country
FROM per_match p
JOIN match_results r
  ON r.date = p.date AND r.home_team = p.home_team AND r.away_team = p.away_team
WHERE p.goals >= 3
  AND contains(lower(r.tournament), 'continental championship')
  AND NOT contains(lower(r.tournament), 'qualification')
"""


# ------------------------------------------------------- top scorers per edition

def top_scorers(
    goals: DataFrame,
    results: DataFrame,
    tournament: str = "world cup",
    min_year: int = 1990,
    top: int = 2,
    keep_ties: bool = False,
    split_by_host: bool = True,
) -> DataFrame:
    """The best scorers of each edition (tournament as stored, year) since
    ``min_year``.

    Totals are kept per (tournament, year, country, scorer, team): an edition
    with two hosts splits a player's total by host. Within an edition the
    totals are dense-ranked by goals descending and then by scorer (NULL
    first), so equal totals of different players get different ranks; with
    ``keep_ties`` only the goals order, and equal totals share a rank. With
    ``split_by_host=False`` a player's goals are summed over all hosts of the
    edition, and the column ``hosts`` lists them (sorted, joined by `` / ``)
    in place of ``country``.
    """
    year = F.year("date")
    # the same cut as year >= min_year, written on the column itself so that it
    # reaches the Parquet scan and skips row groups of older matches
    since = F.col("date") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1))
    stage = results.where(final_stage(F.col("tournament"), tournament) & since).select(
        *MATCH_KEYS, "tournament", "country", year.alias("year")
    )
    joined = goals_per_match(in_matches(goals, stage)).join(stage, MATCH_KEYS, "inner")
    if split_by_host:
        place = "country"
        totals = joined.groupBy("tournament", "year", "country", "scorer", "team").agg(
            F.sum("goals").alias("goals")
        )
    else:
        place = "hosts"
        totals = joined.groupBy("tournament", "year", "scorer", "team").agg(
            F.sum("goals").alias("goals"),
            F.array_join(F.array_sort(F.collect_set("country")), " / ").alias("hosts"),
        )
    order = [F.desc("goals")] if keep_ties else [F.desc("goals"), F.asc_nulls_first("scorer")]
    ranked = top_per_group(totals, ["tournament", "year"], order, top, method="dense_rank")
    return ranked.select("scorer", "team", "goals", "rank", "year", "tournament", place)


def run_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_scorers`."""
    return top_scorers(read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results"))


TOP_SCORERS_SQL = """
WITH per_match AS (
    SELECT date, home_team, away_team, team, scorer, count(*) AS goals
    FROM goal_scorers
    WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
    GROUP BY date, home_team, away_team, team, scorer
),
editions AS (
    SELECT r.tournament, CAST(year(r.date) AS INTEGER) AS year, r.country, p.scorer, p.team,
           CAST(sum(p.goals) AS BIGINT) AS goals
    FROM per_match p
    JOIN match_results r
      ON r.date = p.date AND r.home_team = p.home_team AND r.away_team = p.away_team
    WHERE contains(lower(r.tournament), 'world cup')
      AND NOT contains(lower(r.tournament), 'qualification')
      AND year(r.date) >= 1990
    GROUP BY r.tournament, year(r.date), r.country, p.scorer, p.team
)
SELECT scorer, team, goals, rank, year, tournament, country
FROM (
    SELECT *, CAST(dense_rank() OVER (
        PARTITION BY tournament, year ORDER BY goals DESC, scorer ASC NULLS FIRST) AS INTEGER) AS rank
    FROM editions
)
WHERE rank <= 2
"""


def run_top_scorers_shared_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_scorers` with equal
    totals sharing a rank."""
    return top_scorers(
        read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results"), keep_ties=True
    )


def run_top_scorers_across_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_scorers` with goals
    summed over all hosts."""
    return top_scorers(
        read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results"), split_by_host=False
    )


TOP_SCORERS_SHARED_RANKS_SQL = TOP_SCORERS_SQL.replace(
    "ORDER BY goals DESC, scorer ASC NULLS FIRST", "ORDER BY goals DESC"
)

TOP_SCORERS_ACROSS_HOSTS_SQL = """
WITH per_match AS (
    SELECT date, home_team, away_team, team, scorer, count(*) AS goals
    FROM goal_scorers
    WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
    GROUP BY date, home_team, away_team, team, scorer
),
editions AS (
    SELECT r.tournament, CAST(year(r.date) AS INTEGER) AS year, p.scorer, p.team,
           CAST(sum(p.goals) AS BIGINT) AS goals,
           string_agg(DISTINCT r.country, ' / ' ORDER BY r.country) AS hosts
    FROM per_match p
    JOIN match_results r
      ON r.date = p.date AND r.home_team = p.home_team AND r.away_team = p.away_team
    WHERE contains(lower(r.tournament), 'world cup')
      AND NOT contains(lower(r.tournament), 'qualification')
      AND year(r.date) >= 1990
    GROUP BY r.tournament, year(r.date), p.scorer, p.team
)
SELECT scorer, team, goals, rank, year, tournament, hosts
FROM (
    SELECT *, CAST(dense_rank() OVER (
        PARTITION BY tournament, year ORDER BY goals DESC, scorer ASC NULLS FIRST) AS INTEGER) AS rank
    FROM editions
)
WHERE rank <= 2
"""


TOP_SCORERS_CSV_SCHEMA = (
    "scorer string, team string, goals bigint, rank int, year int, tournament string, country string"
)


def export_top_scorers_csv(
    spark: SparkSession,
    goals: DataFrame,
    results: DataFrame,
    path: str,
    replace: bool = False,
    **params,
) -> DataFrame:
    """Write :func:`top_scorers` to ``path`` as CSV with a header and return
    the rows read back from the files. With ``replace`` earlier output at
    ``path`` is replaced; otherwise an existing folder is an error.

    The result has at most ``top`` ranks per edition, so it is written as one
    file."""
    write_csv(top_scorers(goals, results, **params), path, single_file=True, replace=replace)
    return read_csv(spark, path, TOP_SCORERS_CSV_SCHEMA)


def run_export_top_scorers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export :func:`top_scorers` of the tables in ``folder`` to this job's CSV
    folder, replacing its earlier export."""
    path = job_folder(spark, "top_scorers_csv", folder)
    return export_top_scorers_csv(
        spark,
        read_table(spark, folder, "goal_scorers"),
        read_table(spark, folder, "match_results"),
        path,
        replace=True,
    )


# ------------------------------------------------ longest gaps between defeats

def longest_gaps_between_defeats(
    results: DataFrame,
    since: str = "1980-01-01",
    eligible: str = "world cup",
    n: int = 20,
) -> DataFrame:
    """The ``n`` longest spans in days between consecutive defeats of a team.

    Teams are eligible when they ever played a match whose lower-cased
    tournament equals ``eligible``, at any date. Defeats (own score below the
    opponent's; a NULL score is never a defeat) are kept from ``since`` on and
    ordered per team by (date, opponent). A team's first defeat has no
    predecessor and gives no row; repeated results give 0-day spans.

    The previous defeat is found over balanced ranges of (team, date,
    opponent), so a team that plays far more often than others is not one
    task; the n longest spans are then a per-partition top-n.
    """
    sides = team_sides(results)
    teams = sides.where(tournament_is(F.col("tournament"), eligible)).select("team")
    defeats = (
        sides.where((F.col("team_score") < F.col("opponent_score")) & (F.col("date") >= F.lit(since).cast("date")))
        .join(teams, "team", "left_semi")
        .select("team", "opponent", "date")
    )
    paired = previous_row(
        defeats, "team", ["date", "opponent"], ["date", "opponent"], segment="ranges"
    ).where(F.col("__has_prev"))
    gaps = paired.select(
        "team",
        F.col("opponent").alias("lost_to"),
        F.col("date").alias("loss_date"),
        F.col("prev_opponent").alias("prev_lost_to"),
        F.col("prev_date").alias("prev_loss_date"),
        F.datediff("date", "prev_date").alias("days"),
    )
    return gaps.orderBy(F.desc("days"), F.desc("loss_date"), "team", "lost_to").limit(n)


def run_longest_gaps_between_defeats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`longest_gaps_between_defeats`."""
    return longest_gaps_between_defeats(read_table(spark, folder, "match_results"))


LONGEST_GAPS_BETWEEN_DEFEATS_SQL = """
WITH sides AS (
    SELECT date, home_team AS team, away_team AS opponent, home_score AS ts, away_score AS os, tournament
    FROM match_results
    UNION ALL
    SELECT date, away_team, home_team, away_score, home_score, tournament
    FROM match_results
),
eligible AS (SELECT DISTINCT team FROM sides WHERE lower(tournament) = 'world cup'),
defeats AS (
    SELECT team, opponent, date FROM sides
    WHERE ts < os AND date >= DATE '1980-01-01' AND team IN (SELECT team FROM eligible)
),
gaps AS (
    SELECT team, opponent AS lost_to, date AS loss_date,
           lag(opponent) OVER w AS prev_lost_to, lag(date) OVER w AS prev_loss_date,
           row_number() OVER w AS rn
    FROM defeats
    WINDOW w AS (PARTITION BY team ORDER BY date, opponent)
)
SELECT team, lost_to, loss_date, prev_lost_to, prev_loss_date,
       CAST(date_diff('day', prev_loss_date, loss_date) AS INTEGER) AS days
FROM gaps
WHERE rn > 1
ORDER BY days DESC, loss_date DESC, team, lost_to
LIMIT 20
"""


# ------------------------------------------------------- goal difference

def goal_difference_by_opponent(results: DataFrame, team: str = "Varenia") -> DataFrame:
    """Total goal difference of ``team`` against each opponent, home and away.

    A NULL score counts as 0; repeated rows count again.
    """
    involved = results.where((F.col("home_team") == team) | (F.col("away_team") == team))
    sides = team_sides(involved).where(F.col("team") == team)
    diff = F.coalesce("team_score", F.lit(0)) - F.coalesce("opponent_score", F.lit(0))
    return sides.groupBy("opponent").agg(F.sum(diff).cast("bigint").alias("goal_diff"))


def run_goal_difference_by_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`goal_difference_by_opponent`."""
    return goal_difference_by_opponent(read_table(spark, folder, "match_results"))


GOAL_DIFFERENCE_BY_OPPONENT_SQL = """
SELECT opponent, CAST(sum(diff) AS BIGINT) AS goal_diff
FROM (
    SELECT away_team AS opponent, coalesce(home_score, 0) - coalesce(away_score, 0) AS diff
    FROM match_results WHERE home_team = 'Varenia'
    UNION ALL
    SELECT home_team, coalesce(away_score, 0) - coalesce(home_score, 0)
    FROM match_results WHERE away_team = 'Varenia'
)
GROUP BY opponent
"""


def best_worst_opponents(results: DataFrame, team: str = "Varenia") -> DataFrame:
    """Opponents tied at the best (``kind = 'best'``) and at the worst
    (``'worst'``) total goal difference of ``team``; no matches, no rows."""
    return extremes(goal_difference_by_opponent(results, team), "goal_diff").select(
        "kind", "opponent", "goal_diff"
    )


def run_best_worst_opponents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`best_worst_opponents`."""
    return best_worst_opponents(read_table(spark, folder, "match_results"))


BEST_WORST_OPPONENTS_SQL = """
WITH g AS (
    SELECT opponent, CAST(sum(diff) AS BIGINT) AS goal_diff
    FROM (
        SELECT away_team AS opponent, coalesce(home_score, 0) - coalesce(away_score, 0) AS diff
        FROM match_results WHERE home_team = 'Varenia'
        UNION ALL
        SELECT home_team, coalesce(away_score, 0) - coalesce(home_score, 0)
        FROM match_results WHERE away_team = 'Varenia'
    )
    GROUP BY opponent
),
b AS (SELECT max(goal_diff) AS hi, min(goal_diff) AS lo FROM g)
SELECT 'best' AS kind, opponent, goal_diff FROM g, b WHERE goal_diff = hi
UNION ALL
SELECT 'worst' AS kind, opponent, goal_diff FROM g, b WHERE goal_diff = lo
"""


# ------------------------------------------------------- team records

def team_match_record(results: DataFrame) -> DataFrame:
    """Per team: matches played, wins, draws, losses, goals for and against.

    ``played`` counts every appearance (NULL scores included); results need
    both scores; goal sums skip NULL scores and are 0 when there are none.
    """
    ts, os = F.col("team_score"), F.col("opponent_score")
    return (
        team_sides(results)
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(ts > os).alias("wins"),
            F.count_if(ts == os).alias("draws"),
            F.count_if(ts < os).alias("losses"),
            F.coalesce(F.sum(ts), F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce(F.sum(os), F.lit(0)).cast("bigint").alias("goals_against"),
        )
    )


def run_team_match_record(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`team_match_record`."""
    return team_match_record(read_table(spark, folder, "match_results"))


TEAM_MATCH_RECORD_SQL = """
WITH sides AS (
    SELECT home_team AS team, home_score AS ts, away_score AS os FROM match_results
    UNION ALL
    SELECT away_team, away_score, home_score FROM match_results
)
SELECT team, count(*) AS played,
       count(*) FILTER (WHERE ts > os) AS wins,
       count(*) FILTER (WHERE ts = os) AS draws,
       count(*) FILTER (WHERE ts < os) AS losses,
       CAST(coalesce(sum(ts), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(os), 0) AS BIGINT) AS goals_against
FROM sides
GROUP BY team
"""


def head_to_head_record(results: DataFrame) -> DataFrame:
    """Per ordered pair (team, opponent): matches, the team's wins, draws and
    losses, and its goal difference over matches with both scores."""
    ts, os = F.col("team_score"), F.col("opponent_score")
    return (
        team_sides(results)
        .groupBy("team", "opponent")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(ts > os).alias("wins"),
            F.count_if(ts == os).alias("draws"),
            F.count_if(ts < os).alias("losses"),
            F.coalesce(F.sum(ts - os), F.lit(0)).cast("bigint").alias("goal_diff"),
        )
    )


def run_head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`head_to_head_record`."""
    return head_to_head_record(read_table(spark, folder, "match_results"))


HEAD_TO_HEAD_RECORD_SQL = """
WITH sides AS (
    SELECT home_team AS team, away_team AS opponent, home_score AS ts, away_score AS os FROM match_results
    UNION ALL
    SELECT away_team, home_team, away_score, home_score FROM match_results
)
SELECT team, opponent, count(*) AS matches,
       count(*) FILTER (WHERE ts > os) AS wins,
       count(*) FILTER (WHERE ts = os) AS draws,
       count(*) FILTER (WHERE ts < os) AS losses,
       CAST(coalesce(sum(ts - os), 0) AS BIGINT) AS goal_diff
FROM sides
GROUP BY team, opponent
"""


def scorer_career_goals(goals: DataFrame) -> DataFrame:
    """Per (team, scorer): counted goals, matches with a counted goal, and
    matches with at least three counted goals."""
    return (
        goals_per_match(goals)
        .groupBy("team", "scorer")
        .agg(
            F.sum("goals").cast("bigint").alias("goals"),
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("goals") >= 3).alias("hat_tricks"),
        )
    )


def run_scorer_career_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`scorer_career_goals`."""
    return scorer_career_goals(read_table(spark, folder, "goal_scorers"))


SCORER_CAREER_GOALS_SQL = """
WITH per_match AS (
    SELECT date, home_team, away_team, team, scorer, count(*) AS goals
    FROM goal_scorers
    WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
    GROUP BY date, home_team, away_team, team, scorer
)
SELECT team, scorer, CAST(sum(goals) AS BIGINT) AS goals, count(*) AS matches,
       count(*) FILTER (WHERE goals >= 3) AS hat_tricks
FROM per_match
GROUP BY team, scorer
"""


# ------------------------------------------------------- validation

def orphan_goals(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Goal rows, as stored, whose (date, home_team, away_team) has no result."""
    return goals.join(results.select(*MATCH_KEYS), MATCH_KEYS, "left_anti").select(*goals.columns)


def quarantine_orphan_goals(
    spark: SparkSession, goals: DataFrame, results: DataFrame, path: str, replace: bool = False
) -> DataFrame:
    """Write the orphan goals to the quarantine table at ``path`` (Parquet) and
    return the quarantined rows. With ``replace`` an earlier quarantine there
    is replaced; otherwise an existing folder is an error. The goal table
    itself is left as it is."""
    orphan_goals(goals, results).write.mode(write_mode(replace)).parquet(path)
    return spark.read.schema(goals.schema).parquet(path)


def run_orphan_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the orphan goals of the tables in ``folder`` in this job's
    folder, replacing its earlier quarantine."""
    path = job_folder(spark, "orphan_goals", folder)
    return quarantine_orphan_goals(
        spark,
        read_table(spark, folder, "goal_scorers"),
        read_table(spark, folder, "match_results"),
        path,
        replace=True,
    )


ORPHAN_GOALS_SQL = """
SELECT g.date, g.home_team, g.away_team, g.team, g.scorer, g.minute, g.own_goal, g.penalty
FROM goal_scorers g
WHERE NOT EXISTS (
    SELECT 1 FROM match_results r
    WHERE r.date = g.date AND r.home_team = g.home_team AND r.away_team = g.away_team
)
"""


def match_dates(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Goal rows as stored, with ``known`` (a result has their date and teams) and
    ``match_date``: where none has, the date of the only result of these teams one day
    before or after. It is NULL if both days or neither have one.
    """
    shift = F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("shift")
    near = results.select("date", "home_team", "away_team", shift)
    other = F.when(F.col("shift") != 0, F.col("date"))
    near = near.select(F.date_add("date", F.col("shift")).alias("day"), "home_team", "away_team", "shift", other.alias("other"))
    near = near.groupBy(F.col("day").alias("date"), "home_team", "away_team").agg(
        F.bool_or(F.col("shift") == 0).alias("exact"), F.min("other").alias("first"), F.max("other").alias("last")
    )
    known = F.coalesce("exact", F.lit(False))
    only = F.when(~known & (F.col("first") == F.col("last")), F.col("first"))
    # near has three days for each result, many more bytes than Spark expects from the size of the file
    return goals.join(near.hint("merge"), MATCH_KEYS, "left").select(*goals.columns, known.alias("known"), only.alias("match_date"))


def reattach_lost_goals(goals: DataFrame, results: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write all goals to ``path`` (Parquet), dated as the match they belong to where it was
    found, and return those that join no result, as stored, with their ``match_date``.
    With ``replace`` an earlier table there is replaced; otherwise a folder is an error."""
    dated = match_dates(goals, results)
    right = dated.withColumn("date", F.coalesce("match_date", "date")).select(*goals.columns)
    right.write.mode(write_mode(replace)).parquet(path)
    return dated.where(~F.col("known")).drop("known")


def run_reattach_lost_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`reattach_lost_goals` on the tables in ``folder``, replacing this job's
    earlier table of goals."""
    goals, results = (read_table(spark, folder, name) for name in ("goal_scorers", "match_results"))
    return reattach_lost_goals(goals, results, job_folder(spark, "reattach_lost_goals", folder), replace=True)


REATTACH_LOST_GOALS_SQL = """
WITH keys AS (SELECT DISTINCT date, home_team, away_team FROM match_results),
lost AS (SELECT * FROM goal_scorers g WHERE NOT EXISTS (
    SELECT 1 FROM keys k WHERE k.date = g.date AND k.home_team = g.home_team AND k.away_team = g.away_team))
SELECT l.*, (SELECT CASE WHEN count(*) = 1 THEN min(k.date) END FROM keys k
             WHERE k.home_team = l.home_team AND k.away_team = l.away_team
               AND (k.date = l.date - 1 OR k.date = l.date + 1)) AS match_date
FROM lost l
"""


def conflicting_results(results: DataFrame) -> DataFrame:
    """Validation: match keys (date, home_team, away_team) that occur with more
    than one score, with the number of rows (``copies``) and of distinct
    (home_score, away_score) pairs (``versions``; a NULL score is a value).

    Exact repeats of a result are one version; a repeated key with another
    score is usually a correction that downstream totals would count twice.
    """
    return (
        results.groupBy(*MATCH_KEYS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("home_score", "away_score")).alias("versions"),
        )
        .where(F.col("versions") > 1)
    )


def run_conflicting_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`conflicting_results`."""
    return conflicting_results(read_table(spark, folder, "match_results"))


CONFLICTING_RESULTS_SQL = """
SELECT date, home_team, away_team, count(*) AS copies,
       count(DISTINCT {'h': home_score, 'a': away_score}) AS versions
FROM match_results
GROUP BY date, home_team, away_team
HAVING count(DISTINCT {'h': home_score, 'a': away_score}) > 1
"""


def longest_unbeaten_runs(results: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` longest runs, in matches, between consecutive defeats of a team.

    Every match of a team counts (NULL scores included; a NULL score is never
    a defeat). A team's matches are numbered in the order (date, opponent,
    own score, opponent's score, NULL scores first); a run is the number of
    matches strictly between two consecutive defeats. Runs before the first
    and after the last defeat are not counted. Ties go to the later loss,
    then team and opponent.

    Both the numbering (a running count) and the previous defeat run over the same
    balanced ranges of each team's matches, so a team that plays far more often
    than others is not one task.
    """
    order = [
        F.col("date"),
        F.col("opponent"),
        F.asc_nulls_first("team_score"),
        F.asc_nulls_first("opponent_score"),
    ]
    sides = team_sides(results).select(
        "team", "opponent", "date", "team_score", "opponent_score", F.lit(1).alias("__one")
    )
    ranged, segment = range_segments(sides, "team", order), F.col("__seg")
    numbered = running_sum(ranged, "team", order, "__one", "__position", segment=segment)
    defeats = numbered.where(F.col("team_score") < F.col("opponent_score")).select(
        "team", "opponent", "date", "__position", "__seg"
    )
    paired = previous_row(
        defeats, "team", ["__position"], ["__position", "opponent", "date"], segment=segment
    ).where(F.col("__has_prev"))
    runs = paired.select(
        "team",
        F.col("opponent").alias("lost_to"),
        F.col("date").alias("loss_date"),
        F.col("prev_opponent").alias("prev_lost_to"),
        F.col("prev_date").alias("prev_loss_date"),
        (F.col("__position") - F.col("prev___position") - 1).cast("bigint").alias("unbeaten_matches"),
    )
    return runs.orderBy(F.desc("unbeaten_matches"), F.desc("loss_date"), "team", "lost_to").limit(n)


def run_longest_unbeaten_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`longest_unbeaten_runs`."""
    return longest_unbeaten_runs(read_table(spark, folder, "match_results"))


LONGEST_UNBEATEN_RUNS_SQL = """
WITH sides AS (
    SELECT date, home_team AS team, away_team AS opponent, home_score AS ts, away_score AS os
    FROM match_results
    UNION ALL
    SELECT date, away_team, home_team, away_score, home_score
    FROM match_results
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY team ORDER BY date, opponent, ts ASC NULLS FIRST, os ASC NULLS FIRST) AS position
    FROM sides
),
defeats AS (
    SELECT team, opponent, date, position,
           lag(position) OVER w AS prev_position, lag(opponent) OVER w AS prev_opponent,
           lag(date) OVER w AS prev_date
    FROM numbered
    WHERE ts < os
    WINDOW w AS (PARTITION BY team ORDER BY position)
)
SELECT team, opponent AS lost_to, date AS loss_date, prev_opponent AS prev_lost_to,
       prev_date AS prev_loss_date, CAST(position - prev_position - 1 AS BIGINT) AS unbeaten_matches
FROM defeats
WHERE prev_position IS NOT NULL
ORDER BY unbeaten_matches DESC, loss_date DESC, team, lost_to
LIMIT 20
"""


# ------------------------------------------------------- goals by period and penalty

def _period(minute: Column) -> Column:
    """The quarter of an hour of play that a minute belongs to."""
    period = F.when(minute.isNull(), "unknown").when(minute > 90, "90+")
    for end in range(15, 90, 15):
        period = period.when(minute <= end, f"{end - 14}-{end}")
    return period.otherwise("76-90")


def goals_by_match_period(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Counted goals per tournament (as stored) and 15-minute period of play, with
    ``90+`` for later minutes and ``unknown`` for NULL.

    Goals are counted per match before the join. A repeated result counts its
    goals again, and goals without a result vanish.
    """
    per_match = (
        goals.where(counted_goal(F.col("own_goal")))
        .groupBy(*MATCH_KEYS, _period(F.col("minute")).alias("period"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_match.join(results.select(*MATCH_KEYS, "tournament"), MATCH_KEYS)
    return joined.groupBy("tournament", "period").agg(F.sum("n").alias("goals"))


def run_goals_by_match_period(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`goals_by_match_period`."""
    return goals_by_match_period(
        read_table(spark, folder, "goal_scorers"), read_table(spark, folder, "match_results")
    )


GOALS_BY_MATCH_PERIOD_SQL = """
SELECT r.tournament,
       CASE WHEN g.minute IS NULL THEN 'unknown' WHEN g.minute > 90 THEN '90+'
            WHEN g.minute <= 15 THEN '1-15' WHEN g.minute <= 30 THEN '16-30' WHEN g.minute <= 45 THEN '31-45'
            WHEN g.minute <= 60 THEN '46-60' WHEN g.minute <= 75 THEN '61-75' ELSE '76-90' END AS period,
       count(*) AS goals
FROM goal_scorers g
JOIN match_results r ON r.date = g.date AND r.home_team = g.home_team AND r.away_team = g.away_team
WHERE g.own_goal IS NULL OR lower(g.own_goal) IN ('false', '0')
GROUP BY ALL
"""


def penalty_share_by_scorer(goals: DataFrame) -> DataFrame:
    """Per (team, scorer): counted goals, those from the penalty spot (a NULL flag is
    none) and their percentage."""
    counted = goals.where(counted_goal(F.col("own_goal"))).groupBy("team", "scorer").agg(
        F.count(F.lit(1)).alias("goals"), F.count_if("penalty").alias("penalties")
    )
    return counted.withColumn("penalty_pct", F.col("penalties") / F.col("goals") * 100)


def run_penalty_share_by_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`penalty_share_by_scorer`."""
    return penalty_share_by_scorer(read_table(spark, folder, "goal_scorers"))


PENALTY_SHARE_BY_SCORER_SQL = """
SELECT team, scorer, count(*) AS goals, count(*) FILTER (penalty) AS penalties,
       (count(*) FILTER (penalty) / count(*)) * 100 AS penalty_pct
FROM goal_scorers
WHERE own_goal IS NULL OR lower(own_goal) IN ('false', '0')
GROUP BY team, scorer
"""


# ------------------------------------------------------- comebacks

def comeback_wins(goals: DataFrame) -> DataFrame:
    """Matches whose winner, by the listed goals, was behind after some minute, with the
    final count and the largest ``deficit``.

    A match is a (date, home_team, away_team). Every row is a goal for ``team``;
    rows of a team that is neither side are ignored, and so are matches with a
    goal of unknown minute. Goals of one minute count together, so the running
    score is a window over the few minutes of a match with a goal.
    """
    home, away = F.col("team") == F.col("home_team"), F.col("team") == F.col("away_team")
    minutes = goals.where(home | away).groupBy(*MATCH_KEYS, "minute").agg(
        F.count_if(home).alias("home"), F.count_if(away).alias("away")
    )
    so_far = Window.partitionBy(*MATCH_KEYS).orderBy("minute")
    lead = minutes.withColumn("lead", F.sum(F.col("home") - F.col("away")).over(so_far))
    matches = lead.groupBy(*MATCH_KEYS).agg(
        F.sum("home").alias("home_goals"), F.sum("away").alias("away_goals"),
        F.max("lead").alias("most"), F.min("lead").alias("least"), F.count_if(F.col("minute").isNull()).alias("unknown"),
    )
    home_won = F.col("home_goals") > F.col("away_goals")
    won = matches.where((F.col("unknown") == 0) & (F.col("home_goals") != F.col("away_goals"))).select(
        *MATCH_KEYS, "home_goals", "away_goals",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(home_won, -F.col("least")).otherwise(F.col("most")).alias("deficit"),
    )
    return won.where(F.col("deficit") > 0)


def run_comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`comeback_wins`."""
    return comeback_wins(read_table(spark, folder, "goal_scorers"))


COMEBACK_WINS_SQL = """
WITH minutes AS (
    SELECT date, home_team, away_team, minute, count(*) FILTER (team = home_team) AS h,
           count(*) FILTER (team = away_team) AS a
    FROM goal_scorers WHERE team = home_team OR team = away_team
    GROUP BY ALL
),
course AS (
    SELECT *, sum(h - a) OVER (PARTITION BY date, home_team, away_team ORDER BY minute) AS lead FROM minutes
),
matches AS (
    SELECT date, home_team, away_team, CAST(sum(h) AS BIGINT) AS home_goals, CAST(sum(a) AS BIGINT) AS away_goals,
           max(lead) AS most, min(lead) AS least
    FROM course GROUP BY date, home_team, away_team HAVING count(*) = count(minute)
)
SELECT date, home_team, away_team, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN home_team ELSE away_team END AS winner,
       CAST(CASE WHEN home_goals > away_goals THEN -least ELSE most END AS BIGINT) AS deficit
FROM matches
WHERE (home_goals > away_goals AND least < 0) OR (away_goals > home_goals AND most > 0)
"""


# ------------------------------------------------------- goals against scores

def check_goals_against_scores(goals: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose listed goals don't add up to their score, once per distinct version.

    The goals of a side are the rows of the match with that ``team``, own goals
    included, since ``team`` is the side credited. A match without goals has 0.
    Results with an unknown score are not checked.
    """
    listed = goals.groupBy(*MATCH_KEYS).agg(
        F.count_if(F.col("team") == F.col("home_team")).alias("home_goals"),
        F.count_if(F.col("team") == F.col("away_team")).alias("away_goals"),
    )
    scored = results.select(*MATCH_KEYS, "home_score", "away_score").dropna(subset=["home_score", "away_score"]).distinct()
    both = scored.join(listed, MATCH_KEYS, "left").fillna(0, ["home_goals", "away_goals"])
    return both.where((F.col("home_goals") != F.col("home_score")) | (F.col("away_goals") != F.col("away_score")))


CHECK_GOALS_AGAINST_SCORES_SQL = """
SELECT r.*, count(*) FILTER (g.team = r.home_team) AS home_goals, count(*) FILTER (g.team = r.away_team) AS away_goals
FROM (SELECT DISTINCT date, home_team, away_team, home_score, away_score FROM match_results
      WHERE home_score IS NOT NULL AND away_score IS NOT NULL) r
LEFT JOIN goal_scorers g ON g.date = r.date AND g.home_team = r.home_team AND g.away_team = r.away_team
GROUP BY ALL
HAVING home_goals <> home_score OR away_goals <> away_score
"""


# -------------------------------------------------------------- team strength

def team_strength(results: DataFrame) -> DataFrame:
    """Every team with its strength, wins and defeats.

    A team gives its strength to the teams that beat it, by how often each did, so a win
    counts for more against a strong team that seldom loses. 15% of all strength, and that
    of undefeated teams, is dealt out evenly. A match with an unknown or a level score
    counts for nothing, but its teams are rated; repeated results count again.
    """
    work_root(results.sparkSession)
    home_won = F.col("home_score") > F.col("away_score")
    decided = results.where(F.col("home_score") != F.col("away_score")).select(
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("source"),
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("target"),
    )
    defeats = decided.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    teams = results.select(F.explode(F.array("home_team", "away_team")).alias("node")).distinct()
    rated = link_strength(teams, defeats)
    wins = defeats.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("wins"))
    lost = defeats.groupBy(F.col("source").alias("node")).agg(F.sum("weight").alias("defeats"))
    return (
        rated.join(wins.hint("merge"), "node", "left").join(lost.hint("merge"), "node", "left").fillna(0, ["wins", "defeats"])
        .select(F.col("node").alias("team"), "strength", "wins", "defeats")
    )


def run_team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`team_strength`."""
    return team_strength(read_table(spark, folder, "match_results"))


# -------------------------------------------------------------- title holders

_MATCH_ORDER = [*MATCH_KEYS, "home_score", "away_score"]


def _in_order(matches: pd.DataFrame) -> Iterator[tuple]:
    """Date, teams, winner and loser of each match; both are None after a draw."""
    for date, home, away, ours, theirs in matches.sort_values(_MATCH_ORDER)[_MATCH_ORDER].itertuples(index=False):
        yield date, (home, away), *((None, None) if ours == theirs else (home, away) if ours > theirs else (away, home))


def _passes(matches: pd.DataFrame) -> pd.DataFrame:
    """Who has the title after a range of matches, by who had it before (None: nobody yet).
    Teams that keep it are left out."""
    after = {None: None}
    for *_, winner, loser in reversed(list(_in_order(matches))):
        if winner is not None:
            after[loser] = after[None] = after.get(winner, winner)
    return pd.DataFrame({"range": matches["__seg"].iloc[0], "before": list(after), "after": list(after.values())}, dtype=object)


def _holders(passes: pd.DataFrame) -> pd.DataFrame:
    """Who has the title before each range."""
    holder, rows = None, []
    for number, changes in passes.groupby("range"):
        rows.append((number, holder))
        changes = {None if pd.isna(b) else b: a for b, a in zip(changes["before"], changes["after"])}
        holder = changes.get(holder, holder)
    return pd.DataFrame(rows, columns=["__seg", "entering"], dtype=object)


def _reigns(matches: pd.DataFrame) -> pd.DataFrame:
    """The reigns, or parts of them, in a range of matches; number 0 began before it."""
    entering = matches["entering"].iloc[0]
    holder = None if pd.isna(entering) else entering
    rows = [[0, holder, None, None, None, 0]]
    for date, teams, winner, loser in _in_order(matches):
        if winner is not None and holder in (None, loser):
            rows[-1][4] = date if holder else None
            rows.append([len(rows), winner, holder, date, None, 0])
            holder = winner
        elif holder in teams:
            rows[-1][5] += 1
    reigns = pd.DataFrame(rows, columns=["number", "holder", "taken_from", "won_on", "lost_on", "defences"], dtype=object)
    return reigns.assign(range=matches["__seg"].iloc[0])


def title_holders(results: DataFrame, ranges: int | None = None) -> DataFrame:
    """The reigns of an unofficial title that passes to whoever beats its holder.

    The winner of the first match that is not a draw is the first holder. Matches follow
    each other by date, teams and score. Repeated rows are one match, a corrected score is
    another; unknown scores and teams that play themselves are left out.

    Matches are cut into ``ranges`` of about equal size (by default as many as shuffle
    partitions). Each range is read twice: first to find where the title ends up for every
    team that could bring it in, then, once the real holder is known, for its reigns. One
    task links the ranges, with at most one row per range and team.
    """
    matches = results.select(*_MATCH_ORDER).dropna().where(F.col("home_team") != F.col("away_team")).distinct()
    cut = range_segments(matches.withColumn("__all", F.lit(0)), "__all", _MATCH_ORDER, ranges).drop("__all")
    passes = cut.groupBy("__seg").applyInPandas(_passes, "range int, before string, after string")
    holders = passes.groupBy().applyInPandas(_holders, "__seg int, entering string")
    parts = cut.join(holders, "__seg", "left").groupBy("__seg").applyInPandas(
        _reigns, "number long, holder string, taken_from string, won_on date, lost_on date, defences long, range int"
    ).where("holder is not null").checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    begun = parts.groupBy("range").agg(F.max("number").alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begun"))
    return parts.join(begun, "range").groupBy((F.col("begun") + F.col("number")).alias("reign")).agg(
        F.any_value("holder").alias("holder"), *(F.max(c).alias(c) for c in ("taken_from", "won_on", "lost_on")),
        F.sum("defences").alias("defences"),
    )


def run_title_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`title_holders`."""
    return title_holders(read_table(spark, folder, "match_results"))


TITLE_HOLDERS_SQL = """
WITH RECURSIVE played AS (
    SELECT row_number() OVER (ORDER BY date, home_team, away_team, home_score, away_score) AS k, *
    FROM (SELECT DISTINCT date, home_team, away_team, home_score, away_score FROM match_results
          WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team)
),
decided AS (
    SELECT k, date, CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
           CASE WHEN home_score > away_score THEN away_team ELSE home_team END AS loser
    FROM played WHERE home_score <> away_score
),
steps AS (
    SELECT d.k, d.date, d.winner, d.loser, n.k AS next_k, n.date AS next_date
    FROM decided d ASOF LEFT JOIN decided n ON d.winner = n.loser AND d.k < n.k
),
reigns AS (
    SELECT 1 AS reign, CAST(NULL AS VARCHAR) AS taken_from, steps.* FROM steps WHERE k = (SELECT min(k) FROM decided)
    UNION ALL
    SELECT r.reign + 1, s.loser, s.* FROM reigns r JOIN steps s ON s.k = r.next_k
)
SELECT CAST(reign AS BIGINT) AS reign, winner AS holder, taken_from, date AS won_on, next_date AS lost_on,
       (SELECT count(*) FROM played p WHERE (p.home_team = r.winner OR p.away_team = r.winner)
           AND p.k > r.k AND p.k < coalesce(r.next_k, 9000000000)) AS defences
FROM reigns r
"""
