"""Event analyses against SQL and plain loops, with events at equal times and at the edges of gaps."""

from datetime import datetime, timedelta

import pytest

from tallyframe.plans import events as e
from tallyframe.sources.tables import TABLE_SCHEMAS
from tallyframe.streaming import jobs

from .conftest import data_dir
from .oracle import assert_same, duckdb_rows

CASES = [(e.run_user_visits, e.USER_VISITS_SQL), (e.run_last_click_before_purchase, e.LAST_CLICK_BEFORE_PURCHASE_SQL)]
NOON = datetime(2024, 3, 10, 12)


def _events(spark, rows):
    """Made-up events from (id, minutes after noon, user, type)."""
    at = lambda minutes: None if minutes is None else NOON + timedelta(minutes=minutes)
    return spark.createDataFrame([(i, at(m), user, kind, 1.5, None) for i, m, user, kind in rows], TABLE_SCHEMAS["events"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_events_agree_with_sql(spark, run, sql, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(run(spark, folder), sql, folder)


def test_a_visit_ends_after_more_than_the_gap(spark):
    rows = [(1, 0, 7, "view"), (2, 30, 7, "purchase"), (2, 30, 7, "purchase"), (3, 60.01, 7, None), (4, 70, 7, "click"), (5, 5, None, "view"), (6, None, 7, "view")]
    found = sorted((r.started, r.events, r.purchases, r.spent) for r in e.user_visits(_events(spark, rows)).collect())
    assert found == [(NOON, 2, 1, 1.5), (NOON + timedelta(minutes=60.01), 2, 0, 0)]


def test_last_click_is_strictly_before_and_may_be_hours_old(spark):
    rows = [(1, 0, 7, "click"), (2, 0, 7, "click"), (3, 0, 7, "purchase"), (4, 600, 7, "purchase"), (4, 600, 7, "purchase"), (5, 600, 7, "click"),
            (6, 601, 7, "purchase"), (7, 700, 8, "purchase"), (8, None, 7, "purchase"), (9, 700, None, "purchase")]
    found = sorted((r.event_id, r.click_id or 0) for r in e.last_click_before_purchase(_events(spark, rows)).collect())
    assert found == [(3, 0), (4, 2), (4, 2), (6, 5), (7, 0), (8, 0), (9, 0)]


def _paths(rows):
    found, user = [], None
    for who, at, event, kind in rows:
        if who != user:
            user, view, click = who, None, None
        if kind == "error":
            view = click = None
        elif kind == "view" and not view:
            view = (event, at)
        elif kind == "click" and view and not click:
            click = event
        elif kind == "purchase" and click:
            found.append((user, view[0], click, event, view[1], at))
            view = click = None
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purchase_paths_match_a_loop(spark, scale):
    folder = f"{data_dir()}/{scale}"
    _, rows = duckdb_rows(
        """SELECT DISTINCT user_id, ts, event_id, event_type FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL ORDER BY ALL""",
        folder,
    )
    assert sorted(tuple(r) for r in e.run_purchase_paths(spark, folder).collect()) == _paths(rows)


def test_paths_never_overlap(spark):
    kinds = ["click", "view", "view", "purchase", "click", "click", "view", "purchase", "purchase", "click", "view", "click", "error", "purchase"]
    found = e.purchase_paths(_events(spark, [(i, i, 1, kind) for i, kind in enumerate(kinds)])).collect()
    assert [(r.view_id, r.click_id, r.purchase_id) for r in found] == [(1, 4, 7)]


def test_hourly_stream_resumes_and_drops_only_what_is_too_late(spark, scratch):
    folder, table, state = f"{scratch}/in", f"{scratch}/table", f"{scratch}/state"
    deliveries = [
        [(1, 0, 1, "view"), (2, 10, 1, "view"), (3, None, 1, "view")],
        [(4, 60 * 47, 1, "view"), (5, 20, 1, None)],
        [(6, 30, 1, "view"), (7, 60 * 80, 1, "view")],  # a day and 23 hours late: still counted
        [(8, 60 * 81, 1, "view")],
        [(9, 40, 1, "view"), (10, 60 * 40, 1, "view")],  # the first is more than two days late
    ]
    for rows in deliveries:  # each run is a restart after a stop
        _events(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/events.parquet")
        jobs.hourly_events_stream(jobs.stream_table(spark, folder, "events"), table, state).awaitTermination()
    found = {((r.hour - NOON) // timedelta(hours=1), r.event_type): r.n for r in jobs.read_hourly_events(spark, table).collect()}
    assert found == {(0, "view"): 3, (0, None): 1, (47, "view"): 1, (80, "view"): 1, (81, "view"): 1, (40, "view"): 1}
