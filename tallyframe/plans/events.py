"""Analyses of user events in order of time: visits, clicks before purchases, purchase paths.

Table ``events``: one row per event of a user. A user may have a large share of all
events, so no task takes all of one user's: rows are first reduced within short
spans of time, or ordered in balanced ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import running_sum
from ..sources.tables import read_table

# ------------------------------------------------------------------ visits

def user_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events of each user grouped into visits, which a pause of more than ``gap_minutes`` ends.

    Repeated rows count once; events without a user or a time are left out. ``spent`` sums
    the values of purchases.

    Events in one span as long as the gap always belong together. They are counted per
    span by a partial aggregation, and the order of a user's events is only needed among
    spans: 48 a day at half an hour, however many events there were.
    """
    gap = f"{gap_minutes} minutes"
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
    bought = F.col("event_type").eqNullSafe("purchase")
    spans = known.groupBy("user_id", F.window("ts", gap).alias("span")).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("value"))), F.lit(0.0)).alias("spent"),
    )
    order = Window.partitionBy("user_id").orderBy("started")
    begins = F.coalesce(F.col("started") > F.lag("ended").over(order) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    visits = spans.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        *(F.sum(c).alias(c) for c in ("events", "purchases", "spent")),
    ).drop("visit")


def run_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`user_visits`."""
    return user_visits(read_table(spark, folder, "events"))


USER_VISITS_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM known
    WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS spent
FROM numbered GROUP BY user_id, visit
"""


# ------------------------------------------------------ last click before a purchase

def last_click_before_purchase(events: DataFrame) -> DataFrame:
    """Every purchase with the id and time of the user's last click before it.

    A click at the very same time is not before it; of clicks at one time the largest
    ``event_id`` counts. Both columns are NULL without such a click, or if the purchase has
    no user or no time. Repeated purchases are kept.

    Clicks are looked up within each hour of a user, and the last click of earlier hours
    comes from a table with one row per user and hour, so a user's events are spread over
    many tasks.
    """
    purchase, click = (F.col("event_type").eqNullSafe(kind) for kind in ("purchase", "click"))
    placed = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    columns = ["event_id", "user_id", "ts", "value"]
    rows = events.where((purchase | click) & placed).select(
        *columns, click.alias("is_click"), F.window("ts", "1 hour")["start"].alias("hour"),
        F.when(click, F.struct("ts", "event_id")).alias("click"),
    )
    # at equal times purchases come first, so that a click is never taken as before them
    before = Window.partitionBy("user_id", "hour").orderBy("ts", "is_click").rowsBetween(Window.unboundedPreceding, -1)
    same_hour = rows.withColumn("last", F.max("click").over(before)).where(~F.col("is_click"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("click").alias("newest"))
    hours = hours.select("user_id", "hour", F.max("newest").over(earlier).alias("carried"))
    last = F.coalesce("last", "carried")
    found = same_hour.join(hours, ["user_id", "hour"]).select(
        *columns, last["event_id"].alias("click_id"), last["ts"].alias("clicked_at")
    )
    nothing = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("click_id", "clicked_at")]
    return found.unionByName(events.where(purchase & ~placed).select(*columns, *nothing))


def run_last_click_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`last_click_before_purchase`."""
    return last_click_before_purchase(read_table(spark, folder, "events"))


LAST_CLICK_BEFORE_PURCHASE_SQL = """
WITH clicks AS (
    SELECT user_id, ts, max(event_id) AS event_id FROM events
    WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT p.event_id, p.user_id, p.ts, p.value, c.event_id AS click_id, c.ts AS clicked_at
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts > c.ts
"""


# ------------------------------------------------------------------ purchase paths

#: What each kind of event does to a path: (state before, kind) to the state after.
_STEPS = {("none", "view"): "viewed", ("viewed", "click"): "clicked", ("clicked", "purchase"): "none"}


def purchase_paths(events: DataFrame) -> DataFrame:
    """Each time that a user viewed, clicked and bought in this order without an error in between.

    Other events in between are passed over, further views and clicks included. After a
    purchase that ends a path the next view begins another. Events are taken by time,
    ``event_id`` and type; those without a user or a time are left out.

    An error ends every path, so the events between two errors are a group of their own.
    Errors are counted in balanced ranges of the order, and each group goes through a
    small state machine as an ordered array. Only a user without errors is one group.
    """
    kinds = ["view", "click", "purchase", "error"]
    rows = events.where(F.col("event_type").isin(kinds) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select("user_id", "ts", "event_id", "event_type").distinct()
    rows = rows.withColumn("error", (F.col("event_type") == "error").cast("long"))
    counted = running_sum(rows, "user_id", ["ts", "event_id", "event_type"], "error", "errors", segment="ranges")
    steps = F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type")))
    groups = counted.where("error = 0").groupBy("user_id", "errors").agg(steps.alias("steps"))

    event = "struct<ts:timestamp_ntz,event_id:bigint,event_type:string>"
    start = F.struct(
        F.lit("none").alias("state"), F.lit(None).cast(event).alias("view"), F.lit(None).cast(event).alias("click"),
        F.array().cast(f"array<struct<view:{event},click:{event},purchase:{event}>>").alias("paths"),
    )

    def step(path, event):
        does = {after: (path["state"] == before) & (event["event_type"] == kind) for (before, kind), after in _STEPS.items()}
        state = path["state"]
        for after, applies in does.items():
            state = F.when(applies, F.lit(after)).otherwise(state)
        ended = F.array(F.struct(path["view"].alias("view"), path["click"].alias("click"), event.alias("purchase")))
        return F.struct(
            state.alias("state"),
            F.when(does["viewed"], event).otherwise(path["view"]).alias("view"),
            F.when(does["clicked"], event).otherwise(path["click"]).alias("click"),
            F.when(does["none"], F.concat(path["paths"], ended)).otherwise(path["paths"]).alias("paths"),
        )

    paths = groups.select("user_id", F.inline(F.aggregate("steps", start, step, lambda path: path["paths"])))
    return paths.select(
        "user_id",
        *(F.col(kind)["event_id"].alias(f"{kind}_id") for kind in ("view", "click", "purchase")),
        F.col("view")["ts"].alias("viewed_at"),
        F.col("purchase")["ts"].alias("bought_at"),
    )


def run_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`purchase_paths`."""
    return purchase_paths(read_table(spark, folder, "events"))
