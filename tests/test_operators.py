"""Shared operators against brute-force Python on small built tables."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import (
    attach_group_aggregates,
    range_segments,
    running_sum,
    both_sides,
    extremes,
    full_outer_join,
    global_rank,
    keep_group_max,
    previous_row,
)


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([-5, 0, 0, 0, 3, 3, 10]) + rng.randint(-2, 2) for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v long")
    for descending in (True, False):
        for ranges in (1, 3, 16):
            got = {r.id: r.rank for r in global_rank(df, "v", descending=descending, ranges=ranges).collect()}
            for i, v in rows:
                better = sum(1 for _, w in rows if (w > v if descending else w < v))
                assert got[i] == better + 1


def test_global_rank_keeps_every_row_with_one_hot_value(spark):
    rows = [(i, 7 if i % 3 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v long")
    out = global_rank(df, "v", ranges=8).collect()
    assert len(out) == 200
    assert {r.rank for r in out if r.v == 7} == {1 + sum(1 for _, w in rows if w > 7)}


def test_previous_row_with_segments_equals_plain_lag(spark):
    rng = random.Random(3)
    rows = []
    for key in ["x", "y", None]:
        for day in rng.sample(range(2000), 60):
            rows.append((key, day, day // 365, f"o{day % 7}"))
    df = spark.createDataFrame(rows, "k string, d int, yr int, o string")
    w = Window.partitionBy("k").orderBy("d", "o")
    want = sorted(
        df.select("k", "d", "o", F.lag("d").over(w).alias("prev_d"), F.lag("o").over(w).alias("prev_o")).collect(),
        key=lambda r: (str(r.k), r.d),
    )
    got = previous_row(df, "k", ["d", "o"], ["d", "o"], segment=F.col("yr"))
    got = sorted(got.select("k", "d", "o", "prev_d", "prev_o").collect(), key=lambda r: (str(r.k), r.d))
    assert got == want


def test_full_outer_join_equals_native(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "bb"), (None, "n")], "lk int, lv string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (3, "yy"), (None, "m")], "rk int, rv string")
    on = left["lk"] == right["rk"]
    got = sorted(map(tuple, full_outer_join(left, right, on).collect()), key=str)
    want = sorted(map(tuple, left.join(right, on, "full").collect()), key=str)
    assert got == want


def test_group_max_and_aggregates_treat_null_as_a_group(spark):
    df = spark.createDataFrame(
        [(None, "p", 3), (None, "q", 3), (None, "r", 1), ("g", "s", 2), ("g", "t", 5)],
        "g string, item string, n long",
    )
    top = sorted(((r.g, r.item) for r in keep_group_max(df, ["g"], "n").collect()), key=str)
    assert top == sorted([("g", "t"), (None, "p"), (None, "q")], key=str)
    sizes = {(r.g, r.item): r.size for r in attach_group_aggregates(df, ["g"], {"size": F.count(F.lit(1))}).collect()}
    assert sizes[(None, "p")] == 3 and sizes[("g", "t")] == 2
    plain = keep_group_max(df, ["g"], "n", null_safe=False).collect()
    assert [(r.g, r.item) for r in plain] == [("g", "t")]


def test_extremes_label_ties_and_empty_input(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("c", -1)], "who string, v long")
    got = sorted((r.kind, r.who) for r in extremes(df, "v").collect())
    assert got == [("best", "a"), ("best", "b"), ("worst", "c")]
    one = extremes(df.where("who = 'c'"), "v").collect()
    assert sorted(r.kind for r in one) == ["best", "worst"]
    assert extremes(df.where("false"), "v").count() == 0


def test_both_sides_gives_two_rows_per_input_row(spark):
    df = spark.createDataFrame([("A", "B", 1, 2)], "h string, a string, hs int, as_ int")
    got = both_sides(df, {"t": "h", "o": "a", "s": "hs"}, {"t": "a", "o": "h", "s": "as_"}).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 1), ("B", "A", 2)]


def test_range_segments_spread_a_hot_key_and_keep_lag_and_sums(spark):
    rng = random.Random(11)
    rows = [("hot", i, rng.randint(0, 5)) for i in range(400)]
    rows += [(k, i, rng.randint(0, 5)) for k in ("a", "b", None) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t int, v long")
    w = Window.partitionBy("k").orderBy(F.desc("t"))
    want = sorted(
        df.select(
            "k", "t", F.lag("t").over(w).alias("prev_t"),
            F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("s"),
        ).collect(),
        key=lambda r: (str(r.k), r.t),
    )
    for segment in ("ranges", "fixed"):
        if segment == "fixed":
            # eight ranges, so the hot key surely spans several of them
            seg = range_segments(df, "k", [F.desc("t")], parts=8)
            assert seg.where("k = 'hot'").select("__seg").distinct().count() > 1
            source, how = seg, F.col("__seg")
        else:
            source, how = df, "ranges"
        lagged = previous_row(source, "k", [F.desc("t")], ["t"], segment=how)
        summed = running_sum(lagged, "k", [F.desc("t")], "v", "s", segment=how)
        got = sorted(summed.select("k", "t", "prev_t", "s").collect(), key=lambda r: (str(r.k), r.t))
        assert got == want
