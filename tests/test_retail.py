import pytest

from tallyframe.plans import retail as r

from .conftest import data_dir
from .oracle import assert_same, duckdb_rows

CASES = [
    (r.run_singles_average_spend, r.SINGLES_AVERAGE_SPEND_SQL),
    (r.run_buyer_spend_ranking, r.BUYER_SPEND_RANKING_SQL),
    (r.run_top_segment_per_product, r.TOP_SEGMENT_PER_PRODUCT_SQL),
    (r.run_top_segment_per_product_join, r.TOP_SEGMENT_PER_PRODUCT_JOIN_SQL),
    (r.run_spend_by_segment, r.SPEND_BY_SEGMENT_SQL),
    (r.run_category_share_by_city, r.CATEGORY_SHARE_BY_CITY_SQL),
    (r.run_product_counts_by_occupation, r.PRODUCT_COUNTS_BY_OCCUPATION_SQL),
    (r.run_top_product_by_occupation, r.TOP_PRODUCT_BY_OCCUPATION_SQL),
    (r.run_top_product_labelled, r.TOP_PRODUCT_LABELLED_SQL),
    (r.run_top_category_by_occupation, r.TOP_CATEGORY_BY_OCCUPATION_SQL),
    (r.run_occupation_favourites, r.OCCUPATION_FAVOURITES_SQL),
    (r.run_single_top_product_by_occupation, r.SINGLE_TOP_PRODUCT_BY_OCCUPATION_SQL),
    (r.run_top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (r.run_product_revenue_top_k, r.PRODUCT_REVENUE_TOP_K_SQL),
    (r.run_gender_spend_gap, r.GENDER_SPEND_GAP_SQL),
    (r.run_gender_spend_gap_both, r.GENDER_SPEND_GAP_BOTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_retail_agrees_with_sql(spark, run, sql, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(run(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_error(spark, scale):
    folder = f"{data_dir()}/{scale}"
    got = {row.product_id: row.buyers for row in r.run_approx_distinct_buyers_per_product(spark, folder).collect()}
    _, exact = duckdb_rows(r.APPROX_DISTINCT_BUYERS_EXACT_SQL, folder)
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[p] - exact[p]) / exact[p] for p in exact]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(v >= 1 for v in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purchase_quantiles_within_rank_error(spark, scale):
    import duckdb

    from tallyframe.sources.tables import table_path

    folder = f"{data_dir()}/{scale}"
    got = {row.age: (row.p50, row.p90) for row in r.run_approx_purchase_quantiles_by_age(spark, folder).collect()}
    con = duckdb.connect()
    values = con.execute(
        f"SELECT age, list(purchase ORDER BY purchase) FILTER (WHERE purchase IS NOT NULL) "
        f"FROM read_parquet('{table_path(folder, 'retail_purchases')}') GROUP BY age"
    ).fetchall()
    assert set(got) == {a for a, _ in values}
    for age, vals in values:
        if not vals:
            assert got[age] == (None, None)
            continue
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[age]):
            ok = [i for i, x in enumerate(vals, start=1) if x == v and abs(i - q * n) <= 0.01 * n + 1]
            assert ok, (age, q, v)


def test_distinct_buyers_with_one_hot_product(spark):
    from pyspark.sql import functions as F

    from tallyframe.sources.tables import TABLE_SCHEMAS

    # made-up purchases: one product bought by 300,000 buyers and a tail of small products
    hot = spark.range(300_000).select(F.col("id").alias("user_id"), F.lit("P00000001").alias("product_id"))
    tail = spark.range(50_000).select(
        (F.col("id") % 997).alias("user_id"),
        F.concat(F.lit("P1"), F.lpad((F.col("id") % 5000).cast("string"), 7, "0")).alias("product_id"),
    )
    cols = [c.split(" ") for c in TABLE_SCHEMAS["retail_purchases"].split(", ")]

    def widen(df):
        return df.select(
            *[F.col(c) if c in df.columns else F.lit(0).cast(t).alias(c) for c, t in cols]
        )

    purchases = widen(hot).unionByName(widen(tail))
    got = {row.product_id: row.buyers for row in r.approx_distinct_buyers_per_product(purchases).collect()}
    exact = {
        row.product_id: row.b
        for row in purchases.groupBy("product_id").agg(F.count_distinct("user_id").alias("b")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
