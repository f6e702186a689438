"""Buyer analyses against SQL, and their rules on small made-up tables."""

import pytest

from tallyframe.plans import buyers as b
from tallyframe.sources.tables import TABLE_SCHEMAS, read_table

from .conftest import data_dir
from .oracle import assert_same, duckdb_rows

SCHEMA = TABLE_SCHEMAS["retail_purchases"]


def _row(user, product="P1", gender="F", age="26-35", occupation=1, city="A", years="1", married=0, category=1, amount=10):
    return user, product, gender, age, occupation, city, years, married, category, amount


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_products_bought_together_agree_with_sql(spark, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(b.run_products_bought_together(spark, folder), b.PRODUCTS_BOUGHT_TOGETHER_SQL, folder)


def test_pairs_count_buyers_not_rows(spark):
    rows = [_row(1, p) for p in ("P1", "P2", "P1", None)] + [_row(2, "P1"), _row(2, "P2", amount=None), _row(3, "P3"), _row(4, None)]
    found = b.products_bought_together(spark.createDataFrame(rows, SCHEMA), share=0.5).collect()
    assert [tuple(r) for r in found] == [("P1", "P2", 2, 2, 2, 2.0)]


def test_profiles_settle_each_attribute(spark):
    rows = [
        _row(1, gender="f", age="18-25", occupation=10, years="4+"),
        _row(1, gender="F", age="0-17", occupation=9, years="2"),
        _row(1, gender="M", age=None, occupation=None, years="2"),
        _row(2, gender=None, age=None, occupation=None, city=None, years=None, married=None),
    ]
    found = {r.user_id: tuple(r)[1:] for r in b.buyer_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}
    # ties go to the smallest value: 9 before 10 as numbers, "0-17" before "18-25" as text
    assert found[1] == ("F", "0-17", 9, "A", "2", 0, 3, 4)
    assert found[2] == (None, None, None, None, None, None, 1, 0)


def test_profiles_are_written_and_only_replaced_on_request(spark, scratch):
    rows = spark.createDataFrame([_row(1), _row(2)], SCHEMA)
    assert b.write_buyer_profiles(rows, f"{scratch}/buyers").count() == 2
    with pytest.raises(Exception, match="(?i)exists"):
        b.write_buyer_profiles(rows, f"{scratch}/buyers")
    assert b.write_buyer_profiles(rows.limit(1), f"{scratch}/buyers", replace=True).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_purchase_is_as_good_as_the_category_mean(spark, scale):
    folder = f"{data_dir()}/{scale}"
    found = b.run_expected_purchase(spark, folder).selectExpr(
        "sqrt(avg(pow(purchase - expected, 2))) AS error", "count_if(expected IS NULL) AS missing", "count(*) AS n"
    ).first()
    _, [(error, n)] = duckdb_rows(
        """WITH known AS (SELECT *, user_id % 2 AS half FROM retail_purchases WHERE purchase IS NOT NULL),
        means AS (SELECT half, product_category, avg(purchase) AS mean FROM known GROUP BY ALL)
        SELECT sqrt(avg((purchase - mean) ** 2)), count(*) FROM known k JOIN means m
        ON k.half <> m.half AND k.product_category = m.product_category""",
        folder,
    )
    assert found.missing == 0 and found.n == n and found.error <= 1.05 * error


def test_expected_purchase_comes_from_the_other_half(spark):
    rows = [_row(1, "P1", amount=100), _row(3, "P1", amount=200), _row(2, "P1", amount=7), _row(4, "P9", amount=9), _row(2, "P1", category=5, amount=1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.user_id, r.product_id, r.product_category): r.expected for r in b.expected_purchase(table, weight=2).collect()}
    assert found[2, "P1", 1] == found[4, "P9", 1] == 150  # the other half lacks P9, so its category counts
    assert found[2, "P1", 5] == 150  # and where it lacks the category, all of it
    assert found[1, "P1", 1] == found[3, "P1", 1] == (7 + 2 * 8) / 3
    assert [r.expected for r in b.expected_purchase(table.where("user_id = 1")).collect()] == [0]
    assert b.expected_purchase(table).columns == [*read_table(spark, f"{data_dir()}/odd", "retail_purchases").columns, "expected"]
