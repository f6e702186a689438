"""Analyses of retail purchases: segments, favourites, spend gaps, rankings.

Table ``retail_purchases``: one row per purchase. Group keys are taken as
stored: NULL is a group value of its own and ``'f'`` differs from ``'F'``.
Repeated rows count again. One buyer (a store account) makes a large share of
all rows and a few products are very popular, so every grouping aggregates
partially before its shuffle, winners per group are found by a grouped maximum
joined back (no sort), and the only windows run over aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.groups import keep_group_max, top_per_group
from ..operators.ranking import global_rank
from ..sources.tables import read_table


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _unmarried(purchases: DataFrame, marital_status: int) -> DataFrame:
    return purchases.where(F.col("marital_status") == marital_status)


# ------------------------------------------------------------ spend per buyer

def singles_average_spend(purchases: DataFrame, marital_status: int = 0) -> DataFrame:
    """Mean purchase per (user_id, occupation, city_category) of buyers with
    the given marital status (0 is unmarried). Refunds count; NULL amounts are
    skipped."""
    return (
        _unmarried(purchases, marital_status)
        .groupBy("user_id", "occupation", "city_category")
        .agg(F.avg("purchase").alias("avg_purchase"))
    )


def buyer_spend_ranking(purchases: DataFrame) -> DataFrame:
    """Per buyer: purchases, total spend (0 when every amount is NULL) and its
    rank among all buyers by total spend, highest first, ties sharing a rank.

    The rank covers all buyers, so a plain window would need one task for the
    whole table; :func:`global_rank` ranks balanced value ranges instead.
    """
    totals = purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("purchase"), F.lit(0)).cast("bigint").alias("total_spend"),
    )
    return global_rank(totals, "total_spend", name="spend_rank")


# ------------------------------------------------------------ segments

def top_segment_per_product(purchases: DataFrame) -> DataFrame:
    """For each product (NULL included) every (age, city_category) with the
    most purchases; ties kept."""
    counts = _count(purchases, "product_id", "age", "city_category")
    return keep_group_max(counts, ["product_id"], "n")


def top_segment_per_product_join(purchases: DataFrame) -> DataFrame:
    """Top segments per product joined back on the product id, which drops the
    rows without a product id."""
    counts = _count(purchases, "product_id", "age", "city_category")
    return keep_group_max(counts, ["product_id"], "n", null_safe=False)


def spend_by_segment(purchases: DataFrame) -> DataFrame:
    """Per (gender, age, city_category): purchases, total and mean amount."""
    return purchases.groupBy("gender", "age", "city_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("purchase").cast("bigint").alias("total_purchase"),
        F.avg("purchase").alias("avg_purchase"),
    )


def category_share_by_city(purchases: DataFrame) -> DataFrame:
    """Per (city_category, product_category): purchases, the city category's
    purchases, and the share in percent, ``(n / city_total) * 100``."""
    counts = _count(purchases, "city_category", "product_category")
    city = Window.partitionBy("city_category")
    return counts.select(
        "city_category",
        "product_category",
        "n",
        F.sum("n").over(city).cast("bigint").alias("city_total"),
    ).withColumn("pct", (F.col("n") / F.col("city_total")) * 100)


# ------------------------------------------------------------ occupations

def product_counts_by_occupation(purchases: DataFrame) -> DataFrame:
    """Purchases per (occupation, product_id, gender)."""
    return _count(purchases, "occupation", "product_id", "gender")


def top_product_by_occupation(purchases: DataFrame) -> DataFrame:
    """Per (occupation, gender), every product with the most purchases; a
    NULL product competes like any other."""
    return keep_group_max(product_counts_by_occupation(purchases), ["occupation", "gender"], "n")


def top_product_labelled(
    purchases: DataFrame, female: str = "Zene", other: str = "Muskarci"
) -> DataFrame:
    """:func:`top_product_by_occupation` with gender ``F`` shown as ``female``
    and every other value (NULL and lower case included) as ``other``."""
    label = F.when(F.col("gender") == "F", F.lit(female)).otherwise(F.lit(other))
    return top_product_by_occupation(purchases).select(
        "occupation", "product_id", label.alias("gender"), "n"
    )


def top_category_by_occupation(purchases: DataFrame) -> DataFrame:
    """Per (occupation, gender), every product category with the most purchases."""
    counts = _count(purchases, "occupation", "gender", "product_category")
    return keep_group_max(counts, ["occupation", "gender"], "n")


def occupation_favourites(purchases: DataFrame) -> DataFrame:
    """Favourite categories paired with favourite products of each
    (occupation, gender); ties multiply. Groups with a NULL occupation or
    gender do not pair.

    Each kind of favourite is a count and a rank that keeps the first place, both
    over few rows after the partial count.
    """
    group = ["occupation", "gender"]
    known = purchases.where(F.col("occupation").isNotNull() & F.col("gender").isNotNull())

    def favourites(kind: str, count: str) -> DataFrame:
        counts = _count(known, *group, kind).withColumnRenamed("n", count)
        return top_per_group(counts, group, [F.desc(count)], 1).drop("rank")

    categories, products = favourites("product_category", "category_n"), favourites("product_id", "product_n")
    return categories.join(products, group)


def single_top_product_by_occupation(purchases: DataFrame) -> DataFrame:
    """Exactly one product per (occupation, gender): the most purchased, ties
    going to the smallest product id, a NULL product last."""
    winners = top_product_by_occupation(purchases)
    return winners.groupBy("occupation", "gender").agg(
        F.min("product_id").alias("product_id"), F.max("n").alias("n")
    )


def top_products_per_category(purchases: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most purchased products of each product category, ranked with
    gaps after ties; more than ``k`` rows appear when ranks tie."""
    counts = _count(purchases, "product_category", "product_id")
    return top_per_group(counts, ["product_category"], [F.desc("n")], k).select(
        "product_category", "product_id", "n", "rank"
    )


def product_revenue_top_k(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest total amount, ties by product id;
    products whose amounts are all NULL come last."""
    revenue = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("purchase").cast("bigint").alias("revenue"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )
    return revenue.orderBy(F.desc_nulls_last("revenue"), "product_id").limit(k)


# ------------------------------------------------------------ gender gap

def _mean_of(gender: str) -> Column:
    return F.avg(F.when(F.col("gender") == gender, F.col("purchase")))


def gender_spend_gap(purchases: DataFrame, marital_status: int = 0) -> DataFrame:
    """Per (age, city_category) of unmarried buyers: mean amount of gender
    ``M``, of gender ``F``, and men minus women (NULL when either is NULL).
    Other gender values make a segment appear but count in neither mean."""
    return (
        _unmarried(purchases, marital_status)
        .groupBy("age", "city_category")
        .agg(_mean_of("M").alias("male_avg"), _mean_of("F").alias("female_avg"))
        .withColumn("gap", F.col("male_avg") - F.col("female_avg"))
    )


def gender_spend_gap_both(purchases: DataFrame, marital_status: int = 0) -> DataFrame:
    """:func:`gender_spend_gap` for segments with non-NULL age and city
    category in which both a ``M`` row and an ``F`` row exist. One pass, with
    the presence of each gender checked in the same aggregation."""
    return (
        _unmarried(purchases, marital_status)
        .where(F.col("age").isNotNull() & F.col("city_category").isNotNull())
        .groupBy("age", "city_category")
        .agg(
            _mean_of("M").alias("male_avg"),
            _mean_of("F").alias("female_avg"),
            F.count_if(F.col("gender") == "M").alias("__men"),
            F.count_if(F.col("gender") == "F").alias("__women"),
        )
        .where((F.col("__men") > 0) & (F.col("__women") > 0))
        .select(
            "age",
            "city_category",
            "male_avg",
            "female_avg",
            (F.col("male_avg") - F.col("female_avg")).alias("gap"),
        )
    )


# ------------------------------------------------------------ approximate

def approx_distinct_buyers_per_product(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per non-NULL product; the set of products is exact.

    Uses the HLL sketch aggregate (``hll_sketch_agg``): a product's sketch keeps
    exact hash coupons while it is small and switches to ``2**lg_config_k``
    registers as it grows (relative standard error about ``1.04 / 2**(k/2)``,
    0.8% for k = 14). Plain HyperLogLog++ (``approx_count_distinct``) starts
    with registers at once, where two buyers of a rarely bought product can
    share a register and the estimate for two buyers becomes one.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(sketch).alias("buyers"))
    )


def approx_purchase_quantiles_by_age(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the amount per age band; the
    values returned occur in the group, within ``1/accuracy`` of the exact rank."""
    q = F.percentile_approx("purchase", [0.5, 0.9], accuracy)
    return (
        purchases.groupBy("age")
        .agg(q.alias("__q"))
        .select("age", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


# ------------------------------------------------------------ runners

def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_purchases")


def run_singles_average_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`singles_average_spend`."""
    return singles_average_spend(_purchases(spark, folder))


def run_buyer_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`buyer_spend_ranking`."""
    return buyer_spend_ranking(_purchases(spark, folder))


def run_top_segment_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_segment_per_product`."""
    return top_segment_per_product(_purchases(spark, folder))


def run_top_segment_per_product_join(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_segment_per_product_join`."""
    return top_segment_per_product_join(_purchases(spark, folder))


def run_spend_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`spend_by_segment`."""
    return spend_by_segment(_purchases(spark, folder))


def run_category_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`category_share_by_city`."""
    return category_share_by_city(_purchases(spark, folder))


def run_product_counts_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`product_counts_by_occupation`."""
    return product_counts_by_occupation(_purchases(spark, folder))


def run_top_product_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_product_by_occupation`."""
    return top_product_by_occupation(_purchases(spark, folder))


def run_top_product_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_product_labelled`."""
    return top_product_labelled(_purchases(spark, folder))


def run_top_category_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_category_by_occupation`."""
    return top_category_by_occupation(_purchases(spark, folder))


def run_occupation_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`occupation_favourites`."""
    return occupation_favourites(_purchases(spark, folder))


def run_single_top_product_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`single_top_product_by_occupation`."""
    return single_top_product_by_occupation(_purchases(spark, folder))


def run_top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_products_per_category`."""
    return top_products_per_category(_purchases(spark, folder))


def run_product_revenue_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`product_revenue_top_k`."""
    return product_revenue_top_k(_purchases(spark, folder))


def run_gender_spend_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`gender_spend_gap`."""
    return gender_spend_gap(_purchases(spark, folder))


def run_gender_spend_gap_both(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`gender_spend_gap_both`."""
    return gender_spend_gap_both(_purchases(spark, folder))


def run_approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`approx_distinct_buyers_per_product`."""
    return approx_distinct_buyers_per_product(_purchases(spark, folder))


def run_approx_purchase_quantiles_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`approx_purchase_quantiles_by_age`."""
    return approx_purchase_quantiles_by_age(_purchases(spark, folder))


# ------------------------------------------------------------ SQL

SINGLES_AVERAGE_SPEND_SQL = """
SELECT user_id, occupation, city_category, avg(purchase) AS avg_purchase
FROM retail_purchases
WHERE marital_status = 0
GROUP BY user_id, occupation, city_category
"""

BUYER_SPEND_RANKING_SQL = """
SELECT user_id, purchases, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC) AS INTEGER) AS spend_rank
FROM (
    SELECT user_id, count(*) AS purchases, CAST(coalesce(sum(purchase), 0) AS BIGINT) AS total_spend
    FROM retail_purchases
    GROUP BY user_id
)
"""

TOP_SEGMENT_PER_PRODUCT_SQL = """
SELECT product_id, age, city_category, n
FROM (SELECT product_id, age, city_category, count(*) AS n
      FROM retail_purchases GROUP BY product_id, age, city_category)
QUALIFY n = max(n) OVER (PARTITION BY product_id)
"""

TOP_SEGMENT_PER_PRODUCT_JOIN_SQL = """
WITH c AS (SELECT product_id, age, city_category, count(*) AS n
           FROM retail_purchases GROUP BY product_id, age, city_category),
m AS (SELECT product_id, max(n) AS n FROM c GROUP BY product_id)
SELECT c.product_id, c.age, c.city_category, c.n
FROM c JOIN m ON c.product_id = m.product_id AND c.n = m.n
"""

SPEND_BY_SEGMENT_SQL = """
SELECT gender, age, city_category, count(*) AS purchases,
       CAST(sum(purchase) AS BIGINT) AS total_purchase, avg(purchase) AS avg_purchase
FROM retail_purchases
GROUP BY gender, age, city_category
"""

CATEGORY_SHARE_BY_CITY_SQL = """
SELECT city_category, product_category, n, city_total, (n / city_total) * 100 AS pct
FROM (
    SELECT city_category, product_category, count(*) AS n,
           CAST(sum(count(*)) OVER (PARTITION BY city_category) AS BIGINT) AS city_total
    FROM retail_purchases
    GROUP BY city_category, product_category
)
"""

PRODUCT_COUNTS_BY_OCCUPATION_SQL = """
SELECT occupation, product_id, gender, count(*) AS n
FROM retail_purchases
GROUP BY occupation, product_id, gender
"""

TOP_PRODUCT_BY_OCCUPATION_SQL = """
SELECT occupation, product_id, gender, n
FROM (SELECT occupation, product_id, gender, count(*) AS n
      FROM retail_purchases GROUP BY occupation, product_id, gender)
QUALIFY n = max(n) OVER (PARTITION BY occupation, gender)
"""

TOP_PRODUCT_LABELLED_SQL = """
SELECT occupation, product_id, CASE WHEN gender = 'F' THEN 'Zene' ELSE 'Muskarci' END AS gender, n
FROM (SELECT occupation, product_id, gender, count(*) AS n
      FROM retail_purchases GROUP BY occupation, product_id, gender)
QUALIFY n = max(n) OVER (PARTITION BY occupation, gender)
"""

TOP_CATEGORY_BY_OCCUPATION_SQL = """
SELECT occupation, gender, product_category, n
FROM (SELECT occupation, gender, product_category, count(*) AS n
      FROM retail_purchases GROUP BY occupation, gender, product_category)
QUALIFY n = max(n) OVER (PARTITION BY occupation, gender)
"""

OCCUPATION_FAVOURITES_SQL = """
WITH cat AS (
    SELECT occupation, gender, product_category, n
    FROM (SELECT occupation, gender, product_category, count(*) AS n
          FROM retail_purchases GROUP BY occupation, gender, product_category)
    QUALIFY n = max(n) OVER (PARTITION BY occupation, gender)
),
prod AS (
    SELECT occupation, product_id, gender, n
    FROM (SELECT occupation, product_id, gender, count(*) AS n
          FROM retail_purchases GROUP BY occupation, product_id, gender)
    QUALIFY n = max(n) OVER (PARTITION BY occupation, gender)
)
SELECT cat.occupation, cat.gender, cat.product_category, cat.n AS category_n,
       prod.product_id, prod.n AS product_n
FROM cat JOIN prod ON cat.occupation = prod.occupation AND cat.gender = prod.gender
"""

SINGLE_TOP_PRODUCT_BY_OCCUPATION_SQL = """
SELECT occupation, gender, product_id, n
FROM (SELECT occupation, gender, product_id, count(*) AS n
      FROM retail_purchases GROUP BY occupation, gender, product_id)
QUALIFY row_number() OVER (
    PARTITION BY occupation, gender ORDER BY n DESC, product_id ASC NULLS LAST) = 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT product_category, product_id, n, rank
FROM (
    SELECT product_category, product_id, count(*) AS n,
           CAST(rank() OVER (PARTITION BY product_category ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM retail_purchases
    GROUP BY product_category, product_id
)
WHERE rank <= 3
"""

PRODUCT_REVENUE_TOP_K_SQL = """
SELECT product_id, CAST(sum(purchase) AS BIGINT) AS revenue, count(*) AS purchases
FROM retail_purchases
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 20
"""

GENDER_SPEND_GAP_SQL = """
SELECT age, city_category,
       avg(purchase) FILTER (WHERE gender = 'M') AS male_avg,
       avg(purchase) FILTER (WHERE gender = 'F') AS female_avg,
       avg(purchase) FILTER (WHERE gender = 'M') - avg(purchase) FILTER (WHERE gender = 'F') AS gap
FROM retail_purchases
WHERE marital_status = 0
GROUP BY age, city_category
"""

GENDER_SPEND_GAP_BOTH_SQL = """
WITH m AS (SELECT age, city_category, avg(purchase) AS male_avg FROM retail_purchases
           WHERE marital_status = 0 AND gender = 'M' GROUP BY age, city_category),
f AS (SELECT age, city_category, avg(purchase) AS female_avg FROM retail_purchases
      WHERE marital_status = 0 AND gender = 'F' GROUP BY age, city_category)
SELECT m.age, m.city_category, m.male_avg, f.female_avg, m.male_avg - f.female_avg AS gap
FROM m JOIN f ON m.age = f.age AND m.city_category = f.city_category
"""

APPROX_PURCHASE_QUANTILES_EXACT_SQL = """
SELECT age, quantile_disc(purchase, 0.5) AS p50, quantile_disc(purchase, 0.9) AS p90
FROM retail_purchases
GROUP BY age
"""

APPROX_DISTINCT_BUYERS_EXACT_SQL = """
SELECT product_id, count(DISTINCT user_id) AS buyers
FROM retail_purchases
WHERE product_id IS NOT NULL
GROUP BY product_id
"""
