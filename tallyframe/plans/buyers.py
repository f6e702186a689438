"""What buyers have in common: settled profiles, products bought together, expected amounts.

Table ``retail_purchases``: one row per purchase, with the buyer's attributes on every
row. One buyer makes a large share of all rows, so rows are reduced by partial
aggregation before anything is done per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import write_mode
from ..sources.tables import read_table

# ------------------------------------------------------------------ profiles

ATTRIBUTES = {
    "gender": "string",
    "age": "string",
    "occupation": "int",
    "city_category": "string",
    "stay_in_current_city_years": "string",
    "marital_status": "int",
}


def buyer_profiles(purchases: DataFrame) -> DataFrame:
    """One row per ``user_id``: each attribute with the value on most of the buyer's rows,
    the number of rows, and how many attributes have more than one value.

    NULLs don't count, ties go to the smallest value (numbers by size), and gender is
    upper-cased first. An attribute without any value is NULL.

    Rows of a buyer are nearly all alike, so counting equal rows leaves few of them
    before the first shuffle. The second one brings each buyer's counts together, and
    both further groupings use its partitioning.
    """
    rows = purchases.withColumn("gender", F.upper("gender"))
    alike = rows.groupBy("user_id", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")).repartition("user_id")
    # a number and a text per value, of which one is NULL, so that both kinds sort in one column
    values = F.array(*(
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(name).cast("long").alias("number") if kind == "int" else F.lit(None).cast("long").alias("number"),
            F.col(name).alias("text") if kind == "string" else F.lit(None).cast("string").alias("text"),
        )
        for name, kind in ATTRIBUTES.items()
    ))
    # one more row without an attribute counts the purchases
    whole = F.array(F.struct(F.lit("").alias("attribute"), F.lit(0).cast("long").alias("number"), F.lit("").alias("text")))
    each = alike.select("user_id", "n", F.inline(F.concat(values, whole)))
    counts = each.groupBy("user_id", "attribute", "number", "text").agg(F.sum("n").alias("n"))

    def settled(name: str, kind: str):
        known = (F.col("attribute") == name) & F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
        most = F.min(F.when(known, F.struct((-F.col("n")).alias("rows"), "number", "text")))
        value = most["number"].cast("int") if kind == "int" else most["text"]
        return value.alias(name), F.when(F.count_if(known) > 1, 1).otherwise(0)

    columns, several = zip(*(settled(name, kind) for name, kind in ATTRIBUTES.items()))
    return counts.groupBy("user_id").agg(
        *columns,
        F.sum(F.when(F.col("attribute") == "", F.col("n"))).alias("purchases"),
        sum(several[1:], several[0]).cast("int").alias("conflicts"),
    )


def write_buyer_profiles(purchases: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write :func:`buyer_profiles` as a Parquet table and return it. An earlier table at
    ``path`` is only replaced on request."""
    profiles = buyer_profiles(purchases)
    profiles.write.mode(write_mode(replace)).parquet(path)
    return purchases.sparkSession.read.schema(profiles.schema).parquet(path)


# ------------------------------------------------------- products bought together

def products_bought_together(purchases: DataFrame, share: float = 0.05) -> DataFrame:
    """Pairs of products that at least ``share`` of all buyers bought both of, with the number
    of buyers of each and of both, and ``lift``: how much more often than by chance.

    A pair can't have more buyers than either product, so rarer products go before any pair
    is made. What is left for one buyer is at most ``1 / share`` times the mean number of
    products of a buyer, however many the buyer bought.
    """
    buyers = purchases.agg(F.count_distinct("user_id").alias("buyers"))
    bought = purchases.where(F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
    enough = lambda n: F.col(n) >= share * F.col("buyers")
    # the number of buyers is a single row
    frequent = bought.groupBy("product_id").agg(F.count("user_id").alias("n")).join(F.broadcast(buyers)).where(enough("n"))
    baskets = bought.join(frequent.select("product_id"), "product_id").groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    first = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("buyers_a"), "buyers")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("buyers_b"))
    lift = F.col("buyers_both") * F.col("buyers").cast("double") / (F.col("buyers_a") * F.col("buyers_b").cast("double"))
    return both.join(a, "product_a").where(enough("buyers_both")).join(b, "product_b").select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")
    )


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`products_bought_together`."""
    return products_bought_together(read_table(spark, folder, "retail_purchases"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM retail_purchases WHERE product_id IS NOT NULL),
buyers AS (SELECT count(DISTINCT user_id) AS n FROM retail_purchases),
products AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id HAVING 20 * count(*) >= (SELECT n FROM buyers)),
kept AS (SELECT * FROM bought SEMI JOIN products USING (product_id)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING 20 * count(*) >= (SELECT n FROM buyers)
)
SELECT product_a, product_b, a.n AS buyers_a, b.n AS buyers_b, pairs.n AS buyers_both,
       pairs.n * (SELECT n FROM buyers)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
"""


# ------------------------------------------------------------ expected amounts

def expected_purchase(purchases: DataFrame, weight: int = 100) -> DataFrame:
    """Every purchase with a known amount, and ``expected``: what others spend on such a product.

    Buyers are cut into halves by their id, and the amounts of one half are learned from the
    other, so no purchase takes part in its own expectation. It is the product's mean
    within its category, pulled towards the mean of the category as if that were ``weight``
    further purchases of the product. A product that the other half lacks gets the mean of
    its category, an unknown category the mean of all; without any amounts it is 0.
    """
    rows = purchases.where(F.col("purchase").isNotNull())
    half = F.pmod("user_id", F.lit(2))
    products = rows.groupBy((1 - half).alias("half"), F.col("product_category").alias("category"), F.col("product_id").alias("product")).agg(
        F.sum("purchase").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    mean = F.sum("amount") / F.sum("n")
    # two rows at most
    overall = products.groupBy(F.col("half").alias("any_half")).agg(mean.alias("of_all"))
    categories = products.groupBy(F.col("half").alias("its_half"), F.col("category").alias("its_category")).agg(mean.alias("of_category"))
    same = lambda half, category: (F.col("half") == F.col(half)) & F.col("category").eqNullSafe(F.col(category))
    learned = products.join(categories, same("its_half", "its_category")).select(
        "half", "category", "product", ((F.col("amount") + weight * F.col("of_category")) / (F.col("n") + weight)).alias("of_product")
    )
    known = (half == F.col("half")) & F.col("product_category").eqNullSafe(F.col("category")) & F.col("product_id").eqNullSafe(F.col("product"))
    found = rows.join(learned, known, "left")
    found = found.join(categories, (half == F.col("its_half")) & F.col("product_category").eqNullSafe(F.col("its_category")), "left")
    found = found.join(F.broadcast(overall), half == F.col("any_half"), "left")
    return found.select(*purchases.columns, F.coalesce("of_product", "of_category", "of_all", F.lit(0.0)).alias("expected"))


def run_expected_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`expected_purchase`."""
    return expected_purchase(read_table(spark, folder, "retail_purchases"))
