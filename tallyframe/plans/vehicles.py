"""Analyses of electric vehicle registrations.

Table ``ev_registrations``: one row per registration (exact repeats occur and
count again). Make, model and county are compared exactly as stored, so
``VOLTARA`` and ``Voltara`` are different makes, and a NULL county is a group.
One county and one make hold a large share of the rows; every grouping
aggregates partially before its shuffle, and shares are computed from the
aggregated table.

Table ``ev_registration_csv`` holds raw lines of extract files; see
:mod:`tallyframe.sources.registration_csv` for how they are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import write_mode
from ..sources.registration_csv import GOOD, OUTCOME, classify_lines, data_lines, ingest_registration_csv
from ..sources.tables import read_table
from ..workspace import job_folder


def cities_by_make(vehicles: DataFrame, make: str = "KESTREL") -> DataFrame:
    """Registrations of one make (exact text) per city."""
    return (
        vehicles.where(F.col("make") == make)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_cities_in_raw_lines(
    lines: DataFrame, needle: str = "KESTREL", field: int = 2, k: int = 5
) -> DataFrame:
    """Among raw lines containing ``needle`` anywhere (headers included), the
    ``k`` most frequent values of comma-separated piece number ``field``
    (zero-based, quotes ignored); lines with too few pieces are skipped."""
    pieces = F.split(F.col("line"), ",", -1)
    values = (
        lines.where(F.col("line").contains(needle))
        .select(pieces.alias("__pieces"))
        .where(F.size("__pieces") > field)
        .select(F.get(F.col("__pieces"), field).alias("value"))
    )
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "value").limit(k)


def county_mean_model_year(vehicles: DataFrame) -> DataFrame:
    """Mean model year per county (NULL when no vehicle has a model year)."""
    return vehicles.groupBy("county").agg(F.avg("model_year").alias("avg_model_year"))


def newest_oldest_county(vehicles: DataFrame) -> DataFrame:
    """The county with the highest (``newest``) and the lowest (``oldest``)
    mean model year; ties go to the county that sorts first, NULL first."""
    means = county_mean_model_year(vehicles).where(F.col("avg_model_year").isNotNull())
    county = F.asc_nulls_first("county")
    newest = means.orderBy(F.desc("avg_model_year"), county).limit(1)
    oldest = means.orderBy(F.asc("avg_model_year"), county).limit(1)
    return newest.select(F.lit("newest").alias("kind"), "county", "avg_model_year").unionByName(
        oldest.select(F.lit("oldest").alias("kind"), "county", "avg_model_year")
    )


def model_share_by_county(
    vehicles: DataFrame, model: str = "V3", min_total: int = 10
) -> DataFrame:
    """Per county with more than ``min_total`` registrations: the total, the
    registrations of ``model`` (make not tested), and their share in percent
    as ``(model_total / total) * 100``."""
    return (
        vehicles.groupBy("county")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("model") == model).alias("model_total"),
        )
        .where(F.col("total") > min_total)
        .withColumn("pct", (F.col("model_total") / F.col("total")) * 100)
    )


def top_county_for_model(
    vehicles: DataFrame, model: str = "V3", min_total: int = 10
) -> DataFrame:
    """The county where ``model`` has the largest share; ties go to the larger
    total, then to the county that sorts first (NULL first)."""
    shares = model_share_by_county(vehicles, model, min_total)
    return (
        shares.orderBy(F.desc("pct"), F.desc("total"), F.asc_nulls_first("county"))
        .limit(1)
        .select("county", "pct")
    )


def model_age(vehicles: DataFrame, reference_year: int | None = None) -> DataFrame:
    """Per (make, model): registrations and the mean of ``reference_year -
    model_year`` (default: the current year)."""
    year = F.lit(reference_year) if reference_year is not None else F.year(F.current_date())
    return vehicles.groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(year - F.col("model_year")).alias("avg_age"),
    )


def make_share_by_county(vehicles: DataFrame) -> DataFrame:
    """Per (county, make): registrations, the county's registrations, and the
    share in percent."""
    counts = vehicles.groupBy("county", "make").agg(F.count(F.lit(1)).alias("n"))
    county = Window.partitionBy("county")
    return counts.select(
        "county", "make", "n", F.sum("n").over(county).cast("bigint").alias("county_total")
    ).withColumn("pct", (F.col("n") / F.col("county_total")) * 100)


def registrations_per_utility(vehicles: DataFrame) -> DataFrame:
    """Registrations served by each electric utility. A row lists one or more
    utilities separated by ``||``; each distinct non-empty name counts the row
    once, kept exactly as written."""
    names = F.array_distinct(
        F.filter(F.split(F.col("electric_utility"), r"\|\|", -1), lambda x: x != F.lit(""))
    )
    return (
        vehicles.where(F.col("electric_utility").isNotNull())
        .select(F.explode(names).alias("utility"))
        .groupBy("utility")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_registrations(vehicles: DataFrame) -> DataFrame:
    """Registration ids that occur more than once, with their number of copies."""
    return (
        vehicles.groupBy("dol_vehicle_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def range_by_make_and_type(vehicles: DataFrame) -> DataFrame:
    """Per (make, vehicle_type): vehicles, vehicles with a known range (above
    0, as 0 means unknown) and their mean range."""
    known = F.col("electric_range") > 0
    return vehicles.groupBy("make", "vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(known).alias("known"),
        F.avg(F.when(known, F.col("electric_range"))).alias("avg_range"),
    )


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ev_registrations")


def run_cities_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`cities_by_make`."""
    return cities_by_make(_vehicles(spark, folder))


def run_top_cities_in_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_cities_in_raw_lines`."""
    return top_cities_in_raw_lines(read_table(spark, folder, "ev_registration_csv"))


def run_county_mean_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`county_mean_model_year`."""
    return county_mean_model_year(_vehicles(spark, folder))


def run_newest_oldest_county(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`newest_oldest_county`."""
    return newest_oldest_county(_vehicles(spark, folder))


def run_model_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`model_share_by_county`."""
    return model_share_by_county(_vehicles(spark, folder))


def run_top_county_for_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_county_for_model`."""
    return top_county_for_model(_vehicles(spark, folder))


def run_model_age(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`model_age` with reference year 2026."""
    return model_age(_vehicles(spark, folder), reference_year=2026)


def run_make_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`make_share_by_county`."""
    return make_share_by_county(_vehicles(spark, folder))


def run_registrations_per_utility(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`registrations_per_utility`."""
    return registrations_per_utility(_vehicles(spark, folder))


def run_duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`duplicate_registrations`."""
    return duplicate_registrations(_vehicles(spark, folder))


def run_range_by_make_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`range_by_make_and_type`."""
    return range_by_make_and_type(_vehicles(spark, folder))


def merge_registration_extracts(register: DataFrame, lines: DataFrame) -> DataFrame:
    """The register brought up to date with raw lines of newer extracts: one row per
    ``dol_vehicle_id``, with ``change`` telling whether it was ``added``, ``replaced`` or ``kept``.

    The last good line of a vehicle, by file name and line number, replaces its row
    as a whole. Copies in the register are equal, so any one is taken.
    """
    # bad lines go after the aggregation: a filter before it would parse each line once more for every column
    delivered = classify_lines(data_lines(lines))
    place = F.when((F.col(OUTCOME) == GOOD) & F.col("dol_vehicle_id").isNotNull(), F.struct("file_name", "line_no"))
    newest = delivered.groupBy("dol_vehicle_id").agg(F.max_by(F.struct(*register.columns), place).alias("__new"))
    newest = newest.where(F.col("__new").isNotNull())
    old = register.groupBy("dol_vehicle_id").agg(F.any_value(F.struct(*register.columns)).alias("__old"))
    row = F.coalesce("__new", "__old")
    change = F.when(F.col("__new").isNull(), "kept").when(F.col("__old").isNull(), "added").otherwise("replaced")
    return old.join(newest, "dol_vehicle_id", "full").select(*(row[c].alias(c) for c in register.columns), change.alias("change"))


def run_merge_registration_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the extract lines of ``folder`` into its register, write the result to this
    job's folder, replacing an earlier one, and return it."""
    out = job_folder(spark, "merge_registration_extracts", folder)
    merged = merge_registration_extracts(_vehicles(spark, folder), read_table(spark, folder, "ev_registration_csv"))
    merged.write.mode(write_mode(replace=True)).parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def run_ingest_registration_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw extract lines of ``folder`` into this job's folder, replacing
    earlier output, and return the registrations."""
    out = job_folder(spark, "ingest_registration_csv", folder)
    lines = read_table(spark, folder, "ev_registration_csv")
    return ingest_registration_csv(spark, lines, out, replace=True)[0]


CITIES_BY_MAKE_SQL = """
SELECT city, count(*) AS n FROM ev_registrations WHERE make = 'KESTREL' GROUP BY city
"""

TOP_CITIES_IN_RAW_LINES_SQL = """
SELECT parts[3] AS value, count(*) AS n
FROM (SELECT string_split(line, ',') AS parts FROM ev_registration_csv WHERE contains(line, 'KESTREL'))
WHERE len(parts) >= 3
GROUP BY value
ORDER BY n DESC, value
LIMIT 5
"""

COUNTY_MEAN_MODEL_YEAR_SQL = """
SELECT county, avg(model_year) AS avg_model_year FROM ev_registrations GROUP BY county
"""

NEWEST_OLDEST_COUNTY_SQL = """
WITH m AS (
    SELECT county, avg(model_year) AS a FROM ev_registrations GROUP BY county
    HAVING avg(model_year) IS NOT NULL
)
(SELECT 'newest' AS kind, county, a AS avg_model_year FROM m ORDER BY a DESC, county ASC NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'oldest' AS kind, county, a AS avg_model_year FROM m ORDER BY a ASC, county ASC NULLS FIRST LIMIT 1)
"""

MODEL_SHARE_BY_COUNTY_SQL = """
SELECT county, count(*) AS total, count(*) FILTER (WHERE model = 'V3') AS model_total,
       (count(*) FILTER (WHERE model = 'V3') / count(*)) * 100 AS pct
FROM ev_registrations
GROUP BY county
HAVING count(*) > 10
"""

TOP_COUNTY_FOR_MODEL_SQL = """
SELECT county, pct
FROM (
    SELECT county, count(*) AS total, (count(*) FILTER (WHERE model = 'V3') / count(*)) * 100 AS pct
    FROM ev_registrations
    GROUP BY county
    HAVING count(*) > 10
)
ORDER BY pct DESC, total DESC, county ASC NULLS FIRST
LIMIT 1
"""

MODEL_AGE_SQL = """
SELECT make, model, count(*) AS total, avg(2026 - model_year) AS avg_age
FROM ev_registrations
GROUP BY make, model
"""

MAKE_SHARE_BY_COUNTY_SQL = """
SELECT county, make, n, county_total, (n / county_total) * 100 AS pct
FROM (
    SELECT county, make, count(*) AS n,
           CAST(sum(count(*)) OVER (PARTITION BY county) AS BIGINT) AS county_total
    FROM ev_registrations
    GROUP BY county, make
)
"""

REGISTRATIONS_PER_UTILITY_SQL = """
SELECT utility, count(*) AS n
FROM (
    SELECT unnest(list_distinct(list_filter(string_split(electric_utility, '||'), lambda x: x <> ''))) AS utility
    FROM ev_registrations
    WHERE electric_utility IS NOT NULL
)
GROUP BY utility
"""

DUPLICATE_REGISTRATIONS_SQL = """
SELECT dol_vehicle_id, count(*) AS copies
FROM ev_registrations
GROUP BY dol_vehicle_id
HAVING count(*) > 1
"""

RANGE_BY_MAKE_AND_TYPE_SQL = """
SELECT make, vehicle_type, count(*) AS vehicles,
       count(*) FILTER (WHERE electric_range > 0) AS known,
       avg(electric_range) FILTER (WHERE electric_range > 0) AS avg_range
FROM ev_registrations
GROUP BY make, vehicle_type
"""
