"""Analyses of employee records: salary ranks, cohorts, faculty means, gaps.

Table ``staff``: name, birth_year, faculty, sector, salary. Rows can repeat
exactly, and every row, repeats included, appears once in each per-employee
result. Sectors and faculties are few and skewed, so a window partitioned by
sector would give one task per sector; instead the per-group statistics are
aggregated (partially, before the shuffle) and joined back to the rows. The
only windows run over balanced ranges of (sector, salary), so that no sector is
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.groups import attach_group_aggregates, keep_group_max
from ..operators.sequence import previous_row, running_sum
from ..sources.tables import read_table

STAFF_COLUMNS = ["name", "birth_year", "faculty", "sector", "salary"]


def _per_sector_salary(staff: DataFrame, *aggs) -> DataFrame:
    return staff.groupBy("sector", "salary").agg(*aggs)


def _join_on_sector_salary(staff: DataFrame, table: DataFrame) -> DataFrame:
    keyed = table.withColumnsRenamed({"sector": "__sector", "salary": "__salary"})
    cond = (staff["sector"] == F.col("__sector")) & (staff["salary"] == F.col("__salary"))
    return staff.join(keyed, cond, "inner")


def salary_rank_in_sector(staff: DataFrame) -> DataFrame:
    """Each row plus ``salary_rank``: 1 + rows of the sector with a strictly
    higher salary (ties share a rank, the next rank skips).

    The rows of each (sector, salary) are counted, and the counts of higher
    salaries are summed over balanced ranges of (sector, salary), so even a
    sector with very many distinct salaries is spread over many tasks.
    """
    counts = _per_sector_salary(staff, F.count(F.lit(1)).alias("__n"))
    above = running_sum(counts, "sector", [F.desc("salary")], "__n", "__above", segment="ranges")
    ranks = above.select(
        "sector", "salary", (F.col("__above") + 1).cast("int").alias("salary_rank")
    )
    return _join_on_sector_salary(staff, ranks).select(*STAFF_COLUMNS, "salary_rank")


def sector_birth_year_cohort(staff: DataFrame) -> DataFrame:
    """Each row plus ``cohort``: rows sharing its sector and birth year."""
    return attach_group_aggregates(
        staff, ["sector", "birth_year"], {"cohort": F.count(F.lit(1))}
    ).select(*STAFF_COLUMNS, "cohort")


def faculty_average_salary(staff: DataFrame) -> DataFrame:
    """Each row plus ``faculty_avg_salary``: mean salary of its faculty."""
    return attach_group_aggregates(
        staff, ["faculty"], {"faculty_avg_salary": F.avg("salary")}
    ).select(*STAFF_COLUMNS, "faculty_avg_salary")


def salary_gap_to_next(staff: DataFrame) -> DataFrame:
    """Each row plus ``salary_gap``: the next row's salary minus its own, rows
    of a sector being ordered by salary, name, birth_year and faculty; 0 for
    the last row of the sector.

    Seen from the highest salary down, the next row is the previous one. It is found
    over balanced ranges of (sector, order), so no sector is one task. A row number
    comes last in the order, which spreads a row with very many exact copies too.
    """
    rows = staff.select(*STAFF_COLUMNS, F.monotonically_increasing_id().alias("__row"))
    order = [*map(F.desc, ["salary", "name", "birth_year", "faculty"]), F.col("__row")]
    paired = previous_row(rows, "sector", order, ["salary"], segment="ranges", prefix="__next_")
    gap = F.coalesce(F.col("__next_salary") - F.col("salary"), F.lit(0.0))
    return paired.select(*STAFF_COLUMNS, gap.alias("salary_gap"))


def top_earners_per_faculty(staff: DataFrame) -> DataFrame:
    """Rows earning their faculty's maximum salary; ties and repeats kept."""
    return keep_group_max(staff, ["faculty"], "salary").select(
        "faculty", "name", "birth_year", "sector", "salary"
    )


def sector_salary_summary(staff: DataFrame) -> DataFrame:
    """Per sector: employees, minimum, maximum and mean salary."""
    return staff.groupBy("sector").agg(
        F.count(F.lit(1)).alias("employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
    )


def run_salary_rank_in_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`salary_rank_in_sector`."""
    return salary_rank_in_sector(read_table(spark, folder, "staff"))


def run_sector_birth_year_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`sector_birth_year_cohort`."""
    return sector_birth_year_cohort(read_table(spark, folder, "staff"))


def run_faculty_average_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`faculty_average_salary`."""
    return faculty_average_salary(read_table(spark, folder, "staff"))


def run_salary_gap_to_next(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`salary_gap_to_next`."""
    return salary_gap_to_next(read_table(spark, folder, "staff"))


def run_top_earners_per_faculty(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_earners_per_faculty`."""
    return top_earners_per_faculty(read_table(spark, folder, "staff"))


def run_sector_salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`sector_salary_summary`."""
    return sector_salary_summary(read_table(spark, folder, "staff"))


SALARY_RANK_IN_SECTOR_SQL = """
SELECT name, birth_year, faculty, sector, salary,
       CAST(rank() OVER (PARTITION BY sector ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM staff
"""

SECTOR_BIRTH_YEAR_COHORT_SQL = """
SELECT name, birth_year, faculty, sector, salary,
       count(*) OVER (PARTITION BY sector, birth_year) AS cohort
FROM staff
"""

FACULTY_AVERAGE_SALARY_SQL = """
SELECT name, birth_year, faculty, sector, salary,
       avg(salary) OVER (PARTITION BY faculty) AS faculty_avg_salary
FROM staff
"""

SALARY_GAP_TO_NEXT_SQL = """
SELECT name, birth_year, faculty, sector, salary,
       coalesce(lead(salary) OVER (
           PARTITION BY sector ORDER BY salary, name, birth_year, faculty) - salary, 0) AS salary_gap
FROM staff
"""

TOP_EARNERS_PER_FACULTY_SQL = """
SELECT faculty, name, birth_year, sector, salary
FROM staff
QUALIFY salary = max(salary) OVER (PARTITION BY faculty)
"""

SECTOR_SALARY_SUMMARY_SQL = """
SELECT sector, count(*) AS employees, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary
FROM staff
GROUP BY sector
"""
