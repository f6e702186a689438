"""Students and the electives they chose: rosters under each join type and
course counts.

Tables: ``enrolled_students`` (one row per student, ``student_id`` unique) and
``elective_choices`` (one row per choice; repeats allowed). A choice belongs to
the student with the same ``student_id`` text; the empty id marks an
unassigned seat and matches no student. A popular course or an unassigned id
can hold many choices, so no join here relies on one task per key: adaptive
execution splits skewed keys of inner, left, right and anti joins, and the
full join is built from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import full_outer_join
from ..sources.tables import read_table

STUDENT_COLUMNS = ["student_id", "name", "programme", "study_year"]
ROSTER_COLUMNS = STUDENT_COLUMNS + ["course_id", "course_name"]


def _sides(students: DataFrame, electives: DataFrame):
    s = students.select(*STUDENT_COLUMNS)
    e = electives.select(
        F.col("student_id").alias("choice_student_id"), "course_id", "course_name"
    )
    on = (s["student_id"] == e["choice_student_id"]) & (e["choice_student_id"] != F.lit(""))
    return s, e, on


def roster(students: DataFrame, electives: DataFrame, how: str = "inner") -> DataFrame:
    """Students with their elective choices.

    ``how`` is ``inner`` (matched pairs only), ``left`` (also students without
    a choice, with NULL course columns), ``right`` (every choice, with NULL
    student columns when no student matches; ``student_id`` is the choice's
    own) or ``full`` (both; ``student_id`` is the student's, else the choice's).
    """
    s, e, on = _sides(students, electives)
    if how in ("inner", "left"):
        joined = s.join(e, on, how)
        sid = s["student_id"]
    elif how == "right":
        joined = s.join(e, on, "right")
        sid = e["choice_student_id"]
    elif how == "full":
        joined = full_outer_join(s, e, on)
        sid = F.coalesce(F.col("student_id"), F.col("choice_student_id"))
    else:
        raise ValueError(f"unknown join type {how!r}")
    return joined.select(
        sid.alias("student_id"), "name", "programme", "study_year", "course_id", "course_name"
    )


def course_enrolment_counts(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Per (course_id, course_name): ``choices`` (all rows, unknown or empty
    student ids included) and ``students`` (distinct ids that belong to an
    enrolled student).

    One pass over the choices: each is flagged by a left join to the
    distinct enrolled ids, and both counts come from one aggregation.
    """
    ids = (
        students.where(F.col("student_id") != F.lit(""))
        .select(F.col("student_id").alias("__id"))
        .distinct()
    )
    flagged = electives.join(ids, electives["student_id"] == F.col("__id"), "left")
    enrolled = F.when(F.col("__id").isNotNull(), F.col("student_id"))
    return flagged.groupBy("course_id", "course_name").agg(
        F.count(F.lit(1)).alias("choices"),
        F.count_distinct(enrolled).alias("students"),
    )


def students_without_electives(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Students whose id equals no ``student_id`` of any choice."""
    return students.join(electives.select("student_id"), "student_id", "left_anti").select(
        *STUDENT_COLUMNS
    )


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "enrolled_students"), read_table(spark, folder, "elective_choices")


def run_roster_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`roster` with matched pairs only."""
    return roster(*_tables(spark, folder), how="inner")


def run_roster_students_left(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`roster` keeping students without a choice."""
    return roster(*_tables(spark, folder), how="left")


def run_roster_courses_right(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`roster` keeping choices without a student."""
    return roster(*_tables(spark, folder), how="right")


def run_roster_full(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`roster` keeping both kinds of
    unmatched rows."""
    return roster(*_tables(spark, folder), how="full")


def run_course_enrolment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`course_enrolment_counts`."""
    return course_enrolment_counts(*_tables(spark, folder))


def run_students_without_electives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`students_without_electives`."""
    return students_without_electives(*_tables(spark, folder))


_ROSTER_SELECT = "s.name, s.programme, s.study_year, e.course_id, e.course_name"
_ROSTER_ON = "ON s.student_id = e.student_id AND e.student_id <> ''"

ROSTER_INNER_SQL = f"""
SELECT s.student_id, {_ROSTER_SELECT}
FROM enrolled_students s JOIN elective_choices e {_ROSTER_ON}
"""

ROSTER_STUDENTS_LEFT_SQL = f"""
SELECT s.student_id, {_ROSTER_SELECT}
FROM enrolled_students s LEFT JOIN elective_choices e {_ROSTER_ON}
"""

ROSTER_COURSES_RIGHT_SQL = f"""
SELECT e.student_id, {_ROSTER_SELECT}
FROM enrolled_students s RIGHT JOIN elective_choices e {_ROSTER_ON}
"""

ROSTER_FULL_SQL = f"""
SELECT coalesce(s.student_id, e.student_id) AS student_id, {_ROSTER_SELECT}
FROM enrolled_students s FULL JOIN elective_choices e {_ROSTER_ON}
"""

COURSE_ENROLMENT_COUNTS_SQL = """
SELECT e.course_id, e.course_name, count(*) AS choices,
       count(DISTINCT CASE WHEN e.student_id IN (
           SELECT student_id FROM enrolled_students WHERE student_id <> '') THEN e.student_id END) AS students
FROM elective_choices e
GROUP BY e.course_id, e.course_name
"""

STUDENTS_WITHOUT_ELECTIVES_SQL = """
SELECT student_id, name, programme, study_year
FROM enrolled_students s
WHERE NOT EXISTS (SELECT 1 FROM elective_choices e WHERE e.student_id = s.student_id)
"""
