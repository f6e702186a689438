import pytest

from tallyframe.plans import enrolment as e
from tallyframe.plans import staff as s

from .conftest import data_dir
from .oracle import assert_same

CASES = [
    (s.run_salary_rank_in_sector, s.SALARY_RANK_IN_SECTOR_SQL),
    (s.run_sector_birth_year_cohort, s.SECTOR_BIRTH_YEAR_COHORT_SQL),
    (s.run_faculty_average_salary, s.FACULTY_AVERAGE_SALARY_SQL),
    (s.run_salary_gap_to_next, s.SALARY_GAP_TO_NEXT_SQL),
    (s.run_top_earners_per_faculty, s.TOP_EARNERS_PER_FACULTY_SQL),
    (s.run_sector_salary_summary, s.SECTOR_SALARY_SUMMARY_SQL),
    (e.run_roster_inner, e.ROSTER_INNER_SQL),
    (e.run_roster_students_left, e.ROSTER_STUDENTS_LEFT_SQL),
    (e.run_roster_courses_right, e.ROSTER_COURSES_RIGHT_SQL),
    (e.run_roster_full, e.ROSTER_FULL_SQL),
    (e.run_course_enrolment_counts, e.COURSE_ENROLMENT_COUNTS_SQL),
    (e.run_students_without_electives, e.STUDENTS_WITHOUT_ELECTIVES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_people_agree_with_sql(spark, run, sql, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(run(spark, folder), sql, folder)
