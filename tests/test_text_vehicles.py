import pytest

from tallyframe.plans import text as t
from tallyframe.plans import vehicles as v

from .conftest import data_dir
from .oracle import assert_same

CASES = [
    (t.run_line_summary, t.LINE_SUMMARY_SQL),
    (t.run_count_lines_containing, t.COUNT_LINES_CONTAINING_SQL),
    (t.run_max_words_per_line, t.MAX_WORDS_PER_LINE_SQL),
    (t.run_word_count, t.WORD_COUNT_SQL),
    (t.run_word_lookup, t.WORD_LOOKUP_SQL),
    (t.run_top_words, t.TOP_WORDS_SQL),
    (t.run_document_text_stats, t.DOCUMENT_TEXT_STATS_SQL),
    (t.run_repeated_lines_per_document, t.REPEATED_LINES_PER_DOCUMENT_SQL),
    (t.run_document_keywords, t.DOCUMENT_KEYWORDS_SQL),
    (v.run_cities_by_make, v.CITIES_BY_MAKE_SQL),
    (v.run_top_cities_in_raw_lines, v.TOP_CITIES_IN_RAW_LINES_SQL),
    (v.run_county_mean_model_year, v.COUNTY_MEAN_MODEL_YEAR_SQL),
    (v.run_newest_oldest_county, v.NEWEST_OLDEST_COUNTY_SQL),
    (v.run_model_share_by_county, v.MODEL_SHARE_BY_COUNTY_SQL),
    (v.run_top_county_for_model, v.TOP_COUNTY_FOR_MODEL_SQL),
    (v.run_model_age, v.MODEL_AGE_SQL),
    (v.run_make_share_by_county, v.MAKE_SHARE_BY_COUNTY_SQL),
    (v.run_registrations_per_utility, v.REGISTRATIONS_PER_UTILITY_SQL),
    (v.run_duplicate_registrations, v.DUPLICATE_REGISTRATIONS_SQL),
    (v.run_range_by_make_and_type, v.RANGE_BY_MAKE_AND_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_and_vehicles_agree_with_sql(spark, run, sql, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(run(spark, folder), sql, folder)
