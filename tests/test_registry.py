"""Registry questions against independent DuckDB queries and hand-built rows."""

from __future__ import annotations

import pytest

from tabulant.plans import registry as R
from tabulant.sources.tables import read_month_names, read_pharma, read_trials
from tests.oracle import assert_same, duck

CASES = [
    ("study_count", lambda t, p, m: R.study_count(t), R.STUDY_COUNT_SQL, True),
    ("study_type_frequency", lambda t, p, m: R.study_type_frequency(t), R.STUDY_TYPE_FREQUENCY_SQL, True),
    ("study_type_by_file_year", lambda t, p, m: R.study_type_by_file_year(t), R.STUDY_TYPE_BY_FILE_YEAR_SQL, True),
    ("study_type_status_matrix", lambda t, p, m: R.study_type_status_matrix(t), R.STUDY_TYPE_STATUS_MATRIX_SQL, False),
    ("top_conditions", lambda t, p, m: R.top_conditions(t), R.TOP_CONDITIONS_SQL, True),
    ("condition_rank_page", lambda t, p, m: R.condition_rank_page(t), R.CONDITION_RANK_PAGE_SQL, True),
    ("top_conditions_by_file_year", lambda t, p, m: R.top_conditions_by_file_year(t), R.TOP_CONDITIONS_BY_FILE_YEAR_SQL, True),
    ("top_conditions_per_type", lambda t, p, m: R.top_conditions_per_type(t), R.TOP_CONDITIONS_PER_TYPE_SQL, False),
    ("top_conditions_normalized", lambda t, p, m: R.top_conditions_normalized(t), R.TOP_CONDITIONS_NORMALIZED_SQL, True),
    ("condition_cooccurrence", lambda t, p, m: R.condition_cooccurrence(t), R.CONDITION_COOCCURRENCE_SQL, True),
    ("conditions_per_study_histogram", lambda t, p, m: R.conditions_per_study_histogram(t), R.CONDITIONS_PER_STUDY_HISTOGRAM_SQL, True),
    ("top_non_pharma_sponsors", lambda t, p, m: R.top_non_pharma_sponsors(t, p), R.TOP_NON_PHARMA_SPONSORS_SQL, True),
    ("top_non_pharma_sponsors_by_file_year", lambda t, p, m: R.top_non_pharma_sponsors_by_file_year(t, p), R.TOP_NON_PHARMA_SPONSORS_BY_FILE_YEAR_SQL, True),
    ("sponsor_completion_counts", lambda t, p, m: R.sponsor_completion_counts(t), R.SPONSOR_COMPLETION_COUNTS_SQL, False),
    ("pharma_sponsored_share", lambda t, p, m: R.pharma_sponsored_share(t, p), R.PHARMA_SPONSORED_SHARE_SQL, True),
    ("completed_per_month", lambda t, p, m: R.completed_per_month(t, m), R.COMPLETED_PER_MONTH_SQL, True),
    ("completion_monthly_trend", lambda t, p, m: R.completion_monthly_trend(t), R.COMPLETION_MONTHLY_TREND_SQL, True),
    ("completion_yearly_trend", lambda t, p, m: R.completion_yearly_trend(t), R.COMPLETION_YEARLY_TREND_SQL, True),
    ("completed_per_month_text_rule", lambda t, p, m: R.completed_per_month_text_rule(t), R.COMPLETED_PER_MONTH_TEXT_RULE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, build, sql, ordered):
    base = request.getfixturevalue(folder)
    t, p, m = read_trials(spark, base), read_pharma(spark, base), read_month_names(spark, base)
    assert_same(build(t, p, m), duck(base), sql, ordered=ordered)
