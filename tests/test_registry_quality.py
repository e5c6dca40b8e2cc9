"""Registry quality and history questions against independent DuckDB queries."""

from __future__ import annotations

import pytest

from tabulant.plans import registry_quality as Q
from tabulant.sources.tables import read_pharma, read_trials
from tests.oracle import assert_same, duck

CASES = [
    ("registry_missing_profile", lambda t, p: Q.registry_missing_profile(t), Q.REGISTRY_MISSING_PROFILE_SQL),
    ("invalid_completion_values", lambda t, p: Q.invalid_completion_values(t), Q.INVALID_COMPLETION_VALUES_SQL),
    ("duplicate_study_ids", lambda t, p: Q.duplicate_study_ids(t), Q.DUPLICATE_STUDY_IDS_SQL),
    ("sponsor_name_variants", lambda t, p: Q.sponsor_name_variants(t), Q.SPONSOR_NAME_VARIANTS_SQL),
    ("study_duration_by_type", lambda t, p: Q.study_duration_by_type(t), Q.STUDY_DURATION_BY_TYPE_SQL),
    ("pharma_parent_list", lambda t, p: Q.pharma_parent_list(p), Q.PHARMA_PARENT_LIST_SQL),
    ("sponsor_value_subtract", lambda t, p: Q.sponsor_value_subtract(t, p), Q.SPONSOR_VALUE_SUBTRACT_SQL),
    ("registry_year_over_year", lambda t, p: Q.registry_year_over_year(t), Q.REGISTRY_YEAR_OVER_YEAR_SQL),
    ("status_transitions", lambda t, p: Q.status_transitions(t), Q.STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder, name, build, sql):
    base = request.getfixturevalue(folder)
    t, p = read_trials(spark, base), read_pharma(spark, base)
    assert_same(build(t, p), duck(base), sql)


def test_approx_duration_quantiles_within_rank_error(spark, sf_mid):
    t = read_trials(spark, sf_mid)
    exact = {
        r["type"]: sorted(x["duration"] for x in Q.study_durations(t).where(
            (Q.F.col("type") == r["type"]) if r["type"] is not None else Q.F.col("type").isNull()).collect())
        for r in Q.study_durations(t).select("type").distinct().collect()
    }
    for row in Q.approx_study_duration_quantiles(t).collect():
        values = exact[row["type"]]
        n = len(values)
        for p, got in ((0.5, row["median_months"]), (0.9, row["p90_months"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, got
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
