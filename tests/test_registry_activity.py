"""Questions about change and activity, raw lines and approximate counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tabulant.plans import registry as R
from tabulant.plans import registry_activity as A
from tabulant.sources.tables import read_pharma, read_trial_lines, read_trials
from tests.oracle import assert_same, duck

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
CASES = [
    ("intervention_kind_frequency", lambda t, p: A.intervention_kind_frequency(t), A.INTERVENTION_KIND_FREQUENCY_SQL),
    ("sponsor_status_share", lambda t, p: A.sponsor_status_share(t), A.SPONSOR_STATUS_SHARE_SQL),
    ("sponsor_penalty_profile", A.sponsor_penalty_profile, A.SPONSOR_PENALTY_PROFILE_SQL),
]


@pytest.fixture(params=["sf_mid", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, base, name, build, sql):
    assert_same(build(read_trials(spark, base), read_pharma(spark, base)), duck(base), sql)


def _month(text: str | None) -> int | None:
    found = re.fullmatch("([A-Za-z]{3}) ([0-9]{4})", text or "")
    return int(found[2]) * 12 + MONTHS.index(found[1].lower()) if found and found[1].lower() in MONTHS else None


def test_completion_slip(spark, base):
    last = defaultdict(list)
    trials = read_trials(spark, base).collect()
    for r in trials:
        if r.id is not None:
            last[r.file_year, r.id].append((r.landed_at, -1 if _month(r.completion) is None else _month(r.completion)))
    years, expected = sorted({r.file_year for r in trials}, key=int), {}
    for before, year in zip(years, years[1:]):
        for file_year, study in last:
            if file_year == year and (before, study) in last:
                now, then = max(last[year, study])[1], max(last[before, study])[1]
                expected[year, study] = None if min(now, then) < 0 else now - then
    got = A.completion_slip(read_trials(spark, base)).collect()
    assert len(got) == len(expected) and {(r.file_year, r.id): r.slip_months for r in got} == expected


def test_studies_under_way(spark, base):
    spans = [(_month(r.start), _month(r.completion)) for r in read_trials(spark, base).where("file_year = '2021'").collect()]
    spans = [(a, b) for a, b in spans if a is not None and b is not None and a <= b]
    began, ended = Counter(a for a, _ in spans), Counter(b for _, b in spans)
    expected = [
        (m // 12, m % 12 + 1, MONTHS[m % 12].title(), began[m], ended[m], sum(a <= m <= b for a, b in spans))
        for m in range(min(began), max(ended) + 1)
    ]
    assert [tuple(r) for r in A.studies_under_way_per_month(read_trials(spark, base)).collect()] == expected


def test_raw_lines_are_cut_at_every_delimiter(spark, base):
    lines = {(r.file_name, r.line_no): r.line for r in read_trial_lines(spark, base).collect()}
    expected = {k: line.split("|") for k, line in lines.items() if line != lines.get((k[0], 1))}
    got = A.raw_line_fields(read_trial_lines(spark, base)).collect()
    assert len(got) == len(expected) and {(r.file_name, r.line_no): r.fields for r in got} == expected


def test_approximate_counts_are_near(spark, base):
    trials = read_trials(spark, base)
    rows = trials.collect()
    for r in R.approx_distinct_studies(trials).collect():
        exact = len({x.id for x in rows if x.file_year == r.file_year and x.id is not None})
        assert abs(r.n_studies_approx - exact) <= 0.05 * exact
    items = Counter(i for x in rows if x.file_year == "2021" and x.conditions is not None for i in x.conditions.split(","))
    total, got = sum(items.values()), {r.condition: r.n_approx for r in R.approx_condition_heavy_hitters(trials).collect()}
    assert {i for i, n in items.items() if n >= 0.005 * total} <= set(got)
    assert all(items[i] >= 0.0025 * total and abs(n - items[i]) <= 0.001 * total for i, n in got.items())
