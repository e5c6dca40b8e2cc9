"""Typed rows, the sponsor directory, changes per column, completion curves,
incidents and drift, against DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabulant.plans import fault_monitoring as M
from tabulant.plans import registry_activity as A
from tabulant.plans import registry_cleaning as C
from tabulant.plans import registry_history as H
from tabulant.plans.faults import valid_readings
from tabulant.sources.tables import FAULT_FEATURES, read_fault_readings, read_trials
from tests.oracle import assert_same, duck

MONTHS = "January February March April May June July August September October November December".split()


@pytest.fixture(params=["sf_mid", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_directory_matches_duckdb(spark, base):
    assert_same(C.sponsor_directory_job(spark, base, "t_directory"), duck(base), C.SPONSOR_DIRECTORY_SQL)


def test_field_churn_matches_duckdb(spark, base):
    assert_same(H.field_churn_job(spark, base), duck(base), H.FIELD_CHURN_SQL)


def test_incidents_match_duckdb(spark, base):
    assert_same(M.fault_incidents_job(spark, base), duck(base), M.FAULT_INCIDENTS_SQL)


def _read_date(text: str | None, format: str) -> dt.date | None:
    """A date by one of Python's formats, if the text is written with a four-digit year and single spaces."""
    for month in ("%B", "%b"):
        try:
            found = dt.datetime.strptime(text or "", format.replace("MONTH", month)).date()
        except ValueError:
            continue
        return found if found.year >= 1000 and "  " not in text else None
    return None


def test_typed_rows(spark, base):
    expected = Counter()
    for r in set(read_trials(spark, base).collect()):
        text = {c: v.strip() or None if isinstance(v, str) else v for c, v in r.asDict().items()}
        months = [_read_date(text[c], "MONTH %Y") or _read_date(text[c], "%Y-%m") for c in ("start", "completion")]
        day = _read_date(text["submission"], "MONTH %d, %Y")
        lists = [None if r[c] is None else tuple(i.strip() for i in r[c].split(",") if i.strip()) for c in ("conditions", "interventions")]
        bad = tuple(c for c, v in zip(("start", "completion", "submission"), [*months, day]) if text[c] and v is None)
        expected[text["id"], text["sponsor"], text["status"], *months, text["type"], day, *lists, r.file_year, r.landed_at, bad] += 1
    typed = C.typed_registry_job(spark, base, "t_typed").collect()
    assert Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in typed) == expected


def test_dates_as_written(spark):
    texts = ["Mar 2021", "MARCH 2021", "sept 2021", "2021-03", "2021-13", "0999-03", "Mar  2021", "Mar 2021 x", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(C.first_of_month(C.F.col("t"))).collect()
    assert [r[0] and r[0].isoformat() for r in got] == ["2021-03-01"] * 2 + [None, "2021-03-01"] + [None] * 6
    texts = ["Feb 29, 2020", "february 9, 2021", "Feb 29, 2021", "Apr 31, 2021", "May 0, 2021", "May 05, 2021", "May 5 2021"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(C.named_day(C.F.col("t"))).collect()
    assert [r[0] and r[0].isoformat() for r in got] == ["2020-02-29", "2021-02-09", None, None, None, "2021-05-05", None]


def test_completion_curve(spark, base):
    def month(text):
        name, _, year = (text or "").partition(" ")
        short = [m[:3].lower() for m in MONTHS]
        return int(year) * 12 + short.index(name.lower()) if name.lower() in short and len(year) == 4 and year.isdecimal() else None

    def order(r):
        return (-r.landed_at.timestamp(), *[(r[c] is None, r[c] or "") for c in ("status", "start", "completion", "type")])

    latest, studies = {}, defaultdict(list)
    for r in read_trials(spark, base).collect():
        if r.file_year == "2021" and r.id is not None:
            latest[r.id] = min(latest.get(r.id, r), r, key=order)
    for r in latest.values():
        start, end, close = month(r.start), month(r.completion), 2021 * 12 + 11
        if start is not None and end is not None and min(end, close) >= start:
            studies[r.type].append((min(end, close) - start, r.status == "Completed" and end <= close))
    expected = {}
    for kind, found in studies.items():
        share = 1.0
        for m in sorted({m for m, done in found if done}):
            at_risk, done = sum(n >= m for n, _ in found), sum(f == (m, True) for f in found)
            share *= 1 - done / at_risk
            expected[kind, m] = (at_risk, done, pytest.approx(share))
    got = A.study_completion_curve_job(spark, base).collect()
    assert {(r.type, r.months): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_incidents_over_several_days(spark):
    """A run goes on over midnight and whole days; a run per edge of one day stays apart."""
    hours = [(1, 1), (5, 0), (20, 1), (30, 1), (55, 1), (80, 0), (81, 1), (82, None), (90, 1)]
    start = dt.datetime(2021, 1, 1)
    rows = [(i, m, start + dt.timedelta(hours=h), f) for m in (1, 2) for i, (h, f) in enumerate(hours, 10 * m)]
    readings = spark.createDataFrame(rows + rows[:3], "reading_id long, machine_id long, read_at timestamp_ntz, fault_detected int")
    got = {r.first_reading_id: r for r in M.fault_incidents(readings).collect()}
    assert {i: r.n_readings for i, r in got.items()} == {10 * m + k: n for m in (1, 2) for k, n in ((0, 1), (2, 3), (6, 1), (8, 1))}
    assert got[12].ended_at == start + dt.timedelta(hours=55) and got[12].recovered_at == start + dt.timedelta(hours=80)
    assert got[16].recovered_at == start + dt.timedelta(hours=82) and got[18].recovered_at is None


def test_drift_is_the_largest_gap(spark, base):
    parts = defaultdict(list)
    readings = read_fault_readings(spark, base)
    for r in valid_readings(readings).collect():
        parts[r.read_at.year, (r.read_at.month + 2) // 3].append([r[c] for c in FAULT_FEATURES])
    got = {(r.year, r.quarter, r.attribute): r for r in M.fault_feature_drift(readings).collect()}
    quarters = sorted(parts)
    assert set(got) == {(*q, c) for q in quarters[1:] for c in FAULT_FEATURES}
    for q in quarters[1:]:
        before, now = np.array([v for p in quarters if p < q for v in parts[p]]), np.array(parts[q])
        for i, c in enumerate(FAULT_FEATURES):
            a, b = np.sort(before[:, i]), np.sort(now[:, i])
            at = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert (got[*q, c].n_before, got[*q, c].n) == (len(a), len(b)) and got[*q, c].distance == pytest.approx(gap)
    assert M.fault_feature_drift(readings.where("reading_id < 0")).count() == 0
