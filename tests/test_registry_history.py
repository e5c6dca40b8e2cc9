"""Version history and consolidation against DuckDB and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tabulant.plans import registry_history as H
from tests.oracle import assert_same, duck


def _trials(spark, rows):
    """Rows of (id, status, file_year, day of landing); the other texts are NULL."""
    full = [(i, None, s, None, None, None, None, None, None, y, dt.datetime(2021, 1, d)) for i, s, y, d in rows]
    names = "id, sponsor, status, start, completion, type, submission, conditions, interventions, file_year".split(", ")
    schema = ", ".join(f"{n} string" for n in names) + ", landed_at timestamp_ntz"
    return spark.createDataFrame(full, schema)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_history_matches_duckdb(spark, request, folder):
    base = request.getfixturevalue(folder)
    history = H.version_history_job(spark, base, table=f"t_versions_{folder}")
    assert_same(history, duck(base), H.VERSION_HISTORY_SQL)
    assert H.version_history_job(spark, base, table=f"t_versions_{folder}").count() == history.count()


def test_returning_state_opens_a_version(spark):
    rows = [("a", "x", "2019", 1), ("a", "x", "2019", 1), ("a", "x", "2020", 2), ("a", None, "2020", 3), ("a", "x", "2021", 4), (None, "x", "2021", 4)]
    got = H.version_history(_trials(spark, rows)).orderBy("version_no").collect()
    assert [(r.version_no, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, "x", 1, 3), (2, None, 3, 4), (3, "x", 4, None),
    ]


def test_consolidation_prefers_year_source_and_landing(spark):
    table = _trials(spark, [("a", "old", "2020", 1), ("b", "first", "2021", 1), ("b", "later", "2021", 2), ("c", None, "2021", 1), ("c", "z", "2021", 1)])
    archive = _trials(spark, [("a", "newer", "2021", 1), ("b", "archive", "2021", 9)])
    lines = _trials(spark, [("a", "line", "2021", 1), ("d", "line", "2019", 1), (None, "line", "2021", 1)])
    got = {r.id: (r.status, r.file_year, r.source) for r in H.consolidated(table, archive, lines).collect()}
    assert got == {
        "a": ("newer", "2021", "archive"), "b": ("later", "2021", "table"), "c": ("z", "2021", "table"), "d": ("line", "2019", "lines"),
    }
