"""Line and archive ingest against a plain-Python reading of the same bytes."""

from __future__ import annotations

import io
import os
import zipfile

import duckdb
import pytest

from tabulant.sources import archives as A
from tabulant.sources import delimited as D
from tabulant.sources.tables import read_trial_archives, read_trial_lines

COLS = ["id", "sponsor", "status", "start", "completion", "type", "submission", "conditions", "interventions"]


def py_split(line: str) -> list[str]:
    """Character-level reading of the field rule, independent of the regex."""
    fields, i, n = [], 0, len(line)
    while True:
        j = line.find("|", i)
        if line.startswith('"', i):
            # try a quoted field: scan to a closing quote followed by '|' or end
            k = i + 1
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        k += 2
                        continue
                    if k + 1 == n or line[k + 1] == "|":
                        break
                    k = -1
                    break
                k += 1
            if 0 < k < n:
                fields.append(line[i:k + 1])
                if k + 1 == n:
                    return fields
                i = k + 2
                continue
        if j < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:j])
        i = j + 1


def py_value(f: str):
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return None if f == "" else f


def expected_lines(base):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{base}/trial_lines.parquet'").fetchall()
    header = {f: l for f, n, l in rows if n == 1}
    out, bad = [], []
    for f, n, l in rows:
        if l == header.get(f) or l == "":
            continue
        parts = py_split(l)
        if len(parts) == 9:
            out.append((f, n, *[py_value(p) for p in parts], f.split("export_")[1][:4]))
        else:
            bad.append((f, n))
    return sorted(out, key=str), sorted(bad)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_lines_parse_like_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows, quarantine = D.parse_registry_lines(read_trial_lines(spark, base))
    exp_rows, exp_bad = expected_lines(base)
    assert sorted([tuple(r) for r in rows.collect()], key=str) == exp_rows
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == exp_bad


def test_line_quality_adds_up(spark, sf_mid):
    q = D.export_line_quality(read_trial_lines(spark, sf_mid)).collect()
    assert q
    for r in q:
        assert r.n_lines == r.n_header + r.n_blank + r.n_data + r.n_malformed
        assert r.n_header >= 1


def test_quoted_pipe_and_doubled_quote(spark):
    # made-up lines for the test
    lines = spark.createDataFrame(
        [
            ("export_2020_x.psv", 1, "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"),
            ("export_2020_x.psv", 2, 'A1|"Acme | Sons"|Completed|Jan 2020|Feb 2020|Interventional|Jan 1, 2020|X,Y|'),
            ("export_2020_x.psv", 3, 'A2|"Say ""hi"""|Completed||||||'),
            ("export_2020_x.psv", 4, "A3|cut|after|four"),
            ("export_2020_x.psv", 5, ""),
            ("export_2020_x.psv", 6, "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions"),
        ],
        "file_name string, line_no bigint, line string",
    )
    rows, bad = D.parse_registry_lines(lines)
    got = {r.id: r for r in rows.collect()}
    assert got["A1"].sponsor == "Acme | Sons" and got["A1"].interventions is None
    assert got["A2"].sponsor == 'Say "hi"' and got["A2"].start is None
    assert got["A1"].file_year == "2020"
    assert [(r.line_no, r.n_fields) for r in bad.collect()] == [(4, 4)]


def expected_archive_rows(base):
    rows = duckdb.sql(f"SELECT archive_name, content FROM '{base}/trial_archives.parquet'").fetchall()
    out, unreadable = [], []
    for name, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            members = {i.filename: zf.read(i.filename) for i in zf.infolist()}
        except Exception:
            unreadable.append(name)
            continue
        for m, data in members.items():
            if not m.endswith(".csv"):
                continue
            lines = data.decode("utf-8").split("\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            lines = [l[:-1] if l.endswith("\r") else l for l in lines]
            header = lines[0]
            for n, l in enumerate(lines, start=1):
                if l == header or l == "":
                    continue
                parts = py_split(l)
                if len(parts) == 9:
                    out.append((name, m, n, *[py_value(p) for p in parts], m.split("clinicaltrial_")[1][:4]))
    return sorted(out, key=str), sorted(unreadable)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_archives_decode_like_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows, unreadable, _ = A.parse_archives(read_trial_archives(spark, base))
    exp_rows, exp_unreadable = expected_archive_rows(base)
    assert sorted([tuple(r) for r in rows.collect()], key=str) == exp_rows
    assert sorted(r.archive_name for r in unreadable.collect()) == exp_unreadable


def test_truncated_archive_is_quarantined(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("clinicaltrial_2021.csv", "Id|Sponsor|Status|Start|Completion|Type|Submission|Conditions|Interventions\n"
                    + "T1|S|Completed|Jan 2020|Jan 2021|I|x|A|B\r\n" * 50)
        zf.writestr("README.txt", "made-up readme for the test")
    whole = buf.getvalue()
    df = spark.createDataFrame(
        [("good.zip", None, whole), ("cut.zip", None, whole[: len(whole) // 2])],
        "archive_name string, delivered_at timestamp_ntz, content binary",
    )
    rows, unreadable, malformed = A.parse_archives(df)
    assert rows.count() == 50
    assert {r.archive_name for r in unreadable.collect()} == {"cut.zip"}
    assert malformed.count() == 0
    inv = A.archive_member_inventory(df).collect()
    assert {(r.archive_name, r.member, r.readable) for r in inv} == {
        ("good.zip", "clinicaltrial_2021.csv", True), ("good.zip", "README.txt", True), ("cut.zip", None, False)}
