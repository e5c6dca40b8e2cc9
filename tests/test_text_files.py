"""Delimited files round-trip through the CSV, line and catalog readers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulant.sources import text_files as TF
from tabulant.sources.tables import TRIALS_SCHEMA, read_month_names, read_pharma, read_trials


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_pipe_csv_round_trip(spark, sf_small, scratch):
    trials = read_trials(spark, sf_small).drop("landed_at")
    schema = TRIALS_SCHEMA.__class__([f for f in TRIALS_SCHEMA.fields if f.name != "landed_at"])
    path = os.path.join(scratch, "trials_psv")
    trials.write.mode("overwrite").option("sep", "|").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = TF.read_delimited(spark, path, "|", schema)
    as_written = trials.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in trials.columns])
    assert _rows(back) == _rows(as_written)
    table = TF.register_external_csv(spark, "ext_trials", path, "|")
    assert table.count() == trials.count()
    assert TF.register_external_csv(spark, "ext_trials", path, "|").count() == trials.count()


def test_comma_csv_keeps_quoted_commas(spark, sf_small, scratch):
    pharma = read_pharma(spark, sf_small).select("company", "parent_company")
    path = os.path.join(scratch, "pharma_csv")
    pharma.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = TF.read_delimited(spark, path, ",", pharma.schema)
    as_written = pharma.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in pharma.columns])
    assert _rows(back) == _rows(as_written)


def test_split_lines_drop_every_header_repeat(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    # made-up export lines for the test
    with open(path, "w") as fh:
        fh.write("Id|Sponsor\nT1|A\nId|Sponsor\nT2|\n")
    rows = TF.read_split_lines(spark, path).collect()
    assert [r.fields for r in rows] == [["T1", "A"], ["T2", ""]]


def test_month_dimension_matches_table(spark, sf_small):
    assert _rows(TF.month_dimension(spark)) == _rows(read_month_names(spark, sf_small))
