"""Tables can be written again by a new process over the same warehouse, and a
failed write leaves the old table readable."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tabulant.plans.registry_tables import load_years
from tabulant.sources.catalog import replace_table
from tabulant.sources.delimited import split_fields
from tabulant.sources.tables import read_trials

SCRIPT = """
import sys
from tabulant.session import local_session
from tabulant.plans import faults, registry_quality, registry_tables
spark = local_session(cores=2, scratch_dir=sys.argv[1])
for job in (registry_tables.registry_table_load_job, registry_tables.registry_partitioned_write_job,
            registry_tables.registry_snapshot_merge_job, registry_quality.pharma_parent_list_job, faults.fault_readings_load_job):
    print("rows", job(spark, sys.argv[2]).count())
"""


def test_writers_run_again_in_a_new_process(tmp_path, sf_small):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    command = [sys.executable, "-c", SCRIPT, str(tmp_path), sf_small]
    first, second = (
        [line for line in subprocess.run(command, env=env, check=True, capture_output=True, text=True).stdout.split("\n") if "rows" in line]
        for _ in range(2)
    )
    assert len(first) == 5 and first == second


def test_failed_write_keeps_the_old_table(spark):
    replace_table(spark.range(3), "t_kept")
    with pytest.raises(Exception):
        replace_table(spark.range(9).select(F.raise_error(F.lit("stop")).alias("id")), "t_kept")
    assert spark.table("t_kept").count() == 3


def _locations(spark, name):
    return [r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r["col_name"] == "Location"]


def test_stop_at_any_statement_leaves_a_whole_table(spark, monkeypatch):
    """A stop is made up here by failing the first, second, ... catalog statement."""
    replace_table(spark.range(3), "t_whole")
    usual = type(spark).sql
    for allowed in range(4):
        left = [allowed]

        def sql(self, *args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("stopped")
            return usual(self, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "sql", sql)
            try:
                replace_table(spark.range(5), "t_whole")
            except RuntimeError:
                pass
        assert spark.table("t_whole").count() in (3, 5)
    assert spark.table("t_whole").count() == 5


def test_old_versions_are_removed(spark, sf_small):
    replace_table(spark.range(3), "t_versions")
    old = _locations(spark, "t_versions")[0].removeprefix("file:")
    assert os.path.isdir(old)
    replace_table(spark.table("t_versions").withColumn("id", F.col("id") + 1), "t_versions")
    assert not os.path.exists(old) and {r.id for r in spark.table("t_versions").collect()} == {1, 2, 3}
    replace_table(spark.range(2).toDF("other"), "t_versions")
    assert spark.table("t_versions").columns == ["other"] and spark.table("t_versions").count() == 2
    trials = read_trials(spark, sf_small)
    load_years(spark, trials, "t_versions_by_year")
    load_years(spark, trials, "t_versions_by_year", ["2020"])
    assert spark.table("t_versions_by_year").count() == trials.count()


def test_year_without_rows_is_cleared(spark, sf_small):
    trials = read_trials(spark, sf_small)
    load_years(spark, trials, "t_cleared")
    load_years(spark, trials.where("file_year <> '2020'"), "t_cleared", ["2020"])
    assert {r[0] for r in spark.table("t_cleared").select("file_year").distinct().collect()} == {"2019", "2021"}


def test_long_quoted_field_parses(spark):
    line = 'a|"' + "x|" * 50_000 + '"|b'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert [len(f) for f in fields] == [1, 100_002, 1]
