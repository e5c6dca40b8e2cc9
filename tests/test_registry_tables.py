"""Catalog loads, partitioned writes and snapshot merges: laws and oracles."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulant.plans import registry_tables as RT
from tabulant.sources.tables import read_trials
from tests.oracle import assert_same, duck


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_table_load_is_rerun_safe(spark, sf_small):
    trials = read_trials(spark, sf_small)
    first = RT.registry_table_load_job(spark, sf_small, table="t_load", view="t_load_view")
    assert first.count() == trials.count()
    again = RT.registry_table_load_job(spark, sf_small, table="t_load", view="t_load_view")
    assert _multiset(again) == _multiset(trials)
    assert spark.table("t_load_view").count() == trials.count()


def test_partitioned_write_laws(spark, sf_small):
    trials = read_trials(spark, sf_small)
    all_at_once = RT.registry_partitioned_write_job(spark, sf_small, table="t_part_a")
    expected = _multiset(trials.select(*RT.TRIALS_COLUMNS))
    assert _multiset(all_at_once) == expected
    for year in ["2021", "2019", "2020", "2021"]:
        RT.load_years(spark, trials, "t_part_b", [year])
    assert _multiset(spark.table("t_part_b").select(*RT.TRIALS_COLUMNS)) == expected
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS t_part_b").collect()}
    assert parts == {"file_year=2019", "file_year=2020", "file_year=2021"}


def test_snapshot_merge_matches_duckdb_and_is_idempotent(spark, sf_mid):
    merged = RT.registry_snapshot_merge_job(spark, sf_mid, table="t_current")
    assert_same(merged, duck(sf_mid), RT.REGISTRY_SNAPSHOT_MERGE_SQL)
    before = _multiset(merged)
    RT.upsert_latest(spark, read_trials(spark, sf_mid), "t_current")
    assert _multiset(spark.table("t_current").select(*RT.TRIALS_COLUMNS)) == before


def test_snapshot_merge_on_odd_rows(spark, odd_dir):
    merged = RT.registry_snapshot_merge_job(spark, odd_dir, table="t_current_odd")
    assert_same(merged, duck(odd_dir), RT.REGISTRY_SNAPSHOT_MERGE_SQL)
    assert merged.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_report_writes_five_tables(spark, sf_small):
    summary = RT.registry_report_job(spark, sf_small).collect()
    assert [r.question for r in summary] == RT.REPORT_QUESTIONS
    for r in summary:
        assert spark.table(r.table_name).count() == r.n_rows
