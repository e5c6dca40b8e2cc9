"""Fault profiles, samples, splits and score baselines against DuckDB and
brute-force Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabulant.plans import faults as FP
from tabulant.sources.tables import read_fault_readings
from tests.oracle import assert_same, duck

JOBS = [
    ("fault_readings_load", lambda s, b: FP.valid_readings(read_fault_readings(s, b)), FP.FAULT_READINGS_LOAD_SQL, False),
    ("fault_class_balance", FP.fault_class_balance_job, FP.FAULT_CLASS_BALANCE_SQL, True),
    ("fault_missing_profile", FP.fault_missing_profile_job, FP.FAULT_MISSING_PROFILE_SQL, False),
    ("fault_describe", FP.fault_describe_job, FP.FAULT_DESCRIBE_SQL, False),
    ("fault_describe_by_label", FP.fault_describe_by_label_job, FP.FAULT_DESCRIBE_BY_LABEL_SQL, False),
    ("fault_box_stats", FP.fault_box_stats_job, FP.FAULT_BOX_STATS_SQL, True),
    ("fault_histogram", FP.fault_histogram_job, FP.FAULT_HISTOGRAM_SQL, True),
    ("fault_kernel_density", FP.fault_kernel_density_job, FP.FAULT_KERNEL_DENSITY_SQL, True),
    ("fault_arrival_delay_profile", FP.fault_arrival_delay_profile_job, FP.FAULT_ARRIVAL_DELAY_PROFILE_SQL, True),
    ("fault_machine_fault_rates", FP.fault_machine_fault_rates_job, FP.FAULT_MACHINE_FAULT_RATES_SQL, True),
    ("fault_sample", FP.fault_sample_job, FP.FAULT_SAMPLE_SQL, False),
    ("fault_shuffle_order", FP.fault_shuffle_order_job, FP.FAULT_SHUFFLE_ORDER_SQL, True),
    ("fault_split", FP.fault_split_job, FP.FAULT_SPLIT_SQL, True),
    ("fault_roc_curve", FP.fault_roc_curve_job, FP.FAULT_ROC_CURVE_SQL, False),
    ("fault_feature_auc", FP.fault_feature_auc_job, FP.FAULT_FEATURE_AUC_SQL, True),
    ("fault_threshold_accuracy", FP.fault_threshold_accuracy_job, FP.FAULT_THRESHOLD_ACCURACY_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ordered", JOBS, ids=[j[0] for j in JOBS])
def test_matches_duckdb(spark, request, folder, name, job, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck(base), sql, ordered=ordered)


def test_split_is_partition_independent(spark, sf_mid):
    readings = read_fault_readings(spark, sf_mid)
    a = {tuple(r) for r in FP.fault_split(readings).collect()}
    b = {tuple(r) for r in FP.fault_split(readings.repartition(7)).collect()}
    assert a == b
    assert {r[1] for r in a} <= {"train", "test", "predict"}


def test_binned_auc_within_tolerance(spark, sf_mid):
    readings = read_fault_readings(spark, sf_mid)
    exact = {r.attribute: r.auc for r in FP.fault_feature_auc(readings).collect()}
    for r in FP.fault_feature_auc_binned(readings).collect():
        assert abs(r.auc - exact[r.attribute]) <= 0.01


def test_approx_quantiles_within_rank(spark, sf_mid):
    readings = read_fault_readings(spark, sf_mid)
    rows = FP.approx_fault_quantiles_job(spark, sf_mid).collect()
    assert {r.attribute for r in rows} == set(FP.NUMERIC_COLUMNS)
    for r in rows:
        vals = sorted(
            x[0] for x in readings.select(F.col(r.attribute).cast("double")).collect()
            if x[0] is not None and math.isfinite(x[0])
        )
        n = len(vals)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_duplicates_brute_force(spark, odd_dir):
    readings = read_fault_readings(spark, odd_dir)
    rows = [tuple(r) for r in readings.collect()]
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    expected = {k: (len(v), len(set(v)) == 1) for k, v in by_id.items() if len(v) >= 2}
    got = {r.reading_id: (r.n_copies, r.identical) for r in FP.fault_duplicate_readings(readings).collect()}
    assert got == expected


def test_small_box_hist_density_cases(spark):
    from tabulant.operators import profiling

    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "v double")
    box = profiling.box_stats(df, ["v"]).collect()[0]
    assert (box.q1, box.median, box.q3, box.lo_whisker, box.hi_whisker, box.n_outliers) == (3, 5, 7, 1, 8, 1)
    hist = {r.bin: r.n for r in profiling.histogram(df, ["v"], 36).collect()}
    assert (hist[0], hist[1], hist[2], hist[35], sum(hist.values())) == (3, 3, 2, 1, 9)
    const = profiling.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), ["v"]).collect()
    assert [(r.bin, r.lo, r.hi, r.n, r.density) for r in const] == [(0, 2.0, 2.0, 2, None)]
    desc = profiling.describe(df, ["v"]).collect()[0]
    assert math.isclose(desc.mean, 15.111111, rel_tol=1e-6) and math.isclose(desc.stddev, 31.915688, rel_tol=1e-6)
