"""Fault readings: validation, profiles, reproducible samples and splits, and
score-based baselines (ROC, AUC, threshold accuracy).

Validated readings are the input of every training step: ``fault_detected``
is 0 or 1, all ten features are finite, and exact repeats appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.functions.missing import is_finite
from tabulant.operators import curves, profiling
from tabulant.operators.sampling import keyed_order, keyed_sample, keyed_split
from tabulant.sources.catalog import replace_table
from tabulant.sources.tables import FAULT_FEATURES, FAULT_LABEL, read_fault_readings

NUMERIC_COLUMNS = FAULT_FEATURES + [FAULT_LABEL]
SEED = 101
SPLIT_WEIGHTS = [0.7, 0.2997, 0.0003]
SPLIT_NAMES = ["train", "test", "predict"]


# --- validation ---------------------------------------------------------------------


def failing_columns() -> F.Column:
    """Names of the columns that make a reading unusable for training."""
    checks = [F.when(~is_finite(F.col(c)) | F.col(c).isNull(), F.lit(c)) for c in FAULT_FEATURES]
    label_ok = F.col(FAULT_LABEL).isin(0, 1)
    checks.append(F.when(~F.coalesce(label_ok, F.lit(False)), F.lit(FAULT_LABEL)))
    return F.array_compact(F.array(*checks))


def validate_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct readings, quarantine with ``failing_columns``)."""
    marked = readings.withColumn("failing_columns", failing_columns())
    valid = marked.where(F.size("failing_columns") == 0).drop("failing_columns").distinct()
    quarantine = marked.where(F.size("failing_columns") > 0)
    return valid, quarantine


def valid_readings(readings: DataFrame) -> DataFrame:
    return validate_readings(readings)[0]


def fault_readings_load(
    spark: SparkSession,
    readings: DataFrame,
    table: str = "fault_readings_valid",
    quarantine_table: str = "fault_readings_quarantine",
) -> DataFrame:
    """Write validated readings and the quarantine (both replaced on rerun)."""
    valid, quarantine = validate_readings(readings)
    replace_table(valid, table)
    replace_table(quarantine, quarantine_table)
    return spark.table(table).orderBy("reading_id")


def fault_readings_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_readings_load(spark, read_fault_readings(spark, base_dir))


def _valid_conditions_sql() -> str:
    finite = " AND ".join(f"isfinite({c})" for c in FAULT_FEATURES)
    return f"fault_detected IN (0, 1) AND {finite}"


FAULT_READINGS_LOAD_SQL = f"""
SELECT DISTINCT * FROM fault_readings WHERE {_valid_conditions_sql()}
"""


# --- simple profiles ------------------------------------------------------------------


def fault_class_balance(readings: DataFrame) -> DataFrame:
    return readings.groupBy(FAULT_LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(FAULT_LABEL)


def fault_class_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_class_balance(read_fault_readings(spark, base_dir))


FAULT_CLASS_BALANCE_SQL = "SELECT fault_detected, count(*) AS n FROM fault_readings GROUP BY 1 ORDER BY 1"


def fault_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_profile(read_fault_readings(spark, base_dir))


FAULT_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR NOT (isfinite({c}) OR isinf({c}))" if c in FAULT_FEATURES else "")
    + ")::BIGINT AS n_missing FROM fault_readings"
    for c in ["reading_id", "machine_id", "read_at", "received_at"] + NUMERIC_COLUMNS
)


def fault_describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe(read_fault_readings(spark, base_dir), NUMERIC_COLUMNS)


def _describe_sql(columns, group: str | None) -> str:
    parts = []
    for c in columns:
        v = f"{c}::DOUBLE"
        keep = f"FILTER (WHERE isfinite({c}) OR isinf({c}))" if c in FAULT_FEATURES else ""
        sel = (f"{group}, " if group else "") + (
            f"'{c}' AS attribute, count({v}) {keep} AS n, avg({v}) {keep} AS mean, "
            f"stddev_samp({v}) {keep} AS stddev, min({v}) {keep} AS min, max({v}) {keep} AS max FROM fault_readings"
        )
        parts.append(f"SELECT {sel}" + (f" GROUP BY {group}" if group else ""))
    return "\nUNION ALL\n".join(parts)


FAULT_DESCRIBE_SQL = _describe_sql(NUMERIC_COLUMNS, None)


def fault_describe_by_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe(read_fault_readings(spark, base_dir), FAULT_FEATURES, [FAULT_LABEL])


FAULT_DESCRIBE_BY_LABEL_SQL = _describe_sql(FAULT_FEATURES, FAULT_LABEL)


def fault_box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.box_stats(read_fault_readings(spark, base_dir), NUMERIC_COLUMNS)


def _long_values_sql() -> str:
    return "WITH v AS (" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS attribute, {c}::DOUBLE AS value FROM fault_readings WHERE isfinite({c}::DOUBLE)"
        for c in NUMERIC_COLUMNS
    ) + ")\n"


FAULT_BOX_STATS_SQL = _long_values_sql() + """,
q AS (SELECT attribute, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY attribute)
SELECT q.attribute, q.n, q.q1, q.median, q.q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (attribute) GROUP BY ALL ORDER BY attribute
"""


def fault_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(read_fault_readings(spark, base_dir), NUMERIC_COLUMNS, 36)


FAULT_HISTOGRAM_SQL = _long_values_sql() + """,
s AS (SELECT attribute, min(value) AS mn, max(value) AS mx, count(*) AS total, (max(value) - min(value)) / 36 AS w
      FROM v GROUP BY attribute),
b AS (SELECT v.attribute, CASE WHEN w > 0 THEN least(floor((value - mn) / w), 35) ELSE 0 END::INTEGER AS bin
      FROM v JOIN s USING (attribute)),
c AS (SELECT attribute, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT attribute, mn, mx, total, w, unnest(CASE WHEN w > 0 THEN range(0, 36) ELSE [0] END)::INTEGER AS bin FROM s)
SELECT g.attribute, g.bin, mn + g.bin * w AS lo, CASE WHEN w = 0 THEN mx ELSE mn + (g.bin + 1) * w END AS hi,
  coalesce(c.n, 0)::BIGINT AS n, CASE WHEN w = 0 THEN NULL ELSE coalesce(c.n, 0) / (total * w) END AS density
FROM g LEFT JOIN c ON c.attribute = g.attribute AND c.bin = g.bin ORDER BY 1, 2
"""


def fault_kernel_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.kernel_density(read_fault_readings(spark, base_dir), NUMERIC_COLUMNS, 200)


FAULT_KERNEL_DENSITY_SQL = _long_values_sql() + """,
s AS (SELECT attribute, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS mn,
             (max(value) - min(value)) / 199 AS step FROM v GROUP BY attribute
      HAVING count(*) >= 2 AND max(value) > min(value) AND stddev_samp(value) > 0),
g AS (SELECT attribute, n, h, mn, step, unnest(range(0, 200))::INTEGER AS point FROM s)
SELECT g.attribute, g.point, mn + g.point * step AS x,
  sum(exp(-0.5 * pow((mn + g.point * step - v.value) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.attribute = g.attribute GROUP BY g.attribute, g.point, mn, step, n, h ORDER BY 1, 2
"""


def approx_fault_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_column_quantiles(read_fault_readings(spark, base_dir), NUMERIC_COLUMNS)


# --- repeats and arrival ---------------------------------------------------------------


def fault_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading ids with two or more rows, and whether all their rows are equal.

    Grouping on every column treats NaN as equal to NaN and NULL to NULL;
    the number of distinct versions per id tells whether the copies agree.
    """
    versions = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        versions.groupBy("reading_id")
        .agg(F.sum("_c").cast("bigint").alias("n_copies"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("n_copies") >= 2)
        .orderBy("reading_id")
    )


def fault_duplicate_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_duplicate_readings(read_fault_readings(spark, base_dir))


def delay_seconds(readings: DataFrame) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("read_at"), F.col("received_at")).cast("double") / 1e6


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading id (copies of a reading are identical)."""
    return readings.dropDuplicates(["reading_id"])


def fault_arrival_delay_profile(readings: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per machine: distinct readings, late readings and the worst delay."""
    per_reading = readings.groupBy("machine_id", "reading_id").agg(F.max(delay_seconds(readings)).alias("_d"))
    return (
        per_reading.groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("_d") > F.lit(late_after)).alias("n_late"),
            F.max("_d").alias("max_delay_seconds"),
        )
        .orderBy("machine_id")
    )


def fault_arrival_delay_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_arrival_delay_profile(read_fault_readings(spark, base_dir))


FAULT_ARRIVAL_DELAY_PROFILE_SQL = """
WITH r AS (SELECT machine_id, reading_id, max(epoch_us(received_at) - epoch_us(read_at)) / 1e6 AS d
           FROM fault_readings GROUP BY machine_id, reading_id)
SELECT machine_id, count(*) AS n_readings, count(*) FILTER (WHERE d > 3600) AS n_late, max(d) AS max_delay_seconds
FROM r GROUP BY machine_id ORDER BY machine_id
"""


def fault_machine_fault_rates(readings: DataFrame) -> DataFrame:
    per_reading = readings.groupBy("machine_id", "reading_id").agg(F.max(FAULT_LABEL).alias("_f"))
    return (
        per_reading.groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("_f") == 1).alias("n_faults"))
        .withColumn("fault_rate", F.col("n_faults") / F.col("n_readings"))
        .orderBy("machine_id")
    )


def fault_machine_fault_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_machine_fault_rates(read_fault_readings(spark, base_dir))


FAULT_MACHINE_FAULT_RATES_SQL = """
WITH r AS (SELECT machine_id, reading_id, max(fault_detected) AS f FROM fault_readings GROUP BY ALL)
SELECT machine_id, count(*) AS n_readings, count(*) FILTER (WHERE f = 1) AS n_faults,
  count(*) FILTER (WHERE f = 1) / count(*) AS fault_rate
FROM r GROUP BY machine_id ORDER BY machine_id
"""


# --- samples, orders and splits ------------------------------------------------------------

_U_SQL = "(('0x' || substr(md5('{salt}:' || reading_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"


def fault_sample(readings: DataFrame, fraction: float = 0.2, salt: str = f"sample:{SEED}") -> DataFrame:
    return keyed_sample(readings, "reading_id", fraction, salt)


def fault_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_sample(read_fault_readings(spark, base_dir))


FAULT_SAMPLE_SQL = f"SELECT * FROM fault_readings WHERE {_U_SQL.format(salt='sample:101')} < 0.2"


def fault_shuffle_order(readings: DataFrame, salt: str = f"shuffle:{SEED}") -> DataFrame:
    ordered = keyed_order(valid_readings(readings).select("reading_id"), "reading_id", salt)
    return ordered.select("reading_id", "position", "u").orderBy("position")


def fault_shuffle_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_shuffle_order(read_fault_readings(spark, base_dir))


FAULT_SHUFFLE_ORDER_SQL = f"""
WITH v AS ({FAULT_READINGS_LOAD_SQL}), u AS (SELECT reading_id, {_U_SQL.format(salt='shuffle:101')} AS u FROM v)
SELECT reading_id, row_number() OVER (ORDER BY u, reading_id) AS position, u FROM u ORDER BY position
"""


def assign_split(readings: DataFrame, seed: int = SEED) -> DataFrame:
    """Validated readings with ``u`` and ``split`` (train, test or predict)."""
    return keyed_split(valid_readings(readings), "reading_id", SPLIT_WEIGHTS, SPLIT_NAMES, str(seed))


def fault_split(readings: DataFrame, seed: int = SEED) -> DataFrame:
    return assign_split(readings, seed).select("reading_id", "split", "u").orderBy("reading_id")


def fault_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_split(read_fault_readings(spark, base_dir))


FAULT_SPLIT_SQL = f"""
WITH v AS ({FAULT_READINGS_LOAD_SQL}), u AS (SELECT reading_id, {_U_SQL.format(salt='101')} AS u FROM v)
SELECT reading_id, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.9997 THEN 'test' ELSE 'predict' END AS split, u
FROM u ORDER BY reading_id
"""


# --- score baselines --------------------------------------------------------------------------


def fault_roc_curve(readings: DataFrame, score: str = "vibration") -> DataFrame:
    return curves.roc_curve(valid_readings(readings), score, FAULT_LABEL)


def fault_roc_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_roc_curve(read_fault_readings(spark, base_dir))


FAULT_ROC_CURVE_SQL = f"""
WITH v AS ({FAULT_READINGS_LOAD_SQL}),
t AS (SELECT count(*) FILTER (WHERE fault_detected = 1) AS p, count(*) FILTER (WHERE fault_detected = 0) AS n FROM v),
s AS (SELECT DISTINCT vibration AS threshold FROM v)
SELECT threshold::DOUBLE AS threshold,
  (SELECT count(*) FROM v WHERE fault_detected = 0 AND vibration >= threshold) / n AS fpr,
  (SELECT count(*) FROM v WHERE fault_detected = 1 AND vibration >= threshold) / p AS tpr
FROM s, t WHERE p > 0 AND n > 0
UNION ALL SELECT NULL, 0.0, 0.0 FROM t WHERE p > 0 AND n > 0
"""


def feature_scores(readings: DataFrame) -> DataFrame:
    """(attribute, value, label) for every feature of every valid reading."""
    valid = valid_readings(readings)
    return valid.select(*FAULT_FEATURES, FAULT_LABEL).unpivot(
        [FAULT_LABEL], FAULT_FEATURES, "attribute", "value"
    )


def fault_feature_auc(readings: DataFrame) -> DataFrame:
    """Exact AUC of each feature; NULL, with both counts, where a label is absent."""
    found = curves.auc(feature_scores(readings), "value", FAULT_LABEL, ["attribute"])
    every = readings.sparkSession.createDataFrame([(c,) for c in FAULT_FEATURES], "attribute string")
    return every.join(found, "attribute", "left").fillna(0, ["n_pos", "n_neg"]).orderBy("attribute")


def fault_feature_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_feature_auc(read_fault_readings(spark, base_dir))


FAULT_FEATURE_AUC_SQL = f"""
WITH v AS ({FAULT_READINGS_LOAD_SQL}),
l AS (UNPIVOT (SELECT {', '.join(FAULT_FEATURES)}, fault_detected FROM v)
      ON {', '.join(FAULT_FEATURES)} INTO NAME attribute VALUE value),
r AS (SELECT attribute, fault_detected, rank() OVER (PARTITION BY attribute ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY attribute, value) AS ties FROM l),
m AS (SELECT attribute, fault_detected, rk + (ties - 1) / 2.0 AS midrank FROM r)
SELECT attribute, count(*) FILTER (WHERE fault_detected = 1) AS n_pos,
  count(*) FILTER (WHERE fault_detected = 0) AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN
    (sum(midrank) FILTER (WHERE fault_detected = 1) - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM m GROUP BY attribute ORDER BY attribute
"""


def fault_feature_auc_binned(readings: DataFrame, bins: int = 200) -> DataFrame:
    valid = valid_readings(readings)
    return curves.auc_binned(valid, FAULT_FEATURES, FAULT_LABEL, bins).orderBy("attribute")


def fault_feature_auc_binned_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_feature_auc_binned(read_fault_readings(spark, base_dir))


def fault_threshold_accuracy(readings: DataFrame, score: str = "vibration", threshold: float = 2.5) -> DataFrame:
    valid = valid_readings(readings)
    scored = valid.select(
        F.when(F.col(score) > F.lit(threshold), 1).otherwise(0).alias("prediction"), FAULT_LABEL
    )
    return curves.accuracy(scored, "prediction", FAULT_LABEL)


def fault_threshold_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_threshold_accuracy(read_fault_readings(spark, base_dir))


FAULT_THRESHOLD_ACCURACY_SQL = f"""
WITH v AS ({FAULT_READINGS_LOAD_SQL})
SELECT count(*) AS n, count(*) FILTER (WHERE (CASE WHEN vibration > 2.5 THEN 1 ELSE 0 END) = fault_detected) AS n_correct,
  CASE WHEN count(*) > 0 THEN n_correct / n END AS accuracy FROM v
"""


def fault_feature_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of each pair of features, over all valid readings and per label.

    One aggregation holds every pair; a pair without spread, or with fewer than
    two readings, has NULL.
    """
    valid = valid_readings(readings)
    pairs = [(a, b) for i, a in enumerate(FAULT_FEATURES) for b in FAULT_FEATURES[i + 1 :]]
    groups = valid.sparkSession.createDataFrame([(None,), (0,), (1,)], "label int")
    rows = valid.select(*FAULT_FEATURES, F.explode(F.array(F.lit(None).cast("int"), F.col(FAULT_LABEL).cast("int"))).alias("own"))

    def correlation(a: str, b: str) -> F.Column:
        varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varied, F.corr(a, b))

    found = rows.groupBy("own").agg(
        F.count("*").alias("n"),
        F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), correlation(a, b).alias("r")) for a, b in pairs]).alias("found"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(None).cast("double").alias("r")) for a, b in pairs])
    return (
        groups.join(found, F.col("label").eqNullSafe(F.col("own")), "left")
        .select("label", F.coalesce("n", F.lit(0)).alias("n"), F.inline(F.coalesce("found", names)))
        .select("label", F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "n", F.col("r").alias("correlation"))
    )


def fault_feature_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_feature_correlation(read_fault_readings(spark, base_dir))
