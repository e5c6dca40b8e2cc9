"""Declared schemas and readers for the registry and fault tables.

Every reader passes its schema, so no job pays for schema inference and the
column types cannot drift between files. Parquet scans then prune columns and
push filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Registry rows as exported: all text, plus the file tag and landing time.
REGISTRY_TEXT_COLUMNS = [
    "id",
    "sponsor",
    "status",
    "start",
    "completion",
    "type",
    "submission",
    "conditions",
    "interventions",
]

TRIALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REGISTRY_TEXT_COLUMNS]
    + [
        T.StructField("file_year", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

TRIAL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TRIAL_ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PHARMA_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("parent_company", T.StringType()),
        T.StructField("penalty_amount", T.StringType()),
        T.StructField("penalty_year", T.IntegerType()),
        T.StructField("offense_group", T.StringType()),
        T.StructField("hq_country_of_parent", T.StringType()),
    ]
)

MONTH_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("month_no", T.IntegerType()),
    ]
)

# Sensor features of a fault reading, in table order.
FAULT_FEATURES = [
    "temperature",
    "vibration",
    "pressure",
    "humidity",
    "rotational_speed",
    "torque",
    "voltage",
    "current",
    "acoustic_level",
    "oil_particles",
]
FAULT_LABEL = "fault_detected"

FAULT_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FAULT_FEATURES]
    + [T.StructField(FAULT_LABEL, T.IntegerType())]
)

SCHEMAS = {
    "trials": TRIALS_SCHEMA,
    "trial_lines": TRIAL_LINES_SCHEMA,
    "trial_archives": TRIAL_ARCHIVES_SCHEMA,
    "pharma": PHARMA_SCHEMA,
    "month_names": MONTH_NAMES_SCHEMA,
    "fault_readings": FAULT_READINGS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trials")


def read_pharma(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pharma")


def read_month_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "month_names")


def read_fault_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fault_readings")


def read_trial_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trial_lines")


def read_trial_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trial_archives")
