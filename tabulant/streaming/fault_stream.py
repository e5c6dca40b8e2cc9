"""Fault readings as an arrival stream: windowed per-machine counts with
bounded lateness, and exactly-once scoring with a saved model.

Readings arrive in ``received_at`` order; windows and watermarks use
``read_at``, the measurement time. For the counts, a watermark of ``lateness``
behind the latest measurement seen bounds both the deduplication state
(repeated reading ids) and the window state. Scoring has no such limit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.models.fault_models import score
from tabulant.plans.faults import failing_columns
from tabulant.sources.tables import FAULT_READINGS_SCHEMA
from tabulant.streaming.common import (
    append_new_sink, as_event_time, as_wall_clock, read_appended, read_upserted, run_available, upsert_sink,
)

WINDOW_COUNTS_SCHEMA = "machine_id bigint, window_start timestamp_ntz, n_readings bigint, n_faults bigint"
PREDICTIONS_SCHEMA = (
    "reading_id bigint, machine_id bigint, read_at timestamp_ntz, probability double, prediction double"
)


def arrival_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    rows = (
        spark.readStream.schema(FAULT_READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    return rows.withColumn("_event", as_event_time(F.col("read_at")))


def windowed_counts(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    window: str = "1 hour",
    lateness: str = "4 days",
    files_per_trigger: int = 1,
) -> DataFrame:
    """Per machine and window of ``read_at``: distinct readings and faults.

    Repeated reading ids are dropped while the watermark still covers them;
    readings later than ``lateness`` behind the watermark are dropped. Each
    batch upserts the changed windows' current counts, so replays are
    harmless.
    """
    rows = arrival_stream(spark, landing_dir, files_per_trigger).withWatermark("_event", lateness)
    distinct = rows.dropDuplicatesWithinWatermark(["reading_id"])
    counts = distinct.groupBy("machine_id", F.window("_event", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("fault_detected") == 1).alias("n_faults"),
    )
    out = counts.select(
        "machine_id", as_wall_clock(F.col("w.start")).alias("window_start"), "n_readings", "n_faults"
    )
    run_available(
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_sink(spark, target_dir, ["machine_id", "window_start"], WINDOW_COUNTS_SCHEMA, F.to_date("window_start")))
    )
    return read_upserted(spark, target_dir, WINDOW_COUNTS_SCHEMA)


def fault_stream_scoring(
    spark: SparkSession,
    landing_dir: str,
    model_path: str,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Score arriving readings once each and append the predictions.

    Invalid readings go to ``quarantine_dir`` (a file sink, exactly once).
    Valid readings are scored once per id, however late they come; a batch
    writes its own folder, replaced on replay.
    """
    model = PipelineModel.load(model_path)
    rows = arrival_stream(spark, landing_dir, files_per_trigger).withColumn("failing_columns", failing_columns())
    invalid = rows.where(F.size("failing_columns") > 0).drop("_event")
    run_available(
        invalid.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir + "/quarantine")
        .outputMode("append")
    )
    valid = rows.where(F.size("failing_columns") == 0).drop("failing_columns", "_event")

    def scored(new: DataFrame) -> DataFrame:
        return score(model, new, keep=["reading_id", "machine_id", "read_at", "day"])

    run_available(
        valid.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir + "/scores")
        .foreachBatch(append_new_sink(spark, target_dir, ["reading_id"], PREDICTIONS_SCHEMA, F.to_date("read_at"), scored))
    )
    return read_appended(spark, target_dir, PREDICTIONS_SCHEMA)
