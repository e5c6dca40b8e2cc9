"""Registry rows as a landing stream: exactly-once ingest with repeats
dropped, and running row counts per file year and status.

Both jobs read a landing folder of Parquet files in arrival order (one file
per trigger by default) and keep their progress in a checkpoint folder, so a
restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.sources.catalog import ddl_of
from tabulant.sources.tables import TRIALS_SCHEMA
from tabulant.streaming.common import append_new_sink, read_appended, read_latest, replace_sink, run_available

TRIALS_COLUMNS = [f.name for f in TRIALS_SCHEMA.fields]


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(TRIALS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def registry_stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Append distinct registry rows to ``target_dir`` exactly once.

    Exact repeats share their landing time, so each batch is compared with
    the stored rows of its landing days only. Rows may arrive in any order.
    """
    schema = ddl_of(TRIALS_SCHEMA)
    run_available(
        landing_stream(spark, landing_dir, files_per_trigger)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_new_sink(spark, target_dir, TRIALS_COLUMNS, schema, F.to_date("landed_at")))
    )
    return read_appended(spark, target_dir, schema)


STATUS_COUNTS_SCHEMA = "file_year string, status string, n bigint"


def registry_stream_status_counts(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Running row counts per (file year, status) over the landing stream.

    The aggregation state lives in the checkpoint; each batch writes the
    complete current counts as a new version, so a replayed batch rewrites
    the same numbers and nothing is counted twice.
    """
    counts = (
        landing_stream(spark, landing_dir, files_per_trigger)
        .groupBy("file_year", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_available(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(replace_sink(spark, target_dir))
    )
    return read_latest(spark, target_dir, STATUS_COUNTS_SCHEMA)
