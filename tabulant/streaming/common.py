"""Shared pieces of the streaming jobs: event time and idempotent sinks.

Event time: the tables store zone-less timestamps, and watermarks need
instants. A zone-less time is mapped to the instant with the same wall-clock
reading in UTC (through its microsecond offset from the epoch), so windows
line up with whole hours of the stored time whatever the session time zone.

Sinks: a ``foreachBatch`` sink writes batch ``N`` into its own version folder,
replacing it if the batch is replayed after a failure, and builds it only
from versions below ``N``. Replays therefore write the same state again, and
readers take the newest complete version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_event_time(ntz: Column) -> Column:
    """The UTC instant whose wall-clock reading is the zone-less ``ntz``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`as_event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Batch ids of complete version folders (those with a ``_SUCCESS`` marker)."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _version_path(target: str, batch_id: int) -> str:
    return f"{target}/version={batch_id:012d}"


def read_latest(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The newest complete version of a versioned result, empty if none."""
    versions = committed_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(target, versions[-1]))


def replace_sink(spark: SparkSession, target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for complete-mode results: each batch is the whole answer."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version_path(target, batch_id))

    return write


def _stored(spark: SparkSession, target: str, schema: str) -> DataFrame | None:
    """Rows of the complete versions with their ``version`` and ``day``; None if there are none."""
    return _read_folders(spark, target, schema, [_version_path(target, v) for v in committed_versions(spark, target)])


def _read_folders(spark: SparkSession, target: str, schema: str, folders: Sequence[str]) -> DataFrame | None:
    if not folders:
        return None
    full = T.StructType.fromDDL(schema).add("version", "long").add("day", "date")
    return spark.read.schema(full).option("basePath", target).parquet(*folders)


def _days(batch: DataFrame) -> list:
    return [r[0] for r in batch.select("day").distinct().collect()]


def _stored_days(spark: SparkSession, target: str, days: Sequence, before: int) -> dict[str, list[str]]:
    """For each of these days that versions below ``before`` hold: its folders, oldest first.

    A batch thus opens only what it may have to change, however much is stored.
    """
    names = {f"day={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in days}
    found: dict[str, list[str]] = {}
    for version in committed_versions(spark, target):
        if version < before:
            fs, folder = _fs(spark, _version_path(target, version))
            for name in names.intersection(st.getPath().getName() for st in fs.listStatus(folder)):
                found.setdefault(name, []).append(f"{_version_path(target, version)}/{name}")
    return found


def _latest_per_day(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"], "left_semi")


def _write_days(rows: DataFrame, target: str, batch_id: int, n_days: int) -> None:
    """Write a batch's version with one file for each day, however many tasks computed it.

    Days in a row go to a task each, so that none waits for a task with several.
    """
    tasks = max(n_days, 1)
    place = F.coalesce(F.pmod(F.unix_date("day"), F.lit(tasks)), F.lit(0))
    whole = rows.repartitionById(tasks, place).write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy("day").parquet(_version_path(target, batch_id))


def upsert_sink(
    spark: SparkSession, target: str, keys: Sequence[str], schema: str, day: Column
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for update-mode results: rows replace rows with the same keys.

    Results are kept by day, and a batch writes only the days that it touches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", day).persist()
        try:
            days = _days(rows)
            newest = [folders[-1] for folders in _stored_days(spark, target, days, batch_id).values()]
            state, merged = _read_folders(spark, target, schema, newest), rows
            if state is not None:
                merged = state.drop("version").join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
            _write_days(merged, target, batch_id, len(days))
        finally:
            rows.unpersist()

    return write


def read_upserted(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The current result of an ``upsert_sink``."""
    rows = _stored(spark, target, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest_per_day(rows).drop("version", "day")


def append_new_sink(
    spark: SparkSession, target: str, keys: Sequence[str], schema: str, day: Column,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that appends rows whose keys were never written.

    Rows may come at any time: each is compared with the earlier rows of its
    own day, however long ago, so none is lost and none is written twice.
    ``transform`` is applied to the new rows only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(list(keys)).withColumn("day", day).persist()
        try:
            days = _days(rows)
            folders = sum(_stored_days(spark, target, days, batch_id).values(), [])
            earlier, new = _read_folders(spark, target, schema, folders), rows
            if earlier is not None:
                known = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys])
                same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
                new = rows.join(known, reduce(lambda a, b: a & b, same), "left_anti")
            _write_days(transform(new), target, batch_id, len(days))
        finally:
            rows.unpersist()

    return write


def read_appended(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows of an ``append_new_sink``."""
    rows = _stored(spark, target, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("version", "day")


def run_available(query_builder) -> None:
    """Start a query that processes everything available, then wait for it.

    Each batch opens and commits a state store for every shuffle partition,
    however few rows it has, so a new query takes no more partitions than the
    cluster has cores. The query copies the session's settings as it starts.
    """
    spark, key = SparkSession.active(), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        query = query_builder.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
