"""Watching machines and the fault model: runs of faults as incidents, and how
far readings move away from those that a model has learnt from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.operators.ordered import cumulative
from tabulant.plans.faults import valid_readings
from tabulant.sources.tables import FAULT_FEATURES, FAULT_LABEL, read_fault_readings


def fault_incidents(readings: DataFrame) -> DataFrame:
    """Unbroken runs of faulty readings of a machine, with start, end and recovery.

    Runs are found within each machine's day. Only the first and last run of a
    day can go on in another one, so just these are put in order over the
    machine's whole time: no task sorts all readings of a busy machine.
    """
    faulty = F.coalesce(F.col(FAULT_LABEL) == 1, F.lit(False))
    rows = readings.select("machine_id", F.to_date("read_at").alias("day"), "read_at", "reading_id", faulty.alias("faulty")).distinct()
    in_day = Window.partitionBy("machine_id", "day").orderBy("read_at", "reading_id")
    turned = F.coalesce(F.col("faulty") != F.lag("faulty").over(in_day), F.lit(True))
    runs = (
        rows.withColumn("turned", turned.cast("int"))
        .withColumn("run", F.sum("turned").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("machine_id", "day", "run", "faulty")
        .agg(F.min(F.struct("read_at", "reading_id")).alias("first"), F.max("read_at").alias("ended_at"), F.count("*").alias("n"))
        .withColumn("after", F.lead("first.read_at").over(Window.partitionBy("machine_id", "day").orderBy("run")))
    )
    at_edge = (F.col("run") == 1) | F.col("after").isNull()
    whole = runs.where(~at_edge & F.col("faulty")).select("machine_id", "first", "ended_at", "n", "after")

    machine = Window.partitionBy("machine_id").orderBy("first")
    goes_on = (F.col("faulty") == F.lag("faulty").over(machine)) & (F.col("day") != F.lag("day").over(machine))
    joined = (
        runs.where(at_edge)
        .withColumns({
            "opens": F.when(goes_on, 0).otherwise(1),
            "after": F.coalesce("after", F.lead("first.read_at").over(machine)),
        })
        .withColumn("incident", F.sum("opens").over(machine.rowsBetween(Window.unboundedPreceding, 0)))
        .where("faulty")
        .groupBy("machine_id", "incident")
        .agg(
            F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"),
            F.max_by("after", "first").alias("after"),
        )
        .drop("incident")
    )
    return whole.unionByName(joined).select(
        "machine_id", F.col("first.reading_id").alias("first_reading_id"), F.col("first.read_at").alias("started_at"),
        "ended_at", F.col("n").alias("n_readings"), F.col("after").alias("recovered_at"),
    )


def fault_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_incidents(read_fault_readings(spark, base_dir))


FAULT_INCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT machine_id, reading_id, read_at, coalesce(fault_detected = 1, false) AS faulty FROM fault_readings),
o AS (
  SELECT *, row_number() OVER m - row_number() OVER (PARTITION BY machine_id, faulty ORDER BY read_at, reading_id) AS run,
    lead(read_at) OVER m AS after
  FROM r WINDOW m AS (PARTITION BY machine_id ORDER BY read_at, reading_id)
)
SELECT machine_id, arg_min(reading_id, (read_at, reading_id)) AS first_reading_id, min(read_at) AS started_at,
  max(read_at) AS ended_at, count(*) AS n_readings, arg_max_null(after, (read_at, reading_id)) AS recovered_at
FROM o WHERE faulty GROUP BY machine_id, run
"""


def fault_feature_drift(readings: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov distance of each quarter's readings from all earlier ones.

    Readings are counted by value and quarter. One running total over the
    values of a feature, cut into ranges, then gives the distribution of every
    quarter at once. The earliest quarter has nothing before it and no row.
    """
    spark = readings.sparkSession
    valid = valid_readings(readings).withColumn("quarter", F.year("read_at") * 4 + F.quarter("read_at") - 1)
    sizes = dict(valid.groupBy("quarter").count().collect())  # one row per quarter
    quarters, schema = sorted(sizes), "year int, quarter int, attribute string, n_before bigint, n bigint, distance double"
    if len(quarters) < 2:
        return spark.createDataFrame([], schema)
    values = valid.unpivot("quarter", FAULT_FEATURES, "attribute", "value")
    counts = values.groupBy("attribute", "value").agg(*[F.count_if(F.col("quarter") == q).alias(f"q{q}") for q in quarters])
    totals = cumulative(counts, ["attribute"], "value", [f"q{q}" for q in quarters])
    distances, before, n_before = [], F.lit(0), 0
    for last, q in zip(quarters, quarters[1:]):
        before, n_before = before + F.col(f"cum_q{last}"), n_before + sizes[last]
        gap = F.abs(before / F.lit(n_before) - F.col(f"cum_q{q}") / F.lit(sizes[q]))
        distances.append(F.struct(
            F.lit(q // 4).alias("year"), F.lit(q % 4 + 1).alias("quarter"), F.lit(n_before).cast("long").alias("n_before"),
            F.lit(sizes[q]).cast("long").alias("n"), F.max(gap).alias("distance"),
        ))
    found = totals.groupBy("attribute").agg(F.array(*distances).alias("quarters"))
    return found.select("attribute", F.inline("quarters")).select("year", "quarter", "attribute", "n_before", "n", "distance")


def fault_feature_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fault_feature_drift(read_fault_readings(spark, base_dir))
