"""The registry over time and across deliveries: every version of every study
with the time in which it held, how much each column changes from file to file,
and one table of the latest version from all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.plans.registry_quality import next_file_years
from tabulant.sources.archives import registry_archive_ingest
from tabulant.sources.catalog import replace_table
from tabulant.sources.delimited import registry_lines_ingest
from tabulant.sources.tables import read_trial_archives, read_trial_lines, read_trials

STATE = ["sponsor", "status", "start", "completion", "type", "submission", "conditions", "interventions"]


def version_history(trials: DataFrame) -> DataFrame:
    """One row per version of a study, with the landing times between which it held.

    A version opens when any of the study's texts differs from the row before,
    by file year and landing time. A state that returns is a new version; the
    last one has no end. Repeated rows are merged before they are shuffled by
    study.
    """
    rows = trials.where(F.col("id").isNotNull()).select("id", *STATE, "file_year", "landed_at").distinct()
    order = [F.col("file_year").cast("int"), F.col("landed_at"), *[F.col(c).asc_nulls_last() for c in STATE]]
    study = Window.partitionBy("id").orderBy(*order)
    state = F.struct(*STATE)
    # ``lag`` is NULL only for a study's first row: the struct itself never is.
    opening = rows.withColumn("_before", F.lag(state).over(study)).where(~F.col("_before").eqNullSafe(state))
    return opening.select(
        "id", F.row_number().over(study).alias("version_no"), *STATE, "file_year",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(study).alias("valid_to"),
    )


def version_history_job(spark: SparkSession, base_dir: str, table: str = "registry_versions") -> DataFrame:
    """Write the history table, replaced on rerun, and read it back.

    The result of the run before stays readable, so that both can be compared.
    """
    replace_table(version_history(read_trials(spark, base_dir)), table, keep=1)
    return spark.table(table)


VERSION_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(file_year AS INTEGER), landed_at, sponsor NULLS LAST,
    status NULLS LAST, start NULLS LAST, completion NULLS LAST, type NULLS LAST, submission NULLS LAST,
    conditions NULLS LAST, interventions NULLS LAST) AS n
  FROM trials WHERE id IS NOT NULL
), v AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.id ORDER BY o.n) AS version_no,
    lead(o.landed_at) OVER (PARTITION BY o.id ORDER BY o.n) AS valid_to
  FROM o LEFT JOIN o AS p ON p.id = o.id AND p.n = o.n - 1
  WHERE p.id IS NULL OR (o.sponsor, o.status, o.start, o.completion) IS DISTINCT FROM (p.sponsor, p.status, p.start, p.completion)
    OR (o.type, o.submission, o.conditions, o.interventions) IS DISTINCT FROM (p.type, p.submission, p.conditions, p.interventions)
)
SELECT id, CAST(version_no AS INTEGER) AS version_no, sponsor, status, start, completion, type, submission, conditions,
  interventions, file_year, landed_at AS valid_from, valid_to
FROM v
"""


def field_churn(trials: DataFrame) -> DataFrame:
    """Share of studies whose value changed since the file before, per column.

    A study's latest row in a file counts. Its files lie side by side after one
    shuffle by id, so no file is joined to another.
    """
    rows = trials.where(F.col("id").isNotNull())
    newest = Window.partitionBy("file_year", "id").orderBy(F.col("landed_at").desc(), *[F.col(c).asc_nulls_last() for c in STATE])
    latest = rows.withColumn("_place", F.row_number().over(newest)).where("_place = 1")
    files = next_file_years(rows).where("next_year is not null").select(
        F.col("next_year").alias("file_year"), F.col("file_year").alias("previous_file_year")
    )
    study = Window.partitionBy("id").orderBy(F.col("file_year").cast("int"), "file_year")
    before = latest.select("id", "file_year", *STATE, F.lag(F.struct("file_year", *STATE)).over(study).alias("before"))
    pairs = before.join(files, "file_year").where("before.file_year = previous_file_year")
    changed = [F.struct(F.lit(c).alias("attribute"), F.count_if(~F.col(c).eqNullSafe(F.col(f"before.{c}"))).alias("n_changed")) for c in STATE]
    counts = pairs.groupBy("file_year", "previous_file_year").agg(F.count("*").alias("n_common"), F.array(*changed).alias("columns"))
    return counts.select("file_year", "previous_file_year", "n_common", F.inline("columns")).select(
        "file_year", "previous_file_year", "attribute", "n_common", "n_changed", (F.col("n_changed") / F.col("n_common")).alias("share_changed")
    )


def field_churn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return field_churn(read_trials(spark, base_dir))


FIELD_CHURN_SQL = f"""
WITH f AS (SELECT file_year, lag(file_year) OVER (ORDER BY file_year::INTEGER) AS previous FROM trials WHERE id IS NOT NULL GROUP BY file_year),
r AS (
  SELECT *, row_number() OVER (PARTITION BY file_year, id ORDER BY landed_at DESC, {", ".join(f"{c} NULLS LAST" for c in STATE)}) AS place
  FROM trials WHERE id IS NOT NULL
)
{" UNION ALL ".join(f"""
SELECT a.file_year, f.previous AS previous_file_year, '{c}' AS attribute, count(*) AS n_common,
  count(*) FILTER (WHERE a.{c} IS DISTINCT FROM b.{c}) AS n_changed, n_changed / n_common AS share_changed
FROM r a JOIN f USING (file_year) JOIN r b ON b.file_year = f.previous AND b.id = a.id
WHERE a.place = 1 AND b.place = 1 GROUP BY ALL""" for c in STATE)}
"""


def _nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull(), F.col(c))


def consolidated(table: DataFrame, archive: DataFrame, lines: DataFrame) -> DataFrame:
    """The latest version of each study over three sources of registry rows.

    The greatest file year wins, then the source in the order of the
    arguments, then (within ``table``) the latest landing, then the row whose
    texts come first. ``source`` names where the row came from.
    """
    columns = ["id", *STATE, "file_year"]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("landed_at"), epoch)
    parts = [
        rows.select(*columns, F.lit(name).alias("source"), F.lit(i).alias("_turn"), since.alias("_age"))
        for i, (name, rows, since) in enumerate(
            [("table", table, age), ("archive", archive, F.lit(0).cast("long")), ("lines", lines, F.lit(0).cast("long"))]
        )
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("id").isNotNull())
    year = F.coalesce(F.col("file_year").try_cast("int"), F.lit(0))
    order = F.struct((-year).alias("year"), "_turn", "_age", *[_nulls_last(c).alias(c) for c in STATE])
    kept = every.groupBy("id").agg(F.min_by(F.struct(*STATE, "file_year", "source"), order).alias("_r"))
    return kept.select("id", "_r.*")


def consolidation_job(spark: SparkSession, base_dir: str, table: str = "registry_consolidated") -> DataFrame:
    """Ingest archives and export lines, with their quarantines, and write one
    registry of them and the yearly table, replaced on rerun."""
    archive = registry_archive_ingest(spark, read_trial_archives(spark, base_dir))
    lines = registry_lines_ingest(spark, read_trial_lines(spark, base_dir))
    replace_table(consolidated(read_trials(spark, base_dir), archive, lines), table)
    return spark.table(table)
