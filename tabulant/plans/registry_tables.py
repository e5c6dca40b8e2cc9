"""Registry tables in the catalog: a rerunnable declared-schema load, a
year-partitioned table loaded by partition overwrite, a current-state
snapshot merged by key, and the five-question report written as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.operators.relational import distinct_values
from tabulant.plans import registry
from tabulant.sources.catalog import load_declared_table, overwrite_partitions, replace_table
from tabulant.sources.tables import TRIALS_SCHEMA, read_month_names, read_pharma, read_trials

TRIALS_COLUMNS = [f.name for f in TRIALS_SCHEMA.fields]


def registry_table_load_job(
    spark: SparkSession, base_dir: str, table: str = "registry_trials", view: str = "registry_trials_view"
) -> DataFrame:
    """Replace the registry table, with its declared all-text schema, by every
    row, and read it back through a session view."""
    return load_declared_table(spark, read_trials(spark, base_dir), table, TRIALS_SCHEMA, view)


def load_years(
    spark: SparkSession, trials: DataFrame, table: str, years: Sequence[str] | None = None
) -> None:
    """Replace exactly the partitions of ``years`` (default: all present) in ``table``."""
    rows = trials if years is None else trials.where(F.col("file_year").isin(list(years)))
    overwrite_partitions(spark, rows, table, TRIALS_SCHEMA, "file_year", years)


def registry_partitioned_write_job(
    spark: SparkSession, base_dir: str, table: str = "registry_by_year", years: Sequence[str] | None = None
) -> DataFrame:
    """Load registry rows into a table partitioned by file year and read it back.

    Loading a year replaces only that year's partition, so reruns and later
    yearly loads never duplicate or disturb other years.
    """
    load_years(spark, read_trials(spark, base_dir), table, years)
    return spark.table(table).select(*TRIALS_COLUMNS)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per non-NULL id: the version from the greatest file year, then
    the latest landing; remaining ties are broken by the row's values so the
    result does not depend on input order.

    A single keyed aggregation with ``max_by`` (partial aggregation map-side);
    a study has at most a few versions, so no group is large.
    """
    order = F.struct(
        F.col("file_year").cast("int"), F.col("landed_at"), *[F.col(c) for c in TRIALS_COLUMNS]
    )
    row = F.struct(*[F.col(c) for c in TRIALS_COLUMNS])
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(row, order).alias("_r"))
        .select("_r.*")
    )


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Merge ``incoming`` rows into the current-state ``table`` by study id.

    The merged state is written in full before the catalog points to it, so a
    stop leaves either the old or the new state. Applying the same rows again
    changes nothing.
    """
    rows = incoming.select(*TRIALS_COLUMNS)
    if spark.catalog.tableExists(table):
        rows = spark.table(table).select(*TRIALS_COLUMNS).unionByName(rows)
    replace_table(latest_versions(rows), table)


def registry_snapshot_merge_job(
    spark: SparkSession, base_dir: str, table: str = "registry_current"
) -> DataFrame:
    """Build the current-state table from the oldest yearly file and merge the others into it."""
    trials = read_trials(spark, base_dir)
    years = sorted(distinct_values(trials, "file_year"), key=int)
    replace_table(latest_versions(trials.where(F.col("file_year").isin(years[:1]))), table)
    for year in years[1:]:
        upsert_latest(spark, trials.where(F.col("file_year") == F.lit(year)), table)
    return spark.table(table).select(*TRIALS_COLUMNS)


REGISTRY_SNAPSHOT_MERGE_SQL = """
SELECT id, sponsor, status, start, completion, type, submission, conditions, interventions, file_year, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(file_year AS INTEGER) DESC, landed_at DESC,
    id DESC NULLS LAST, sponsor DESC NULLS LAST, status DESC NULLS LAST, start DESC NULLS LAST,
    completion DESC NULLS LAST, type DESC NULLS LAST, submission DESC NULLS LAST,
    conditions DESC NULLS LAST, interventions DESC NULLS LAST) AS rn
  FROM trials WHERE id IS NOT NULL
) WHERE rn = 1
"""


REPORT_QUESTIONS = [
    "study_count",
    "study_type_frequency",
    "top_conditions",
    "top_non_pharma_sponsors",
    "completed_per_month",
]


def registry_report(
    spark: SparkSession,
    trials: DataFrame,
    pharma: DataFrame,
    months: DataFrame,
    file_year: str = registry.DEFAULT_FILE_YEAR,
    year: int = 2021,
    prefix: str = "report_",
) -> DataFrame:
    """Answer the five registry questions for one yearly file, write each
    answer as a table and return one summary row per table."""
    one_file = trials.where(F.col("file_year") == F.lit(file_year))
    answers = {
        "study_count": registry.study_count(one_file),
        "study_type_frequency": registry.study_type_frequency(trials, file_year),
        "top_conditions": registry.top_conditions(trials, file_year),
        "top_non_pharma_sponsors": registry.top_non_pharma_sponsors(trials, pharma, file_year),
        "completed_per_month": registry.completed_per_month(trials, months, year, file_year),
    }
    summaries = []
    for question in REPORT_QUESTIONS:
        table = f"{prefix}{question}"
        replace_table(answers[question], table)
        summaries.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(question).alias("question"), F.lit(table).alias("table_name"), "n_rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def registry_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_report(
        spark, read_trials(spark, base_dir), read_pharma(spark, base_dir), read_month_names(spark, base_dir)
    )
