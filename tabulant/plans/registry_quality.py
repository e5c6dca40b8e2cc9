"""Data-quality and history questions about the registry: missing and blank
values, invalid month texts, repeated ids, sponsor spellings, study
durations, the pharmaceutical exclusion list, and changes between yearly
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.functions.months import is_month_year, month_index
from tabulant.functions.text import delete_quotes, fold_item, is_blank
from tabulant.operators.quantiles import approx_quantiles, exact_quantiles
from tabulant.operators.relational import frequency, ranking_order, subtract_values
from tabulant.plans.registry import DEFAULT_FILE_YEAR, EDGE_SPACE_DUCKDB, MONTH_PATTERN_DUCKDB
from tabulant.sources.catalog import replace_table
from tabulant.sources.tables import TRIALS_SCHEMA, read_pharma, read_trials

# --- missing values ----------------------------------------------------------------


def registry_missing_profile(trials: DataFrame) -> DataFrame:
    """NULL and blank counts per column, from one pass over the rows.

    All counts are computed by a single aggregation (one partial row per
    task), and the one-row result is turned into one row per column.
    """
    text_cols = {f.name for f in TRIALS_SCHEMA.fields if f.dataType.simpleString() == "string"}
    aggs = []
    for c in trials.columns:
        blank = F.count_if(is_blank(F.col(c))) if c in text_cols else F.lit(0).cast("bigint")
        aggs.append(F.struct(F.count_if(F.col(c).isNull()).alias("n_null"), blank.alias("n_blank")).alias(c))
    wide = trials.agg(*aggs)
    long = wide.unpivot([], trials.columns, "attribute", "s")
    return long.select("attribute", "s.n_null", "s.n_blank")


def registry_missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_missing_profile(read_trials(spark, base_dir))


def _missing_profile_sql() -> str:
    parts = []
    for f in TRIALS_SCHEMA.fields:
        blank = (
            f"count(*) FILTER (WHERE regexp_replace({f.name}, '{EDGE_SPACE_DUCKDB}', '', 'g') = '')"
            if f.dataType.simpleString() == "string"
            else "0"
        )
        parts.append(
            f"SELECT '{f.name}' AS attribute, count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS n_null, "
            f"({blank})::BIGINT AS n_blank FROM trials"
        )
    return "\nUNION ALL\n".join(parts)


REGISTRY_MISSING_PROFILE_SQL = _missing_profile_sql()


def invalid_completion_values(trials: DataFrame) -> DataFrame:
    """Non-NULL completion texts that are not valid month-year values."""
    bad = trials.where(F.col("completion").isNotNull() & ~is_month_year(F.col("completion")))
    return frequency(bad.select("completion"), ["completion"]).orderBy(*ranking_order("n", ["completion"]))


def invalid_completion_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_completion_values(read_trials(spark, base_dir))


INVALID_COMPLETION_VALUES_SQL = f"""
SELECT completion, count(*) AS n FROM trials
WHERE completion IS NOT NULL AND NOT regexp_full_match(completion, '{MONTH_PATTERN_DUCKDB}')
GROUP BY completion
"""


# --- repeated ids and spellings -------------------------------------------------------


def duplicate_study_ids(trials: DataFrame) -> DataFrame:
    """Ids with two or more rows in one file, with their distinct versions.

    Rows are first grouped on every column (NULL equal to NULL), which
    collapses exact repeats map-side; a second aggregation per (file, id)
    counts rows and versions.
    """
    versions = trials.where(F.col("id").isNotNull()).groupBy(*trials.columns).agg(
        F.count(F.lit(1)).alias("_c")
    )
    return (
        versions.groupBy("file_year", "id")
        .agg(F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .orderBy("file_year", "id")
    )


def duplicate_study_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_study_ids(read_trials(spark, base_dir))


DUPLICATE_STUDY_IDS_SQL = """
WITH v AS (SELECT file_year, id, count(*) AS c FROM trials WHERE id IS NOT NULL GROUP BY ALL_COLUMNS)
SELECT file_year, id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions FROM v
GROUP BY file_year, id HAVING sum(c) >= 2
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY " + ", ".join(f.name for f in TRIALS_SCHEMA.fields),
)


def sponsor_name_variants(trials: DataFrame) -> DataFrame:
    """Raw sponsor spellings whose folded key has two or more spellings.

    Counting per raw spelling comes first, so the window that groups
    spellings by key sees one row per spelling, not the rows.
    """
    spellings = frequency(trials.where(F.col("sponsor").isNotNull()).select("sponsor"), ["sponsor"])
    keyed = spellings.withColumn("sponsor_key", fold_item(F.col("sponsor")))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("sponsor_key"))
    return (
        keyed.withColumn("_k", n_spellings)
        .where(F.col("_k") >= 2)
        .select("sponsor_key", "sponsor", "n")
        .orderBy("sponsor_key", "sponsor")
    )


def sponsor_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sponsor_name_variants(read_trials(spark, base_dir))


SPONSOR_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT sponsor, count(*) AS n FROM trials WHERE sponsor IS NOT NULL GROUP BY sponsor),
k AS (SELECT lower(regexp_replace(sponsor, '{EDGE_SPACE_DUCKDB}', '', 'g')) AS sponsor_key, sponsor, n FROM s)
SELECT sponsor_key, sponsor, n FROM k
WHERE sponsor_key IN (SELECT sponsor_key FROM k GROUP BY sponsor_key HAVING count(*) >= 2)
"""


# --- durations ------------------------------------------------------------------------


def study_durations(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Type and duration in months of rows whose start and completion parse."""
    duration = (month_index(F.col("completion")) - month_index(F.col("start"))).cast("int")
    return (
        trials.where(F.col("file_year") == F.lit(file_year))
        .select("type", duration.alias("duration"))
        .where(F.col("duration").isNotNull())
    )


def study_duration_by_type(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Count, min, median, mean and max duration per study type.

    The median is exact, found by ranking distinct durations per type, so no
    task buffers a type's durations.
    """
    d = study_durations(trials, file_year)
    basic = d.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("duration").alias("min_months"),
        F.avg("duration").alias("mean_months"),
        F.max("duration").alias("max_months"),
    )
    med = exact_quantiles(d, ["type"], "duration", [0.5], ["median_months"]).drop("n")
    joined = basic.join(med, basic["type"].eqNullSafe(med["type"]), "inner").drop(med["type"])
    return joined.select("type", "n", "min_months", "median_months", "mean_months", "max_months").orderBy(
        F.col("type").asc_nulls_last()
    )


def study_duration_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_duration_by_type(read_trials(spark, base_dir))


STUDY_DURATIONS_SQL = f"""
WITH p AS (
  SELECT type,
    CASE WHEN regexp_full_match(start, '{MONTH_PATTERN_DUCKDB}') AND regexp_full_match(completion, '{MONTH_PATTERN_DUCKDB}')
    THEN (CAST(substr(completion, 5, 4) AS INTEGER) * 12
          + list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(completion, 1, 3))))
       - (CAST(substr(start, 5, 4) AS INTEGER) * 12
          + list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(substr(start, 1, 3))))
    END AS duration
  FROM trials WHERE file_year = '2021'
), d AS (SELECT type, duration FROM p WHERE duration IS NOT NULL)
"""

STUDY_DURATION_BY_TYPE_SQL = STUDY_DURATIONS_SQL + """
SELECT type, count(*) AS n, min(duration)::INTEGER AS min_months,
  quantile_cont(duration, 0.5)::DOUBLE AS median_months, avg(duration)::DOUBLE AS mean_months,
  max(duration)::INTEGER AS max_months
FROM d GROUP BY type ORDER BY type NULLS LAST
"""


def approx_study_duration_quantiles(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Approximate median and 90th percentile of duration per type."""
    d = study_durations(trials, file_year)
    return approx_quantiles(d, ["type"], "duration", [0.5, 0.9], ["median_months", "p90_months"]).orderBy(
        F.col("type").asc_nulls_last()
    )


def approx_study_duration_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_study_duration_quantiles(read_trials(spark, base_dir))


# --- the exclusion list -------------------------------------------------------------


def pharma_parent_list(pharma: DataFrame) -> DataFrame:
    """Distinct non-NULL parent names with their number of penalty records."""
    return (
        pharma.where(F.col("parent_company").isNotNull())
        .groupBy("parent_company")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .orderBy("parent_company")
    )


def pharma_parent_list_job(
    spark: SparkSession, base_dir: str, table: str = "pharma_parent_list"
) -> DataFrame:
    """Write the exclusion list as a catalog table (replaced on rerun) and read it back."""
    replace_table(pharma_parent_list(read_pharma(spark, base_dir)), table)
    return spark.table(table)


PHARMA_PARENT_LIST_SQL = """
SELECT parent_company, count(*) AS n_records FROM pharma
WHERE parent_company IS NOT NULL GROUP BY parent_company
"""


def sponsor_value_subtract(
    trials: DataFrame, pharma: DataFrame, file_year: str = DEFAULT_FILE_YEAR
) -> DataFrame:
    """Sponsor rows left after removing every value on the parent list.

    Quotes are deleted on both sides and NULL matches NULL. Counting per
    cleaned sponsor happens before the null-safe anti join.
    """
    rows = trials.where(F.col("file_year") == F.lit(file_year)).select(
        delete_quotes(F.col("sponsor")).alias("sponsor")
    )
    counts = frequency(rows, ["sponsor"])
    parents = pharma.select(delete_quotes(F.col("parent_company")).alias("parent"))
    return subtract_values(counts, "sponsor", parents, "parent").orderBy(*ranking_order("n", ["sponsor"]))


def sponsor_value_subtract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sponsor_value_subtract(read_trials(spark, base_dir), read_pharma(spark, base_dir))


SPONSOR_VALUE_SUBTRACT_SQL = """
WITH s AS (SELECT replace(sponsor, '"', '') AS sponsor FROM trials WHERE file_year = '2021'),
p AS (SELECT DISTINCT replace(parent_company, '"', '') AS parent FROM pharma)
SELECT sponsor, count(*) AS n FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.parent IS NOT DISTINCT FROM s.sponsor)
GROUP BY sponsor
"""


# --- changes between yearly files ------------------------------------------------------


def next_file_years(trials: DataFrame) -> DataFrame:
    """(file_year, next_year): each file year with the next larger one present.

    One row per yearly file; the window runs over this handful of rows.
    """
    years = trials.select("file_year").distinct()
    order = Window.orderBy(F.col("file_year").cast("int"), "file_year")
    return years.withColumn("next_year", F.lead("file_year").over(order))


def registry_year_over_year(trials: DataFrame) -> DataFrame:
    """Ids added, dropped and kept between consecutive yearly files.

    Each (file, id) is emitted once for its own file and once, shifted, for
    the next file; one aggregation per (file, id) then tells which sets it is
    in. No join of the large id sets is needed.
    """
    ids = trials.where(F.col("id").isNotNull()).select("file_year", "id")
    nxt = next_file_years(trials)
    cur = ids.select(F.col("file_year").alias("y"), "id", F.lit(1).alias("c"), F.lit(0).alias("p"))
    shifted = (
        ids.join(F.broadcast(nxt), "file_year")
        .where(F.col("next_year").isNotNull())
        .select(F.col("next_year").alias("y"), "id", F.lit(0).alias("c"), F.lit(1).alias("p"))
    )
    flags = cur.unionByName(shifted).groupBy("y", "id").agg(F.max("c").alias("c"), F.max("p").alias("p"))
    counts = flags.groupBy("y").agg(
        F.count_if(F.col("c") == 1).alias("n_ids"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("n_new"),
        F.count_if((F.col("c") == 0) & (F.col("p") == 1)).alias("n_dropped"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("n_kept"),
    )
    years = nxt.select(F.col("file_year"))
    out = years.join(counts, years["file_year"] == counts["y"], "left").select(
        "file_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_ids", "n_new", "n_dropped", "n_kept"]],
    )
    return out.orderBy(F.col("file_year").cast("int"))


def registry_year_over_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_year_over_year(read_trials(spark, base_dir))


REGISTRY_YEAR_OVER_YEAR_SQL = """
WITH y AS (SELECT DISTINCT file_year FROM trials),
py AS (SELECT file_year, lag(file_year) OVER (ORDER BY CAST(file_year AS INTEGER)) AS prev FROM y),
s AS (SELECT DISTINCT file_year, id FROM trials WHERE id IS NOT NULL)
SELECT py.file_year,
  (SELECT count(*) FROM s WHERE s.file_year = py.file_year) AS n_ids,
  (SELECT count(*) FROM s WHERE s.file_year = py.file_year
     AND id NOT IN (SELECT id FROM s s2 WHERE s2.file_year IS NOT DISTINCT FROM py.prev)) AS n_new,
  (SELECT count(*) FROM s WHERE s.file_year IS NOT DISTINCT FROM py.prev
     AND id NOT IN (SELECT id FROM s s2 WHERE s2.file_year = py.file_year)) AS n_dropped,
  (SELECT count(*) FROM s WHERE s.file_year = py.file_year
     AND id IN (SELECT id FROM s s2 WHERE s2.file_year IS NOT DISTINCT FROM py.prev)) AS n_kept
FROM py ORDER BY CAST(py.file_year AS INTEGER)
"""


def latest_status(trials: DataFrame) -> DataFrame:
    """(file_year, id, status) from each study's latest-landed row per file.

    Rows landing at the same time are ordered by status text (NULL lowest), so
    the choice among tied versions is deterministic.
    """
    latest = F.struct("landed_at", F.col("status").isNotNull(), "status")
    return (
        trials.where(F.col("id").isNotNull())
        .groupBy("file_year", "id")
        .agg(F.max_by("status", latest).alias("status"))
    )


def status_transitions(trials: DataFrame) -> DataFrame:
    """Status changes of studies present in consecutive yearly files."""
    cur = latest_status(trials)
    nxt = next_file_years(trials)
    prev = (
        cur.join(F.broadcast(nxt), "file_year")
        .where(F.col("next_year").isNotNull())
        .select(F.col("next_year").alias("file_year"), "id", F.col("status").alias("from_status"))
    )
    pairs = cur.join(prev, ["file_year", "id"], "inner").select(
        "file_year", "from_status", F.col("status").alias("to_status")
    )
    return (
        pairs.groupBy("file_year", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("file_year", F.col("from_status").asc_nulls_last(), F.col("to_status").asc_nulls_last())
    )


def status_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_transitions(read_trials(spark, base_dir))


STATUS_TRANSITIONS_SQL = """
WITH y AS (SELECT DISTINCT file_year FROM trials),
py AS (SELECT file_year, lag(file_year) OVER (ORDER BY CAST(file_year AS INTEGER)) AS prev FROM y),
s AS (SELECT file_year, id, arg_max_null(status, (landed_at, status IS NOT NULL, status)) AS status FROM trials WHERE id IS NOT NULL GROUP BY file_year, id)
SELECT c.file_year, p.status AS from_status, c.status AS to_status, count(*) AS n
FROM s c JOIN py ON py.file_year = c.file_year JOIN s p ON p.id = c.id AND p.file_year = py.prev
GROUP BY 1, 2, 3
"""
