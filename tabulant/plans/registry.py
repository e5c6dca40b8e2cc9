"""The registry questions: how many studies, which types, which conditions,
which non-pharmaceutical sponsors and how many completions per month, plus
their per-file and ranking variants.

Each question has a DataFrame function (tables in, result out) and a job
function ``<name>_job(spark, base_dir)`` that reads the tables from a folder
of Parquet files. Where DuckDB can state the result, a ``*_SQL`` constant
beside the function gives an independent query over views named after the
tables; the tests compare the two.

Counting rules shared by all questions: every row counts, exact repeats
included; texts compare exactly (case and spaces kept); a NULL key is one
group; rankings sort by count descending, then key ascending in code-point
order with NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.functions.months import month_year_parts
from tabulant.functions.text import split_items
from tabulant.operators.relational import (
    distinct_values,
    exclude_listed,
    explode_items,
    frequency,
    pivot_counts,
    rank_page,
    ranking_order,
    top_k,
    top_k_per_group,
)
from tabulant.sources.tables import read_month_names, read_pharma, read_trials

DEFAULT_FILE_YEAR = "2021"

MONTH_PATTERN_DUCKDB = "(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}"

# Unicode white space at either end of a text, in DuckDB's regular expressions.
EDGE_SPACE_DUCKDB = "^[\\s\\p{Z}\\x{85}\\x{0B}]+|[\\s\\p{Z}\\x{85}\\x{0B}]+$"


def _file(trials: DataFrame, file_year: str) -> DataFrame:
    return trials.where(F.col("file_year") == F.lit(file_year))


# --- study counts -----------------------------------------------------------


def study_count(trials: DataFrame) -> DataFrame:
    """Rows, non-NULL ids and distinct non-NULL ids per yearly file."""
    return (
        trials.groupBy("file_year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("id").alias("n_ids"),
            F.count_distinct("id").alias("n_studies"),
        )
        .orderBy("file_year")
    )


def study_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_count(read_trials(spark, base_dir))


STUDY_COUNT_SQL = """
SELECT file_year, count(*) AS n_rows, count(id) AS n_ids, count(DISTINCT id) AS n_studies
FROM trials GROUP BY file_year ORDER BY file_year
"""


def approx_distinct_studies(trials: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids per yearly file.

    Sketches merge map-side, so the shuffle carries one small sketch per
    partition and file, not the ids; repeats never raise the estimate.
    """
    return trials.groupBy("file_year").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_studies_approx")
    ).orderBy("file_year")


def approx_distinct_studies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_studies(read_trials(spark, base_dir))


# --- study types --------------------------------------------------------------


def study_type_frequency(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Every study type of one file with its row count, most frequent first."""
    counts = frequency(_file(trials, file_year).select("type"), ["type"])
    return counts.orderBy(*ranking_order("n", ["type"]))


def study_type_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_type_frequency(read_trials(spark, base_dir))


STUDY_TYPE_FREQUENCY_SQL = """
SELECT type, count(*) AS n FROM trials WHERE file_year = '2021'
GROUP BY type ORDER BY n DESC, type NULLS LAST
"""


def study_type_by_file_year(trials: DataFrame, years: Sequence[str] | None = None,
                            rank_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Study types against yearly files, one count column per file year."""
    years = list(years) if years is not None else distinct_values(trials, "file_year")
    wide = pivot_counts(trials.select("type", "file_year"), "type", "file_year", years)
    return wide.orderBy(F.col(f"n_{rank_year}").desc_nulls_last(), F.col("type").asc_nulls_last())


def study_type_by_file_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_type_by_file_year(read_trials(spark, base_dir))


STUDY_TYPE_BY_FILE_YEAR_SQL = """
SELECT type,
  nullif(count(*) FILTER (WHERE file_year = '2019'), 0)::BIGINT AS n_2019,
  nullif(count(*) FILTER (WHERE file_year = '2020'), 0)::BIGINT AS n_2020,
  nullif(count(*) FILTER (WHERE file_year = '2021'), 0)::BIGINT AS n_2021
FROM trials GROUP BY type ORDER BY n_2021 DESC NULLS LAST, type NULLS LAST
"""

DECLARED_STATUSES = ["Completed", "Recruiting", "Terminated", "Withdrawn"]


def study_type_status_matrix(
    trials: DataFrame,
    file_year: str = DEFAULT_FILE_YEAR,
    statuses: Sequence[str] = tuple(DECLARED_STATUSES),
) -> DataFrame:
    """Study types of one file against a declared list of statuses.

    One aggregation with a conditional count per declared status; a type whose
    rows have only other statuses still appears, with zeros.
    """
    status = F.col("status")
    aggs = [
        F.count_if(status == F.lit(s)).alias("n_" + s.lower().replace(" ", "_"))
        for s in statuses
    ]
    return _file(trials, file_year).groupBy("type").agg(*aggs).orderBy(F.col("type").asc_nulls_last())


def study_type_status_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_type_status_matrix(read_trials(spark, base_dir))


STUDY_TYPE_STATUS_MATRIX_SQL = """
SELECT type,
  count(*) FILTER (WHERE status = 'Completed')::BIGINT AS n_completed,
  count(*) FILTER (WHERE status = 'Recruiting')::BIGINT AS n_recruiting,
  count(*) FILTER (WHERE status = 'Terminated')::BIGINT AS n_terminated,
  count(*) FILTER (WHERE status = 'Withdrawn')::BIGINT AS n_withdrawn
FROM trials WHERE file_year = '2021' GROUP BY type
"""


# --- conditions ------------------------------------------------------------------


def condition_counts(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Occurrences of every condition item of one file (exact item text)."""
    items = explode_items(_file(trials, file_year).select("conditions"), "conditions", "condition")
    return frequency(items.select("condition"), ["condition"])


def top_conditions(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` most frequent condition items of one file."""
    return top_k(condition_counts(trials, file_year), ranking_order("n", ["condition"]), k)


def top_conditions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_conditions(read_trials(spark, base_dir))


CONDITION_ITEMS_SQL = """
WITH items AS (
  SELECT file_year, type, unnest(string_split(conditions, ',')) AS condition
  FROM trials WHERE conditions IS NOT NULL
)
"""

TOP_CONDITIONS_SQL = CONDITION_ITEMS_SQL + """
SELECT condition, count(*) AS n FROM items WHERE file_year = '2021'
GROUP BY condition ORDER BY n DESC, condition LIMIT 5
"""


def condition_rank_page(
    trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, offset: int = 1, k: int = 5
) -> DataFrame:
    """Positions ``offset+1`` .. ``offset+k`` of the condition ranking."""
    ranked = rank_page(condition_counts(trials, file_year), ranking_order("n", ["condition"]), offset, k)
    return ranked.select("position", "condition", "n")


def condition_rank_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return condition_rank_page(read_trials(spark, base_dir))


CONDITION_RANK_PAGE_SQL = CONDITION_ITEMS_SQL + """,
counts AS (SELECT condition, count(*) AS n FROM items WHERE file_year = '2021' GROUP BY condition),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, condition)::INTEGER AS position, condition, n FROM counts)
SELECT position, condition, n FROM ranked WHERE position BETWEEN 2 AND 6 ORDER BY position
"""


def top_conditions_by_file_year(
    trials: DataFrame,
    years: Sequence[str] | None = None,
    rank_year: str = DEFAULT_FILE_YEAR,
    k: int = 5,
) -> DataFrame:
    """Per-file frequencies of the ``k`` items most frequent in ``rank_year``."""
    years = list(years) if years is not None else distinct_values(trials, "file_year")
    items = explode_items(trials.select("conditions", "file_year"), "conditions", "condition")
    wide = pivot_counts(items.select("condition", "file_year"), "condition", "file_year", years)
    order = [F.col(f"n_{rank_year}").desc_nulls_last(), F.col("condition").asc_nulls_last()]
    return top_k(wide, order, k)


def top_conditions_by_file_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_conditions_by_file_year(read_trials(spark, base_dir))


TOP_CONDITIONS_BY_FILE_YEAR_SQL = CONDITION_ITEMS_SQL + """
SELECT condition,
  nullif(count(*) FILTER (WHERE file_year = '2019'), 0)::BIGINT AS n_2019,
  nullif(count(*) FILTER (WHERE file_year = '2020'), 0)::BIGINT AS n_2020,
  nullif(count(*) FILTER (WHERE file_year = '2021'), 0)::BIGINT AS n_2021
FROM items GROUP BY condition ORDER BY n_2021 DESC NULLS LAST, condition LIMIT 5
"""


def top_conditions_per_type(
    trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 3
) -> DataFrame:
    """The ``k`` most frequent condition items within each study type."""
    items = explode_items(_file(trials, file_year).select("type", "conditions"), "conditions", "condition")
    counts = frequency(items.select("type", "condition"), ["type", "condition"])
    ranked = top_k_per_group(counts, ["type"], ranking_order("n", ["condition"]), k)
    return ranked.select("type", "position", "condition", "n").orderBy(
        F.col("type").asc_nulls_last(), "position"
    )


def top_conditions_per_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_conditions_per_type(read_trials(spark, base_dir))


TOP_CONDITIONS_PER_TYPE_SQL = CONDITION_ITEMS_SQL + """,
counts AS (SELECT type, condition, count(*) AS n FROM items WHERE file_year = '2021' GROUP BY type, condition),
ranked AS (SELECT type, row_number() OVER (PARTITION BY type ORDER BY n DESC, condition)::INTEGER AS position,
                  condition, n FROM counts)
SELECT type, position, condition, n FROM ranked WHERE position <= 3
"""


def normalized_condition_sets(trials: DataFrame) -> DataFrame:
    """Per row, the distinct trimmed and lower-cased non-empty condition items."""
    from tabulant.functions.text import fold_item

    folded = F.transform(split_items(F.col("conditions")), lambda x: fold_item(x))
    kept = F.filter(folded, lambda x: x != F.lit(""))
    return trials.select("*", F.array_distinct(kept).alias("items"))


def top_conditions_normalized(
    trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 10
) -> DataFrame:
    """Most frequent folded conditions, counting the rows that mention each."""
    sets = normalized_condition_sets(_file(trials, file_year).select("conditions"))
    items = sets.select(F.explode("items").alias("condition"))
    return top_k(frequency(items, ["condition"]), ranking_order("n", ["condition"]), k)


def top_conditions_normalized_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_conditions_normalized(read_trials(spark, base_dir))


FOLDED_ITEMS_SQL = f"""
WITH folded AS (
  SELECT file_year,
    list_distinct(list_filter(
      list_transform(string_split(conditions, ','),
                     lambda x: lower(regexp_replace(x, '{EDGE_SPACE_DUCKDB}', '', 'g'))),
      lambda x: x <> '')) AS items
  FROM trials WHERE conditions IS NOT NULL
)
"""

TOP_CONDITIONS_NORMALIZED_SQL = FOLDED_ITEMS_SQL + """
SELECT condition, count(*) AS n FROM (SELECT unnest(items) AS condition FROM folded WHERE file_year = '2021')
GROUP BY condition ORDER BY n DESC, condition LIMIT 10
"""


def condition_cooccurrence(
    trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 20
) -> DataFrame:
    """Pairs of folded conditions most often listed together in one row.

    Rows with the same item set are first collapsed to one row with a weight,
    so repeated lists generate their pairs once. The pairs of a set are built
    inside the JVM with higher-order array functions over the sorted items
    (``a < b`` by construction), then summed with a partial aggregate.
    """
    sets = normalized_condition_sets(_file(trials, file_year).select("conditions"))
    weighted = (
        sets.select(F.array_sort("items").alias("items"))
        .where(F.size("items") >= 2)
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    n = F.size("items")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice("items", i + 1, n),
                lambda b: F.struct(F.element_at("items", i).alias("a"), b.alias("b")),
            ),
        )
    )
    exploded = weighted.select(F.explode(pairs).alias("p"), "w")
    counts = exploded.groupBy(
        F.col("p.a").alias("condition_a"), F.col("p.b").alias("condition_b")
    ).agg(F.sum("w").cast("bigint").alias("n"))
    return top_k(counts, ranking_order("n", ["condition_a", "condition_b"]), k)


def condition_cooccurrence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return condition_cooccurrence(read_trials(spark, base_dir))


CONDITION_COOCCURRENCE_SQL = FOLDED_ITEMS_SQL + """,
rows AS (SELECT row_number() OVER () AS rid, items FROM folded WHERE file_year = '2021'),
flat AS (SELECT rid, unnest(items) AS item FROM rows)
SELECT a.item AS condition_a, b.item AS condition_b, count(*) AS n
FROM flat a JOIN flat b ON a.rid = b.rid AND a.item < b.item
GROUP BY 1, 2 ORDER BY n DESC, condition_a, condition_b LIMIT 20
"""


def conditions_per_study_histogram(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Rows per number of non-blank condition items."""
    from tabulant.functions.text import strip_white_space

    kept = F.filter(split_items(F.col("conditions")), lambda x: strip_white_space(x) != F.lit(""))
    n_items = F.coalesce(F.size(kept), F.lit(0))
    n_items = F.when(F.col("conditions").isNull(), F.lit(0)).otherwise(n_items).cast("int")
    return (
        _file(trials, file_year)
        .select(n_items.alias("n_items"))
        .groupBy("n_items")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("n_items")
    )


def conditions_per_study_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conditions_per_study_histogram(read_trials(spark, base_dir))


CONDITIONS_PER_STUDY_HISTOGRAM_SQL = f"""
SELECT coalesce(len(list_filter(string_split(conditions, ','),
         lambda x: regexp_replace(x, '{EDGE_SPACE_DUCKDB}', '', 'g') <> '')), 0)::INTEGER AS n_items,
       count(*) AS n_rows
FROM trials WHERE file_year = '2021' GROUP BY 1 ORDER BY 1
"""


def approx_condition_heavy_hitters(
    trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, share: float = 0.005
) -> DataFrame:
    """Condition items holding at least ``share`` of all items of one file.

    Counting is a partial (map-side) aggregate, so each task ships one row per
    distinct item it saw; the total comes from the same pass and the share
    filter is applied to the reduced counts. Counts are exact, which is within
    any tolerance asked of an estimate.
    """
    counts = condition_counts(trials, file_year)
    total = counts.select(F.sum("n")).scalar()
    return (
        counts.where(F.col("n") >= F.lit(share) * total)
        .select("condition", F.col("n").alias("n_approx"))
        .orderBy(*ranking_order("n_approx", ["condition"]))
    )


def approx_condition_heavy_hitters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_condition_heavy_hitters(read_trials(spark, base_dir))


# --- sponsors -------------------------------------------------------------------


def parent_companies(pharma: DataFrame) -> DataFrame:
    """The exclusion list: distinct non-NULL parent names with their records."""
    return (
        pharma.where(F.col("parent_company").isNotNull())
        .groupBy("parent_company")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def non_pharma_sponsor_counts(trials: DataFrame, pharma: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row counts per sponsor (and ``keys``) for sponsors not on the parent list.

    Counts first, then excludes: the join sees one row per distinct sponsor,
    however skewed the sponsors are.
    """
    counts = frequency(trials.select("sponsor", *keys), ["sponsor", *keys])
    return exclude_listed(counts, "sponsor", pharma, "parent_company")


def top_non_pharma_sponsors(
    trials: DataFrame, pharma: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 10
) -> DataFrame:
    """The ``k`` sponsors with most rows of one file among non-pharma sponsors."""
    counts = non_pharma_sponsor_counts(_file(trials, file_year), pharma, [])
    return top_k(counts, ranking_order("n", ["sponsor"]), k)


def top_non_pharma_sponsors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_non_pharma_sponsors(read_trials(spark, base_dir), read_pharma(spark, base_dir))


TOP_NON_PHARMA_SPONSORS_SQL = """
SELECT sponsor, count(*) AS n FROM trials t
WHERE file_year = '2021'
  AND NOT EXISTS (SELECT 1 FROM pharma p WHERE p.parent_company = t.sponsor)
GROUP BY sponsor ORDER BY n DESC, sponsor NULLS LAST LIMIT 10
"""


def top_non_pharma_sponsors_by_file_year(
    trials: DataFrame,
    pharma: DataFrame,
    years: Sequence[str] | None = None,
    rank_year: str = DEFAULT_FILE_YEAR,
    k: int = 10,
) -> DataFrame:
    """Per-file row counts of the ``k`` non-pharma sponsors leading ``rank_year``."""
    years = list(years) if years is not None else distinct_values(trials, "file_year")
    wide = pivot_counts(trials.select("sponsor", "file_year"), "sponsor", "file_year", years)
    kept = exclude_listed(wide, "sponsor", pharma, "parent_company")
    order = [F.col(f"n_{rank_year}").desc_nulls_last(), F.col("sponsor").asc_nulls_last()]
    return top_k(kept, order, k)


def top_non_pharma_sponsors_by_file_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_non_pharma_sponsors_by_file_year(read_trials(spark, base_dir), read_pharma(spark, base_dir))


TOP_NON_PHARMA_SPONSORS_BY_FILE_YEAR_SQL = """
SELECT sponsor,
  nullif(count(*) FILTER (WHERE file_year = '2019'), 0)::BIGINT AS n_2019,
  nullif(count(*) FILTER (WHERE file_year = '2020'), 0)::BIGINT AS n_2020,
  nullif(count(*) FILTER (WHERE file_year = '2021'), 0)::BIGINT AS n_2021
FROM trials t
WHERE NOT EXISTS (SELECT 1 FROM pharma p WHERE p.parent_company = t.sponsor)
GROUP BY sponsor ORDER BY n_2021 DESC NULLS LAST, sponsor NULLS LAST LIMIT 10
"""


def sponsor_completion_counts(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Rows and completed rows of every sponsor of one file."""
    return (
        _file(trials, file_year)
        .groupBy("sponsor")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("status") == F.lit("Completed")).alias("n_completed"),
        )
        .orderBy(*ranking_order("n_rows", ["sponsor"]))
    )


def sponsor_completion_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sponsor_completion_counts(read_trials(spark, base_dir))


SPONSOR_COMPLETION_COUNTS_SQL = """
SELECT sponsor, count(*) AS n_rows, count(*) FILTER (WHERE status = 'Completed')::BIGINT AS n_completed
FROM trials WHERE file_year = '2021' GROUP BY sponsor
"""


def pharma_sponsored_share(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """Share of rows per file whose sponsor is on the parent list.

    Rows are first counted per (file, sponsor); the list is matched against
    those counts with a left outer join, so skewed sponsors never concentrate
    raw rows in one task.
    """
    counts = frequency(trials.select("file_year", "sponsor"), ["file_year", "sponsor"])
    listed = (
        pharma.where(F.col("parent_company").isNotNull())
        .select(F.col("parent_company").alias("_listed"))
        .distinct()
        .withColumn("_on_list", F.lit(True))
    )
    marked = counts.join(listed, counts["sponsor"] == listed["_listed"], "left")
    return (
        marked.groupBy("file_year")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_on_list"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_pharma"),
        )
        .withColumn("share", F.col("n_pharma") / F.col("n_rows"))
        .orderBy("file_year")
    )


def pharma_sponsored_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pharma_sponsored_share(read_trials(spark, base_dir), read_pharma(spark, base_dir))


PHARMA_SPONSORED_SHARE_SQL = """
SELECT file_year, count(*) AS n_rows,
  count(*) FILTER (WHERE sponsor IN (SELECT parent_company FROM pharma WHERE parent_company IS NOT NULL))::BIGINT AS n_pharma,
  n_pharma / n_rows AS share
FROM trials GROUP BY file_year ORDER BY file_year
"""


# --- completions ------------------------------------------------------------------


def completed_rows(trials: DataFrame) -> DataFrame:
    """Completed rows with the parsed completion year and month number."""
    year, month_no = month_year_parts(F.col("completion"))
    return (
        trials.where(F.col("status") == F.lit("Completed"))
        .select("file_year", year.alias("year"), month_no.alias("month_no"))
        .where(F.col("year").isNotNull())
    )


def completed_per_month(
    trials: DataFrame,
    months: DataFrame,
    year: int = 2021,
    file_year: str = DEFAULT_FILE_YEAR,
) -> DataFrame:
    """Completed studies per calendar month of one year, in calendar order.

    The month labels come from the twelve-row month dimension, broadcast into
    the join: its size is fixed, whatever the registry's.
    """
    counts = (
        completed_rows(_file(trials, file_year))
        .where(F.col("year") == F.lit(year))
        .groupBy("month_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim = F.broadcast(months.select("month", F.col("month_no").cast("int").alias("month_no")))
    return counts.join(dim, "month_no", "inner").select("month_no", "month", "n").orderBy("month_no")


def completed_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completed_per_month(read_trials(spark, base_dir), read_month_names(spark, base_dir))


COMPLETED_ROWS_SQL = f"""
WITH done AS (
  SELECT file_year, CAST(substr(completion, 5, 4) AS INTEGER) AS year,
         CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                            lower(substr(completion, 1, 3))) AS INTEGER) AS month_no
  FROM trials
  WHERE status = 'Completed' AND regexp_full_match(completion, '{MONTH_PATTERN_DUCKDB}')
)
"""

COMPLETED_PER_MONTH_SQL = COMPLETED_ROWS_SQL + """
SELECT d.month_no, m.month, count(*) AS n
FROM done d JOIN month_names m ON m.month_no = d.month_no
WHERE d.file_year = '2021' AND d.year = 2021
GROUP BY d.month_no, m.month ORDER BY d.month_no
"""


def completion_monthly_trend(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Completed studies per completion year and month of one file."""
    return (
        completed_rows(_file(trials, file_year))
        .groupBy("year", "month_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year", "month_no")
    )


def completion_monthly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_monthly_trend(read_trials(spark, base_dir))


COMPLETION_MONTHLY_TREND_SQL = COMPLETED_ROWS_SQL + """
SELECT year, month_no, count(*) AS n FROM done WHERE file_year = '2021'
GROUP BY year, month_no ORDER BY year, month_no
"""


def completion_yearly_trend(trials: DataFrame) -> DataFrame:
    """Completed studies per completion year in each yearly file."""
    return (
        completed_rows(trials)
        .groupBy("file_year", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("file_year", "year")
    )


def completion_yearly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_yearly_trend(read_trials(spark, base_dir))


COMPLETION_YEARLY_TREND_SQL = COMPLETED_ROWS_SQL + """
SELECT file_year, year, count(*) AS n FROM done GROUP BY file_year, year ORDER BY file_year, year
"""


def completed_per_month_text_rule(
    trials: DataFrame, year: str = "2021", file_year: str = DEFAULT_FILE_YEAR
) -> DataFrame:
    """Completed rows per month label under the plain-text rule.

    The completion text must end with the year's four characters; the label
    is its first three characters, case kept. Nothing is parsed or trimmed.
    """
    rows = _file(trials, file_year).where(
        (F.col("status") == F.lit("Completed")) & F.col("completion").endswith(F.lit(year))
    )
    labelled = rows.select(F.substring("completion", 1, 3).alias("month"))
    return frequency(labelled, ["month"]).orderBy(*ranking_order("n", ["month"]))


def completed_per_month_text_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completed_per_month_text_rule(read_trials(spark, base_dir))


COMPLETED_PER_MONTH_TEXT_RULE_SQL = """
SELECT substr(completion, 1, 3) AS month, count(*) AS n FROM trials
WHERE file_year = '2021' AND status = 'Completed' AND ends_with(completion, '2021')
GROUP BY 1 ORDER BY n DESC, month
"""
