"""Tables that later analyses start from: the registry with real dates and
lists instead of texts, and one entry per sponsoring organisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.functions.months import MONTH_ABBREVIATIONS
from tabulant.functions.text import fold_item, split_items, strip_white_space
from tabulant.plans.registry import EDGE_SPACE_DUCKDB
from tabulant.sources.catalog import replace_table
from tabulant.sources.tables import read_pharma, read_trials

# An English month name in full or its first three letters, in any letter case.
_MONTH = (
    "(?i)(Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|"
    "Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
_YEAR = "([1-9][0-9]{3})"
NAMED_MONTH = rf"^{_MONTH} {_YEAR}\z"
NUMBERED_MONTH = rf"^{_YEAR}-(0[1-9]|1[0-2])\z"
NAMED_DAY = rf"^{_MONTH} ([0-9]{{1,2}}), {_YEAR}\z"


def _group(text: Column, pattern: str, group: int) -> Column:
    """A group of the match; NULL if the text doesn't match, as no group here can be empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _month_number(name: Column) -> Column:
    """1 to 12 for a month name; NULL stays NULL."""
    months = F.array(*[F.lit(m.lower()) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, F.lower(F.substring(name, 1, 3))).cast("int")


def first_of_month(text: Column) -> Column:
    """The first day of a month such as ``March 2021``, ``mar 2021`` or ``2021-03``, else NULL."""
    year = F.coalesce(_group(text, NAMED_MONTH, 2), _group(text, NUMBERED_MONTH, 1))
    month = F.coalesce(_month_number(_group(text, NAMED_MONTH, 1)), _group(text, NUMBERED_MONTH, 2).cast("int"))
    return F.make_date(year.cast("int"), month, F.lit(1))


def named_day(text: Column) -> Column:
    """The date of a text such as ``March 5, 2021``; NULL if there is no such day."""
    first = F.make_date(_group(text, NAMED_DAY, 3).cast("int"), _month_number(_group(text, NAMED_DAY, 1)), F.lit(1))
    day = _group(text, NAMED_DAY, 2).cast("int")
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def _items(text: Column) -> Column:
    return F.filter(F.transform(split_items(text), strip_white_space), lambda item: item != "")


def typed_registry(trials: DataFrame) -> DataFrame:
    """Registry rows, exact repeats once, with dates and lists instead of texts.

    Texts lose surrounding white space, and empty ones become NULL.
    ``unreadable`` names the dates that were given but could not be read.
    """
    texts = ("id", "sponsor", "status", "start", "completion", "type", "submission")
    rows = trials.distinct().withColumns({c: F.nullif(strip_white_space(F.col(c)), F.lit("")) for c in texts})
    dated = rows.withColumns({
        "start_month": first_of_month(F.col("start")),
        "completion_month": first_of_month(F.col("completion")),
        "submitted_on": named_day(F.col("submission")),
    })
    dates = {"start": "start_month", "completion": "completion_month", "submission": "submitted_on"}
    unreadable = [F.when(F.col(text).isNotNull() & F.col(date).isNull(), F.lit(text)) for text, date in dates.items()]
    return dated.select(
        "id", "sponsor", "status", "start_month", "completion_month", "type", "submitted_on",
        _items(F.col("conditions")).alias("conditions"), _items(F.col("interventions")).alias("interventions"),
        "file_year", "landed_at", F.array_compact(F.array(*unreadable)).alias("unreadable"),
    )


def typed_registry_job(spark: SparkSession, base_dir: str, table: str = "registry_typed") -> DataFrame:
    """Write the typed table, replaced on rerun, and read it back."""
    replace_table(typed_registry(read_trials(spark, base_dir)), table)
    return spark.table(table)


def sponsor_directory(trials: DataFrame, pharma: DataFrame) -> DataFrame:
    """One row per organisation, whatever the letter case and spacing of its name.

    Rows are counted by raw spelling, and studies made distinct by organisation
    and id, before anything is gathered by organisation, so that a sponsor
    with a large part of all rows is no heavier than others.
    """
    named = trials.withColumn("sponsor_key", fold_item(F.col("sponsor"))).where("sponsor_key <> ''")
    year = F.struct(F.col("file_year").cast("int").alias("number"), "file_year")
    spellings = named.groupBy("sponsor_key", "sponsor").agg(
        F.count("*").alias("n"), F.min(year).alias("first"), F.max(year).alias("last")
    )
    names = spellings.groupBy("sponsor_key").agg(
        F.min(F.struct(-F.col("n"), "sponsor"))["sponsor"].alias("sponsor"),
        F.count("*").alias("n_spellings"),
        F.min("first")["file_year"].alias("first_file_year"),
        F.max("last")["file_year"].alias("last_file_year"),
    )
    studies = named.where("id is not null").select("sponsor_key", "id").distinct()
    studies = studies.groupBy("sponsor_key").agg(F.count("*").alias("n_studies"))
    parents = pharma.select(fold_item(F.col("parent_company")).alias("sponsor_key"), F.lit(True).alias("is_pharma")).distinct()
    return names.join(studies, "sponsor_key", "left").join(parents, "sponsor_key", "left").select(
        "sponsor_key", "sponsor", "n_spellings", F.coalesce("n_studies", F.lit(0)).cast("long").alias("n_studies"),
        "first_file_year", "last_file_year", F.coalesce("is_pharma", F.lit(False)).alias("is_pharma"),
    )


def sponsor_directory_job(spark: SparkSession, base_dir: str, table: str = "sponsor_directory") -> DataFrame:
    """Write the directory, replaced on rerun, and read it back."""
    replace_table(sponsor_directory(read_trials(spark, base_dir), read_pharma(spark, base_dir)), table)
    return spark.table(table)


SPONSOR_DIRECTORY_SQL = f"""
WITH t AS (
  SELECT *, lower(regexp_replace(sponsor, '{EDGE_SPACE_DUCKDB}', '', 'g')) AS sponsor_key, file_year::INTEGER AS y FROM trials
), s AS (
  SELECT sponsor_key, sponsor, row_number() OVER (PARTITION BY sponsor_key ORDER BY count(*) DESC, sponsor) AS place
  FROM t GROUP BY sponsor_key, sponsor
)
SELECT sponsor_key, any_value(s.sponsor) AS sponsor, count(DISTINCT t.sponsor) AS n_spellings, count(DISTINCT id) AS n_studies,
  min(y)::VARCHAR AS first_file_year, max(y)::VARCHAR AS last_file_year,
  sponsor_key IN (SELECT lower(regexp_replace(parent_company, '{EDGE_SPACE_DUCKDB}', '', 'g')) FROM pharma WHERE parent_company IS NOT NULL) AS is_pharma
FROM t JOIN s USING (sponsor_key) WHERE place = 1 AND sponsor_key <> '' GROUP BY sponsor_key
"""
