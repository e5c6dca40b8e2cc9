"""Registry questions about change and activity: how completion dates slip,
what is tested, how studies end per sponsor, and how many are under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.functions.months import MONTH_ABBREVIATIONS, month_index
from tabulant.plans.registry import DEFAULT_FILE_YEAR
from tabulant.sources.tables import read_pharma, read_trial_lines, read_trials

COMPARED_STATUSES = ("Completed", "Recruiting", "Terminated", "Withdrawn")


def intervention_kind_frequency(trials: DataFrame) -> DataFrame:
    """Rows per file and kind of intervention, the text before an item's colon."""
    items = F.split("interventions", ",")
    kinds = F.transform(F.filter(items, lambda i: F.instr(i, ":") > 0), lambda i: F.btrim(F.substring_index(i, ":", 1)))
    rows = trials.select("file_year", F.explode(F.array_distinct(kinds)).alias("kind"))
    return rows.where(F.col("kind") != "").groupBy("file_year", "kind").agg(F.count("*").alias("n"))


def intervention_kind_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervention_kind_frequency(read_trials(spark, base_dir))


INTERVENTION_KIND_FREQUENCY_SQL = """
WITH i AS (SELECT file_year, row_number() OVER () AS r, unnest(string_split(interventions, ',')) AS item FROM trials),
k AS (SELECT DISTINCT file_year, r, trim(split_part(item, ':', 1)) AS kind FROM i WHERE contains(item, ':'))
SELECT file_year, kind, count(*) AS n FROM k WHERE kind <> '' GROUP BY ALL
"""


def completion_slip(trials: DataFrame) -> DataFrame:
    """Months by which each study's completion moved since the file before.

    A study's latest row in a file counts; if several landed last, the latest
    month among them.
    """
    files = trials.select("file_year").distinct()
    order = Window.orderBy(F.col("file_year").cast("int"))  # one row for each yearly file
    files = files.withColumn("previous", F.lag("file_year").over(order))
    months = trials.where(F.col("id").isNotNull()).groupBy("file_year", "id").agg(
        F.max(F.struct("landed_at", month_index(F.col("completion")).alias("m")))["m"].alias("month")
    )
    before = months.select(F.col("file_year").alias("previous"), "id", F.col("month").alias("month_before"))
    return months.join(files, "file_year").join(before, ["previous", "id"]).select(
        "file_year", "id", (F.col("month") - F.col("month_before")).cast("int").alias("slip_months")
    )


def completion_slip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_slip(read_trials(spark, base_dir))


def sponsor_status_share(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR, k: int = 10) -> DataFrame:
    """Share of each compared status among the rows of sponsors with at least ``k`` rows."""
    shares = [(F.count_if(F.col("status") == s) / F.count("*")).alias(f"share_{s.lower()}") for s in COMPARED_STATUSES]
    rows = trials.where(F.col("file_year") == file_year)
    return rows.groupBy("sponsor").agg(F.count("*").alias("n_rows"), *shares).where(F.col("n_rows") >= k)


def sponsor_status_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sponsor_status_share(read_trials(spark, base_dir))


SPONSOR_STATUS_SHARE_SQL = f"""
SELECT sponsor, count(*) AS n_rows,
  {', '.join(f"count(*) FILTER (WHERE status = '{s}') / count(*) AS share_{s.lower()}" for s in COMPARED_STATUSES)}
FROM trials WHERE file_year = '2021' GROUP BY sponsor HAVING count(*) >= 10
"""


def sponsor_penalty_profile(trials: DataFrame, pharma: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Studies beside penalties of each penalised parent that sponsors studies.

    Both sides are counted before they are joined.
    """
    studies = trials.where(F.col("file_year") == file_year).groupBy("sponsor").agg(F.count("*").alias("n_rows"))
    digits = F.regexp_replace(F.replace(F.col("penalty_amount"), F.lit(","), F.lit("")), r"^\$", "")
    amount = F.when(digits.rlike(r"^[0-9]+\z"), digits.cast("bigint"))
    penalties = pharma.groupBy("parent_company").agg(
        F.count("*").alias("n_penalties"),
        F.count_if(amount.isNull()).alias("n_unreadable"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("total_penalty"),
    )
    return penalties.join(studies, F.col("parent_company") == F.col("sponsor")).select(
        "parent_company", "n_rows", "n_penalties", "n_unreadable", "total_penalty"
    )


def sponsor_penalty_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sponsor_penalty_profile(read_trials(spark, base_dir), read_pharma(spark, base_dir))


SPONSOR_PENALTY_PROFILE_SQL = r"""
WITH s AS (SELECT sponsor, count(*) AS n_rows FROM trials WHERE file_year = '2021' GROUP BY sponsor),
p AS (SELECT parent_company, regexp_replace(replace(penalty_amount, ',', ''), '^\$', '') AS d FROM pharma)
SELECT parent_company, any_value(n_rows) AS n_rows, count(*) AS n_penalties,
  count(*) FILTER (WHERE d IS NULL OR NOT regexp_full_match(d, '[0-9]+')) AS n_unreadable,
  coalesce(sum(CASE WHEN regexp_full_match(d, '[0-9]+') THEN d::BIGINT END), 0)::BIGINT AS total_penalty
FROM p JOIN s ON parent_company = sponsor GROUP BY parent_company
"""


def studies_under_way_per_month(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Studies started, ended and under way in each month that one file covers."""
    rows = trials.where(F.col("file_year") == file_year).select(
        (month_index(F.col("start")) - 1).alias("a"), (month_index(F.col("completion")) - 1).alias("b")
    ).where("a <= b")
    events = rows.select(F.inline(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("done")),
        F.struct(F.col("b").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("done")),
    ))).groupBy("at").agg(F.sum("began").alias("n_started"), F.sum("done").alias("n_ended"))
    span = events.agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low is not null")
    months = span.select(F.explode(F.sequence("low", "high")).alias("at"))
    so_far = Window.orderBy("at")  # one row for each calendar month
    every = months.join(events, "at", "left").fillna(0, ["n_started", "n_ended"])
    under_way = F.sum(F.col("n_started") - F.col("n_ended")).over(so_far) + F.col("n_ended")
    names = trials.sparkSession.createDataFrame(list(enumerate(MONTH_ABBREVIATIONS, 1)), "month_no int, month string")
    return (
        every.withColumn("n_under_way", under_way)
        .withColumns({"year": F.floor(F.col("at") / 12).cast("int"), "month_no": (F.col("at") % 12 + 1).cast("int")})
        .join(names, "month_no")
        .select("year", "month_no", "month", "n_started", "n_ended", "n_under_way")
        .orderBy("year", "month_no")
    )


def studies_under_way_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return studies_under_way_per_month(read_trials(spark, base_dir))


def study_completion_curve(trials: DataFrame, file_year: str = DEFAULT_FILE_YEAR) -> DataFrame:
    """Kaplan-Meier estimate of the time that studies of each type take.

    A study that is still running, or ended otherwise than by completion,
    counts only for as long as it was observed, at most to the end of the
    file's year. Studies are counted by duration before they are put in order.
    """
    newest = Window.partitionBy("id").orderBy(
        F.col("landed_at").desc(), *[F.col(c).asc_nulls_last() for c in ("status", "start", "completion", "type")]
    )
    studies = trials.where((F.col("file_year") == file_year) & F.col("id").isNotNull()).withColumn("_place", F.row_number().over(newest))
    close, done = F.lit(int(file_year) * 12 + 12), month_index(F.col("completion"))
    durations = studies.where("_place = 1").select(
        "type",
        F.when(done.isNotNull(), F.least(done, close) - month_index(F.col("start"))).cast("int").alias("months"),
        ((F.col("status") == "Completed") & (done <= close)).alias("completed"),
    ).where("months >= 0")
    counts = durations.groupBy("type", "months").agg(F.count("*").alias("n"), F.count_if("completed").alias("n_completed"))
    longest = Window.partitionBy("type").orderBy(F.col("months").desc())
    shortest = Window.partitionBy("type").orderBy("months")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(longest)).where("n_completed > 0")
    still_open = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(shortest)
    return at_risk.select("type", "months", "n_at_risk", "n_completed", still_open.alias("share_open"))


def study_completion_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_completion_curve(read_trials(spark, base_dir))


def raw_line_fields(lines: DataFrame) -> DataFrame:
    """Export lines cut at every delimiter, quotes ignored, without header lines.

    A header is any line that equals the first of its file.
    """
    heads = lines.where("line_no = 1").select("file_name", F.col("line").alias("head")).distinct()
    rows = lines.distinct().join(heads, "file_name", "left").where(~F.col("line").eqNullSafe(F.col("head")))
    return rows.select("file_name", "line_no", F.split("line", r"\|", -1).alias("fields"))


def raw_line_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_line_fields(read_trial_lines(spark, base_dir))
