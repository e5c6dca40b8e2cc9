"""Pipe-delimited registry export lines: quote-aware splitting, header and
blank-line removal, quarantine of malformed lines and the line-quality report.

Splitting is a regular expression evaluated in the JVM (``regexp_extract_all``
plus higher-order array functions), so parsing stays inside generated code; no
Python runs per line.

Field rule: fields are cut at each ``|``, except that a field starting and
ending with a double quote is unquoted (the quotes removed, a doubled quote
inside becoming one) and may contain ``|``. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.sources.catalog import replace_table
from tabulant.sources.tables import REGISTRY_TEXT_COLUMNS, read_trial_lines

# One field, preceded by its separator: a quoted field that ends where the
# next separator (or the line) begins, else any run of non-separators. The
# possessive groups keep long quoted fields from recursing in the matcher.
_FIELD_PATTERN = r'\|("(?:[^"]++|"")*+"(?=\||\z)|[^|]*)'

N_REGISTRY_FIELDS = len(REGISTRY_TEXT_COLUMNS)


def split_fields(line: Column, sep: str = "|") -> Column:
    """Raw fields of a delimited line, quotes still in place."""
    if sep != "|":
        raise ValueError("only '|' separated lines are supported")
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner ones; empty becomes NULL."""
    quoted = (F.length(field) >= 2) & field.startswith(F.lit('"')) & field.endswith(F.lit('"'))
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def fields_to_columns(fields: Column) -> list[Column]:
    """Registry columns from a nine-field array, in export order."""
    return [unquote(F.get(fields, i)).alias(name) for i, name in enumerate(REGISTRY_TEXT_COLUMNS)]


def classify_lines(lines: DataFrame, group: list[str], header: Column) -> DataFrame:
    """Add ``kind`` (header, blank, data or malformed) and ``fields``.

    ``header`` is a column holding the group's header text (its line 1).
    """
    fields = split_fields(F.col("line"))
    kind = (
        F.when(F.col("line") == header, F.lit("header"))
        .when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(F.size(fields) == N_REGISTRY_FIELDS, F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return lines.withColumn("fields", fields).withColumn("kind", kind)


def with_file_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's line 1 as ``_header``.

    One header row per file is joined back; adaptive execution broadcasts it
    while it is small and splits a skewed file's partition otherwise.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hf"), F.col("line").alias("_header")
    )
    joined = lines.join(headers, lines["file_name"] == headers["_hf"], "left")
    return joined.drop("_hf")


def parse_registry_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from raw export lines.

    Rows carry ``file_name``, ``line_no``, the nine registry columns and
    ``file_year`` (the four digits after ``export_`` in the file name).
    The quarantine holds every line that is neither a header, blank nor a
    nine-field line, with its position and field count.
    """
    classified = classify_lines(with_file_headers(lines), ["file_name"], F.col("_header"))
    rows = classified.where(F.col("kind") == "data").select(
        "file_name",
        "line_no",
        *fields_to_columns(F.col("fields")),
        F.regexp_extract("file_name", r"export_([0-9]{4})", 1).alias("file_year"),
    )
    quarantine = classified.where(F.col("kind") == "malformed").select(
        "file_name", "line_no", "line", F.size("fields").alias("n_fields")
    )
    return rows, quarantine


def registry_lines_ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: str = "registry_lines",
    quarantine_table: str = "registry_lines_quarantine",
) -> DataFrame:
    """Parse export lines into the registry table (replaced on rerun).

    Malformed lines go to ``quarantine_table`` with their file and line
    number. Returns the table as written.
    """
    rows, quarantine = parse_registry_lines(lines)
    replace_table(rows, table)
    replace_table(quarantine, quarantine_table)
    return spark.table(table)


def registry_lines_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_lines_ingest(spark, read_trial_lines(spark, base_dir))


def export_line_quality(lines: DataFrame) -> DataFrame:
    """Per export file: header, blank, well-formed and malformed line counts."""
    classified = classify_lines(with_file_headers(lines), ["file_name"], F.col("_header"))
    k = F.col("kind")
    return (
        classified.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(k == "header").alias("n_header"),
            F.count_if(k == "blank").alias("n_blank"),
            F.count_if(k == "data").alias("n_data"),
            F.count_if(k == "malformed").alias("n_malformed"),
        )
        .orderBy("file_name")
    )


def export_line_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_line_quality(read_trial_lines(spark, base_dir))
