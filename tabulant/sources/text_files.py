"""Delimited text files: typed CSV scans, raw line scans and external
catalog tables over CSV locations, plus the literal month dimension."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulant.functions.months import MONTH_ABBREVIATIONS
from tabulant.sources.catalog import ddl_of


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | None = None,
    header: bool = True,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Quote-aware CSV scan. A declared schema is preferred: inference costs a
    pass over the data and can change types between files. Spaces around
    values are kept; an empty field reads as NULL, as CSV cannot tell the two
    apart. ``multi_line`` allows line breaks inside quotes; each file is then
    read by one task. Columns of ``schema`` that folders name (``year=2021/``)
    are taken from there."""
    reader = spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_split_lines(spark: SparkSession, path: str, sep: str = "|", drop_header: bool = True) -> DataFrame:
    """Raw lines cut at every literal ``sep`` (quotes ignored) into ``fields``.

    With ``drop_header`` every line equal to the first line of its file is
    removed, wherever it occurs. Empty fields stay ``''``.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("_file"))
    out = lines.select("_file", "line", F.split("line", re.escape(sep), -1).alias("fields"))
    if drop_header:
        first = (
            spark.read.text(path)
            .select(F.input_file_name().alias("_file"), F.col("value").alias("_header"))
            .groupBy("_file")
            .agg(F.first("_header").alias("_header"))
        )
        out = out.join(first, "_file", "left").where(
            F.col("_header").isNull() | (F.col("line") != F.col("_header"))
        ).drop("_header")
    return out.drop("_file")


def register_external_csv(
    spark: SparkSession, name: str, path: str, sep: str = ",", replace: bool = True, schema: T.StructType | None = None
) -> DataFrame:
    """Register a CSV location as an external catalog table.

    Without a ``schema`` the header names the columns, and all are text. Values
    may hold line breaks inside quotes.

    Dropping an external table removes only its catalog entry, so the load
    can be rerun; the files stay where they are.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    escaped = sep.replace("'", "\\'")
    columns = f"({ddl_of(schema)}) " if schema else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {columns}USING csv "
        f"OPTIONS (sep '{escaped}', header 'true', quote '\"', escape '\"', multiLine 'true') LOCATION '{path}'"
    )
    return spark.table(name)


def month_dimension(spark: SparkSession) -> DataFrame:
    """Twelve (month, month_no) rows built from literals."""
    return spark.createDataFrame(
        [(m, i + 1) for i, m in enumerate(MONTH_ABBREVIATIONS)], "month string, month_no int"
    )
