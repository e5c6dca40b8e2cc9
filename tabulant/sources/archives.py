"""Zipped registry deliveries stored as binary rows.

Archives are decoded on the executors where their rows are, inside
``mapInPandas``: each archive is checked whole (every member's CRC), then its
``.csv`` members are streamed line by line in bounded batches. Nothing is
extracted to disk and no archive passes through the Spark driver. The Python
step only turns bytes into ``(member, line_no, line)`` rows; field splitting
and validation reuse the JVM expressions of :mod:`tabulant.sources.delimited`.

A ZIP file is not splittable, so parallelism is one task per archive batch.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.sources.catalog import replace_table
from tabulant.sources.delimited import N_REGISTRY_FIELDS, fields_to_columns, split_fields
from tabulant.sources.tables import read_trial_archives

LINE_BATCH_ROWS = 20000

ARCHIVE_LINES_SCHEMA = (
    "archive_name string, readable boolean, error string, member string, "
    "line_no bigint, line string, is_header boolean"
)

MEMBERS_SCHEMA = "archive_name string, member string, size_bytes bigint, readable boolean"


def _open_checked(content: bytes) -> tuple[zipfile.ZipFile | None, str | None]:
    """The archive if every member decodes with a valid CRC, else the error."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    if bad is not None:
        return None, f"bad member: {bad}"
    return zf, None


def _member_lines(zf: zipfile.ZipFile, member: str) -> Iterator[tuple[int, str, bool]]:
    """(line_no, text, is_header) of a member; lines end at LF, a CR before it is dropped."""
    header = None
    with zf.open(member) as fh:
        for i, raw in enumerate(fh, start=1):
            if raw.endswith(b"\n"):
                raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
            text = raw.decode("utf-8", errors="replace")
            if i == 1:
                header = text
            yield i, text, text == header


def explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: archive rows in, one row per member line out.

    An unreadable archive yields a single row with ``readable`` false and
    its error. Members not ending in ``.csv`` are skipped.
    """
    cols = ["archive_name", "readable", "error", "member", "line_no", "line", "is_header"]
    for pdf in batches:
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            zf, error = _open_checked(bytes(content))
            if zf is None:
                yield pd.DataFrame([[name, False, error, None, None, None, None]], columns=cols)
                continue
            buf = []
            for info in zf.infolist():
                if not info.filename.endswith(".csv"):
                    continue
                for line_no, text, is_header in _member_lines(zf, info.filename):
                    buf.append([name, True, None, info.filename, line_no, text, is_header])
                    if len(buf) >= LINE_BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
            if buf:
                yield pd.DataFrame(buf, columns=cols)


def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: one row per member of a readable archive."""
    cols = ["archive_name", "member", "size_bytes", "readable"]
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            zf, _ = _open_checked(bytes(content))
            if zf is None:
                rows.append([name, None, None, False])
            else:
                rows.extend([name, i.filename, int(i.file_size), True] for i in zf.infolist())
        yield pd.DataFrame(rows, columns=cols)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every line of every ``.csv`` member, plus one row per unreadable archive."""
    return archives.select("archive_name", "content").mapInPandas(explode_archives, ARCHIVE_LINES_SCHEMA)


def parse_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, unreadable archives, malformed lines) from archive rows."""
    return _split_lines(archive_lines(archives))


def _split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    unreadable = lines.where(~F.col("readable")).select("archive_name", "error")
    body = lines.where(F.col("readable") & ~F.col("is_header") & (F.col("line") != F.lit("")))
    fields = split_fields(F.col("line"))
    body = body.withColumn("fields", fields)
    rows = body.where(F.size("fields") == N_REGISTRY_FIELDS).select(
        "archive_name",
        "member",
        "line_no",
        *fields_to_columns(F.col("fields")),
        F.regexp_extract("member", r"clinicaltrial_([0-9]{4})", 1).alias("file_year"),
    )
    malformed = body.where(F.size("fields") != N_REGISTRY_FIELDS).select(
        "archive_name", "member", "line_no", "line", F.size("fields").alias("n_fields")
    )
    return rows, unreadable, malformed


def registry_archive_ingest(
    spark: SparkSession,
    archives: DataFrame,
    table: str = "registry_archive_rows",
    unreadable_table: str = "registry_archive_unreadable",
    malformed_table: str = "registry_archive_malformed",
) -> DataFrame:
    """Decode archives into the registry table (replaced on rerun).

    The decoded lines are written once to the session's checkpoint folder
    before the three outputs are split from them, so each archive is
    decompressed once and a lost executor recomputes from stored rows.
    """
    from tabulant.session import fresh_path

    staged = fresh_path(spark, "archive-lines")
    archive_lines(archives).write.parquet(staged)
    rows, unreadable, malformed = _split_lines(spark.read.parquet(staged))
    replace_table(rows, table)
    replace_table(unreadable, unreadable_table)
    replace_table(malformed, malformed_table)
    return spark.table(table)


def registry_archive_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_archive_ingest(spark, read_trial_archives(spark, base_dir))


def archive_member_inventory(archives: DataFrame) -> DataFrame:
    """Members of every archive; one NULL-member row for an unreadable archive."""
    return (
        archives.select("archive_name", "content")
        .mapInPandas(list_members, MEMBERS_SCHEMA)
        .orderBy("archive_name", F.col("member").asc_nulls_first())
    )


def archive_member_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_member_inventory(read_trial_archives(spark, base_dir))
