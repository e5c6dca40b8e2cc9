"""Catalog tables: replace, register, partitioned loads and keyed merges.

Data is first written in full to a fresh folder on shared storage; only then
is the catalog pointed at it, in one step. A stop at any point leaves the old
or the new table, a table can be replaced by a query that reads it, and a new
process with an empty catalog can write again over the same warehouse.

The folder that a table had before is deleted if this process wrote it.
DataFrames that still read the old version must be evaluated before, unless the
table is replaced with ``keep``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulant.session import fresh_path


#: Folders written by this process, oldest first, by application, table and partition.
_written: dict[tuple[str, str, str | None], list[str]] = {}


def _switched(spark: SparkSession, name: str, path: str | None, partition: str | None = None, keep: int = 0) -> None:
    """Remember a new folder, if any, and delete those before it but for the last ``keep``."""
    key = (spark.sparkContext.applicationId, name, partition)
    before = _written.pop(key, [])
    gone = max(len(before) - keep, 0)
    _written[key] = before[gone:] + ([path] if path else [])
    for old in before[:gone]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(df: DataFrame, name: str, keep: int = 0) -> None:
    """Create or fully replace a catalog table with ``df``.

    DataFrames that read one of the last ``keep`` versions stay valid.

    A table that keeps its columns only changes its location. If the columns
    change, the catalog has no single step for it: the old table is dropped
    first, and a stop right then leaves none.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and ddl_of(spark.table(name).schema) == ddl_of(df.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        spark.sql(f"CREATE TABLE {name} ({ddl_of(df.schema)}) USING parquet LOCATION '{path}'")
    _switched(spark, name, path, keep=keep)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if present, so a load can be rerun from scratch."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def ddl_of(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_declared_table(
    spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, view: str | None = None
) -> DataFrame:
    """Replace table ``name`` by the rows of ``df`` with ``schema``; expose it as ``view``.

    Rerunning in the same session or after a stop leaves exactly one copy of
    every input row.
    """
    replace_table(df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), name)
    view = view or f"{name}_view"
    spark.table(name).createOrReplaceTempView(view)
    return spark.table(view)


def overwrite_partitions(
    spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, partition_col: str,
    values: Sequence[str] | None = None,
) -> None:
    """Replace the partitions ``values`` of ``name``, by default those in ``df``.

    The table is created partitioned by ``partition_col`` when absent. Other
    partitions are left as they are, so yearly loads can run in any order and
    rerun safely. A given value without rows leaves an empty partition out.
    """
    path = fresh_path(spark, name)
    df.select(*[f.name for f in schema.fields]).write.partitionBy(partition_col).parquet(path)
    loaded = {r[0] for r in df.select(partition_col).distinct().collect()}
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({ddl_of(schema)}) USING parquet PARTITIONED BY ({partition_col}) "
            f"LOCATION '{fresh_path(spark, name)}'"
        )
    there = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in sorted(loaded | set(values or [])):
        part, folder = f"PARTITION ({partition_col} = '{value}')", f"{path}/{partition_col}={value}"
        if value not in loaded:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {part}")
        elif f"{partition_col}={value}" in there:
            spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION '{folder}'")
        _switched(spark, name, folder if value in loaded else None, value)
    spark.catalog.refreshTable(name)
