"""Intermediate tables on shared storage, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.session import fresh_path


def written(df: DataFrame, label: str, partition: str | None = None) -> tuple[DataFrame, str]:
    """Like ``stored``, with the new folder's path, so that it can be removed.

    With ``partition`` there is a folder for each value of that column, and a
    filter on it reads only these.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    What follows starts from the files: a lost executor costs only the tasks
    that read them, and the planner knows the table's size, so that it
    broadcasts the table in a join only below its own threshold.
    """
    return written(df, label)[0]


def removed(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``written`` made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def bitmap(df: DataFrame, place: Column, bits: int) -> np.ndarray:
    """Which of the numbers from 0 to ``2**bits`` occur as ``place``, a bit for each.

    The result has the same size whatever the number of rows, so it can be sent
    to all tasks. It tells rows that may matter from those that don't, where an
    exact list would grow with the data.
    """
    maps = df.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    found = np.zeros((1 << bits) // 8, np.uint8)
    for bucket, part in maps.collect():
        own = found[(bucket - 1) * len(part) :][: len(part)]
        own[:] = np.frombuffer(part, np.uint8)[: len(own)]
    return found


def in_bitmap(found: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each of the numbers ``place`` is in a bitmap."""
    return found[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the smallest node around each node.

    With ``larger`` a node passes on its larger neighbours, otherwise its
    smaller ones and itself. Both keep the components as they are.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.filter("b > a") if larger else both.filter("b < a")
    least = (both if larger else around).groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")
    )
    tied = around.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        tied = tied.union(least.select("a", F.col("m").alias("b")))
    return tied.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame, label: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node numbers, in any order. Returns ``node``
    and ``component`` for every node except the smallest of each component.
    Alternates two local steps until nothing changes, which takes about as
    many passes as the logarithm of the longest path; each pass is a grouping
    and a join, and no node's links are gathered in one place.
    """
    spark = links.sparkSession
    a, b = links.columns
    now, path = written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), label
    )
    sign = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, state = None, now.agg(sign).first()[0]
    while state != before:
        before, done = state, path
        now, path = written(_to_smallest(_to_smallest(now, True), False), label)
        state = now.agg(sign).first()[0]
        removed(spark, done)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
