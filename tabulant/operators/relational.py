"""Relational building blocks: item explosion, exclusion joins, pivots and
rankings.

Design notes for large inputs:

* Counting happens before joining. A frequency question over a skewed key
  (one sponsor may hold a third of all rows) first aggregates with a
  map-side partial aggregate, so only one row per distinct key reaches the
  exclusion join and no task receives the hot key's rows.
* Exclusion lists are joined with plain equi-joins. Adaptive execution turns
  the join into a broadcast only when the runtime size of the list is below
  the broadcast threshold, and keeps a shuffle join beyond it.
* Top-k keeps ``orderBy`` next to ``limit`` so Spark plans a
  ``TakeOrderedAndProject`` (per-partition top-k, then a merge) instead of a
  global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulant.functions.text import split_items


def explode_items(df: DataFrame, column: str, alias: str, sep: str = ",") -> DataFrame:
    """One row per item of a delimited text column; a NULL list emits none."""
    return df.select("*", F.explode(split_items(F.col(column), sep)).alias(alias))


def frequency(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending, then keys ascending in code-point order, NULL last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def rank_page(
    df: DataFrame, order: Sequence[Column], offset: int, k: int, position: str = "position"
) -> DataFrame:
    """Rows at positions ``offset + 1`` .. ``offset + k`` of a ranking.

    The ranking is cut to ``offset + k`` rows with a top-k first, so the
    position numbering runs over a result bounded by the parameters.
    """
    head = df.orderBy(*order).limit(offset + k)
    numbered = head.withColumn(
        position, F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return numbered.where(F.col(position) > offset).orderBy(position)


def exclude_listed(
    df: DataFrame, key: str, listing: DataFrame, listing_key: str
) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no non-NULL value of the listing.

    Exact-text equality. NULL keys on the left never match and are kept, and
    left duplicates survive, as in a SQL ``NOT EXISTS``.
    """
    values = (
        listing.where(F.col(listing_key).isNotNull())
        .select(F.col(listing_key).alias("_listed"))
        .distinct()
    )
    return df.join(values, df[key] == values["_listed"], "left_anti")


def subtract_values(df: DataFrame, key: str, listing: DataFrame, listing_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not on the listing, NULL matching NULL.

    Unlike ``exceptAll`` and ``subtract``, surviving rows keep all their
    duplicates and a NULL key is removed when the listing holds a NULL.
    """
    values = listing.select(F.col(listing_key).alias("_listed")).distinct()
    return df.join(values, df[key].eqNullSafe(values["_listed"]), "left_anti")


def pivot_counts(
    df: DataFrame,
    key: str,
    pivot_column: str,
    values: Sequence[str],
    prefix: str = "n_",
) -> DataFrame:
    """Rows per key and declared pivot value; an absent cell is NULL.

    Declaring the values avoids the extra distinct query Spark runs to
    discover them, and fixes the output schema.
    """
    wide = df.groupBy(key).pivot(pivot_column, list(values)).agg(F.count(F.lit(1)))
    return wide.select(
        key, *[F.col(f"`{v}`").cast("bigint").alias(f"{prefix}{v}") for v in values]
    )


def distinct_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-NULL values of a low-cardinality column.

    Only for partition-like columns (file years): the result is a handful of
    values, aggregated on the executors before it reaches the driver.
    """
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
    return sorted(r[0] for r in rows)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """Positions 1..k of each group's ranking.

    A ``row_number`` filter lets Spark insert a partial per-partition group
    limit before the shuffle, so a large group never ships all its rows.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(window).cast("int"))
        .where(F.col(position) <= k)
    )
