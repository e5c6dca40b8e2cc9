"""Running totals in a global order without a single-partition window.

A window ordered over a whole table (``Window.orderBy(x)`` with no partition)
moves every row into one task. Running totals here are computed in three
distributed steps instead:

1. Approximate quantiles of the order column cut each group's rows into
   ``buckets`` contiguous ranges. Equal values always share a bucket.
2. Per-bucket totals are summed (one row per group and bucket) and turned
   into starting offsets with a window over at most ``buckets`` rows per
   group.
3. Each bucket runs its own window, partitioned by (group, bucket), and adds
   its offset.

The group columns are expected to have few values (attributes, models);
their boundary and offset tables are joined back by broadcast, and their
size is the number of groups times ``buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"


def _with_group(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group:
        return df, list(group)
    return df.withColumn(_ALL, F.lit(1)), [_ALL]


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with a small per-group table, NULL keys matching NULL keys.

    The small side is broadcast: its rows are one per group (times a bounded
    parameter such as the bucket count), so the big side is never shuffled
    by a possibly skewed group key.
    """
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(F.broadcast(renamed), cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def count_below(bounds, value, size: int, inclusive: bool = False):
    """Number of entries of the ascending array ``bounds`` (length ``size``)
    below ``value`` (or at most ``value`` when ``inclusive``).

    An unrolled binary search: a nested ``CASE WHEN`` of depth log2(size)
    that stays inside generated code, unlike a per-row lambda.
    """

    def search(lo: int, hi: int):
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        b = F.get(bounds, mid)
        hit = (b <= value) if inclusive else (b < value)
        return F.when(hit, search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, size)


def range_buckets(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    buckets: int = 64,
    descending: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Add ``_bucket``: the index of the order value's range within its group."""
    df, keys = _with_group(df, group)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(order), probs, accuracy).alias("_bounds")
    )
    joined = join_small(df, bounds, keys)
    value = F.col(order)
    if descending:
        idx = F.lit(buckets - 1) - count_below(F.col("_bounds"), value, buckets - 1, inclusive=True)
    else:
        idx = count_below(F.col("_bounds"), value, buckets - 1, inclusive=False)
    out = joined.withColumn("_bucket", idx.cast("int")).drop("_bounds")
    return out if group else out.drop(_ALL)


def cumulative(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the group up to this one.

    Rows are taken in ``order`` (descending when asked); the current row is
    included. Rows should be distinct in (group, order) for tied values to
    form one step; callers aggregate first.
    """
    df, keys = _with_group(df, group)
    bucketed = range_buckets(df, keys, order, buckets, descending)
    totals = bucketed.groupBy(*keys, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values]
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    withoff = join_small(bucketed, offsets, [*keys, "_bucket"])
    sort = F.col(order).desc() if descending else F.col(order).asc()
    running = Window.partitionBy(*keys, "_bucket").orderBy(sort).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = withoff.select(
        *[c for c in withoff.columns if not c.startswith("_off_")],
        *[(F.sum(v).over(running) + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values],
    ).drop("_bucket")
    return out if group else out.drop(_ALL)
