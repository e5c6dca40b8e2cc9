"""Exact and approximate quantiles per group, without holding a group in memory.

Exact quantiles follow linear interpolation between order statistics at
0-based position ``p * (n - 1)``. Values are first counted per distinct value
(a partial aggregate), then ranked with :func:`tabulant.operators.ordered.cumulative`;
the two order statistics around each position are found with a range test
against a broadcast table of target ranks, whose size is the number of groups
times the number of probabilities. No task ever holds all values of a group,
unlike ``percentile``, which buffers them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulant.operators.ordered import _with_group, cumulative, join_small


def value_counts(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows per (group, distinct value), NULL values left out."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """One row per group: ``n`` and one interpolated quantile column per name."""
    df, keys = _with_group(df, group)
    counts = value_counts(df, keys, value)
    ranked = cumulative(counts, keys, value, ["_c"], buckets=buckets)
    ranked = ranked.withColumn("_before", F.col("cum__c") - F.col("_c"))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    targets = sizes.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_q"),
                        F.floor(F.lit(p) * (F.col("n") - 1)).alias("_lo"),
                        F.ceil(F.lit(p) * (F.col("n") - 1)).alias("_hi"),
                        (F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))).alias("_frac"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "n", "_t.*")
    ends = targets.select(
        *keys, "n", "_q", "_frac",
        F.explode(F.array(
            F.struct(F.lit(0).alias("_end"), F.col("_lo").alias("_rank")),
            F.struct(F.lit(1).alias("_end"), F.col("_hi").alias("_rank")),
        )).alias("_e"),
    ).select(*keys, "n", "_q", "_frac", "_e.*")
    hit = join_small(ranked, ends, keys).where(
        (F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("cum__c"))
    )
    per_q = hit.groupBy(*keys, "n", "_q").agg(
        F.max(F.when(F.col("_end") == 0, F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_end") == 1, F.col(value))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    q = (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).cast("double")
    wide = per_q.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_q") == i, q)).alias(name) for i, name in enumerate(names)]
    )
    return wide if group else wide.drop(keys[0])


def approx_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Greenwald-Khanna quantiles per group, rank error within ``rank_error * n``.

    Each returned value is an actual value of the column. Sketches merge
    map-side, so memory per task is bounded by the accuracy, not by n.
    """
    accuracy = int(math.ceil(1.0 / rank_error))
    est = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*group).agg(est.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
