"""Column profiles: missing values, summary statistics, box-plot statistics,
histograms and kernel density estimates, over all rows.

Wide profiles (one statistic per column) are computed by a single
aggregation that produces one partial row per task and is then unpivoted,
rather than by exploding every row into (column, value) pairs. Distribution
profiles do explode to (attribute, value), but immediately count per distinct
value, so the shuffle carries one row per distinct value and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulant.functions.missing import is_finite, is_missing
from tabulant.operators.ordered import join_small
from tabulant.operators.quantiles import approx_quantiles, exact_quantiles


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows whose value is NULL, or NaN for floating columns."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    wide = df.agg(*[F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in columns])
    return wide.unpivot([], columns, "attribute", "n_missing")


def describe(
    df: DataFrame, columns: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column (and group).

    NULL and NaN are left out; statistics are typed doubles, NULL when no
    value remains (and the standard deviation also when one value remains).
    """
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs.append(
            F.struct(
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    long = wide.unpivot(list(group), list(columns), "attribute", "s")
    return long.select(*group, "attribute", "s.*")


def finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(attribute, value) for every finite value of the columns, as doubles."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "attribute", "value"
    )
    return long.where(is_finite(F.col("value")))


def box_stats(df: DataFrame, columns: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier counts per column."""
    values = finite_values(df, columns)
    quart = exact_quantiles(values, ["attribute"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        "attribute", "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(whis) * iqr).alias("_lo_fence"),
        (F.col("q3") + F.lit(whis) * iqr).alias("_hi_fence"),
    )
    counts = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("_c"))
    v = F.col("value")
    marked = join_small(counts, fences, ["attribute"])
    return (
        marked.groupBy("attribute", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(v >= F.col("_lo_fence"), v)).alias("lo_whisker"),
            F.max(F.when(v <= F.col("_hi_fence"), v)).alias("hi_whisker"),
            F.coalesce(
                F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("_c"))), F.lit(0)
            ).cast("bigint").alias("n_outliers"),
        )
        .orderBy("attribute")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 36) -> DataFrame:
    """Equal-width bins between each column's min and max; all bins returned.

    The maximum falls in the last bin. A constant column gives a single bin
    with ``lo = hi`` and NULL density.
    """
    values = finite_values(df, columns)
    stats = values.groupBy("attribute").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    stats = stats.withColumn("_w", (F.col("_max") - F.col("_min")) / F.lit(bins))
    idx = F.when(
        F.col("_w") > 0,
        F.least(F.floor((F.col("value") - F.col("_min")) / F.col("_w")), F.lit(bins - 1)),
    ).otherwise(F.lit(0)).cast("int")
    counts = (
        join_small(values, stats, ["attribute"])
        .select("attribute", idx.alias("bin"))
        .groupBy("attribute", "bin")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = stats.select(
        "attribute", "_min", "_max", "_n", "_w",
        F.explode(
            F.when(F.col("_w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))
        ).alias("bin"),
    )
    joined = grid.join(counts, ["attribute", "bin"], "left")
    n = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    constant = F.col("_w") == 0
    lo = F.col("_min") + F.col("bin") * F.col("_w")
    hi = F.when(constant, F.col("_max")).otherwise(F.col("_min") + (F.col("bin") + 1) * F.col("_w"))
    density = F.when(constant, F.lit(None).cast("double")).otherwise(n / (F.col("_n") * F.col("_w")))
    return joined.select(
        "attribute", "bin", lo.alias("lo"), hi.alias("hi"), n.alias("n"), density.alias("density")
    ).orderBy("attribute", "bin")


#: Values whose kernels are worked out together.
KERNEL_BATCH = 4096


def _kernel_sums(grids: dict[str, np.ndarray], widths: dict[str, float]):
    """Per task, the sum of all kernels at each grid point of each column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {c: np.zeros(len(x)) for c, x in grids.items()}
        for batch in batches:
            for c, x in grids.items():
                values = batch.column(c).to_numpy(zero_copy_only=False)
                values = values[np.isfinite(values)]
                for start in range(0, len(values), KERNEL_BATCH):
                    z = (x - values[start : start + KERNEL_BATCH, None]) / widths[c]
                    sums[c] += np.exp(-0.5 * z * z).sum(axis=0)
        for c, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([c] * len(total)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["attribute", "point", "kernels"]
            )

    return run, "attribute string, point int, kernels double"


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` per column.

    Bandwidth is ``stddev_samp * n^(-1/5)``. Each task adds up the kernels of
    its own values at all grid points, so only ``points`` sums per column and
    task are shuffled, however many values there are. Columns with fewer than
    two values or no spread give no rows.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    finite = {c: F.when(is_finite(F.col(c)), F.col(c)) for c in columns}
    stats = values.agg(*[F.struct(F.count(v), F.stddev_samp(v), F.min(v), F.max(v)).alias(c) for c, v in finite.items()]).first()
    grids, widths, scales = {}, {}, {}
    for c in columns:
        n, spread, low, high = stats[c]
        if n >= 2 and high > low and spread > 0:
            grids[c] = low + np.arange(points) * ((high - low) / (points - 1))
            widths[c] = spread * n**-0.2
            scales[c] = n * widths[c] * math.sqrt(2 * math.pi)
    sums = values.mapInArrow(*_kernel_sums(grids, widths)).groupBy("attribute", "point").agg(F.sum("kernels").alias("kernels"))
    grid = df.sparkSession.createDataFrame(
        [(c, i, float(x), scales[c]) for c, all_ in grids.items() for i, x in enumerate(all_)], "attribute string, point int, x double, scale double"
    )
    return grid.join(sums, ["attribute", "point"]).select(
        "attribute", "point", "x", (F.col("kernels") / F.col("scale")).alias("density")
    ).orderBy("attribute", "point")


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], probs=(0.25, 0.5, 0.75), names=("q1", "median", "q3"),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles per column from mergeable sketches."""
    values = finite_values(df, columns)
    return approx_quantiles(values, ["attribute"], "value", probs, names, rank_error).orderBy("attribute")
