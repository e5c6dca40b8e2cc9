"""Binary-classifier curves and metrics from score and label columns.

Scores are first counted per distinct value (a partial aggregate), so tied
scores form one step of the curve and the ordered running sums run over
distinct scores, with :func:`tabulant.operators.ordered.cumulative` instead
of a single-partition window.

AUC is the probability that a positive scores higher than a negative, ties
counting one half: the area under the ROC curve with tied scores joined by
straight segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulant.operators.ordered import _with_group, cumulative, join_small


def score_counts(df: DataFrame, score: str, label: str, group: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores dropped."""
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(*group, F.col(score).alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
    )


def roc_curve(df: DataFrame, score: str, label: str, buckets: int = 64) -> DataFrame:
    """One ROC point per distinct score (``score >= threshold``), plus the origin.

    Empty when either class is absent.
    """
    counts = score_counts(df, score, label)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).where(
        (F.col("_P") > 0) & (F.col("_N") > 0)
    )
    ranked = cumulative(counts, [], "score", ["pos", "neg"], descending=True, buckets=buckets)
    keyed = ranked.withColumn("_k", F.lit(1))
    points = join_small(keyed, totals.withColumn("_k", F.lit(1)), ["_k"]).select(
        F.col("score").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"),
        (F.col("cum_pos") / F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(origin).orderBy(F.col("threshold").desc_nulls_first())


def auc(
    df: DataFrame, score: str, label: str, group: Sequence[str] = (), buckets: int = 64
) -> DataFrame:
    """Exact AUC per group with ``n_pos`` and ``n_neg``; NULL when a class is absent."""
    counts = score_counts(df, score, label, group)
    counts, keys = _with_group(counts, group)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    ranked = cumulative(counts, keys, "score", ["neg"], descending=True, buckets=buckets)
    with_tot = join_small(ranked, totals, keys)
    below = F.col("n_neg") - F.col("cum_neg")
    area = F.sum(F.col("pos") * (below.cast("double") + F.col("neg") / 2.0))
    out = with_tot.groupBy(*keys, "n_pos", "n_neg").agg(area.alias("_area"))
    value = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))
    )
    out = out.select(*keys, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), value.alias("auc"))
    return out if group else out.drop(keys[0])


def auc_binned(df: DataFrame, columns: Sequence[str], label: str, bins: int = 200) -> DataFrame:
    """Approximate AUC of each score column from equal-frequency bins.

    One aggregation computes every column's approximate quantiles (a
    mergeable sketch per task); the bin edges, ``bins - 1`` per column and so
    bounded by the parameter, are handed to a ``Bucketizer``, which places
    each value by binary search in the JVM. Only (column, bin, label) counts
    are shuffled. Pairs in one bin count one half, so the error is at most
    about ``1 / (2 * bins)`` plus the edges' rank error.
    """
    from pyspark.ml.feature import Bucketizer
    from pyspark.sql import Window

    probs = [i / bins for i in range(1, bins)]
    edges = df.agg(
        *[F.percentile_approx(F.col(c), probs, 10 * bins).alias(c) for c in columns]
    ).collect()[0]
    splits = []
    for c in columns:
        inner = sorted({float(x) for x in (edges[c] or [0.0])})
        splits.append([float("-inf")] + inner + [float("inf")])
    out_cols = [f"_bin_{i}" for i in range(len(columns))]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=list(columns), outputCols=out_cols, handleInvalid="skip"
    ).transform(df.select(*columns, label))
    long = bucketed.select(label, *[F.col(o).alias(c) for o, c in zip(out_cols, columns)]).unpivot(
        [label], list(columns), "attribute", "score"
    )
    counts = score_counts(long, "score", label, ["attribute"])
    whole = Window.partitionBy("attribute")
    above = Window.partitionBy("attribute").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.select(
        "attribute", "score", "pos", "neg",
        F.sum("pos").over(whole).alias("_P"),
        F.sum("neg").over(whole).alias("_N"),
        F.sum("neg").over(above).alias("_cum_neg"),
    )
    area = F.sum(F.col("pos") * (F.col("_N") - F.col("_cum_neg") + F.col("neg") / 2.0))
    agg = ranked.groupBy("attribute").agg(area.alias("_a"), F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    value = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_a") / (F.col("_P").cast("double") * F.col("_N")))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "attribute string")
    return every.join(agg.select("attribute", value.alias("auc")), "attribute", "left")


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """``n``, ``n_correct`` and ``accuracy`` (NULL when there are no rows)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction).cast("double") == F.col(label).cast("double")).alias("n_correct"),
    )
    return agg.select("n", "n_correct", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy"))
