"""Quality rules: plain counts per text, then robust multivariate outliers.

Fixed rules reject texts that are too short or repeat themselves. The rest is
judged against its own kind: for each language and source the centre and
spread of transformed text statistics are estimated from the half of the texts
that lie closest together (minimum covariance determinant), so that junk
cannot shift the estimate. Texts far outside are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import stored
from tabulant.llm.texts import mixed, split_words, with_computed, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Words of ordinary text that smooth the shares of a text.
PRIOR_WORDS = 30
#: Least standard deviation of each feature, so that a kind of documents
#: without, say, any symbol does not make one symbol an extreme.
FLOOR = [0.3, 0.15, 0.15, 0.1, 0.3]
#: Share of documents that carry an estimate, the factor that makes their
#: covariance fit all documents of a normal distribution, and the number of
#: concentration steps.
HALF, CONSISTENT, STEPS = 0.75, 1.5, 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_echoes"]


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


_IS_SYMBOL = _table(SYMBOLS)
_IS_CAPITAL = _table(bytes(range(65, 91)))
_IS_MARK = _table(bytes(set(range(33, 127)) - set(range(48, 58)) - set(range(65, 91)) - set(range(97, 123)) - set(SYMBOLS)))


def text_counts(texts: list[bytes | None]) -> np.ndarray:
    """The columns ``COUNTS`` for each text; a NULL text counts as empty.

    ``n_dup_lines`` are lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` are words inside any run of eight words that
    occurs more than once in the text.
    """
    words = split_words(texts)
    counts, first = words.counts, words.first
    buffer = words.buffer
    blank = (buffer == 32) | ((buffer - np.uint8(9)) < 5)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.begin[1:] - 1] - total[words.begin[:-1]]

    repeated = np.zeros(len(texts), np.int64)
    hashes, row, n = word_hashes(words), words.row, len(words.start)
    echo = np.concatenate([[0], np.cumsum((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])), [0]])
    if n >= WINDOW:
        window = np.zeros(n - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            window = mixed(window + hashes[i : n - WINDOW + 1 + i])
        whole = row[: n - WINDOW + 1] == row[WINDOW - 1 :]
        keys = (row[: n - WINDOW + 1].astype(np.uint64) << np.uint64(51)) | (window >> np.uint64(13))
        ordered = np.sort(keys[whole])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(whole & np.isin(keys, twice))
            cover = np.zeros(n + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + WINDOW, -1)
            inside = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
            repeated = inside[first[1:]] - inside[first[:-1]]
    lines = np.zeros(len(texts), np.int64)
    for i, t in enumerate(texts):
        filled = [line for line in (t or b"").split(b"\n") if line.strip()]
        lines[i] = len(filled) - len(set(filled))
    return np.stack(
        [
            counts,
            per_text(~blank & ((buffer & 0xC0) != 0x80)),
            per_text(_IS_SYMBOL[buffer]),
            lines,
            repeated,
            per_text(_IS_CAPITAL[buffer]),
            per_text(_IS_MARK[buffer]),
            np.where(counts > 0, echo[first[1:] - 1] - echo[np.minimum(first[:-1], n)], 0),
        ]
    ).astype(np.int64)


def _features() -> list[Column]:
    """Transformed statistics, near normal for ordinary texts of any length.

    Shares are smoothed by ``PRIOR_WORDS`` words of ordinary text, so that
    short texts do not stand out by chance.
    """
    words = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("n_symbols") + 1) / words),
        F.log((F.col("n_capitals") + 0.15 * PRIOR_WORDS) / words),
        F.log((F.col("n_marks") + 0.2 * PRIOR_WORDS) / words),
        F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1),
        F.log((F.col("n_echoes") + 1) / words),
    ]


def _counted(docs: DataFrame, keep: list[str], language: str, source: str, text: str) -> DataFrame:
    """Counts, features and the verdict of the fixed rules for each document."""
    taken = {c.lower() for c in docs.columns}
    own_language, own_source = (next(n for i in range(len(taken) + 1) if (n := f"_{c}{i}") not in taken) for c in ("language", "source"))
    counted = with_computed(
        docs.withColumns({own_language: F.col(language), own_source: F.col(source)}),
        text,
        [*keep, own_language, own_source],
        lambda texts: list(text_counts(texts)),
        ", ".join(f"{c} long" for c in COUNTS),
    )
    return counted.select(
        "*",
        F.struct(F.col("doc")[own_language].alias("language"), F.col("doc")[own_source].alias("source")).alias("kind"),
        F.array(*_features()).alias("f"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )


def _distance(centre: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of ``f`` from a centre."""
    size = len(FLOOR)
    off = [F.get("f", F.lit(i)) - F.get(centre, F.lit(i)) for i in range(size)]
    return sum(
        (off[i] * off[j] * F.get(inverse, F.lit(i * size + j)) * (1 if i == j else 2) for i in range(size) for j in range(i, size)),
        F.lit(0.0),
    )


def _inverted(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse covariance of each kind from its moments."""
    size = len(FLOOR)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse = []
            for spread in frame["spread"]:
                full = np.zeros((size, size))
                full[np.triu_indices(size)] = spread
                full = np.triu(full) + np.triu(full, 1).T
                inverse.append(np.linalg.inv(full * scale + np.diag(np.square(FLOOR))).ravel())
            yield pd.DataFrame({"place": frame["place"], "centre": frame["centre"], "inverse": inverse})

    # Kinds may hold NULLs, which pandas would alter: a number stands for each.
    numbered = moments.withColumn("place", F.xxhash64(F.to_json("kind"), F.lit(1)))
    done = numbered.select("place", "centre", "spread").mapInPandas(run, "place long, centre array<double>, inverse array<double>")
    return numbered.select("kind", "place").join(done, "place").drop("place")


def _moments(rows: DataFrame) -> DataFrame:
    size = len(FLOOR)
    f = [F.get("f", F.lit(i)) for i in range(size)]
    return rows.groupBy("kind").agg(
        F.array(*[F.avg(x) for x in f]).alias("centre"),
        F.array(*[F.covar_pop(f[i], f[j]) for i in range(size) for j in range(i, size)]).alias("spread"),
    )


def _estimates(rows: DataFrame) -> DataFrame:
    """Robust centre and inverse covariance of every kind of document.

    Starts from medians and quartiles. Each step keeps the three quarters of
    a kind's documents that are nearest to its centre and takes the moments of
    these; this never increases the determinant of their covariance.
    """
    size = len(FLOOR)
    quartiles = rows.groupBy("kind").agg(
        *[F.percentile_approx(F.get("f", F.lit(i)), [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)]
    )
    zero = F.lit(0.0)
    spread = [F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2.0)) for i in range(size)]
    start = quartiles.select(
        "kind",
        F.array(*[F.get(f"q{i}", F.lit(1)) for i in range(size)]).alias("centre"),
        F.array(*[spread[i] if i == j else zero for i in range(size) for j in range(i, size)]).alias("spread"),
    )
    found = stored(_inverted(start, 1.0), "kinds")
    for _ in range(STEPS):
        measured = rows.join(found, "kind").withColumn("d", _distance("centre", "inverse"))
        near = stored(measured.groupBy("kind").agg(F.percentile_approx("d", HALF, 1000).alias("reach")), "reaches")
        inner = measured.join(near, "kind").filter("d <= reach")
        found = stored(_inverted(_moments(inner), CONSISTENT), "kinds")
    return found


def _pooled(rows: DataFrame, least: int) -> DataFrame:
    """For each language and source: the kind with which it is judged."""
    sizes = rows.groupBy("kind").agg(F.count("*").alias("c"))
    # ``kind`` has one row for each language and source of the corpus.
    in_language = Window.partitionBy("kind.language")
    none = F.lit(None).cast("string")
    language = F.col("kind.language").cast("string")
    rest = F.sum(F.when(F.col("c") < least, F.col("c")).otherwise(0)).over(in_language)
    return sizes.select(
        F.col("kind").alias("own"),
        F.when(F.col("c") >= least, F.struct(language.alias("language"), F.col("kind.source").cast("string").alias("source"), F.lit(0).alias("level")))
        .when(rest >= least, F.struct(language.alias("language"), none.alias("source"), F.lit(1).alias("level")))
        .otherwise(F.struct(none.alias("language"), none.alias("source"), F.lit(2).alias("level")))
        .alias("kind"),
    )


def _judged(counted: DataFrame, kinds: DataFrame, found: DataFrame, reach: float) -> DataFrame:
    models = stored(kinds.join(found, "kind").select("own", "centre", "inverse"), "models")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance("centre", "inverse")))
    return (
        counted.join(models, counted["kind"] == models["own"], "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= reach, F.lit(True)))
    )


def _fitted(slim: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    rows = slim.filter("not base_failed").select("kind", "f")
    kinds = stored(_pooled(rows, least), "pooled")
    return kinds, _estimates(rows.join(kinds.withColumnRenamed("kind", "pool"), F.col("kind") == F.col("own")).select(F.col("pool").alias("kind"), "f"))


def quality_report(
    docs: DataFrame, id_column: str = "doc_id", language_column: str = "lang", source_column: str = "source",
    text_column: str = "text", reach: float = 6.2, least: int = 100,
) -> DataFrame:
    """Counts and verdict for each document.

    ``kept`` is false if a text has fewer than 20 words, if over 30 percent of
    its words lie in repeated runs of eight words, or if it lies further than
    ``reach`` (in standard deviations) from the robust centre of its language
    and source. Languages and sources with fewer than ``least`` documents are
    judged together, within their language if that has enough of them. NULL
    languages and sources are kinds of their own. A NULL text counts as empty
    and fails. Repeated rows are judged one by one.
    """
    slim = stored(_counted(docs, [id_column], language_column, source_column, text_column), "counts")
    report = _judged(slim, *_fitted(slim, least), reach)
    return report.select(F.col(f"doc.{id_column}").alias(id_column), *COUNTS[:5], "base_failed", "kept", "distance")


def keep_good(
    docs: DataFrame, language_column: str = "lang", source_column: str = "source", text_column: str = "text",
    reach: float = 6.2, least: int = 100,
) -> DataFrame:
    """The documents that ``quality_report`` keeps, with all their columns.

    Texts are counted a second time instead of being sent to their verdicts.
    """
    slim = stored(_counted(docs, [], language_column, source_column, text_column).drop("doc"), "counts")
    counted = _counted(docs, docs.columns, language_column, source_column, text_column)
    judged = _judged(counted, *_fitted(slim, least), reach)
    return judged.filter("kept").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    return quality_report(spark.read.parquet(f"{base_dir}/documents.parquet"))
