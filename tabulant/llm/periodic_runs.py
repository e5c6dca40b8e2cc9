"""Runs of words that repeat with a period, such as a sentence said five times.

A run with period ``q`` starts at a word whose suffix of the text shares a long
prefix with the suffix ``q`` words later. So the suffixes of a text are sorted,
and neighbours united by decreasing length of their common prefix, like edges
in Kruskal's algorithm. Each united class keeps its positions in order. When
two classes unite at a common prefix of ``l`` words, positions that become
neighbours and lie at most ``l`` words apart are the seed of a run.

A run of at least ``least`` words repeats a passage of half that length. Most
texts hold no such passage twice, which a pass over all texts of a batch finds
out before any suffix is sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulant.llm.texts import mixed, split_words, with_computed, word_hashes


def repeated_passages(hashes: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """First words of the passages of ``size`` words that their text holds more than once."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    total = mixed(row[:n].astype(np.uint64))
    for i in range(size):
        total = mixed(total + hashes[i : n + i])
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    order = at[np.argsort(total[at], kind="stable")]
    same = total[order[1:]] == total[order[:-1]]
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in an order that keeps common prefixes together, and the
    number of words that each shares with the next."""
    n = len(words)
    # One place more, for the end: no suffix goes on from there.
    rank = np.append(np.unique(words, return_inverse=True)[1] + 1, 0)
    levels, length = [rank], 1
    while True:
        later = np.append(rank[length:], np.zeros(min(length, n + 1), rank.dtype))
        distinct, after = np.unique(rank * (n + 2) + later, return_inverse=True)
        if len(distinct) == len(np.unique(rank)):
            break
        rank, length = after, 2 * length
        levels.append(rank)
    order = np.argsort(rank[:n], kind="stable")
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (np.maximum(one, other) <= n) & (levels[k][np.minimum(one, n)] == levels[k][np.minimum(other, n)])
        for place in (one, other, shared):
            place[same] += 1 << k
    return order, shared


def runs_of(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    A run has at least ``least`` words and two periods, and no word around it
    continues its period.
    """
    order, shared = common_prefixes(words)
    edges = np.flatnonzero(shared >= (least + 1) // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    word, spans = words.tolist(), {}
    above: dict[int, int] = {}
    classes: dict[int, list[int]] = {}

    def top(i: int) -> int:
        while above.setdefault(i, i) != i:
            above[i] = i = above[above[i]]
        return i

    for one, other, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        one, other = top(one), top(other)
        large, small = classes.pop(one, [one]), classes.pop(other, [other])
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            at = bisect(large, place)
            around = [*large[max(at - 1, 0) : at], place, *large[at : at + 1]]
            for start, later in zip(around, around[1:]):
                period = later - start
                if period <= common and (start == 0 or word[start - 1] != word[later - 1]):
                    span = start, common + period
                    spans[span] = min(period, spans.get(span, period))
        for place in small:
            insort(large, place)
        above[other] = one
        classes[one] = large
    return sorted(((start, length, period) for (start, length), period in spans.items() if length >= least), key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All runs of each text, and the text with one period of each.

    Returns a row for each input row: the id, ``runs`` with start (a word's
    number, from 0), length and period, and ``collapsed``, the words joined by
    a space without those that a run holds after its first period. Words are
    compared as they are. NULL texts and texts without words have no runs and
    an empty ``collapsed``. An empty table gives no rows.
    """

    def compute(texts: list[bytes | None]) -> list:
        words = split_words(texts)
        hashes, first = word_hashes(words), words.first.tolist()
        found = words.row[repeated_passages(hashes, words.row, (least + 1) // 2)]
        runs, collapsed = [[] for _ in texts], [b" ".join((t or b"").split()) for t in texts]
        for i in np.unique(found).tolist():
            own = hashes[first[i] : first[i + 1]]
            runs[i] = runs_of(own, least)
            if runs[i]:
                edges = np.zeros(len(own) + 1, np.int64)
                for start, length, period in runs[i]:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                collapsed[i] = b" ".join(compress(texts[i].split(), np.cumsum(edges[:-1]) == 0))
        spans = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return [pa.array(spans, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]

    done = with_computed(docs, text_column, [id_column], compute, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return done.select(F.col("doc").getField(id_column).alias(id_column), "runs", "collapsed")


def run_digests(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The number of runs of each text, its longest run, and hashes of all runs
    and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. ``exponent_milli`` is how often its period fits into the run, in
    thousandths. Without runs these columns are NULL.
    """
    found = periodic_runs(docs, least, id_column, text_column)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
