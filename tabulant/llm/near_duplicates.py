"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two documents are linked if their
sets have a Jaccard similarity of at least the threshold, and each document
belongs to the component of documents that it reaches through links.

Candidates come from hash tables. Instead of fresh minhashes for every table,
two small collections of minhash groups are drawn, and each pair of one group
from either collection keys one table: ``groups`` squared tables from only
``2 * groups * GROUP_SIZE`` minhashes. Two documents with a similarity of
0.85 meet in a table with a probability above 0.9999.

All documents of a bucket are compared with its smallest document, the pivot,
never with each other. Members that are not linked to the pivot may still be
linked to one another. They differ from the pivot in many shingles, so a
partner must share many of these differences: an inverted list over the
rarest differences finds every such pair and few others. Each link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import components, stored
from tabulant.llm.texts import Words, mixed, slices, split_words, word_hashes

GROUP_SIZE = 2
#: Bits of a shingle's hash that are kept beside its row in a sort key.
HASH_BITS = 51


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text starts.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    hashes, counts = word_hashes(words), words.counts
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the text's end
    for i in range(size):
        later = np.concatenate([hashes[i:], np.zeros(min(i, n), np.uint64)])
        total = mixed(total + np.where(left > i, later + np.uint64(i + 1), np.uint64(0)))
    starts = (left >= size) | (np.arange(n) == np.repeat(words.first[:-1], counts))
    row = words.row[starts].astype(np.uint64)
    keys = np.sort((row << np.uint64(HASH_BITS)) | (total[starts] >> np.uint64(64 - HASH_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), first


def _signatures(id_column: str, text: str, size: int, groups: int, seed: int):
    """Per document: number of shingles, fingerprint of the set, minhash groups."""
    rng = np.random.default_rng(seed)
    count = 2 * groups * GROUP_SIZE
    factor = rng.integers(1 << 62, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(1 << 63, size=count, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text):
                shingles, first = _shingles(split_words(texts, lower=True), size)
                filled = np.flatnonzero(np.diff(first))
                sums = np.zeros((2, len(texts)), np.uint64)
                tables = np.zeros((len(texts), 2 * groups), np.uint64)
                if len(filled):
                    spread, at = mixed(shingles + np.uint64(1)), first[:-1][filled]
                    for k in range(2):
                        sums[k, filled] = np.add.reduceat(mixed(spread + np.uint64(k)), at)
                    for k in range(count):
                        least = np.minimum.reduceat(spread * factor[k] + shift[k], at)
                        g = k // GROUP_SIZE
                        tables[filled, g] = mixed(tables[filled, g] + least + np.uint64(k))
                lists = pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1, dtype=np.int32) * groups, tables[:, :groups].ravel().view(np.int64)
                )
                others = pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1, dtype=np.int32) * groups, tables[:, groups:].ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column), pa.array(np.diff(first)), *map(pa.array, sums.view(np.int64)), lists, others],
                    names=["id", "n", "sum_a", "sum_b", "one", "other"],
                )

    return run, "id long, n long, sum_a long, sum_b long, one array<long>, other array<long>"


def _compared(size: int, percent: int):
    """Compare the full sets of two texts.

    ``apart`` holds the shingles that only one of them has. ``need`` is the
    least number of these that the document shares with any further document
    to which it is linked, while one of the two isn't linked to the pivot.
    """
    share = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                pivots = part.column("pivot_text").cast(pa.binary()).to_pylist()
                sets, first = _shingles(split_words(texts, lower=True), size)
                rows, last, at_pivot = [], None, None
                for i, pivot in enumerate(pivots):
                    if pivot != last:
                        last, at_pivot = pivot, _shingles(split_words([pivot], lower=True), size)[0]
                    own = sets[first[i] : first[i + 1]]
                    n, m = len(own), len(at_pivot)
                    added, gone = np.setdiff1d(own, at_pivot, True), np.setdiff1d(at_pivot, own, True)
                    d, common = len(added) + len(gone), n - len(added)
                    linked = 100 * common >= percent * (n + m - common)
                    need = (d + share * (m - n)) / 2
                    if not linked:
                        need = min(need, d - share * n * (1 + 100 / percent))
                    need = max(1, int(np.ceil(need - 1e-6)))
                    rows.append((n, d, need, linked, np.concatenate([added, gone]).astype(np.int64)))
                n, d, need, linked, apart = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("pivot"), pa.array(n, pa.int64()), pa.array(d, pa.int64()),
                     pa.array(need, pa.int64()), pa.array(linked, pa.bool_()), pa.array(apart, pa.list_(pa.int64()))],
                    names=["id", "pivot", "n", "d", "need", "linked", "apart"],
                )

    return run, "id long, pivot long, n long, d long, need long, linked boolean, apart array<long>"


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Full comparison of the documents ``id`` and ``pivot`` of each pair."""
    run, schema = _compared(size, percent)
    return (
        pairs.join(texts, "id")
        .join(texts.select(F.col("id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
        .mapInArrow(run, schema)
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    groups: int = 8,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents that are linked by a similarity of ``percent`` or more.

    Returns a row for each input row: the id, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id that it reaches) and ``kept`` (whether
    it has this id itself). A-Z are lower-cased. Defined cases:

    - A text that is NULL or has no words has an empty set and no links.
    - Equal sets are linked, whatever their number.
    - Rows that share an id count as one document with links through each of
      its texts.
    - A row without an id takes no part in links; its component is NULL and
      it is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    run, schema = _signatures("id", "text", shingle_words, groups, seed)
    signed = stored(texts.mapInArrow(run, schema), "signatures")

    filled = signed.filter("n > 0 and id is not null")
    same = ["n", "sum_a", "sum_b"]
    classes = stored(
        filled.groupBy(*same).agg(F.min("id").alias("first"), F.first("one").alias("one"), F.first("other").alias("other")),
        "classes",
    )
    members = stored(filled.select(*same, "id").join(classes.select(*same, "first"), same).select("id", "n", "first"), "members")
    keys = (
        classes.select(F.col("first").alias("id"), F.posexplode("one").alias("i", "a"), "other")
        .select("id", "i", "a", F.posexplode("other").alias("j", "b"))
        .select("id", F.xxhash64("i", "a", "j", "b").alias("key"))
    )
    buckets = keys.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    pairs = keys.join(buckets.select("key", "pivot"), "key").filter("id <> pivot").select("id", "pivot").distinct()
    compared = stored(_compare(pairs, texts, shingle_words, percent), "compared")

    # An id in several classes, from repeated rows with different texts, ties them.
    ties = members.groupBy("id").agg(F.max("first").alias("a"), F.min("first").alias("b")).filter("a > b")
    links = compared.filter("linked").select("id", "pivot").union(ties.select("a", "b"))
    near = components(links, "near-pivots")

    # Members outside their pivot's component: look for partners among the
    # pivot's other members, through shared differences from the pivot.
    placed = (
        compared.join(near.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("group", F.coalesce("component", "id"))
        .drop("component")
        .join(near.withColumnRenamed("node", "pivot"), "pivot", "left")
        .withColumn("open", F.coalesce("component", "pivot") != F.col("group"))
    )
    open_pivots = placed.groupBy("pivot").agg(F.count("*").alias("c"), F.bool_or("open").alias("o")).filter("c > 1 and o")
    parts = placed.join(open_pivots.select("pivot"), "pivot", "left_semi").select(
        "pivot", "id", "n", "d", "need", "group", "open", F.explode("apart").alias("shingle")
    )
    common = parts.groupBy("pivot", "shingle").agg(F.count("*").alias("c"))
    rarest = Window.partitionBy("pivot", "id").orderBy("c", "shingle")
    parts = stored(
        parts.join(common, ["pivot", "shingle"])
        .withColumn("place", F.row_number().over(rarest) - 1)
        .filter("place <= d - need and c > 1"),
        "differences",
    )
    share = (100 - percent) / (100 + percent)
    need = F.expr(f"(x.d + y.d - {share} * (x.n + y.n)) / 2 - 1e-6")
    further = (
        parts.filter("open").alias("x")
        .join(
            parts.alias("y"),
            F.expr("x.pivot = y.pivot and x.shingle = y.shingle and x.group <> y.group and (not y.open or x.id < y.id)")
            & (F.least(F.expr("x.d - x.place"), F.expr("y.d - y.place")) >= need),
        )
        .select(F.greatest("x.id", "y.id").alias("id"), F.least("x.id", "y.id").alias("pivot"))
        .distinct()
    )
    more = _compare(further, texts, shingle_words, percent).filter("linked").select("id", "pivot")
    found = components(near.union(more), "components")
    alone = signed.filter("n = 0 or id is null").select("id", "n", F.lit(None).cast("long").alias("first"))
    return (
        members.union(alone)
        .join(found, F.col("first") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` by three-word shingles at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), 3, 85)
