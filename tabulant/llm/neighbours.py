"""Nearest neighbours by inner product, through a forest of random projections.

Each tree halves the vectors again and again along the difference of two
random ones, until a leaf holds about ``LEAF`` of them. Vectors and queries meet
in a join by leaf, in two steps. The first searches the leaves that a query
itself falls in; the worst of the neighbours found there bounds how far better
ones can lie. For the second, the query walks down all trees at once: one
priority queue holds the branches not taken, nearest first, and is followed as
long as such neighbours may lie beyond the boundary. So queries among close
neighbours see few leaves however large the table is, and queries without any
see most. Inner products with all vectors of a leaf are computed exactly.

The trees are built on a bounded sample; all vectors are placed in them. An
extra coordinate lifts all vectors to the same length, so that the largest
inner product is also the smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import removed, stored, written

#: Vectors that the trees are built on. Leaves need four of them each, so leaves
#: grow beyond ``LEAF`` in tables of more than ``SAMPLE * LEAF / 4`` vectors.
SAMPLE, TREES, LEAF = 65_536, 2, 2048
#: Vectors and queries compared in one task at most, and queries at a time.
BLOCK, QUERY_BLOCK, AT_ONCE = 4096, 4096, 64


class Forest:
    """Planes of complete binary trees; node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, sample: np.ndarray, longest: float, depth: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest, self.depth = longest, depth
        lifted = self.lift(sample)
        # Trees without a branch are all alike.
        self.planes = np.zeros((TREES if depth else 1, 1 << depth, lifted.shape[1]))
        self.offsets = np.zeros(self.planes.shape[:2])
        for planes, offsets in zip(self.planes, self.offsets):
            members = {1: np.arange(len(lifted))}
            for i in range(1, 1 << depth):
                own = members.pop(i)
                pair = lifted[rng.choice(own, 2)] if len(own) else lifted[rng.integers(len(lifted), size=2)]
                plane = pair[0] - pair[1] if (pair[0] != pair[1]).any() else rng.normal(size=lifted.shape[1])
                planes[i] = plane / np.linalg.norm(plane)
                along = lifted[own] @ planes[i]
                offsets[i] = np.median(along) if len(own) else 0.0
                members[2 * i], members[2 * i + 1] = own[along <= offsets[i]], own[along > offsets[i]]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - np.square(vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        lifted = self.lift(vectors)
        node = np.ones((len(vectors), len(self.planes)), np.int64)
        for t in range(len(self.planes)):
            for _ in range(self.depth):
                i = node[:, t]
                node[:, t] = 2 * i + (np.einsum("ij,ij->i", lifted, self.planes[t, i]) > self.offsets[t, i])
        return node + (np.arange(len(self.planes)) - 1) * (1 << self.depth)

    def search(self, query: np.ndarray, least: float | None, reach: float) -> list[int]:
        """Leaves that may hold vectors with an inner product above ``least``, nearest first.

        Without ``least``, these are the query's own leaves. A neighbour at some
        distance lies about that distance over the root of the dimensions away
        along any one direction; ``reach`` is a multiple of this.
        """
        scale = self.longest / max(np.linalg.norm(query), 1e-300)
        query = query * scale
        limit = 0.0
        if least is not None:
            limit = reach * np.sqrt(max(2 * self.longest**2 - 2 * least * scale, 0) / len(query))
        queue, found = [(0.0, t, 1) for t in range(len(self.planes))], []
        while queue:
            far, t, node = heapq.heappop(queue)
            while node < 1 << self.depth:
                margin = self.planes[t, node, :-1] @ query - self.offsets[t, node]
                beyond = float(np.hypot(far, margin))
                if beyond <= limit:
                    heapq.heappush(queue, (beyond, t, 2 * node + int(margin <= 0)))
                node = 2 * node + int(margin > 0)
            found.append(node + (t - 1) * (1 << self.depth))
        return found


def _placed(forest: Forest):
    """Add the leaves that vectors lie in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(leaves=list(forest.leaves(np.stack(rows["vector"]).astype(float))))

    return run


def _further_leaves(forest: Forest, reach: float):
    """Replace the leaves that queries lie in by the others worth searching."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            leaves = []
            for vector, least in zip(rows["vector"], rows["least"]):
                vector = vector.astype(float)
                own = set(forest.search(vector, None, reach))
                leaves.append([leaf for leaf in forest.search(vector, least, reach) if leaf not in own])
            yield rows.assign(leaves=leaves)

    return run


def _best_in_leaf(k: int):
    """The best ``k`` vectors of a leaf for each query, none below the query's ``least``."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query": [], "found": [], "score": []}).astype({"query": "int64", "found": "int64", "score": "float64"})]
        if len(queries) and len(vectors):
            ids, points = vectors["first"].to_numpy(), np.stack(vectors["vector"]).astype(float)
            longest = np.linalg.norm(points, axis=1).max()
            for start in range(0, len(queries), AT_ONCE):
                some = queries.iloc[start : start + AT_ONCE]
                asked = np.stack(some["asked"]).astype(float)
                # The product of matrices rounds in its own way: it only leaves out what is clearly worse.
                rough, least = asked @ points.T, some["least"].to_numpy()
                if k < len(ids):
                    least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
                slack = 1e-10 * longest * np.linalg.norm(asked, axis=1)
                q, v = np.nonzero(rough >= (least - slack)[:, None])
                best = pd.DataFrame({"query": some["query"].to_numpy()[q], "found": ids[v], "score": (asked[q] * points[v]).sum(axis=1)})
                parts.append(best.sort_values(["score", "found"], ascending=[False, True]).groupby("query").head(k))
        return pd.concat(parts)

    return run


def _compared(asked: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Compare each query with all vectors in its ``leaves``.

    A leaf with many vectors or queries is dealt out over several tasks.
    """

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = stored(blocks(placed, BLOCK, "bs").join(blocks(asked, QUERY_BLOCK, "qs"), "leaf"), "leaf_sizes")
    place = F.xxhash64("first")
    left = asked.select("first", "vector", "least", F.explode("leaves").alias("leaf")).join(sizes, "leaf").select(
        F.col("first").alias("query"), F.col("vector").alias("asked"), "least", "leaf", F.pmod(place, "qs").cast("int").alias("q"), F.explode(F.expr("sequence(0, bs - 1)")).alias("b")
    )
    right = placed.select("first", "vector", F.explode("leaves").alias("leaf")).join(sizes, "leaf").select(
        "first", "vector", "leaf", F.pmod(place, "bs").cast("int").alias("b"), F.explode(F.expr("sequence(0, qs - 1)")).alias("q")
    )
    keys = ["leaf", "b", "q"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_best_in_leaf(k), "query long, found long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` for each query, numbered; what several trees found counts once."""
    once = found.repartition("query").groupBy("query", "found").agg(F.max("score").alias("score"))
    return once.withColumn("r", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))).filter(f"r <= {k}")


def _forest(classes: DataFrame, leaf: int, seed: int) -> Forest:
    """A forest for all vectors, built on those with the smallest hashes."""
    n, longest = classes.agg(F.count("*"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    upto = min(int(SAMPLE / n * 2**64), 2**64 - 1) - 2**63
    rows = sorted(classes.filter(F.xxhash64("first") <= F.lit(upto)).select("first", "vector").toLocalIterator())
    depth = min(np.ceil(np.log2(n / leaf)), np.floor(np.log2(max(len(rows), 1) / 4)))
    return Forest(np.array([r[1] for r in rows], float), longest, max(int(depth), 0), seed)


def nearest(
    vectors: DataFrame, queries: str, k: int = 20, reach: float = 1.2, leaf: int = LEAF, seed: int = 5,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that meets ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the inner product in double precision; ties go to the smaller id. ``reach``
    sets how far beyond its own leaves a query looks; higher finds more. NULL, empty and zero vectors, those with
    NULL or non-finite components, rows without an id, and vectors of another
    length than most take no part. Equal vectors are searched once. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if dict(vectors.dtypes)[vector_column] == "array<float>" else "array<double>"
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"), F.expr(queries).alias("asked")).filter(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and x = x and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    # Negative zero equals zero, but groups apart.
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast(kind[6:-1])))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    length = lengths[0]["n"] if lengths else 0
    usable = usable.filter(F.size("vector") == length)
    classes, path = written(usable.groupBy("vector").agg(F.min("id").alias("first"), F.bool_or("asked").alias("asked")), "vectors")
    if lengths:
        forest = _forest(classes, leaf, seed)
        placed = stored(classes.mapInPandas(_placed(forest), f"vector {kind}, first long, asked boolean, leaves array<int>"), "leaves")
        removed(spark, path)
        classes = placed.drop("leaves")
        # A vector is its own neighbour, so one more is needed.
        asked = placed.filter("asked").select("first", "vector", "leaves", F.lit(float("-inf")).alias("least"))
        near = stored(_compared(asked, placed, k + 1), "near")
        bound = _ranked(near, k + 1).filter(F.col("r") == k + 1).select(F.col("query").alias("first"), F.col("score").alias("least"))
        asked = asked.drop("least", "leaves").join(bound, "first", "left").fillna(float("-inf"), "least")
        further = stored(asked.mapInPandas(_further_leaves(forest, reach), f"first long, vector {kind}, least double, leaves array<int>"), "further")
        found = near.union(_compared(further, placed, k + 1))
    else:
        found = spark.createDataFrame([], "query long, found long, score double")
    best = _ranked(found, k + 1)

    # From equal vectors back to their rows: the smallest ids are enough.
    first = usable.select("id", "vector").join(classes.select("vector", "first"), "vector").select("id", "first")
    copies = first.withColumn("r", F.row_number().over(Window.partitionBy("first").orderBy("id"))).filter(f"r <= {k + 1}")
    lists = (
        best.join(copies.select("id", F.col("first").alias("found")), "found")
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))).alias("near"))
    )
    asked_rows = usable.filter("asked").select("id", "vector").distinct().join(classes.select("vector", "first"), "vector")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (
        asked_rows.join(lists, F.col("first") == F.col("query"))
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("r", "x"))
        .select("query_id", (F.col("r") + 1).alias("rank"), F.col("x.id").alias(id_column), (-F.col("x.s")).alias("score"))
    )


def nearest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth one."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 20 = 0")
