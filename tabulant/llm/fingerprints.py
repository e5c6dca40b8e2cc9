"""Near-duplicate documents by SimHash fingerprints in BK-trees.

Each bit of a fingerprint says whether most shingles of a text have this bit
in their hash, so similar texts have fingerprints that differ in few bits. Two
documents are linked if theirs differ in at most ``radius`` bits.

Fingerprints are dealt into shards, and each shard is searched through a
BK-tree: the children of a node are keyed by their distance to it, and a search
follows only the edges within the radius. If the bits are cut into one run more
than the radius, two linked fingerprints agree in at least one run. So a shard
holds the fingerprints that agree in one run of bits, and a shard that is too
large is cut again by runs of the other bits. The bits left bound the size of a
shard, whatever the data, and no tree has to be sent to all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabulant.llm.steps import components, stored
from tabulant.llm.texts import slices

SEED, BITS = 42, 64
#: Fingerprints in a shard before it is cut by further bits.
SHARD = 1024


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text with A-Z lower-cased; zero without words.

    A shingle counts as often as it occurs. A text with fewer words than a
    shingle has one shingle of all its words.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - size + 1)
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = np.array([fingerprint(t, size) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], names=["id", "bits"])

    return run, "id long, bits long"


class Tree:
    """A BK-tree of fingerprints."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Numbers of the fingerprints within ``radius`` bits, in the order of insertion."""
        found, open_ = [], [0] if self.values else []
        while open_:
            node = open_.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            open_ += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        return found

    def insert(self, value: int) -> None:
        """Add a fingerprint that isn't in the tree yet."""
        node, new = 0, len(self.values)
        while new:
            distance = (self.values[node] ^ value).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = new
                break
            node = self.children[node][distance]
        self.values.append(value)
        self.children.append({})


def _shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that tie together what is within the radius, without closing circles."""
    tree, above, links = Tree(), list(range(len(values))), []

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.near(value, radius):
            if top(i) != top(j):
                above[top(i)] = top(j)
                links.append((i, j))
        tree.insert(value)
    return links


def _links(radius: int):
    """Links within each shard; the rows of a shard come one after another."""

    def linked(shard: list[tuple[int, int]]) -> pa.RecordBatch:
        links = _shard_links([bits & (1 << BITS) - 1 for bits, _ in shard], radius)
        ends = [pa.array([shard[link[k]][1] for link in links], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shard = None, []
        for batch in batches:
            for mask, part, bits, first in zip(*(batch.column(c).to_pylist() for c in ("mask", "part", "bits", "first"))):
                if (mask, part) != last and shard:
                    yield linked(shard)
                    shard = []
                last = mask, part
                shard.append((bits, first))
        if shard:
            yield linked(shard)

    return run, "a long, b long"


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def finer_masks(mask: int, runs: int) -> list[int]:
    """``mask`` with one run more of the bits that it leaves open, for each of ``runs`` runs."""
    left = [i for i in range(BITS) if not mask >> i & 1]
    cuts = [len(left) * i // runs for i in range(runs + 1)]
    return [mask | sum(1 << i for i in left[a:b]) for a, b in zip(cuts, cuts[1:])]


def _sharded(classes: DataFrame, radius: int) -> DataFrame:
    """``classes`` by shard, which fixes the bits ``part`` under ``mask``; shards of one are left out."""
    shards, masks, rest = [], [0], classes.withColumn("mask", F.lit(0).cast("long"))
    while masks:
        finer = {m: finer_masks(m, radius + 1) for m in masks}
        lists = [c for m, all_ in finer.items() for c in (F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(f)).cast("long") for f in all_]))]
        spread = rest.select("first", "bits", F.explode(F.element_at(F.create_map(*lists), F.col("mask"))).alias("mask"))
        spread = spread.withColumn("part", F.col("bits").bitwiseAND(F.col("mask")))
        sizes = spread.groupBy("mask", "part").agg(F.count("*").alias("size")).filter("size > 1")
        sized = stored(spread.join(sizes, ["mask", "part"]), "fingerprint-shards")
        masks = sorted({f for all_ in finer.values() for f in all_})
        # With so few bits left, a shard cannot be larger.
        final = 1 << BITS - min(m.bit_count() for m in masks) <= SHARD
        shards.append(sized if final else sized.filter(f"size <= {SHARD}"))
        rest = sized.filter(f"size > {SHARD}").drop("size", "part")
        if final or rest.isEmpty():
            masks = []
    out = shards[0]
    for more in shards[1:]:
        out = out.union(more)
    return out


def similar_texts(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Returns a row for each input row: the id, ``fingerprint`` in 16 hexadecimal
    digits, and ``component_id``, the smallest id that it reaches through
    links. NULL texts and texts without words have the fingerprint zero and
    are linked like others. Rows that share an id count as one document with
    links through each of its texts. A row without an id takes no part in
    links and its component is NULL. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(*_fingerprints(shingle_words)), "fingerprints")
    classes = stored(signed.filter("id is not null").groupBy("bits").agg(F.min("id").alias("first")), "fingerprint-classes")
    shards = _sharded(classes, radius)
    links = shards.repartition("mask", "part").sortWithinPartitions("mask", "part", "bits").mapInArrow(*_links(radius))
    # An id with several fingerprints, from repeated rows with different texts, ties them.
    several = signed.filter("id is not null").groupBy("id").agg(F.min("bits").alias("least"), F.max("bits").alias("most")).filter("least < most")
    ids = signed.join(several.select("id"), "id", "left_semi").join(classes, "bits")
    ties = ids.groupBy("id").agg(F.min("first").alias("b"), F.collect_set("first").alias("all")).select(F.explode("all").alias("a"), "b")
    found = components(links.union(ties), "fingerprint-links")
    placed = classes.join(found, F.col("first") == F.col("node"), "left").select("bits", F.coalesce("component", "first").alias("component"))
    return signed.join(placed, "bits", "left").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
    )


def similar_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ``documents`` by three-word shingles and two differing bits."""
    return similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), 3, 2)
