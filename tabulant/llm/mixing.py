"""Mixing of sources to target weights.

The words of each source are packed into blocks of fixed length, across
documents. The mix is written in shards. How many blocks of each source a shard
holds is drawn at random (a multinomial draw that is tied to the source's
total, so that the whole mix meets its targets). The slots of a source are
numbered through all shards; a pseudorandom permutation of the source's block
numbers, a new one for each pass, maps every slot to a block, which is then
found by its number. No block is used again before all others were, and a rerun
gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import stored
from tabulant.llm.texts import split_words, with_computed

BLOCK_WORDS = 256
#: Words of one pack, the unit in which documents are laid end to end.
PACK_WORDS = 4 << 20
#: Blocks of one shard of the mix, on average.
SHARD_BLOCKS = 1 << 16
#: A source is used up to this many times.
MOST_PASSES = 3


def targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Share out all words among sources (one row each, with ``source_size``).

    Weights go round the sources in code point order, NULL last. A target
    stops at ``MOST_PASSES`` times the source's size; the rest goes to the
    others by weight. That is one level of words per weight for all sources
    below their bound, found by going through the sources in the order in which
    they reach it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    bound = MOST_PASSES * F.col("source_size")
    every = Window.partitionBy()
    before = Window.orderBy(F.col("bound") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = sources.withColumns({"turn": turn, "weight": weight, "bound": bound}).withColumn("level", level)
    open_level = F.min(F.when(F.col("bound") > F.col("level") * F.col("weight"), F.struct(F.col("bound") / F.col("weight"), "turn", "level"))).over(every)
    return levels.withColumn("level", open_level["level"]).withColumn(
        "target", F.least(F.col("bound").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("bound").cast("double")))
    ).select(*sources.columns, "target")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below ``size`` to another, one to one for each key.

    A Feistel network over the next even power of two; an image outside the
    range is mapped on until it falls inside.
    """
    half = ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            spun = (right + key[todo] + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            spun = (spun ^ (spun >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((spun >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _shards(shards: int, seed: int):
    """Number of slots of each source in each shard, and the first slot's number."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, slots, blocks in zip(frame["source_key"], frame["slots"], frame["blocks"]):
                rng = np.random.default_rng([seed, key & (2**63 - 1)])
                counts = rng.multinomial(slots, np.full(shards, 1 / shards))
                yield pd.DataFrame({
                    "source_key": key, "blocks": blocks, "shard": np.arange(shards), "count": counts, "first": np.cumsum(counts) - counts,
                })

    return run, "source_key long, blocks long, shard long, count long, first long"


def _slots(seed: int):
    """The block and the pass of each slot of the mix."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot, blocks = frame["slot"].to_numpy(), frame["blocks"].to_numpy()
            turn = slot // blocks
            key = frame["source_key"].to_numpy().astype(np.uint64) ^ (turn + 1009 * seed).astype(np.uint64)
            yield pd.DataFrame({
                "source_key": frame["source_key"], "shard": frame["shard"], "slot": slot, "pass": turn,
                "block": permuted(slot % blocks, blocks, key),
            })

    return run, "source_key long, shard long, slot long, pass long, block long"


def _drawn(docs: DataFrame, id_column: str, source_column: str, text_column: str, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes, the sources with their targets, and the parts of
    documents that the mix takes."""
    keyed = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.xxhash64(id_column, source_column, text_column).alias("doc"), F.col(text_column).alias("text"),
    )
    counted = with_computed(keyed, "text", ["id", "source", "doc"], lambda texts: [split_words(texts).counts], "size long")
    sizes = stored(counted.select("doc.*", "size"), "sizes")
    source_key = F.xxhash64(F.col("source").isNull(), "source")
    sources = stored(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")

    # Documents are laid end to end within packs of bounded size, so that a
    # source with most of the corpus is not laid out in one task.
    once = sizes.filter("size > 0").groupBy("doc", "source", "size").agg(F.count("*").alias("copies"))
    packs = once.join(sources.select("source", "source_size"), once["source"].eqNullSafe(sources["source"])).select(
        "doc", "size", _source_key(once).alias("source_key"),
        F.pmod("doc", F.floor(F.col("source_size") / PACK_WORDS) + 1).alias("pack"),
    )
    in_pack = Window.partitionBy("source_key", "pack").orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = stored(packs.withColumn("end", F.sum("size").over(in_pack)), "packs")
    lengths = laid.groupBy("source_key", "pack").agg(F.ceil(F.max("end") / BLOCK_WORDS).alias("n"))
    earlier = Window.partitionBy("source_key").orderBy("pack").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lengths = stored(lengths.withColumn("before", F.sum("n").over(earlier) - F.col("n")), "pack-lengths")
    start = F.col("end") - F.col("size")
    blocks = (
        laid.join(lengths, ["source_key", "pack"])
        .select("*", F.explode(F.sequence(F.floor(start / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))).alias("at"))
        .select(
            "source_key", "doc", (F.col("before") + F.col("at")).alias("block"),
            F.greatest(F.lit(0), F.col("at") * BLOCK_WORDS - start).alias("from_word"),
            F.least("size", (F.col("at") + 1) * BLOCK_WORDS - start).alias("to_word"),
        )
    )
    totals = lengths.groupBy("source_key").agg(F.sum("n").alias("blocks"))
    wanted = stored(
        sources.withColumn("source_key", source_key).join(totals, "source_key").select(
            "source_key", "blocks", F.round(F.col("blocks") * F.col("target") / F.col("source_size")).cast("long").alias("slots")
        ),
        "slots",
    )
    shards = 1 + (wanted.agg(F.sum("slots")).first()[0] or 0) // SHARD_BLOCKS
    numbered = wanted.mapInPandas(*_shards(shards, seed)).filter("count > 0").select(
        "source_key", "blocks", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot")
    )
    taken = numbered.mapInPandas(*_slots(seed)).join(blocks, ["source_key", "block"])
    return sizes, sources, taken


def _source_key(frame: DataFrame):
    return F.xxhash64(frame["source"].isNull(), frame["source"])


def mix_report(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 11
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns for each row the id, its ``size`` in words, the ``source_size``
    and ``target`` of its source, and the words ``taken``, repeats counted. A
    NULL text has no words; NULL is a source of its own. Repeated rows are
    packed once and each of them is taken as often.
    """
    sizes, sources, drawn = _drawn(docs, id_column, source_column, text_column, seed)
    taken = drawn.groupBy("doc").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return (
        sizes.join(taken, "doc", "left")
        .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 11
) -> DataFrame:
    """The mix as texts, with the columns of ``docs``.

    Each pass over a document gives a row with the words that this pass takes,
    in the document's order: the whole text, or its drawn parts joined.
    Documents that are not drawn, or have no words, are left out.
    """
    _, _, drawn = _drawn(docs, id_column, source_column, text_column, seed)
    part = F.struct("from_word", "to_word")
    passes = drawn.groupBy("doc", "pass").agg(F.array_sort(F.collect_list(part)).alias("parts"), F.sum(F.expr("to_word - from_word")).alias("words"))
    per_doc = passes.groupBy("doc").agg(F.collect_list(F.struct("parts", "words")).alias("passes"))
    name = {"doc": "_mix", "passes": "_passes"}
    while set(name.values()) & {c.lower() for c in docs.columns}:
        name = {k: f"_{v}" for k, v in name.items()}
    keyed = docs.withColumn(name["doc"], F.xxhash64(id_column, source_column, text_column))
    words = F.regexp_extract_all(F.col(text_column), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    joined = keyed.join(per_doc.select(F.col("doc").alias(name["doc"]), F.col("passes").alias(name["passes"])), name["doc"])

    def text_of(one):
        pieces = F.transform(one["parts"], lambda p: F.array_join(F.slice(words, (p["from_word"] + 1).cast("int"), (p["to_word"] - p["from_word"]).cast("int")), ""))
        return F.when(one["words"] == F.size(words), F.col(text_column)).otherwise(F.array_join(pieces, ""))

    return joined.select(
        *[c for c in keyed.columns if c != text_column],
        F.explode(F.transform(F.col(name["passes"]), text_of)).alias(text_column),
    ).select(*docs.columns)


def mix_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each of them."""
    return mix_report(spark.read.parquet(f"{base_dir}/documents.parquet"))
