"""Removal of lines that repeat or nearly repeat an earlier line of the corpus.

Lines are compared as sequences of words with A-Z lower-cased. Two lines are
near copies if one changed, added or left out word turns one into the other.
Such lines share a deletion variant: what is left of a line without one of its
words. Variants are emitted as hashed keys, equal ones are joined, and each
match is verified on the words themselves.

A line of fifty words has fifty variants, so only lines that can have a near
copy emit them: if a single word differs, the words before it or those after
it make up half of the line. Each line first emits the hashes of its halves;
lines that share none of these have no near copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.llm.steps import bitmap, in_bitmap, removed, stored, written
from tabulant.llm.texts import mixed, slices, split_words, word_hashes

#: Documents and lines are told apart in bitmaps of so many bits, as a power of two.
PLACE_BITS = 24

_RATIO = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


class Lines:
    """The lines with words of some texts, with hashes of any run of words."""

    def __init__(self, texts: list[bytes | None]):
        global _powers
        words = split_words(texts, lower=True)
        self.words, hashes, n = words, word_hashes(words), len(words.start)
        if n + 1 > _powers.shape[1]:
            steps = np.full((2, 2 * n + 2), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = _RATIO, pow(_RATIO, -1, 1 << 64)
            _powers = np.cumprod(steps, axis=1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers[0, :n])])
        breaks = np.cumsum(words.buffer == 10)
        line, row = breaks[words.start], words.row
        starts = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if n else np.zeros(0, np.int64)
        self.first = starts
        """First word of each line; the words of a line are consecutive."""
        self.size = np.diff(np.append(starts, n))
        self.row = row[starts]
        self.number = line[starts] - breaks[words.begin[:-1] - 1][self.row]

    def run(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Order-dependent sums of runs of words, equal for equal runs."""
        return (self.sums[start + length] - self.sums[start]) * _powers[1, start]

    def without(self, start: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Sums of the lines that lack the word at ``place``."""
        before = self.run(start, place)
        return before + self.run(start + place + 1, size - place - 1) * _powers[0, place]


def _line_hashes(least: int, near: int):
    """Per line of at least ``least`` words: its hash, its number of words, the
    number of such lines in its text, and the hashes of its halves if it has at
    least ``near`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                lines = Lines(texts)
                use = np.flatnonzero(lines.size >= least)
                start, size = lines.first[use], lines.size[use]
                halves = []
                for side in (0, 1):
                    for half in (size // 2, (size + 1) // 2):
                        total = lines.run(start + side * (size - half), half)
                        halves.append(mixed(total + half.astype(np.uint64) * np.uint64(2) + np.uint64(side)))
                again = size % 2 == 0
                halves = np.stack(halves, axis=1)
                keep = np.stack([size >= near, (size >= near) & ~again] * 2, axis=1)
                ends = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
                rows = pa.array(lines.row[use])
                of = np.bincount(lines.row[use], minlength=len(texts))[lines.row[use]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(rows), part.column("doc").take(rows), pa.array(lines.number[use].astype(np.int32)),
                     pa.array(mixed(lines.run(start, size) + size.astype(np.uint64)).view(np.int64)),
                     pa.array(size.astype(np.int32)), pa.array(of.astype(np.int32)),
                     pa.ListArray.from_arrays(ends, halves[keep].view(np.int64))],
                    names=["id", "doc", "number", "line", "size", "of", "halves"],
                )

    return run, "id long, doc long, number int, line long, size int, of int, halves array<long>"


def _line_place(doc, number):
    """A number below ``2**PLACE_BITS`` for a line of a document."""
    return (doc ^ number * 40503) & (1 << PLACE_BITS) - 1


def _variants(wanted: np.ndarray):
    """Words and hashed deletion variants of the lines whose place is in the bitmap ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                lines = Lines(texts)
                place = _line_place(part.column("doc").to_numpy()[lines.row], lines.number.astype(np.int64))
                use = np.flatnonzero(in_bitmap(wanted, place))
                buffer, words, rows = lines.words.buffer.tobytes(), lines.words, []
                for i, start, size in zip(use.tolist(), lines.first[use].tolist(), lines.size[use].tolist()):
                    less = lines.without(np.full(size, start), np.full(size, size), np.arange(size))
                    whole = lines.run(np.array([start]), np.array([size]))
                    rows.append((
                        [buffer[words.start[w] : words.end[w]] for w in range(start, start + size)],
                        int(mixed(whole + np.uint64(size)).view(np.int64)[0]),
                        mixed(less + np.uint64(size - 1)).view(np.int64),
                    ))
                if rows:
                    row, (own, whole, less) = pa.array(lines.row[use]), zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(row), part.column("doc").take(row), pa.array(lines.number[use].astype(np.int32)),
                         pa.array(own, pa.list_(pa.binary())), pa.array(whole, pa.int64()), pa.array(less, pa.list_(pa.int64()))],
                        names=["id", "doc", "number", "words", "line", "less"],
                    )

    return run, "id long, doc long, number int, words array<binary>, line long, less array<long>"


def _near_lines(texts: DataFrame, classes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Lines (by hash) that have an earlier line within one word, and the
    folders that can go once these lines are known."""
    halves, halves_path = written(classes.filter(F.size("halves") > 0).select("line", F.explode("halves").alias("half")), "line-halves")
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a < b")
    suspects = halves.join(shared.select("half"), "half").select("line").distinct()
    wanted, wanted_path = written(classes.join(suspects, "line").select("line", "first.doc", "first.number"), "line-suspects")
    removed(texts.sparkSession, halves_path)
    # Texts aren't shuffled to find their lines. The bitmap lets through some
    # lines too many, which the join takes out again.
    places = bitmap(wanted, F.expr(f"(doc ^ number * 40503L) & {(1 << PLACE_BITS) - 1}"), PLACE_BITS)
    found, found_path = written(
        texts.mapInArrow(*_variants(places)).join(wanted, ["line", "doc", "number"], "left_semi"), "line-variants"
    )
    found = found.withColumn("order", F.struct("id", "doc", "number", "line"))
    less = found.select("order", "line", F.posexplode("less").alias("place", "key"))
    whole = found.select("order", F.col("line").alias("key"))
    none = F.lit(-1).alias("other_place")
    by_place = less.groupBy("key", "place").agg(F.min("order").alias("other"))
    by_whole = whole.groupBy("key").agg(F.min("order").alias("other"))
    by_less = less.groupBy("key").agg(F.min(F.struct("order", "place")).alias("least"))
    pairs = (
        less.join(by_place, ["key", "place"]).select("order", "place", "other", F.col("place").alias("other_place"))
        .union(less.join(by_whole, "key").select("order", "place", "other", none))
        .union(whole.join(by_less, "key").select("order", F.lit(-1), "least.order", "least.place"))
        .filter("other < order")
        .select(F.col("order.line").alias("line"), "place", F.col("other.line").alias("other"), "other_place")
    )

    def cut(words: str, place: str) -> str:
        return f"if({place} < 0, {words}, concat(slice({words}, 1, {place}), slice({words}, {place} + 2, size({words}))))"

    near = (
        pairs.join(found.select("line", "words"), "line")
        .join(found.select(F.col("line").alias("other"), F.col("words").alias("other_words")), "other")
        .filter(f"{cut('words', 'place')} = {cut('other_words', 'other_place')}")
        .select("line")
        .distinct()
    )
    return near, [wanted_path, found_path]


def _with_lines_in(affected: np.ndarray, doc: str, inside: bool):
    """Rows whose document is, or isn't, in the bitmap ``affected``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(doc).to_numpy() & (1 << PLACE_BITS) - 1
            yield batch.filter(pa.array(in_bitmap(affected, place) == inside))

    return run


def _with_repeats(
    docs: DataFrame, id_column: str, text_column: str, least: int, near: int, shortest: int
) -> tuple[DataFrame, str, str]:
    """Add the numbers of the lines to drop, NULL for none, in a new column.

    A second one tells whether all lines of at least ``shortest`` words stand
    earlier, also those that are too short to be dropped.
    """
    taken = {c.lower() for c in docs.columns}
    names = {c: next(n for i in range(len(taken) + 1) if (n := f"_{c}{i}") not in taken) for c in ("id", "doc", "drop", "all")}
    names["text"] = text_column
    keyed = docs.withColumns({
        names["id"]: F.col(id_column).cast("long"),
        names["doc"]: F.xxhash64(F.col(id_column), F.col(text_column)),
    })
    run, schema = _line_hashes(shortest, max(least, near))
    texts = keyed.select(*[F.col(names[c]).alias(c) for c in ("id", "doc", "text")])
    lines, lines_path = written(texts.mapInArrow(run, schema), "lines")
    place = F.struct("id", "doc", "number")
    classes, classes_path = written(
        lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves")), "line-classes"
    )
    close, used = _near_lines(texts, classes)
    close = close.withColumn("near", F.lit(True))
    known = classes.join(close, "line", "left").filter("near or first < last").select("line", "first", "near")
    drops = (
        lines.join(known, "line")
        .filter(F.coalesce("near", F.lit(False)) | (place != F.col("first")))
        .groupBy(F.col("doc").alias(names["doc"]))
        .agg(
            F.collect_set(F.when(F.col("size") >= least, F.col("number"))).alias(names["drop"]),
            (F.size(F.collect_set("number")) == F.max("of")).alias(names["all"]),
        )
        .filter(F.size(names["drop"]) > 0)
    )
    drops = stored(drops, "line-drops")
    for path in (lines_path, classes_path, *used):
        removed(docs.sparkSession, path)
    parts = F.split(F.col(text_column), "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(names["drop"]))
    text = F.when(F.col(names["drop"]).isNull(), F.col(text_column)).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(parts, i)), "\n")
    )
    # Only texts that may lose lines are shuffled.
    affected = bitmap(drops, F.col(names["doc"]).bitwiseAND(F.lit((1 << PLACE_BITS) - 1)), PLACE_BITS)
    some, rest = (keyed.mapInArrow(_with_lines_in(affected, names["doc"], inside), keyed.schema) for inside in (True, False))
    rest = rest.withColumns({names[c]: F.lit(None).cast(drops.schema[names[c]].dataType) for c in ("drop", "all")})
    done = some.join(drops, names["doc"], "left").withColumn(text_column, text)
    return done.unionByName(rest), names["drop"], names["all"]


def line_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 5, near: int = 5
) -> DataFrame:
    """Each document's text without repeated lines, and their numbers.

    A line of at least ``least`` words goes if an equal line comes earlier, in
    the order of document ids and lines. A line of at least ``near`` words also
    goes if one that differs by a single word comes earlier. Shorter lines
    stay. A NULL text stays NULL; rows that repeat an id with its text are
    treated as one document; documents without an id come first.
    """
    result, drop, _ = _with_repeats(docs, id_column, text_column, least, near, least)
    numbers = F.coalesce(F.array_sort(drop), F.array().cast("array<int>"))
    return result.select(id_column, text_column, numbers.alias("dropped_lines"))


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 5, near: int = 5
) -> DataFrame:
    """The documents without the lines that ``line_report`` drops.

    Documents that lose lines go altogether if each line that is left, however
    short, also stands earlier: all that they say stands elsewhere.
    """
    result, _, repeated = _with_repeats(docs, id_column, text_column, least, near, 1)
    return result.filter(~F.coalesce(repeated, F.lit(False))).select(*docs.columns)


def line_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without lines that repeat an earlier one."""
    return line_report(spark.read.parquet(f"{base_dir}/documents.parquet"))
