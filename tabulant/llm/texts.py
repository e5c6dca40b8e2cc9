"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. All texts of a slice are laid end to end in one buffer, so
that splitting and hashing cost a few array operations per slice instead of
Python work per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15
_powers = np.full(1, _BASE, np.uint64)


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    buffer: np.ndarray
    """UTF-8 bytes of all texts, a line feed before and after each."""
    begin: np.ndarray
    """Position of each text's first byte, and one past the last text."""
    start: np.ndarray
    end: np.ndarray
    """First byte of each word and the byte after its last."""
    first: np.ndarray
    """Index of each text's first word, and the number of all words."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: list[bytes | None], lower: bool = False) -> Words:
    """Find the words of ``texts``; ``lower`` folds A-Z first. NULL is empty."""
    joined = b"\n" + b"\n".join(t or b"" for t in texts) + b"\n"
    buffer = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    begin = np.cumsum([1] + [len(t or b"") + 1 for t in texts])
    blank = (buffer == 32) | ((buffer - np.uint8(9)) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    return Words(buffer, begin, start, end, np.searchsorted(start, begin))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    global _powers
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    longest = int(length.max())
    if longest > len(_powers):
        _powers = np.cumprod(np.full(longest * 2, _BASE, np.uint64))
        # Powers alone would hash some different words of 1,024 letters alike.
        _powers[256:] = mixed(_powers[256:])
    # Weigh each byte by its place in its word, then sum up each word.
    at = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    bytes_in = words.buffer[at + np.repeat(words.start, length)]
    total = np.add.reduceat((bytes_in.astype(np.uint64) + np.uint64(1)) * _powers[at], np.cumsum(length) - length)
    return mixed(total + length.astype(np.uint64))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch where its texts reach a few megabytes, so that memory is
    bounded by the longest text, not by the batch."""
    texts = batch.column(text).cast(pa.binary()).to_pylist()
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or b"")
        if size >= SLICE_BYTES or i + 1 - start >= SLICE_ROWS or i + 1 == len(texts):
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0


def with_computed(
    docs: DataFrame, text: str, keep: list[str], compute: Callable[[list[bytes | None]], list], schema: str
) -> DataFrame:
    """Compute columns from the texts, slice by slice.

    The result has the columns ``keep`` packed in one struct ``doc``, so that
    their names cannot clash with the computed columns of ``schema``.
    ``compute`` takes texts and returns an array for each computed column.
    """
    kept = StructType([StructField(f.name, f.dataType) for f in (docs.schema[c] for c in keep)])
    computed = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                arrays = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc"), *arrays], names=["doc", *computed.names])

    packed = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs[text].alias("text"))
    return packed.mapInArrow(run, StructType([StructField("doc", kept), *computed.fields]))
