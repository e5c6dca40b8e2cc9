"""Scoring of texts with a hashed maximum-entropy language model.

The next word is predicted in two factors, each a softmax over the weights of
hashed features: the word's class, given the words before it, and its slot
within the class, given these words and the class. Classes are hashes of word
endings, which tell much about a word's language and form; unknown words have
one too. Slots spread the words of a class, so a frequent word has one almost to
itself; words that share a slot are told apart by their smoothed counts. The
features are the previous word and, as skips, each of the three words before it.
The numbers of classes, slots and features grow with the training vocabulary.

Training starts from how often each feature met each class and slot. Then every
task goes through its texts and moves the weights along the gradient of the
likelihood, batch by batch, and the weights of all tasks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.llm.steps import stored
from tabulant.llm.texts import mixed, slices, split_words, with_computed, word_hashes

#: Words before a token that predict it.
FEATURES = 4
#: Last bytes of a word that set its class.
ENDING = 3
#: Passes through all texts that follow the gradient.
ROUNDS = 1
#: Words at least this frequent are sent to all tasks, so at most so many are;
#: the counts of the others are joined.
FREQUENT = 500_000
#: Occurrences that a feature needs before it counts for much.
DAMPING = 20.0
#: Length of a step along the gradient.
RATE = 0.1
#: Rows of weights of each softmax at most.
MOST_ROWS = 1 << 15
#: Tokens of one numpy batch.
BATCH = 1 << 14
#: Rows of a group that are added one by one.
FEW = 4
#: Training tokens for each task, about. A task sends a table of the model's
#: size, which is small beside so much text.
TASK_TOKENS = 1 << 22
#: Logarithms beyond this are cut, so that sums of their exponentials stay finite.
STEEPEST = np.float32(80)
#: A word's key ends in the bits that set its class and slot.
CLASS_BITS, SLOT_BITS = 8, 8

END = np.uint64(1)


@dataclass(frozen=True)
class Sizes:
    """How many outcomes both softmaxes have, and how many rows of weights."""

    outcomes: int
    buckets: int

    @classmethod
    def of(cls, words: int) -> Sizes:
        """Outcomes near the fourth root of the vocabulary, so that a slot holds
        about its square root; a row of weights for every eight words or so, up
        to ``MOST_ROWS``, which bounds what a task holds and sends."""
        bits = int(np.log2(max(words, 2)))
        return cls(1 << min(max(round(bits / 4), 3), CLASS_BITS), min(1 << max(bits - 3, 10), MOST_ROWS))


class Tokens:
    """Words of some texts, each text closed by an end token."""

    def __init__(self, texts: list[bytes | None]):
        words = split_words(texts, lower=True)
        self.counts = words.counts + 1
        self.first = np.cumsum(self.counts) - self.counts
        self.token = np.full(int(self.counts.sum()), END, np.uint64)
        ending = np.zeros(len(words.start), np.uint64)
        for i in range(1, ENDING + 1):
            ending = ending * np.uint64(256) + np.where(words.end - i >= words.start, words.buffer[words.end - i], 0).astype(np.uint64)
        kind = mixed(ending) >> np.uint64(64 - CLASS_BITS)
        keys = word_hashes(words) >> np.uint64(CLASS_BITS) << np.uint64(CLASS_BITS)
        self.token[np.arange(len(words.start)) + words.row] = keys | kind

    def outcomes(self, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
        """Class and slot of each token."""
        return tuple((part % np.uint64(sizes.outcomes)).astype(np.int64) for part in (self.token, self.token >> np.uint64(CLASS_BITS)))

    def features(self, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
        """Rows of weights of each token's features, for its class and for its slot.

        Each class has its own range of rows for the slots within it.
        """
        place = np.arange(len(self.token)) - np.repeat(self.first, self.counts)
        hashed = []
        for n in range(1, FEATURES + 1):
            before = np.roll(self.token, n)
            before[place < n] = 0
            hashed.append((mixed(before + np.uint64(n)) >> np.uint64(32)).astype(np.int64))
        hashed = np.stack(hashed)
        own = sizes.buckets // sizes.outcomes
        return hashed % sizes.buckets, hashed % own + own * self.outcomes(sizes)[0]


def shares(rows: np.ndarray, weights: np.ndarray, prior: np.ndarray, room: np.ndarray | None = None) -> np.ndarray:
    """Predicted probability of each outcome for each token.

    ``room`` has two tables for at least as many tokens. The result lies in the
    first: new memory for every batch would take as long as the sums.
    """
    if room is None:
        room = np.empty((2, rows.shape[1], weights.shape[1]), np.float32)
    total, more = room[:, : rows.shape[1]]
    weights.take(rows[0], axis=0, out=total, mode="clip")
    for f in rows[1:]:
        total += weights.take(f, axis=0, out=more, mode="clip")
    total += prior
    np.clip(total, -STEEPEST, STEEPEST, out=total)
    np.exp(total, out=total)
    total /= np.einsum("ij->i", total)[:, None]
    return total


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.concatenate([Tokens(texts).token for _, texts in slices(batch, "text")] or [np.zeros(0, np.uint64)])
        word, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])


@dataclass
class Model:
    """Weights of both softmaxes, and logarithms of the shares of classes and of slots within each."""

    sizes: Sizes
    weights: tuple[np.ndarray, np.ndarray]
    priors: tuple[np.ndarray, np.ndarray]

    def batches(self, texts: list[bytes | None] | Tokens) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each batch of tokens and either softmax: the first token, which
        softmax, features, outcomes and predicted shares, which hold until the
        next batch."""
        tokens = texts if isinstance(texts, Tokens) else Tokens(texts)
        room = np.empty((2, min(BATCH, len(tokens.token)), self.sizes.outcomes), np.float32)
        features, outcomes = tokens.features(self.sizes), tokens.outcomes(self.sizes)
        for start in range(0, len(tokens.token), BATCH):
            part = slice(start, start + BATCH)
            for k in (0, 1):
                prior = self.priors[1].take(outcomes[0][part], axis=0) if k else self.priors[0]
                yield start, k, features[k][:, part], outcomes[k][part], shares(features[k][:, part], self.weights[k], prior, room)

    def log_shares(self, tokens: Tokens) -> np.ndarray:
        """Log10 probability of the class and slot of each token."""
        out = np.zeros(len(tokens.token))
        for start, _, _, outcome, share in self.batches(tokens):
            out[start : start + len(outcome)] += np.log10(np.maximum(share[np.arange(len(outcome)), outcome], 1e-30))
        return out


def _rows(tables: list[np.ndarray], used: list[np.ndarray]) -> pa.RecordBatch:
    """The used rows of both tables, the second table's after all of the first."""
    rows = np.concatenate([np.flatnonzero(used[0]), np.flatnonzero(used[1]) + len(used[0])])
    cells = np.concatenate([t[u > 0] for t, u in zip(tables, used)]).astype(np.float32)
    n = np.concatenate([u[u > 0] for u in used]).astype(np.float64)
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(n), *map(pa.array, cells.T.copy())], names=["row", "n", *(f"c{i}" for i in range(cells.shape[1]))])


def _met(sizes: Sizes):
    """How often each feature met each outcome."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((2, sizes.buckets * sizes.outcomes))
        for batch in batches:
            for _, texts in slices(batch, "text"):
                tokens = Tokens(texts)
                for k, (rows, outcome) in enumerate(zip(tokens.features(sizes), tokens.outcomes(sizes))):
                    for f in rows:
                        met[k] += np.bincount(f * sizes.outcomes + outcome, minlength=met.shape[1])
        met = met.reshape(2, sizes.buckets, sizes.outcomes)
        yield _rows([m / np.maximum(m.sum(axis=1, keepdims=True), 1) for m in met], [m.sum(axis=1) for m in met])

    return run


def summed(table: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the rows of each group: the groups, their sizes and their sums.

    Most groups have a row or a few, which are added for all such groups at once.
    """
    order = np.argsort(groups.astype(np.uint16), kind="stable")
    ordered = groups.take(order)
    at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    n = np.diff(np.append(at, len(groups)))
    total = table.take(order.take(at), axis=0)
    for i in range(1, FEW):
        some = np.flatnonzero((n > i) & (n <= FEW))
        total[some] += table.take(order.take(at.take(some) + i), axis=0)
    many = np.flatnonzero(n > FEW)
    if len(many):
        size = n.take(many)
        # Complex numbers add up two columns at a time.
        rows = table.take(order[np.repeat(n > FEW, n)], axis=0).view(np.complex64)
        total[many] = np.add.reduceat(rows, np.cumsum(size) - size).view(np.float32)
    return ordered.take(at), n, total


def _put(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Set some rows of a table, each moved as one item."""
    item = f"V{table.shape[1] * table.itemsize}"
    np.put(table.view(item), at, rows.view(item))


def _followed(model: Model):
    """Weights after following the gradient through a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [w.copy() for w in model.weights]
        own = Model(model.sizes, tuple(weights), model.priors)
        squares = [np.full(w.shape, 1.0, np.float32) for w in weights]
        used = [np.zeros(len(w)) for w in weights]
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for _, k, rows, outcome, error in own.batches(texts):
                    np.negative(error, out=error)
                    error[np.arange(len(outcome)), outcome] += 1
                    for f in rows:
                        some, n, step = summed(error, f)
                        squared = squares[k].take(some, axis=0)
                        squared += step * step
                        _put(squares[k], some, squared)
                        step *= np.float32(RATE)
                        step /= np.sqrt(squared, out=squared)
                        step += weights[k].take(some, axis=0)
                        _put(weights[k], some, step)
                        used[k][some] += n
        yield _rows(weights, used)

    return run


def _averaged(texts: DataFrame, run, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all tasks, averaged by how often each task used them: a table of
    the model's size, however many texts there are."""
    names = [f"c{i}" for i in range(sizes.outcomes)]
    rows = texts.mapInArrow(run, "row long, n double, " + ", ".join(f"{c} float" for c in names))
    means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).cast("float").alias(c) for c in names]
    found = rows.groupBy("row").agg(F.sum("n").alias("n"), *means).toArrow()
    n, cells = np.zeros(2 * sizes.buckets), np.zeros((2 * sizes.buckets, sizes.outcomes), np.float32)
    at = found["row"].to_numpy()
    n[at] = found["n"].to_numpy()
    for i, c in enumerate(names):
        cells[at, i] = found[c].to_numpy()
    return n, cells


def train(texts: DataFrame, sizes: Sizes, rounds: int = ROUNDS) -> Model:
    """The model of the column ``text``. Each round goes through all texts."""
    n, met = _averaged(texts, _met(sizes), sizes)
    met = (met * n[:, None]).reshape(2, sizes.buckets, sizes.outcomes)
    in_class = met[1].reshape(sizes.outcomes, -1, sizes.outcomes).sum(axis=1)
    share = (met[0].sum(axis=0) + 1) / (met[0].sum() + sizes.outcomes)
    slots = (in_class + share.mean()) / (in_class.sum(axis=1, keepdims=True) + 1)
    weights = []
    for m, expected in zip(met, (share[None], np.repeat(slots, sizes.buckets // sizes.outcomes, axis=0))):
        ratio = (m + DAMPING * expected) / ((m.sum(axis=1, keepdims=True) + DAMPING) * expected)
        weights.append((np.log(ratio) / FEATURES).astype(np.float32))
    model = Model(sizes, tuple(weights), (np.log(share).astype(np.float32), np.log(slots).astype(np.float32)))
    for _ in range(rounds):
        n, cells = _averaged(texts, _followed(model), sizes)
        moved = np.where(n[:, None] > 0, cells, np.concatenate(model.weights))
        model = Model(sizes, (moved[: sizes.buckets], moved[sizes.buckets :]), model.priors)
    return model


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of all texts, from a model of those that meet ``learn``.

    Returns for each row the id, ``held_out``, its number of tokens and of
    known ones, the number of training tokens, ``base_score`` from smoothed
    word counts alone, and ``score`` from the model. Words have A-Z
    lower-cased. NULL and empty texts have just an end token. Where ``learn``
    is NULL, the row is held out. Without any training text all words are
    unknown. Repeated rows are scored each and count again in training. An
    empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learnt"))
    learnt = rows.filter("learnt").select("text")
    counts = stored(learnt.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_tokens, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    sizes, scale = Sizes.of(n_words), n_tokens + n_words + 1
    kind, slot = (F.shiftrightunsigned("word", i * CLASS_BITS).bitwiseAND(F.lit(sizes.outcomes - 1)) for i in (0, 1))
    in_slot = np.ones((sizes.outcomes, sizes.outcomes))
    for k, i, n in counts.groupBy(kind, slot).agg(F.sum("n") + F.count("*")).collect():
        in_slot[k, i] += n
    in_slot = np.log10(in_slot)

    frequent = counts.filter(F.col("n") * FREQUENT >= n_tokens).orderBy("word").toPandas()
    words, logs = frequent["word"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(float) + 1)
    tasks = max(n_tokens // TASK_TOKENS, docs.sparkSession.sparkContext.defaultParallelism)
    model = train(learnt.coalesce(tasks), sizes, rounds)

    def compute(texts: list[bytes | None]) -> list:
        tokens = Tokens(texts)
        signed = tokens.token.view(np.int64)
        at = np.minimum(np.searchsorted(words, signed), max(len(words) - 1, 0))
        known = words[at] == signed if len(words) else np.zeros(len(signed), bool)
        count_log = np.where(known, logs[at], 0.0) if len(words) else np.zeros(len(signed))
        predicted = model.log_shares(tokens) - in_slot[tokens.outcomes(sizes)]
        rare = np.concatenate([[0], np.cumsum(~known)])
        ends = rare[np.append(tokens.first, len(signed))].astype(np.int32)
        return [
            tokens.counts, np.add.reduceat(known.astype(np.int64), tokens.first), np.add.reduceat(count_log, tokens.first),
            np.add.reduceat(predicted, tokens.first), pa.ListArray.from_arrays(pa.array(ends), pa.array(signed[~known])),
        ]

    scored = stored(
        with_computed(rows, "text", ["id", "learnt"], compute, "tokens long, known long, logs double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.filter(F.col("n") * FREQUENT < n_tokens), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    logs_sum = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("doc.id").alias(id_column),
        (~F.col("doc.learnt")).alias("held_out"),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs_sum - F.col("tokens") * float(np.log10(scale))).alias("base_score"),
        (logs_sum + F.col("model")).alias("score"),
    )


def score_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by id, isn't learnt from."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), "crc32(cast(doc_id as string)) % 7 <> 2")
