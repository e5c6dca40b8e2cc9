"""SentencePiece encoding and decoding of whole tables.

A text is cut into marked words: a word with the spaces before it. Distinct
words are sorted, so that walking through them is a depth-first walk of their
trie. What is known about a prefix (the last piece and score of its best
segmentation) is kept on a stack and used again by every word that shares the
prefix.

Models with piece scores from a unigram language model get the segmentation
with the highest total. In models built by merging pairs, scores are merge
ranks, and a sum of ranks does not give their segmentation. There the forward
step takes the one piece that merging would leave at the end of the prefix: a
sequence of pieces is what merging yields exactly if this holds for each two
neighbours.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulant.llm.texts import slices, with_computed

SPACE = "▁"
#: Words whose pieces a worker keeps for its next texts, and pairs of pieces.
KEPT_WORDS, KEPT_PAIRS = 150_000, 250_000

_UNIT = re.compile(f" *[^ \n{SPACE}]+| +|[\n{SPACE}]")
_loaded: dict[int, "PieceModel"] = {}


class PieceModel:
    """The pieces of a SentencePiece model, and a bounded memory of words."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.byte = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not self.special[i] and not model.is_byte(i)}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.merged = all(float(s).is_integer() for s in self.score.values())
        self.unknown = model.unk_id()
        self.steps: list[dict[str, int]] = []
        self.packed = [np.int32(i).tobytes() for i in range(size)]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.known: dict[tuple[int, str], int] = {}
        self.surface = [
            b"" if self.special[i] else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(self.pieces)
        ]

    def _build_automaton(self) -> None:
        """States for the longest end of a prefix that begins some piece.

        ``ending`` lists the pieces that end a state, the longest first.
        """
        self.steps = [{}]
        own: list[list[tuple[int, int]]] = [[]]
        for piece, i in self.ids.items():
            state = 0
            for c in piece:
                if c not in self.steps[state]:
                    self.steps[state][c] = len(self.steps)
                    self.steps.append({})
                    own.append([])
                state = self.steps[state][c]
            own[state].append((i, len(piece)))
        self.shorter, self.ending = [0] * len(own), own
        queue = list(self.steps[0].values())
        for state in queue:
            for c, after in self.steps[state].items():
                back = self.shorter[state]
                while back and c not in self.steps[back]:
                    back = self.shorter[back]
                self.shorter[after] = self.steps[back].get(c, 0)
                queue.append(after)
            own[state] += own[self.shorter[state]]

    def _step(self, state: int, c: str) -> int:
        back = state
        while back and c not in self.steps[back]:
            back = self.shorter[back]
        return self.steps[back].get(c, 0)

    def _merge(self, text: str) -> list[str]:
        """Join the neighbours with the best score until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = max(range(len(joined)), key=joined.__getitem__)
            if joined[at] == -np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging leaves two pieces beside each other as they are."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        a, b = self.pieces[left], self.pieces[right]
        found = self.pairs[left << 32 | right] = self._merge(a + b) == [a, b]
        return found

    def learn(self, words: set[str]) -> None:
        """Segment new words in sorted order, sharing the work on prefixes.

        The stack holds for each prefix of the current word: the automaton's
        state, the last piece (-1 for a character without one), its length, and
        the score.
        """
        if not self.steps:  # not needed to decode
            self._build_automaton()
        pairs, known, ending, merged, packed = self.pairs, self.known, self.ending, self.merged, self.packed
        stack, before, score = [(0, -1, 0, 0.0)], "", 0.0
        for unit in sorted(words):
            word = unit.replace(" ", SPACE)
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del stack[same + 1 :]
            state, end = stack[-1][0], same
            for c in word[same:]:
                end += 1
                key = state, c
                state = known.get(key)
                if state is None:
                    state = known[key] = self._step(*key)
                piece, length = -1, 1
                if merged:
                    for i, n in ending[state]:
                        left = stack[end - n][1]
                        if left >= 0:
                            follows = pairs.get(left << 32 | i)
                            if not (self._follows(left, i) if follows is None else follows):
                                continue
                        piece, length = i, n
                        break
                else:
                    score = stack[-1][3] - 1e6
                    for i, n in ending[state]:
                        if (total := stack[end - n][3] + self.score[self.pieces[i]]) > score:
                            piece, length, score = i, n, total
                stack.append((state, piece, length, score))
            found = []
            while end:
                _, piece, length, _ = stack[end]
                if piece >= 0 and unit != SPACE:
                    found.append(packed[piece])
                else:  # spelled in bytes; so is the character that stands for a space elsewhere
                    found.extend(packed[self.byte.get(b, self.unknown)] for b in reversed(word[end - 1].encode()))
                end -= length
            found.reverse()
            self.words[unit] = b"".join(found)
            before = word

    def encode_all(self, texts: list[bytes | None]) -> pa.Array:
        """Piece numbers of texts; new words are segmented together first."""
        units = [_UNIT.findall(" " + t.decode()) if t else [] for t in texts]
        here = set().union(*units)
        if len(self.words) + len(here) > KEPT_WORDS:
            self.words = {w: self.words[w] for w in here & self.words.keys()}
        self.learn({w for w in here if w not in self.words})
        ids = [b"".join(map(self.words.__getitem__, u)) for u in units]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([t is None for t in texts]))

    def decode(self, ids: list[int]) -> str:
        """The text of piece numbers; the space before the first word is dropped."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


def _model(proto: bytes) -> PieceModel:
    key = hash(proto)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceModel(proto)
    return _loaded[key]


def _read(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_path: str | None = None, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """Add the piece numbers of each text.

    The model must not normalise texts. It is read by the caller and sent to
    the workers. Decoding gives back every text: characters without a piece
    are spelled in byte pieces. An empty text has no pieces, NULL has NULL. An
    existing column ``ids_column`` is replaced.
    """
    proto = _read(model_path)
    keep = [c for c in docs.columns if c.lower() != ids_column.lower()]
    encoded = with_computed(docs, text_column, keep, lambda texts: [_model(proto).encode_all(texts)], "ids array<int>")
    return encoded.select(*[F.col("doc").getField(c).alias(c) for c in keep], F.col("ids").alias(ids_column))


def decode_texts(docs: DataFrame, model_path: str | None = None, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """Add (or replace) the text that the piece numbers stand for."""
    proto = _read(model_path)

    @F.pandas_udf("string")
    def text_of(ids):
        return ids.map(lambda i: None if i is None else _model(proto).decode(i.tolist()))

    return docs.withColumn(text_column, text_of(ids_column))


def round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece numbers of all ``documents`` and the texts decoded from them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return decode_texts(encode_texts(docs)).withColumn("n_pieces", F.size("piece_ids"))
