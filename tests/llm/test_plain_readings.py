"""Corpus operations against plain Python over the same made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import sentencepiece

from tabulant.llm import chat, mixing, near_duplicates, pieces, quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_near_duplicates_are_all_pairs_that_share_enough(spark):
    rng = random.Random(12)
    texts: list[str | None] = [None, "", "a b", "A  b"]
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 70))]
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"w{rng.randrange(300)}"
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n, percent in ((3, 85), (5, 80)):
        sets = []
        for text in texts:
            words = [w.lower() for w in WORD.findall(text or "")]
            sets.append({tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set())
        group = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        got = near_duplicates.near_duplicates(table, n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
        assert len(set(group)) < len(texts) - 10


def test_quality_counts(spark):
    rng = random.Random(13)
    lines = [" ".join(rng.choice(["a", "bé", "c#", "<d>", "e\x0b"]) for _ in range(rng.randrange(12))) for _ in range(12)]
    texts = [None, "", " \n \n", *("\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for _ in range(60))]
    table = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality.quality_report(table).collect():
        text = texts[r.doc_id] or ""
        words, split = WORD.findall(text), text.split("\n")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(bool(WORD.search(line)) and line in split[:i] for i, line in enumerate(split)), len(repeated),
        )
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_conversations_read_back(spark):
    # Made-up turns; the texts hold control strings and parts of them.
    rng = random.Random(14)
    parts = ["</s>", "[INST]", "<|", "|>", "end", "\\", "\n", "é", " ", "user", chat.END]
    rows = [
        (c, t, "assistant" if t % 2 else "user", "".join(rng.choice(parts) for _ in range(rng.randrange(5))) if t or c % 3 else "same start")
        for c in range(40) for t in range(rng.randrange(1, 6))
    ]
    expected = {}
    for c in {r[0] for r in rows}:
        turns = [r[2:] for r in rows if r[0] == c]
        learnt = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[c] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    assert {r[0]: tuple(r[1:5]) for r in chat.conversation_digests(table.repartition(5)).collect()} == expected
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_pieces_are_those_of_the_model(spark):
    rng = random.Random(15)
    texts = ["".join(rng.choice(["the ", "ing", "  ", "é", "日本", "x", "Quick", "\n", "▁", "12"]) for _ in range(rng.randrange(30))) for _ in range(80)]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    plain = [r for r in got if "▁" not in r.text]
    assert len(plain) > 10 and all(list(r.piece_ids) == model.encode(r.text) for r in plain)


def test_targets_share_out_all_words(spark):
    sizes = {"a": 40_000, "b": 3000, "c": 9000, None: 20_000}
    rows = [(i, "w " * 1000, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 1000))]
    weights, free, left = dict(zip(["a", "b", "c", None], [1, 2, 3, 1])), set(sizes), sum(sizes.values())
    expected = {}
    while over := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]}:
        expected |= {s: 3 * sizes[s] for s in over}
        free, left = free - over, left - sum(3 * sizes[s] for s in over)
    expected |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    got = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r.target - expected[rows[r.doc_id][2]]) < 1e-6 and r.source_size == sizes[rows[r.doc_id][2]] for r in got)
    assert len(got) == len(rows)
