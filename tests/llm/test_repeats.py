"""Phrases, fingerprints and periodic runs against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tabulant.llm import fingerprints, periodic_runs

SCHEMA = "doc_id long, text string, lang string, n string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: few words, copies with a changed word, odd rows and rows that repeat."""
    rng = random.Random(4)
    texts = []
    for i in range(60):
        words = [rng.choice(["red", "Red", "blue", "green.", "sea,", "a", "b!", "tall", "日本"]) for _ in range(rng.randrange(70))]
        texts += [" ".join(words), "\t".join([*words[:9], "tall", *words[10:]])]
    texts += [None, "", " \n ", "one", "ONE", "a  b", "go on " * 400, "\x0b.,;\x0c"]
    table = [(i, t, [None, "en", "de"][i % 3], "x", "y") for i, t in enumerate(texts)]
    return [*table, table[5], (5, "another text of document five", "en", None, None), (None, texts[0], None, None, None)]


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(links: list[tuple[int, int]], ids: set[int]) -> dict[int, int]:
    least = {i: i for i in ids}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("shard", [1024, 3])
def test_similar_texts(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD", shard)  # small shards are cut again
    prints = [(i, _fingerprint(text)) for i, text, *_ in rows if i is not None]
    links = [(a, b) for a, x in prints for b, y in prints if a < b and (x ^ y).bit_count() <= 2]
    links += [(a, b) for x, a in enumerate([5, 5]) for b, y in prints if (_fingerprint("another text of document five") ^ y).bit_count() <= 2]
    least = _components(links, {i for i, _ in prints})
    got = fingerprints.similar_texts(spark.createDataFrame(rows, SCHEMA), 3, 2).collect()
    expected = Counter((i, f"{x:016x}", least[i]) for i, x in prints)
    expected[None, f"{_fingerprint(rows[0][1]):016x}", None] += 1
    assert Counter(map(tuple, got)) == expected
    assert len(set(least.values())) < len(least) - 5


def test_tree_finds_all_within_the_radius():
    rng = random.Random(2)
    values = list(dict.fromkeys(rng.getrandbits(64) & 0xFFF0000000000FF for _ in range(400)))
    tree = fingerprints.Tree()
    for value in values:
        tree.insert(value)
    for value in values[:50]:
        for radius in (0, 2, 5):
            assert sorted(tree.near(value, radius)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= radius]


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + period
                if i > start and length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_every_run_is_found():
    rng = random.Random(1)
    for _ in range(600):
        words = [rng.randrange(rng.choice([2, 3, 5])) for _ in range(rng.randrange(60))]
        start, period = rng.randrange(len(words) + 1), rng.randrange(1, 9)
        words = words[:start] + (words[start : start + period] * 60)[: len(words) - start]
        for least in (2, 5, 12):
            assert periodic_runs.runs_of(np.array(words, np.uint64), least) == _runs(words, least)


def test_collapsed_texts(spark, rows):
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = Counter()
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = _runs(words, 12)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        texts[i, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == texts
    assert "go on" in {r.collapsed for r in got}
