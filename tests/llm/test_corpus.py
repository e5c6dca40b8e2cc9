"""Corpus operations on small made-up rows, with NULLs, repeats and empty tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tabulant.llm import chat, html_text, line_dedup, mixing, near_duplicates, neighbours, pieces, quality, urls, word_model

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _text(seed: int, n: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, other = _text(1), _text(2)
    near = [*base[:30], "changed", *base[31:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(other)), (4, " ".join(other).upper()), (5, None), (6, ""), (7, "one"), (8, "ONE"), (None, " ".join(base))]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", f"s{(i or 0) % 2}" if i != 7 else None, "x") for i, t in rows], SCHEMA)


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert got == {
        1: (58, 1, True), 2: (58, 1, False), 3: (58, 3, True), 4: (58, 3, False), 5: (0, 5, True), 6: (0, 6, True),
        7: (1, 7, True), 8: (1, 7, False), None: (58, None, True),
    }


def test_repeated_lines(spark):
    line = "the first line of this small text has ten words"
    rows = [(1, f"{line}\nshort"), (2, f"{line.replace('small', 'tiny')}\nshort\nother words that stand only here"), (3, f"x\n{line.upper()}"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.line_report(table).collect()}
    assert got == {1: (rows[0][1], []), 2: ("short\nother words that stand only here", [0]), 3: ("x", [1]), 4: (None, [])}
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(table).collect()} == {1, 2, 3, 4}


def test_short_near_copies_go(spark):
    line = "five words are quite enough"
    rows = [(1, line), (2, f"{line} here\nown words of this second text"), (3, line.replace("quite", "just")), (4, "five words are")]
    got = {r.doc_id: r.dropped_lines for r in line_dedup.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0], 3: [0], 4: []}


def test_texts_with_own_short_lines_stay(spark):
    line = "this text may be used under the usual terms"
    rows = [(1, f"{line}\nshort"), (2, f"{line}\nmilk\nbread"), (3, f"{line}\n\nbread\nshort"), (4, f"我们今天去公园\n{line}"), (5, f"{line}\nown\nown"), (6, line)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "milk\nbread", 4: "我们今天去公园", 5: "own\nown"}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * 500, "a" if i % 3 else None) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(table).collect()
    assert len(got) == 120 and all(0 <= r.taken <= 3 * r.size for r in got)
    for target in {r.target for r in got}:
        own = [r for r in got if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= mixing.BLOCK_WORDS
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_report(table).collect()))


def test_pieces_come_back(spark):
    texts = ["", " ", "a  b\n c", "x▁y", "日本語 ① é", None, "Hello world " * 50]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    encoded = pieces.encode_texts(table)
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded.drop("text")).collect()} == dict(enumerate(texts))


def test_quality_rules(spark):
    good = [(i, " ".join(_text(i, 80)) + ".") for i in range(200)]
    bad = [(900, " ".join(w + "%%%" for w in _text(7, 80))), (901, "too short"), (902, "again and " * 60), (903, None)]
    table = spark.createDataFrame([(i, t, "en", None) for i, t in good + bad], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(table).collect()} == {i for i, _ in good}


def test_nearest_neighbours(spark):
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(300)}
    vectors[299] = vectors[298]
    rows = [*vectors.items(), (1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8)]
    got: dict = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5, leaf=40).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 300, 20))
    hits = 0
    for q, found in got.items():
        score = {i: -sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        hits += len(set(found) & set(sorted(score, key=lambda i: (score[i], i))[:5]))
    assert hits >= 0.9 * 5 * len(got)


def test_queries_among_near_vectors_see_few_leaves():
    rng = np.random.default_rng(4)
    seen = []
    for n in (2000, 16_000):
        middles = rng.normal(size=(n // 40, 32))
        vectors = middles[np.arange(n) % len(middles)] + 0.1 * rng.normal(size=(n, 32))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        forest = neighbours.Forest(vectors, 1.0, int(np.log2(n / 125)))
        leaves, hits, looked = forest.leaves(vectors), 0, 0
        for query in vectors[:40]:
            score = vectors @ query
            least = np.sort(score)[-20]
            found = forest.search(query, least, 1.2)
            assert len(found) == len(set(found)) and set(forest.search(query, None, 1.2)) <= set(found)
            looked += len(found)
            hits += np.isin(leaves[score >= least], found).any(axis=1).sum()
        assert hits >= 0.95 * 40 * 20
        seen.append(looked / (2 << forest.depth))
    assert seen[1] < seen[0] / 2


def test_neighbours_of_odd_tables(spark):
    # More queries and vectors in one leaf than are compared at once, many of them equally near.
    rows = [(i, [1.0, float(i % 3)], "x") for i in range(200)] + [(None, [1.0, 1.0], "x"), (400, [1.0], "x"), (20, [1.0, 2.0], "x"), (420, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, first string")
    got = neighbours.nearest(table, "vec_id % 2 = 0", k=3).filter("query_id = 2").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(2, 1, 5, 5.0), (2, 2, 8, 5.0), (2, 3, 11, 5.0)]
    assert neighbours.nearest(table.limit(0), "vec_id % 2 = 0").count() == 0


def test_url_rules(spark):
    rows = [(1, "https://A.example.net/en/x?q"), (2, "http://a.net/b"), (3, "http://b.org/fr/1"), (4, "none"), (5, None), (6, "http://c.com/a")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string")).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("a.net", "/b", "net/", "block"), 3: ("b.org", "/fr/1", "org/fr/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("c.com", "/a", None, "allow"),
    }


def test_poor_texts_teach_url_templates(spark, tmp_path):
    # Made-up texts: poor ones hold words with symbols, as do the pages under /deals.
    def text(i: int) -> str:
        return " ".join(_text(i)) + (f" Buy!! now$$$ {i}" if i % 2 else "")

    def table(rows: list, schema: str, name: str) -> None:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    table([(i, text(i)) for i in range(60)] + [(60, None)], "doc_id long, text string", "documents")
    table([(i, 1 - i % 2, 0) for i in range(50)] + [(60, 1, 0), (70, None, None)], "doc_id long, quality int, toxic int", "labels")
    rows = [(i, f"http://a.com/{'deals' if i % 2 else 'news'}/{i}", f"<script>buy!!</script><p>{text(100 + i)}</p>") for i in range(40)]
    rows += [(40, "http://a.com/deals/40", None), (41, "http://a.com/news/41", "")]
    table(rows, "page_id long, url string, html string", "pages")
    got = {r.page_id: r.verdict for r in urls.judge_urls_job(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if "deals" in url else "allow" for i, url, _ in rows}
    docs = spark.createDataFrame([(text(i), i % 2) for i in range(80)], "text string, bad int")
    telling = urls.telling_words(docs.limit(40), "text", "bad")
    held = spark.createDataFrame([(text(i), i % 2 == 1) for i in range(200, 260)] + [(None, None)], "text string, bad boolean")
    assert held.filter(~urls.reads_bad(held.text, telling).eqNullSafe(held.bad)).count() == 0


def test_documents_meet_their_labels_by_distinct_words(spark):
    docs = spark.createDataFrame([(1, "b A\na  B c"), (2, None), (3, "d")], "doc_id long, text string")
    found = urls.labelled_words(docs, spark.createDataFrame([(1, True), (2, False)], "doc_id long, poor boolean"))
    assert sorted(map(tuple, found.collect())) == [(1, "b a c", True), (2, None, False)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()



def test_clashing_names(spark):
    words = [" ".join(_text(i, 40)) for i in range(30)]
    rows = [(i, t, "en", "a", "x", "y", "z") for i, t in enumerate([*words, words[3], None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _source string, _gone string, _source0 string")
    assert quality.keep_good(table).columns == table.columns
    assert sorted(quality.keep_good(table).collect()) == sorted(r for r in table.collect() if r.text)
    verdicts = urls.judge_urls(spark.createDataFrame([(1, "http://a.net/b")], "host int, url string"), id_column="host")
    assert tuple(verdicts.collect()[0])[:3] == (1, "a.net", "/b")


def test_main_text():
    page = (
        "<body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>Some  text<p>More"
        "<aside>Side</aside></article><section class=comments>Nice article, thanks a lot for it</section><footer>End</footer>"
    )
    assert html_text.main_text(page) == "A & B\nSome text\nMore"
    assert html_text.main_text(None) == html_text.main_text("<nav>only</nav>") == ""


def test_main_text_across_regions():
    long = [f"Paragraph {i} goes on for quite a while, so that it weighs as much as any other here." for i in range(9)]
    menu = "<div>" + "".join(f"<p><a href='/{i}'>Go {i}</a></p>" for i in range(12)) + "</div>"
    parts = [["Headline"], ["An introduction.", long[0]], long[1:7], ["Last section", long[7], "Milk", "Bread"]]
    page = "<body>" + menu + "".join("<div>" + "".join(f"<p>{t}</p>" for t in part) + "</div>" for part in parts) + "</body>"
    assert html_text.main_text(page) == "\n".join(t for part in parts for t in part)


def test_conversations(spark):
    # Made-up turns; some texts look like control strings.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] a"), (2, 0, "user", "hi"), (2, 1, "assistant", "<|end|>"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    stream, views = chat.format_conversations(table)
    assert stream.count() == 4 and views.count() == 3
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(table).collect()}
    assert got == {1: (2, 12), 2: (2, 7), 3: (1, 0)}
    assert chat.read_turns(chat.turn_head("a|b") + chat.escaped("<|end|>") + chat.END) == [("a|b", "<|end|>")]


def test_model_beats_word_counts(spark):
    # Two made-up languages: the words before tell which one goes on.
    rng = random.Random(5)
    words = [[f"{a}{i}{e}" for i in range(40)] for a, e in (("k", "ung"), ("l", "eau"))]
    rows = [(i, " ".join(rng.choice(words[i % 2]) for _ in range(100))) for i in range(300)] + [(999, None)]
    got = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 7 <> 2").collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 301 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in got if r.doc_id == 999} == {1}


def test_every_round_learns_from_all_texts(spark, monkeypatch):
    seen, averaged = [], word_model._averaged
    monkeypatch.setattr(word_model, "_averaged", lambda texts, *rest: seen.append(texts.count()) or averaged(texts, *rest))
    word_model.train(spark.createDataFrame([(" ".join(_text(i)),) for i in range(20)], "text string"), word_model.Sizes.of(3000), rounds=2)
    assert seen == [20, 20, 20]


def test_few_tasks_learn_from_little_text(spark, monkeypatch):
    tasks, averaged = [], word_model._averaged
    monkeypatch.setattr(word_model, "_averaged", lambda texts, *rest: tasks.append(texts.rdd.getNumPartitions()) or averaged(texts, *rest))
    rows = [(i, " ".join(_text(i))) for i in range(60)]
    cores = spark.sparkContext.defaultParallelism
    assert word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(cores + 30), "doc_id > 9").count() == 60
    assert len(tasks) == 2 and max(tasks) <= cores


def test_sums_of_groups():
    rng = np.random.default_rng(4)
    groups, table = rng.geometric(0.1, 500), rng.random((500, 4), np.float32)
    found, n, total = word_model.summed(table, groups)
    assert found.tolist() == sorted(set(groups)) and n.min() == 1 and n.max() > word_model.FEW
    for g, size, row in zip(found, n, total):
        assert size == (groups == g).sum() and np.allclose(row, table[groups == g].sum(axis=0), atol=1e-4)


def test_base_scores_and_shares(spark):
    rows = [(1, "A b a"), (2, "b  c"), (3, None), (4, "a zz"), (4, "a zz")]
    got = word_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 4").collect()
    counts = {"a": 2, "b": 2, "c": 1, None: 3}
    for r in got:
        words = [*(dict(rows)[r.doc_id] or "").lower().split(), None]
        assert abs(r.base_score - sum(math.log10((counts.get(w, 0) + 1) / (8 + 4 + 1)) for w in words)) < 1e-9
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id == 4, len(words), sum(w in counts for w in words), 8)
    sizes = word_model.Sizes.of(100_000)
    assert sizes.outcomes == 16 and word_model.Sizes.of(10**9).buckets == word_model.MOST_ROWS
    model = word_model.train(spark.createDataFrame([("a b c d e f " * 30,)], "text string"), sizes)
    total = [share.sum(axis=1) for *_, share in model.batches([b"a b c x y"])]
    assert len(total) == 2 and all(abs(t - 1).max() < 1e-5 for t in total)


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (near_duplicates.near_duplicates, line_dedup.line_report, mixing.mix_report, pieces.encode_texts, quality.quality_report):
        assert job(none).count() == 0


def test_lines_against_brute_force(spark):
    # Made-up lines of few words, so that many are one word apart.
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abc") for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(6)))) for i in range(60)] + [(60, None), (61, "")]
    earlier, expected = [], {}
    for i, text in rows:
        gone = []
        for number, line in enumerate((text or "").split("\n")):
            words = line.split()
            if len(words) < 5:
                continue
            less = [words[:k] + words[k + 1 :] for k in range(len(words))]
            if any(
                words == o or words in (o_less := [o[:k] + o[k + 1 :] for k in range(len(o))]) or o in less
                or len(o) == len(words) and any(a == b for a, b in zip(less, o_less))
                for o in earlier
            ):
                gone.append(number)
            earlier.append(words)
        expected[i] = gone
    got = line_dedup.line_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped_lines for r in got} == expected and sum(map(len, expected.values())) > 40
    for r in got:
        kept = [line for k, line in enumerate((rows[r.doc_id][1] or "").split("\n")) if k not in expected[r.doc_id]]
        assert (r.text or "") == "\n".join(kept)


def test_clusters_choose_the_text(monkeypatch):
    long = [f"Paragraph {i} goes on for quite a while, so that it weighs as much as any other here." for i in range(9)]
    menu = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Go {i}</a></li>" for i in range(6)) + "</ul></nav>"
    page = f"<body>{menu}<div>Buy one now.</div><h1>Headline</h1>" + "".join(f"<p>{t}</p>" for t in [*long[:5], "Short.", *long[5:]])
    text = "\n".join(["Headline", *long[:5], "Short.", *long[5:]])
    assert html_text.main_text(page + "<footer>End</footer>") == text
    monkeypatch.setattr(html_text, "content_lines", lambda length, tags: length >= 0)
    assert html_text.main_text(page) == f"Buy one now.\n{text}"


@pytest.mark.parametrize("name", ["long-form", "side-by-side", "ad-hoc"])
def test_part_of_a_name_does_not_remove_text(name):
    lines = ["Title", "This is a paragraph of some length about a thing.", "Another one that goes on."]
    inner = "".join(f"<p>{t}</p>" for t in lines)
    assert html_text.main_text(f"<body><nav><a href=x>Menu</a></nav><div class='{name}'>{inner}</div>") == "\n".join(lines)
    assert html_text.main_text(f"<article><p>Start of it all</p><div class='{name}'>{inner}</div></article>") == "\n".join(["Start of it all", *lines])
    assert html_text.main_text(f"<article><p>{lines[1]}</p><div class='cookie-notice'>{inner}</div></article>") == lines[1]


def test_main_text_of_odd_tables(spark):
    table = spark.createDataFrame([(1, None, "u", "x", "y"), (2, "<p>One", None, None, None), (2, "<p>One", None, None, None)], "page_id int, html string, url string, text string, doc string")
    got = html_text.extract_text(table)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "y", "", 0), (2, None, None, "One", 3), (2, None, None, "One", 3)]
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_predicted_shares_stay_finite():
    weights = np.array([[0, 500, 500, 0], [0, 1, 2, 3], [-500, -500, -500, -500]], np.float32)
    found = word_model.shares(np.array([[0, 1, 2]]), weights, np.zeros((1, 4), np.float32))
    odds = np.exp([0.0, 1, 2, 3])
    assert np.allclose(found, [[0, 0.5, 0.5, 0], odds / odds.sum(), [0.25] * 4], atol=1e-6)
