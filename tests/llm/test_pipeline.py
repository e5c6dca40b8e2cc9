"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_in_order(spark, tmp_path):
    rng = random.Random(6)

    def text() -> str:
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(60))

    shared = "this very line stands in many of the documents"
    texts = [f"{text()}\n{shared}" for _ in range(40)]
    near = texts[7].replace("\n", " changed twice\n")
    rows = [(i, t, "en", "web" if i % 3 else "books", 0, "x") for i, t in enumerate([*texts, texts[5], near, "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _gone string").write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= set(range(40)) and len({r.doc_id for r in got}) > 30
    assert sum(shared in r.text for r in got if r.doc_id) == 0
    assert all(r.n_chars == len(r.text) for r in got)
