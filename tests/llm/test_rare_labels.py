"""Learning from labels that few rows have. All texts, keys and languages are made up for the test."""

from __future__ import annotations

import random

from orderlens.llm import language_id


def test_every_language_is_learned(spark):
    rng = random.Random(1)
    rows = []
    for i in range(130):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)]
        rows += [(len(rows) + k, " ".join(rng.sample(words, 8)), f"x{i:03}") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: language for i, _, language in rows}
