"""The corpus pipeline on rows that are hard to tell apart. All texts are made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prepared(spark, tmp_path, rows: list[tuple]) -> list:
    """What the stages before packing leave of ``(doc_id, text, lang)`` rows."""
    docs = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], SCHEMA).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "prepared")
    return docs.collect()


def test_rows_that_share_a_key_keep_their_texts(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("alpha", "beta", "gamma", "delta")]
    cut = " ".join(f"epsilon{i}" for i in range(30))
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (5, f"{cut} {texts[0]}")]
    left = _prepared(spark, tmp_path, [(i, t, "en") for i, t in rows])
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in left) == [
        (0, "alpha0"), (0, "beta0"), (5, "delta0"), (5, "epsilon0"), (5, "gamma0"),
    ]


def test_documents_stay_without_a_known_language(spark, tmp_path):
    rows = [(1, "some words here", None), (2, "日本語", "und"), (3, "12 34", None), (4, None, None)]
    left = _prepared(spark, tmp_path, rows)
    assert sorted((r.doc_id, r.text, r.lang) for r in left) == [(1, "some words here", None), (2, "日本語", "und")]
