"""Rows that share a key, or have none, keep their own texts. All texts are made up for the test."""

from __future__ import annotations

import random

from orderlens.llm import repeated_text, similar_documents

SCHEMA = "doc_id long, text string"
LONG = " ".join(f"alpha{i}" for i in range(60))
OTHER = " ".join(f"beta{i}" for i in range(25))


def test_repeats_are_cut_from_their_own_row(spark):
    rows = [(None, LONG + LONG), (None, OTHER), (3, OTHER), (4, "short"), (4, LONG), (4, "short")]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in found)
    kept_twice = next(text for _, size, text in got if size == 2 * len(LONG))
    assert kept_twice.startswith(LONG) and len(kept_twice) < len(LONG) + 100
    expected = [(0, 2 * len(LONG), kept_twice), (0, len(OTHER), OTHER), (3, len(OTHER), ""), (4, 5, "short"), (4, 5, "short"), (4, len(LONG), "")]
    assert got == sorted(expected)


def test_equal_rows_keep_one_copy(spark):
    found = repeated_text.remove_repeats(spark.createDataFrame([(7, LONG)] * 3, SCHEMA)).collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, len(LONG)]


def test_similar_rows_are_compared_by_their_own_text(spark):
    rows = [(None, LONG), (None, LONG + " more"), (3, OTHER), (4, OTHER + " more"), (4, "few words")]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.n_links) for r in found) == [
        (0, 56, 0, 1), (0, 57, 0, 1), (3, 21, 3, 1), (4, 1, 4, 0), (4, 22, 3, 1),
    ]


def test_common_phrases_do_not_join_different_texts_into_one_group(spark, monkeypatch):
    groups = []
    plan = similar_documents.block_plan
    monkeypatch.setattr(similar_documents, "block_plan", lambda nodes, *rest: groups.append(nodes) or plan(nodes, *rest))
    rows = []
    for i in range(40):  # every text shares a fifth of its shingles with its neighbours, and has one near copy
        own = " ".join(f"own{i}x{k}" for k in range(50))
        parts = [" ".join(f"part{j}x{k}" for k in range(12)) for j in (i, i + 1)]
        rows += [(2 * i, f"{parts[0]} {own} {parts[1]}"), (2 * i + 1, f"{parts[0]} {own} {parts[1]} end")]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 and r.n_links == 1 for r in found)
    assert groups[0].groupBy("root").count().agg({"count": "max"}).first()[0] == 2


def test_unrelated_texts_pass_on_no_ngrams_however_many_tasks_count_them(spark, monkeypatch):
    passed = []
    write = similar_documents.written
    monkeypatch.setattr(similar_documents, "written", lambda df, name: passed.append((name, write(df, name))) or passed[-1][1])
    rows = [(i, " ".join(f"own{i}x{k}" for k in range(100))) for i in range(50)]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [(i, 96, i, 0) for i in range(50)]
    assert dict(passed)["ngram-sets"].count() == len(rows)


def test_frequent_ngrams_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "FREQUENT", 3)
    rng = random.Random(5)
    texts = []
    for size in [*range(5, 45), 90, 200]:  # copies with words cut off, added or changed, about as many as may differ
        words = [f"w{size}x{k}" for k in range(size)]
        texts += [words, words[: -size // 9], [*words, *map(str, range(size // 6))], words[1:]]
        for _ in range(4):
            changed = list(words)
            changed[rng.randrange(size)] = "other"
            texts.append(changed)
    sets = [{tuple(t[i : i + 3]) for i in range(max(1, len(t) - 2))} for t in texts]
    links = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), words=3).collect()
    assert [r.n_links for r in sorted(found)] == links
    assert 0 in links and max(links) > 4
