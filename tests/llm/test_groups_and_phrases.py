"""Fingerprint groups, vector clusters and phrases against plain versions. All texts and vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from orderlens.llm import centroid_clusters, collocations, near_fingerprints

ODD = [None, "", " \n\t", "one", "Two words", "a b c", "É\x1cx ß ſ", "x" * 5000, "z " * 3000]


def _documents(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)]
    line = lambda n: "".join(rng.choice(words) + rng.choice((" ", " ", " ", " ", ", ", ".\n", "  ")) for _ in range(n))
    base = [line(rng.randrange(3, 90)) for _ in range(60)]
    near = []
    for _ in range(60):
        found = base[0].split() * 4
        found[rng.randrange(len(found))] = rng.choice(words)
        near.append(" ".join(found))
    return [*base, *near, base[5], base[5].upper(), *ODD]


def _groups(n: int, linked) -> list[int]:
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("compared", "block"), [(1000, 4 << 20), (3, 40), (0, 1)])
def test_near_fingerprints_equal_brute_force(spark, monkeypatch, compared, block):
    monkeypatch.setattr(near_fingerprints, "COMPARED", compared)  # few, so that variants of all bits are used
    monkeypatch.setattr(near_fingerprints, "BLOCK_BYTES", block)
    texts = _documents(1)
    prints = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [near_fingerprints.fingerprint(t or "") % (1 << 64) for t in texts] == prints
    group = _groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert len(set(group)) < len(set(prints)) < len(texts)
    df = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, bits string").repartition(5)
    found = near_fingerprints.near_duplicates(df).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_any_two_fingerprints_within_the_radius_are_connected(spark, monkeypatch):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    flipped = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = list({0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(50)), *(flipped(center, n) for n in range(9) for _ in range(12))})
    group = _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "bits long")
    for compared in (1000, 2):
        monkeypatch.setattr(near_fingerprints, "COMPARED", compared)
        links = near_fingerprints.near_fingerprints(df).collect()
        number = {p: i for i, p in enumerate(signed)}
        linked = {(number[r.a], number[r.b]) for r in links} | {(number[r.b], number[r.a]) for r in links}
        assert _groups(len(prints), lambda i, j, linked=linked: (i, j) in linked) == group


def test_rows_that_share_a_key_or_have_none_are_judged_by_their_text(spark):
    rows = [(None, "a b c d e"), (None, "some other words that differ"), (7, "a b c d e"), (7, "p q r s t u v")]
    found = near_fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_fingerprints.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _plain_clusters(vectors: dict[int, list[float]], dimensions: int) -> set[tuple]:
    kept = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in order[:8]]

    def assigned() -> dict[int, tuple[int, int]]:
        squares = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
        return {k: min((squares(v, c), i) for i, c in enumerate(centroids)) for k, v in kept.items()}

    for _ in range(10):
        found = assigned()
        for i in range(len(centroids)):
            if mine := [kept[k] for k, (_, c) in found.items() if c == i]:
                centroids[i] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    found, sums = assigned(), Counter()
    for distance, c in found.values():
        sums[c] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(k, c, d, sums[c], sum(sums.values()), names[c]) for k, (d, c) in found.items()}


@pytest.mark.parametrize("n", [3, 400])
def test_clusters_equal_brute_force(spark, n):
    rng = random.Random(n)
    # Few distinct values, so that distances tie.
    good = {i: [rng.choice((-1.5, -0.001, 0.0, 0.25, 2.0)) for _ in range(4)] for i in range(n)}
    good[n], good[n + 1] = good[0], good[0]
    bad = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1e300] * 4]
    rows = [*good.items(), *enumerate(bad, n + 2)]
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, vector string")
    found = centroid_clusters.cluster_vectors(df.repartition(3), dimensions=4).collect()
    assert {tuple(r) for r in found} == _plain_clusters(good, 4)


def test_no_vectors_make_no_clusters(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroid_clusters.cluster_vectors(df).count() == 0
    assert centroid_clusters.cluster_vectors(df.limit(0)).count() == 0


def _plain_phrases(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    counts, sizes = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    covered = set()
    for longer, a in often.items():
        for n in range(2, len(longer) - 1):
            for i in range(1, len(longer) - n + 1):
                part = (longer[0], *longer[i : i + n])
                if 100 * a >= 80 * often[part]:
                    covered.add(part)
    found = {}
    for phrase, a in often.items():
        if phrase not in covered:
            lang, *words = phrase
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {
        (lang, rank, text.decode(), -a, l, r, sizes[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, text, l, r) in enumerate(sorted(phrases)[:listed], 1)
    }


@pytest.mark.parametrize(("bits", "held", "listed"), [(24, 4_000_000, 2000), (3, 50, 7)])
def test_phrases_equal_brute_force(spark, monkeypatch, bits, held, listed):
    monkeypatch.setattr(collocations, "ENTRY_BITS", bits)  # few, so that nearly all hashes clash
    monkeypatch.setattr(collocations, "HELD_PHRASES", held)
    texts = [*_documents(3), *_documents(4)]
    rows = [(i if i % 7 else None, t, ("en", None, "de", "en", "")[i % 5]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    expected = _plain_phrases(rows, 30, listed)
    assert {tuple(r) for r in collocations.collocations(df, listed=listed).collect()} == expected
    assert len(expected) > 20 and {len(r[2].split()) for r in _plain_phrases(rows, 30, 2000)} == {2, 3, 4}
    assert collocations.collocations(df.limit(0)).count() == 0
