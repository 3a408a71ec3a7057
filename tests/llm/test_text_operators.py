"""Text operators against plain versions of themselves. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array

import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, chat_format, components, host_quality, language_id, nearest_vectors, packing, page_content
from orderlens.llm import personal_data, repeated_text, similar_documents, texts

SCHEMA = "doc_id long, text string, lang string, source string, doc string, runs int"
ENGLISH = "the of and to in that it was for on with as his they be at one have this from".split()
GERMAN = "der die und das ist nicht ein zu auf mit sich dem werden aus bei nach über für wenn schön".split()
ODD = [None, "", "  \n\t", "1234 5678", "a", "é" * 700, "ΣΑΣ İ ½ \x1c x", "<|endoftext|> it's A_b", "🙂 日本語 ok", "x" * 3000]


def _texts() -> list[str | None]:
    rng = random.Random(7)
    line = lambda words, n: " ".join(rng.choice(words) + rng.choice(("", "er", "en", "s")) for _ in range(n))
    base = [line(ENGLISH if i % 2 else GERMAN, 60 + 5 * i) for i in range(16)]
    shared = line(ENGLISH, 40)
    near = []
    for _ in range(12):
        words = base[3].split()
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*base, *near, base[2], base[2], *(f"{base[i][:90]} {shared} {base[i + 1][:50]}" for i in range(8)), *ODD]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "de", f"host{i % 3}" if i % 5 else None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(docs, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    for row in bpe.encode_texts(docs, bpe.tokenizer_json()).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert list(array("I", bytes(row.ids))) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(nothing, bpe.tokenizer_json()).count() == 0


def test_packing_leaves_no_gaps(docs, nothing):
    pieces = packing.token_pieces(docs, bpe.tokenizer_json(), most=64).cache()
    assert pieces.select("doc_id").distinct().count() == len(TEXTS)
    sequences: dict[int, list] = {}
    for row in packing.pack(pieces, ["doc_id", "piece"], 64).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
        total += end
    free: list[int] = []  # what one-by-one best fit leaves in each sequence
    for length in sorted((r.length for r in pieces.collect()), reverse=True):
        fits = [i for i, left in enumerate(free) if left >= length]
        if not fits:
            fits = [len(free)]
            free.append(64)
        free[min(fits, key=free.__getitem__)] -= length
    assert total / 64 <= len(sequences) <= len(free)
    assert packing.pack(packing.token_pieces(nothing, bpe.tokenizer_json()), ["doc_id", "piece"]).count() == 0


def test_repeats_equal_brute_force(docs, nothing):
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                covered.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        assert found[i] == bytes(b for k, b in enumerate(data) if k not in covered), i
    assert repeated_text.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize(("words", "similarity", "block"), [(3, 90, 500_000), (5, 80, 500_000), (5, 80, 300)])
def test_similarity_join_loses_no_link(docs, nothing, monkeypatch, words, similarity, block):
    monkeypatch.setattr(similar_documents, "BLOCK_NGRAMS", block)  # a small block cuts the group of near copies up
    sets = []
    for text in TEXTS:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = similar_documents.similar_documents(docs, words, similarity).collect()
    assert {tuple(r) for r in found} == {(i, len(s), group[i], links[i]) for i, s in enumerate(sets)}
    assert similar_documents.similar_documents(nothing).count() == 0


def test_personal_data_has_all_strict_spans(spark):
    texts = [None, "", "a@b.c.d_x@e.f a@b", "1.2.3.4.5 999.1.1.1 0001.2.3.4", "call +1 (269) 555-3296 4524132264652876 now",
             "4111 1111-1111 1111 and 4111111111111112", "é🙂 +49 30 1234567, x+y@z.org", "9" * 5000]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [(personal_data.KINDS[s.kind], s.value) for s in r.base] for r in found.collect()}
    assert got == {
        0: [], 1: [], 2: [("email", "a@b.c.d"), ("email", "_x@e.f")], 3: [("ip", "1.2.3.4"), ("ip", "0001.2.3.4")], 4: [],
        5: [("card", "4111 1111-1111 1111 ")[:1] + ("4111 1111-1111 1111",)], 6: [("phone", "+49 30 1234567"), ("email", "x+y@z.org")], 7: [],
    }
    redacted = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert redacted[6] == "é🙂 [phone], [email]" and redacted[0] is None


def test_languages_are_told_apart(docs, nothing):
    labelled = docs.where("doc_id < 28")
    model = language_id.train(labelled.withColumn("lang", labelled["lang"]))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(16))
    assert [found[i].lang_pred for i in range(len(TEXTS) - 10, len(TEXTS) - 6)] == ["und"] * 4
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0


def test_hosts_that_mostly_fail_lose_all_documents(spark, nothing):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i < 20 or i == 59 else "junk", None, "fine" if i < 20 else "bad", "", 0) for i in range(60)]
    rows.append((60, good, None, None, "", 0))
    kept = {r.doc_id for r in host_quality.keep_by_host(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {*range(20), 60}
    assert host_quality.text_measures("a b c a b c\n#x\n#x\n \n") == (8, 10, 2, 1, 3, 6)
    assert host_quality.keep_by_host(nothing).count() == 0


def test_nearest_vectors_equal_brute_force_in_a_small_table(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(300)]
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * 8, [float("nan")] * 8, vectors[9]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(df, df.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    valid = [i for i in range(300) if i not in (5, 6, 7)]
    for q in range(0, 300, 20):
        score = lambda i, q=q: sum(a * b for a, b in zip(vectors[i], vectors[q], strict=True))
        expected = sorted((i for i in valid if i != q), key=lambda i: (-round(score(i), 9), i))[:5]
        assert [r.vec_id for r in found if r.query_id == q] == expected


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (None, 0, "eve", "?"), (2, 0, "system", "x")]
    rows = chat_format.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn, r.perspective, r.role, r.name) for r in rows} == {
        (1, 0, "ann", "system", None), (1, 1, "ann", "assistant", None), (1, 2, "ann", "user", "bob"), (1, 0, "bob", "system", None),
        (1, 1, "bob", "user", "ann"), (1, 2, "bob", "assistant", None), (None, 0, "eve", "assistant", None),
    }
    learned = {r.rendered[r.loss_start : r.loss_end] for r in rows if r.loss}
    assert learned == {"hi <| im_end |><|im_end|>", "<|im_end|>", "?<|im_end|>"}


def test_pages_keep_their_article_only(spark):
    page = (
        "<html><head><title>t</title><script>'<p>no'</script></head><body><nav><a href=x>menu</a></nav>"
        "{0}<h1>One &amp; two</h1><p>some  <b>bold<br>text</b><p>more<div class='comments'><p>first!</div>{1}<footer>f</footer>"
    )
    marked = page.format("<article>", "</article>")
    pages = spark.createDataFrame([(1, marked), (2, None), (3, ""), (4, "<nav>only</nav>"), (5, "plain")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_content.extract_content(pages, page_content.train(pages)).collect()}
    assert found[1] == "One & two\nsome bold text\nmore"
    assert found[2] == found[3] == found[4] == ""


def test_digest_columns(spark, tmp_path):
    rows = [(1, "Hello world", "en", "a", 11)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = repeated_text.run_remove_repeats(spark, str(tmp_path)).collect()
    assert tuple(row) == (1, 11, 0, 0, hashlib.sha256(b"Hello world").hexdigest())


def test_long_chains_join_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "written", lambda df, name: rounds.append(name) or texts.written(df, name))
    names = random.Random(5).sample(range(10_000), 600)
    edges = [(a, b) for chain in (names[:400], names[400:]) for a, b in zip(chain, chain[1:], strict=False)] + [(-1, -1)]
    found = {tuple(r) for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(n, min(chain)) for chain in (names[:400], names[400:]) for n in chain}
    assert rounds.count("lower-roots") <= 8
