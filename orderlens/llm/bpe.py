"""Byte-pair encoding and decoding of whole texts with a trained word vocabulary.

Words repeat, and distinct words share prefixes. A task therefore gathers the distinct words of
a slice of texts, walks their trie depth first and keeps one state per node: the last token of
the prefix's encoding. The encoding of a shared prefix is computed once, and each word's
tokens are read off by following the last tokens back to the root.

Why one token per node suffices: the encoding of a prefix ends in the only token ``t`` for
which the rest of the prefix ends in a token ``p`` such that the string ``p + t`` is itself
encoded as ``[p, t]``.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.texts import map_texts, read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words whose encodings a Python worker keeps between slices before it starts afresh.
KEPT_WORDS = 900_000
KEPT_PAIRS = 700_000

#: Control characters that str.split() takes for white space though Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word vocabulary in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes with a vocabulary of byte-level tokens whose last one in a word carries a suffix."""

    def __init__(self, spec: str) -> None:
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in tokenizer["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.vocab))
        library = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len)[::-1])) + ")")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        """The text's runs without white space; special tokens stand alone."""
        if "<" in text and len(parts := self.special_pattern.split(text)) > 1:
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode the chunks that are not yet known."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        words = {c: self._words(c) for c in set(chunks).difference(self.known)}
        encoded = self._walk({w for ws in words.values() for w in ws})
        for chunk, parts in words.items():
            if chunk in self.special:
                self.known[chunk] = array("I", [self.special[chunk]]).tobytes()
            else:
                self.known[chunk] = b"".join([encoded[w] for w in parts])

    def _words(self, chunk: str) -> list[str]:
        """The run's normalised words in the vocabulary's letters, one for each byte."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def _walk(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word, from one depth-first walk of the words' trie.

        Sorted words visit the trie in that order: what a word shares with its predecessor is
        the part of the path that stays. ``path[d]`` is the last token of the first d letters.
        """
        encoded, path, before = {}, [""], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del path[shared + 1 :]
            for end in range(len(path), len(word)):
                path.append(self._last_token(word[:end], path, ""))
            token, end, ids = self._last_token(word, path, self.suffix), len(word), []
            last = len(token) - len(self.suffix)
            while token:
                ids.append(self.vocab[token])
                end -= last
                token = path[end]
                last = len(token)
            encoded[word] = array("I", ids[::-1]).tobytes()
            before = word[:-1]
        return encoded

    def _last_token(self, prefix: str, path: list[str], suffix: str) -> str:
        end = len(prefix)
        for start in range(max(0, end - self.longest), end):
            token = prefix[start:] + suffix
            if token in self.vocab and (not start or self._stays(path[start], token)):
                return token
        raise ValueError(f"the vocabulary has no token for the end of {prefix!r}")

    def _stays(self, left: str, right: str) -> bool:
        """Whether ``left + right`` is encoded as these two tokens."""
        stays = self.pairs.get((left, right))
        if stays is None:
            stays = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return stays

    def merge(self, word: str) -> list[str]:
        """The word's tokens by the definition: join the pair of the lowest rank until none is left."""
        cut = len(self.suffix) if word.endswith(self.suffix) and len(word) > len(self.suffix) else 0
        parts = list(word[: len(word) - cut])
        if cut:
            parts[-1] += self.suffix
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        chunked = [self.chunks(t) for t in texts]
        self.learn(c for chunks in chunked for c in chunks)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by spaces: the vocabulary names no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker, so that known words outlive a task."""
    return WordEncoder(spec)


def encode_texts(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` of every row.

    A null or empty text has no tokens and decodes to the empty string. Rows are independent:
    repeated keys stay repeated, a null key stays null, and an empty table gives no rows.
    ``spec`` is the text of a tokenizer file, of a few MB at most; it is sent to the executors.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def rows(keys: list, texts: list[str]) -> list[list]:
        words = encoder(shared.value)
        ids = words.encode(texts)
        return [keys, ids, [words.decode(x) for x in ids]]

    kind = df.schema[key].dataType.simpleString()
    return map_texts(df, key, text, f"`{key}` {kind}, ids binary, decoded string", rows)


def run_encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the encoded and the decoded text of every document."""
    encoded = encode_texts(read_table(spark, root, "documents"), tokenizer_json())
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )
