"""Language identification in two steps: the family first, then the language within it.

Families differ in many letter sequences, close languages in few. One linear support vector machine
per family separates it from the others; within a family, one per pair of languages votes
on sequences that only matter there. Features are the frequencies of one to three
successive letters over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import map_texts, read_table

UNKNOWN = "und"

#: Hashed letter sequences, and labelled documents per language that training takes at most (on average).
FEATURES = 1 << 13
SAMPLE_PER_LANGUAGE = 400
#: Documents of all languages together; with many languages each has fewer, but not under the least.
SAMPLE = 12_000
LEAST_PER_LANGUAGE = 25
STEPS = 120
PENALTY = 1e-4

#: Families by ISO 639-1 code; a language without an entry is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# ASCII letters are lower-cased and other ASCII characters become a space; the bytes of letters beyond ASCII stay.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _b in b"abcdefghijklmnopqrstuvwxyz":
    _LETTERS[_b] = _LETTERS[_b - 32] = _b


def letter_frequencies(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed letter sequences; None for a text without letters."""
    if not any(map(str.isalpha, text[:64])) and not any(map(str.isalpha, text)):
        return None
    data = text.lower() if not text.isascii() else text
    codes = _LETTERS[np.frombuffer(data.encode("utf-8", "replace"), dtype=np.uint8)]
    letters = codes != 0x20
    kept = letters.copy()
    kept[1:] |= letters[:-1]  # one space after each word
    codes = np.concatenate(([0x20], codes[kept], [0x20])).astype(np.uint32)
    one, two = codes[1:-1], codes[:-2] * 251 + codes[1:-1]
    three = two * 251 + codes[2:]
    spread = np.concatenate((one, two + 70_001, three + 90_000_001)) * np.uint32(2_654_435_761)
    counts = np.bincount(spread >> np.uint32(32 - 13), minlength=FEATURES)
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def fit_machines(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """One linear machine with squared hinge loss, classes weighed alike, for each column of ``positive``.

    The last column of ``x`` is 1, so the last of a machine's weights is its bias. Machines are the rows of the result.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    n = positive.sum(axis=0)
    share = np.where(positive, 0.5 / np.maximum(1, n), 0.5 / np.maximum(1, len(x) - n)).astype(np.float32)
    w = ahead = np.zeros((x.shape[1], positive.shape[1]), dtype=np.float32)
    for step in range(STEPS):  # accelerated gradient; rows of x have length sqrt(2)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (PENALTY * ahead - 2 * x.T @ (share * y * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return np.ascontiguousarray(w.T)


@dataclass
class LanguageModel:
    """Machines that separate each family from the others, and each pair of languages in a family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: dict[str, np.ndarray] = field(default_factory=dict)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        """Learn from frequencies, followed by a column of ones, and the language of each row."""
        model = cls()
        for language in sorted(set(languages.tolist())):
            model.families.setdefault(FAMILY_OF.get(language, language), []).append(language)
        of = np.array([FAMILY_OF.get(language, language) for language in languages.tolist()])
        names = list(model.families)
        if len(names) == 2:  # one machine separates both
            (weights,) = fit_machines(x, (of == names[0])[:, None])
            model.family_weights = {names[0]: weights, names[1]: -weights}
        elif len(names) > 2:
            model.family_weights = dict(zip(names, fit_machines(x, of[:, None] == np.array(names)), strict=True))
        for members in model.families.values():
            for a, b in combinations(members, 2):
                rows = (languages == a) | (languages == b)
                (model.pair_weights[a, b],) = fit_machines(x[rows], (languages[rows] == a)[:, None])
        return model

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language and a score from 0 to 1: the product of both steps' confidence."""
        if not self.families:
            return UNKNOWN, 0.0
        x = np.append(x, np.float32(1))
        confidence = lambda weights: float(1 / (1 + np.exp(-4 * np.clip(weights @ x, -10, 10))))
        family, score = next(iter(self.families)), 1.0
        if self.family_weights:
            scores = {f: confidence(w) for f, w in self.family_weights.items()}
            family = max(scores, key=scores.get)
            score = scores[family]
        members = self.families[family]
        if len(members) == 1:
            return members[0], score
        votes = dict.fromkeys(members, 0.0)
        for a, b in combinations(members, 2):
            first = confidence(self.pair_weights[a, b])
            votes[a] += first / (len(members) - 1)
            votes[b] += (1 - first) / (len(members) - 1)
        language = max(votes, key=votes.get)
        return language, score * votes[language]


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit a model to about ``SAMPLE_PER_LANGUAGE`` documents of every labelled language, or fewer if there are many.

    Which documents are taken depends on a hash of their key. Rows without text, letters or label are left out.
    """
    labelled = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull() & (F.col(language) != UNKNOWN))
    counts = labelled.groupBy(language).count().collect()
    if not counts:
        return LanguageModel()
    wanted = min(SAMPLE_PER_LANGUAGE, max(LEAST_PER_LANGUAGE, SAMPLE // len(counts)))
    share = F.create_map(*[F.lit(v) for r in counts for v in (r[0], wanted / r[1])])
    part = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(F.try_element_at(share, F.col(language)) > part)

    def rows(labels: list, texts: list[str]) -> list[list]:
        found = [(label, x) for label, x in zip(labels, map(letter_frequencies, texts), strict=True) if x is not None]
        return [[label for label, _ in found], [x.astype(np.float16).tobytes() for _, x in found]]

    found = map_texts(sample, language, text, "language string, frequencies binary", rows).collect()
    if not found:
        return LanguageModel()
    x = np.ones((len(found), FEATURES + 1), dtype=np.float32)
    for row, r in zip(x, found, strict=True):
        row[:-1] = np.frombuffer(r["frequencies"], dtype=np.float16)
    return LanguageModel.fit(x, np.array([r["language"] for r in found]))


def identify(df: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row; a text that is null or has no letters is ``und``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rows(keys: list, texts: list[str]) -> list[list]:
        found = [(UNKNOWN, 0.0) if (x := letter_frequencies(t)) is None else shared.value.predict(x) for t in texts]
        return [keys, [language for language, _ in found], [score for _, score in found]]

    kind = df.schema[key].dataType.simpleString()
    return map_texts(df, key, text, f"`{key}` {kind}, lang_pred string, score double", rows)


def held_out(key: str = "doc_id") -> F.Column:
    """A fixed quarter of the documents, which training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, root, "documents")
    model = train(documents.where(~F.coalesce(held_out(), F.lit(True))))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
