"""Phrases whose words keep company, mined by dynamic itemset counting.

The corpus is dealt to shards, which are scanned in turn, again and again. A phrase is counted as soon as the two
phrases that it extends, without its last and without its first word, have been seen often enough, be it in the middle
of a round; it is complete once it was counted in each shard. So pairs, triples and quadruples of common words are
counted together, and rare ones never.

Executors know which phrases are common from a table of fixed size that is indexed by hashes. It holds the last scan
in which a phrase of that hash became common. Clashes can only make a phrase be counted that need not be, or for longer
than needed. Its count is the largest sum over two successive scans, a full round, so neither changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from orderlens.llm.repeated_text import RollingHash, _mixed, _signed
from orderlens.llm.texts import read_table, slices, written

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
LISTED = 2000
UNKNOWN = "und"

#: The corpus is scanned by halves, so any two successive scans are a full round.
SHARDS = 2

#: The table of common phrases has an entry for each value of so many leading bits of a hash; ``NEVER`` marks none.
ENTRY_BITS = 24
NEVER = 255

#: Text bytes parsed at a time, and phrases that a task adds up before it passes them on.
PARSED_BYTES = 2 << 20
HELD_PHRASES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[list(b" \t")] = True


def joined_name(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of the phrases without its last and without its first word."""
    return _mixed(_mixed(first) + last)


class PhraseCounter:
    """Counts the phrases of texts that are due in one scan."""

    def __init__(self, scan: int, common: np.ndarray, longest: int) -> None:
        self.scan, self.common, self.longest = scan, common, longest
        self.shift = np.uint64(65 - len(common).bit_length())  # leaves a hash's leading bits
        self.held: list[tuple[np.ndarray, ...]] = []
        self.words: dict[int, tuple[str, str]] = {}

    def add(self, texts: list[bytes], langs: list[str]) -> None:
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        outside = _OUTSIDE[data]
        edges = np.flatnonzero(np.diff(outside, prepend=True, append=True))
        starts, stops = edges[::2], edges[1::2]
        if not len(starts):
            return
        lowered = _LOWER[data]
        piece = np.cumsum(_BREAK[data])[starts]
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        seeds = np.array([xxh64_intdigest(lang) for lang in langs], np.uint64)
        names = _mixed(RollingHash(lowered).of(starts, stops) ^ seeds[text])
        if self.scan < SHARDS:
            found, at, times = np.unique(names, return_index=True, return_counts=True)
            self.held.append((found, found, np.zeros_like(found), times, np.ones(len(found), np.int8)))
            plain = lowered.tobytes()
            for name, i in zip(found.tolist(), at.tolist(), strict=True):
                if name not in self.words:
                    self.words[name] = (langs[text[i]], plain[starts[i] : stops[i]].decode())
        at = np.arange(len(names))
        for length in range(2, self.longest + 1):
            since = self.common[(names >> self.shift).astype(np.int64)]
            kept = since != NEVER
            at, names, since = at[kept], names[kept], since[kept]
            follows = at[1:] == at[:-1] + 1
            if length == 2:
                follows &= piece[at[1:]] == piece[at[:-1]]
            follows = np.flatnonzero(follows)
            first, last = names[follows], names[follows + 1]
            at, names = at[follows], joined_name(first, last)
            due = np.maximum(since[follows], since[follows + 1]).astype(int) + SHARDS >= self.scan
            found, where, times = np.unique(names[due], return_index=True, return_counts=True)
            self.held.append((found, first[due][where], last[due][where], times, np.full(len(found), length, np.int8)))

    def counts(self) -> pa.RecordBatch:
        """What was counted since the last call."""
        columns = [np.concatenate(c) for c in zip(*self.held, strict=True)] if self.held else [np.zeros(0, np.uint64)] * 5
        self.held.clear()
        _, at, same = np.unique(columns[0], return_index=True, return_inverse=True)
        times = np.bincount(same, columns[3], len(at)).astype(np.int64)
        lengths = columns[4][at].astype(np.int8)
        single = np.flatnonzero(lengths == 1)
        known = [self.words[name] for name in columns[0][at[single]].tolist()]
        place = np.full(len(at), len(single))
        place[single] = np.arange(len(single))
        langs, words = (pa.array(c, pa.string()).take(pa.array(place)) for c in zip(*known, (None, None), strict=True))
        self.words.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(_signed(columns[1][at])), pa.array(_signed(columns[2][at])), pa.array(lengths), langs, words, pa.array(times)],
            ["first", "last", "length", "lang", "word", "n"],
        )


KEYS = ["first", "last", "length", "lang", "word"]


def scan_shard(texts: DataFrame, scan: int, common: np.ndarray, longest: int) -> DataFrame:
    """Phrases counted in one scan: ``first`` and ``last``, the hashes of what they extend, ``length`` and ``n``.

    Words have their own hash as ``first``, and ``lang`` and ``word``.
    """
    table = texts.sparkSession.sparkContext.broadcast(common)
    most = HELD_PHRASES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(scan, table.value, longest)
        for part in slices(batches, 0, PARSED_BYTES):
            counter.add(part.column(0).to_pylist(), part.column(1).to_pylist())
            if sum(len(h[0]) for h in counter.held) > most:
                yield counter.counts()
        yield counter.counts()

    shard = texts.where(F.col("shard") == scan % SHARDS).select("data", "lang")
    return shard.mapInArrow(run, "first long, last long, length byte, lang string, word string, n long")


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each phrase's own hash."""
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        name = np.where(batch.column("length").to_numpy() == 1, first, joined_name(first, last))
        yield batch.append_column("name", pa.array(_signed(name)))


def common_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases with at least ``least`` occurrences (``name``, ``first``, ``last``, ``length``, ``lang``, ``word``, ``a``),
    and the number of words ``n`` of each ``lang``.

    ``texts`` has ``data``, ``lang`` and ``shard``.
    """
    common = np.full(1 << ENTRY_BITS, NEVER, np.uint8)
    none = F.lit(0).cast("long")
    before: DataFrame | None = None
    found: list[DataFrame] = []
    latest = 0
    for scan in count():
        rows = scan_shard(texts, scan, common, longest).withColumn("earlier", none)
        if before is not None:
            rows = rows.unionByName(before.select(*KEYS, none.alias("n"), F.col("n").alias("earlier")))
        before = rows.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("earlier").alias("earlier")).where("n > 0")
        before = written(before, "phrase-counts")
        if scan < SHARDS:
            words = before.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
            sizes = words if scan == 0 else sizes.unionByName(words)
        often = before.select(*KEYS, (F.col("n") + F.col("earlier")).alias("a")).where(F.col("a") >= least)
        often = written(often.mapInArrow(_named, StructType([*often.schema, StructField("name", LongType())])), "common-phrases")
        new = often.where(F.col("length") < longest).select("name")
        if found:
            new = new.join(reduce(DataFrame.unionByName, found).select("name"), "name", "left_anti")
        found.append(often)
        # At most as many numbers as the table has entries, however many phrases there are.
        new = new.select(F.shiftrightunsigned("name", 64 - ENTRY_BITS).cast("int").alias("entry")).distinct().toArrow()["entry"]
        if len(new):
            common[new.to_numpy()] = latest = scan
        if scan >= latest + SHARDS:
            break
    phrases = reduce(DataFrame.unionByName, found).groupBy(*KEYS, "name").agg(F.max("a").alias("a"))
    return written(phrases, "phrases"), sizes.groupBy("lang").agg(F.sum("n").alias("n"))


def with_parts(phrases: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with ``lang``, ``phrase`` and the counts of their ``heads`` and ``tails`` at each cut.

    All parts of a common phrase are common, so longer phrases are put together from shorter ones.
    """
    none = F.array().cast("array<long>")
    shorter = phrases.where("length = 1").select(
        "name", "lang", F.col("word").alias("phrase"), "word", "a", none.alias("heads"), none.alias("tails")
    )
    levels = []
    for length in range(2, longest + 1):
        head = shorter.select(F.col("name").alias("first"), "lang", F.col("phrase").alias("start"), F.array_append("heads", F.col("a")).alias("heads"))
        tail = shorter.select(F.col("name").alias("last"), "word", F.array_prepend("tails", F.col("a")).alias("tails"))
        level = phrases.where(F.col("length") == length).select("name", "first", "last", "a")
        level = level.join(head, "first").join(tail, "last")
        shorter = level.select("name", "first", "last", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "word", "a", "heads", "tails")
        shorter = written(shorter, "whole-phrases")
        levels.append(shorter)
    return reduce(DataFrame.unionByName, levels)


def collocations(
    df: DataFrame,
    least: int = LEAST_COUNT,
    longest: int = LONGEST,
    listed: int = LISTED,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``listed`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have two to ``longest`` words between marks of punctuation, line breaks or text ends, and occur ``a`` times, at
    least ``least``. Cut in two, the parts occur ``l`` and ``r`` times on their own; the score is two million times
    ``a / (l + r)``, rounded down, at the cut where it is lowest, the first of several. A phrase is left out if a longer
    one that holds it is nearly as frequent (80 percent). ``n`` is the number of words in the language. Letters A to Z count
    as lower-case. A null text is empty and a null language ``und``; ``key`` may repeat or be null and only deals rows to
    shards. Texts without frequent phrases give no rows, and other columns are ignored.
    """
    texts = df.select(
        F.coalesce(text, F.lit("")).cast("binary").alias("data"),
        F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"),
        F.pmod(F.xxhash64(key), F.lit(SHARDS)).alias("shard"),
    )
    phrases, sizes = common_phrases(texts, least, longest)
    found = with_parts(phrases, longest)
    longer = found.select(F.explode(F.array("first", "last")).alias("name"), F.col("a").alias("longer"))
    longer = longer.groupBy("name").agg(F.max("longer").alias("longer"))
    found = found.join(longer, "name", "left").where(F.expr(f"longer is null or 100 * longer < {COVERED_PERCENT} * a"))

    cuts = F.expr(
        "array_min(transform(heads, (l, k) -> struct("
        "cast(a as decimal(19, 0)) * 2000000 div (l + tails[k]) as score, k, l, tails[k] as r)))"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("cut", cuts).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    return found.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, root, "documents"))
