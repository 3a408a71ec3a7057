"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. How to fill sequences depends only on
how many pieces there are of each length, so the plan is made on that histogram, whose size
does not grow with the corpus:

1. A configuration is a multiset of length classes that fits in a sequence. The linear program
   "cover all pieces with the fewest configurations" is solved by multiplicative weights: each
   step prices a class by how little of it is covered and finds the configuration of the
   highest price by knapsack dynamic programming.
2. Rounding down gives whole copies of each configuration. They are filled with exact lengths, and
   those that get nearly full are kept. What is left is filled by best fit, again for many equal sequences at once.
3. Each piece gets its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bpe import tokenizer_json
from orderlens.llm.texts import map_texts, read_table, written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Length classes of the linear program, and its steps; both only affect how full sequences get.
CLASSES = 256
STEPS = 600
LEARNING_RATE = 0.5
#: A planned sequence may leave this fraction of its room empty.
SPARE = 1024

#: White-space-free chunks whose ids a Python worker keeps: in all, and of those that it met only once.
KEPT_CHUNKS = 600_000
KEPT_RARE_CHUNKS = 250_000
#: Chunks encoded as one text; the library takes more than proportional time for long ones.
JOINED_CHUNKS = 32
#: Text bytes tokenised at a time.
TOKENISED_BYTES = 1 << 20
#: Stands after each of the chunks that are encoded together.
MARK = "\x00"


class ChunkTokenizer:
    """The tokenizers library, asked once for each distinct run without white space.

    The vocabulary's word pattern never matches across white space, so a text's ids are those of its
    runs in order. Its normaliser only lower-cases ASCII, which is far quicker done here.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same model, without normaliser and special tokens.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.word_tokens = self.tokenizer.model.tokenize
        (self.mark,) = self.plain.encode(MARK).ids
        self.known: dict[str, bytes] = {}
        self.rare: set[str] = set()

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _joined(self, chunks: list[str], ascii: bool) -> list[bytes]:
        """Each chunk's ids, from one text of all; asked one by one if the mark does not tell them apart."""
        text = f" {MARK} ".join([*chunks, ""])
        found = (self.plain if ascii else self.tokenizer).encode_batch_fast(
            [text.lower() if ascii else text], add_special_tokens=False
        )
        ids = found[0].ids
        if ids.count(self.mark) != len(chunks):
            return self._library(chunks)
        parts, start = [], 0
        for _ in chunks:
            end = ids.index(self.mark, start)
            parts.append(array("I", ids[start:end]).tobytes())
            start = end + 1
        return parts

    def learn(self, chunks: set[str]) -> None:
        """Make all ``chunks`` known. Most of a corpus's distinct chunks are rare, and those are forgotten first."""
        if len(self.rare) > KEPT_RARE_CHUNKS:
            for chunk in self.rare:
                del self.known[chunk]
            self.rare = set()
        if len(self.known) > KEPT_CHUNKS:
            self.known, self.rare = {}, set()
        self.rare -= chunks
        new = chunks.difference(self.known)
        self.rare |= new
        words = [c for c in new if c.isascii() and c.isalpha()]
        self.known.update((w, array("I", [x.id for x in self.word_tokens(w.lower())]).tobytes()) for w in words)
        new.difference_update(words)
        # Special tokens start with "<".
        simple = [c for c in new if c.isascii() and "<" not in c]
        for chunks, ascii in ((simple, True), (list(new.difference(simple)), False)):
            for i in range(0, len(chunks), JOINED_CHUNKS):
                part = chunks[i : i + JOINED_CHUNKS]
                self.known.update(zip(part, self._joined(part, ascii), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # str.split() also splits at four control characters that are not white space here.
        odd = {i for i, t in enumerate(texts) if any(c in t for c in "\x1c\x1d\x1e\x1f")}
        chunked = [[] if i in odd else t.split() for i, t in enumerate(texts)]
        self.learn(set().union(*chunked))
        ids = [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]
        for i in odd:
            ids[i] = self._library([texts[i]])[0]
        return ids


@lru_cache(maxsize=2)
def chunk_tokenizer(spec: str) -> ChunkTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return ChunkTokenizer(spec)


def token_pieces(
    df: DataFrame, spec: str, most: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every document's ids, with an end mark after them, into pieces of ``most`` tokens.

    One row per piece: ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``. A null or
    empty text is one piece holding the end mark. ``spec`` is the text of a tokenizer file.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def rows(keys: list, texts: list[str]) -> list[list]:
        out: list[list] = [[], [], [], [], []]
        for name, ids in zip(keys, chunk_tokenizer(shared.value).encode(texts), strict=True):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * most)):
                part = ids[start : start + 4 * most]
                for column, value in zip(out, (name, piece, start // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                    column.append(value)
        return out

    kind = df.schema[key].dataType.simpleString()
    return map_texts(df, key, text, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long", rows, TOKENISED_BYTES)


def best_configuration(prices: np.ndarray, sizes: np.ndarray, most: np.ndarray, room: int) -> Counter:
    """The classes of the highest total price that fit in ``room``; by dynamic programming.

    Class ``i`` takes ``sizes[i]`` and may be used ``most[i]`` times, offered in doubling lots.
    """
    lots = []
    for i, (size, limit) in enumerate(zip(sizes.tolist(), most.tolist(), strict=True)):
        limit, lot = min(limit, room // size), 1
        while limit > 0:
            lots.append((i, min(lot, limit)))
            limit -= lot
            lot *= 2
    best = np.zeros(room + 1)
    taken = np.zeros((len(lots), room + 1), dtype=bool)
    for k, (i, n) in enumerate(lots):
        size = n * int(sizes[i])
        better = best[: room + 1 - size] + n * prices[i]
        taken[k, size:] = better > best[size:]
        np.maximum(best[size:], better, out=best[size:])
    found, left = Counter(), room
    for k in range(len(lots) - 1, -1, -1):
        if taken[k, left]:
            i, n = lots[k]
            found[i] += n
            left -= n * int(sizes[i])
    return found


def fractional_cover(counts: np.ndarray, sizes: np.ndarray, room: int, steps: int = STEPS) -> dict[tuple, float]:
    """How often to use which configuration so that all classes are covered, by multiplicative weights."""
    uses: dict[tuple, float] = {}
    covered, weights = np.zeros(len(counts)), np.ones(len(counts))
    for _ in range(steps):
        found = best_configuration(weights / counts, sizes, counts, room)
        at, times = np.array(list(found)), np.array(list(found.values()))
        step = float((counts[at] / times).min())
        gain = step * times / counts[at]
        covered[at] += gain
        weights[at] *= np.exp(-LEARNING_RATE * gain)
        weights /= weights.max()
        uses[key] = uses.get(key := tuple(sorted(found.items())), 0.0) + step
    scale = max(1.0, float(covered.mean()))
    return {k: v / scale for k, v in uses.items()}


def sequence_patterns(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """``(copies, lengths)`` of sequences that hold exactly the pieces of the histogram."""
    left = Counter({size: n for size, n in histogram.items() if n > 0})
    patterns = [(left.pop(room), [room])] if left.get(room) else []
    lengths = sorted(left)

    def place(wanted: list[tuple[int, int]], copies: int, spare: int) -> int:
        """Fill up to ``copies`` equal sequences, first from ranges of lengths, then by best fit.

        None are filled if more than ``spare`` of their room stayed empty.
        """
        chosen, space = Counter(), room

        def longest(low: int, high: int) -> int | None:
            at = bisect_right(lengths, high) - 1
            while at >= 0 and lengths[at] > low:
                if left[lengths[at]] > chosen[lengths[at]]:
                    return lengths[at]
                at -= 1
            return None

        for low, high in wanted:
            if size := longest(low, min(high, space)):
                chosen[size] += 1
                space -= size
        while size := longest(0, space):
            chosen[size] += 1
            space -= size
        if space > spare:
            return 0
        copies = min(copies, *(left[size] // n for size, n in chosen.items()))
        for size, n in chosen.items():
            left[size] -= n * copies
            if not left[size]:
                del left[size]
                lengths.remove(size)
        patterns.append((copies, sorted(chosen.elements(), reverse=True)))
        return copies

    if len(lengths) > 1:
        unit = -(-room // CLASSES)
        classes = Counter()
        for size, n in left.items():
            classes[-(-size // unit)] += n
        sizes = np.array(sorted(classes))
        uses = fractional_cover(np.array([classes[s] for s in sizes.tolist()]), sizes, room // unit)
        for found, times in sorted(uses.items(), key=lambda x: -x[1]):
            wanted = [((sizes[i] - 1) * unit, sizes[i] * unit) for i, n in found for _ in range(n)][::-1]
            rest = int(times)
            while rest > 0 and lengths and (copies := place(wanted, rest, room // SPARE)):
                rest -= copies
    while lengths:
        place([], histogram[lengths[-1]], room)
    return patterns


def slots(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the pieces of each length go: from rank ``first`` on, one in each of the pattern's copies."""
    rows, ranks, sequence = [], Counter(), 0
    for copies, lengths in patterns:
        offset = 0
        for size in lengths:
            rows.append((size, ranks[size], sequence, offset))
            ranks[size] += copies
            offset += size
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def ranked(pieces: DataFrame, by: list[str]) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``), without bringing one length to one task.

    Pieces are ranked within hashed parts; each part starts where the parts before it end.
    """
    parts = max(64, 4 * pieces.rdd.getNumPartitions())
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*by), F.lit(parts)))
    within = Window.partitionBy("length", "part").orderBy(*by)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "part").count()
    starts = starts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )


def pack(pieces: DataFrame, by: list[str], room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``length`` 1 to ``room``, in few sequences.

    ``by`` orders pieces of equal length; repeated rows are separate pieces. All other columns are
    kept, and an empty table stays empty. ``pieces`` is read twice, so give a written table. Only the histogram of
    lengths, at most ``room`` rows, comes to the driver; the plan made of it is sent to the executors.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = slots(sequence_patterns(histogram, room))
    # One sorted number for length and rank: a length has fewer than 2**48 pieces.
    starts = plan["length"].to_numpy(np.int64) * (1 << 48) + plan["first"].to_numpy(np.int64)
    shared = pieces.sparkSession.sparkContext.broadcast(
        (starts, plan["first"].to_numpy(np.int64), plan["sequence"].to_numpy(np.int64), plan["offset"].to_numpy(np.int64))
    )

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, first, sequence, offset = shared.value
        for frame in frames:
            rank = frame.pop("rank").to_numpy(np.int64)
            at = np.searchsorted(keys, frame["length"].to_numpy(np.int64) * (1 << 48) + rank, "right") - 1
            yield frame.assign(sequence_id=sequence[at] + rank - first[at], offset=offset[at])

    numbered = ranked(pieces, by)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "rank"]
    return numbered.mapInPandas(place, ", ".join([*columns, "sequence_id long", "offset long"]))


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    pieces = written(token_pieces(read_table(spark, root, "documents"), tokenizer_json()), "token-pieces")
    return pack(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
