"""Removing every passage of 100 bytes or more that an earlier document already holds.

The corpus is put in suffix order without ever sorting the suffixes of repetitive text twice
(prefix-free parsing):

1. A rolling hash runs over each document. The 24-byte window with the least hash among those in a
   100-byte string is the string's trigger, so equal strings have equal triggers. Successive strings
   with one trigger form a phrase, and each document becomes a sequence of phrases.
2. The distinct phrases are the dictionary. A phrase that occurred before consists of repeated
   strings only and needs no more work, however often it is copied.
3. The remaining phrases can share strings only with phrases of the same trigger. Where there are
   such, they are narrowed down to short blocks in the same way, and the suffixes that start in these are
   sorted. Phrases overlap by one string's length, so each suffix is ordered by its own phrase and
   never needs the rest of the parse; equal neighbours in that order are repeats.

Only the order of the first 100 bytes matters here, so the suffix arrays stop at that depth. Tasks sort
bounded slices and pass on one copy of each phrase and string; what was earliest across slices is
found by windows over hashes, in which no key has more rows than there are slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import numbered, read_table, shares_keys, slices, written

LENGTH = 100
TRIGGER = 24

#: String starts that are compared together before their strings are compared one by one.
BLOCK = 8

#: Text bytes parsed at a time, and bytes whose suffixes are sorted at a time (these take 100-fold memory).
PARSED_BYTES = 2 << 20
SORTED_BYTES = 1 << 20

#: What is known of a run of string starts: nothing yet, that its strings share their core with others, that it is
#: repeated, or no run but a mark that a core has several contents. The distance to the trigger stands above.
NEW, SHARED, REPEATED, MARK = range(4)

_random = np.random.default_rng(100)
_SYMBOLS = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = _random.integers(1, 1 << 63, (2, LENGTH // 8 + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class RollingHash:
    """Hashes of any stretch of the data in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data] * up[: len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        n = max(0, len(self.sums) - width)
        return _mixed((self.sums[width:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last string start, trigger, and hashes of trigger and content of the phrases of all documents."""
    begins = np.concatenate(([0], ends[:-1]))
    counts = np.maximum(0, ends - begins - LENGTH + 1)
    starts = np.repeat(begins - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashed = RollingHash(data)
    windows = hashed.windows(TRIGGER)
    # The position in the low half settles ties in favour of the leftmost window.
    placed = (windows & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(windows), dtype=np.uint64)
    trigger = (sliding_least(placed, LENGTH - TRIGGER + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(trigger, prepend=-1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return first, last, trigger[new], windows[trigger[new]], hashed.of(first, last + LENGTH)


def _joined(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite runs that follow each other in one document."""
    if not len(first):
        return owner, first, last
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (first[1:] != last[:-1] + 1)))
    return owner[new], first[new], last[np.append(new[1:], len(first)) - 1]


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _slice(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]:
    """Keys, joined bytes and end positions of a slice's documents, in the order of their keys."""
    part = part.take(pa.array(np.argsort(part.column(0).to_numpy(), kind="stable")))
    texts = part.column(1).to_pylist()
    return part.column(0).to_numpy(), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), part


RUNS = "part long, content long, doc long, first int, last int, state int"


def _batch(columns: list[tuple]) -> pa.RecordBatch:
    """One batch of several groups of ``RUNS`` columns."""
    whole = [np.concatenate(c) for c in zip(*columns, strict=True)]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
    arrays = [pa.array(c.astype(k.to_pandas_dtype()), k) for c, k in zip(whole, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["part", "content", "doc", "first", "last", "state"])


def _known(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple:
    """Rows for runs that are surely repeated. Each has a part of its own, so nothing is compared with it."""
    doc, first, last = _joined(doc, first, last)
    part = _mixed(_mixed(doc.view(np.uint64)) + first.astype(np.uint64))
    return _signed(part), np.ones(len(doc), np.int64), doc, first, last, np.full(len(doc), REPEATED)


def _distinct(
    core: np.ndarray, content: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray, trigger: np.ndarray
) -> list[tuple]:
    """Rows for runs of which all strings hold ``core``: one for each content of this slice, and those that repeat one.

    ``trigger`` is the distance of the trigger from the run's start. A core with several contents here is
    spread by content, so that a very frequent one does not go to one task; a mark under the core tells the other slices.
    """
    _, earliest, same = np.unique(content ^ _mixed(core), return_index=True, return_inverse=True)
    repeated = (doc != doc[earliest][same]) | (first != first[earliest][same])
    core, content = core[earliest], content[earliest]
    _, kind, times = np.unique(core, return_inverse=True, return_counts=True)
    shared = times[kind] > 1
    spread = np.where(shared, _mixed(core ^ content), core)
    marks = _signed(np.unique(core[shared]))
    none = np.zeros(len(marks), np.int64)
    state = np.where(shared, SHARED, NEW) + 4 * trigger[earliest]
    return [
        (_signed(spread), _signed(content), doc[earliest], first[earliest], last[earliest], state),
        (marks, none, none, none, none, np.full(len(marks), MARK)),
        _known(doc[repeated], first[repeated], last[repeated]),
    ]


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of whole documents."""
    for piece in slices(batches, 1, PARSED_BYTES):
        keys, data, ends, _ = _slice(piece)
        first, last, trigger, core, content = phrases(data, ends)
        row = np.searchsorted(ends, first, "right")
        begin = np.concatenate(([0], ends))[row]
        yield _batch(_distinct(core, content, keys[row], first - begin, last - begin, trigger - first))


def _open_runs(keys: np.ndarray, runs: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Row, first and last start, and trigger of the runs to compare; then the rows of those known to be repeated."""
    row = np.repeat(np.arange(len(keys)), runs.value_lengths().fill_null(0).to_numpy())
    first, last, state = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
    order = np.lexsort((first, row))
    row, first, last, state = row[order], first[order], last[order], state[order]
    known = state % 4 == REPEATED
    rest = ~known
    return row[rest], first[rest], last[rest], first[rest] + state[rest] // 4, _known(keys[row[known]], first[known], last[known])


def split_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut open phrases into blocks of ``BLOCK`` string starts, counted from the trigger and so alike in all copies."""
    for piece in slices(batches, 1, PARSED_BYTES):
        keys, data, ends, part = _slice(piece)
        row, first, last, trigger, known = _open_runs(keys, part.column(2))
        low = (first - trigger) // BLOCK
        counts = (last - trigger) // BLOCK - low + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        row, first, last, trigger, low = (np.repeat(x, counts) for x in (row, first, last, trigger, low))
        start = trigger + BLOCK * (low + within)
        begin, size = np.concatenate(([0], ends))[row], np.diff(ends, prepend=0)[row]
        whole = (start >= 0) & (start + BLOCK - 1 + LENGTH <= size)
        hashed = RollingHash(data)
        core = hashed.of(begin + start + BLOCK - 1, begin + start + LENGTH)
        # A block that its document cuts short is compared string by string; its content is like no other.
        content = _mixed(_mixed(keys[row].view(np.uint64)) ^ start.astype(np.uint64))
        content[whole] = hashed.of((begin + start)[whole], (begin + start)[whole] + BLOCK - 1 + LENGTH)
        first = np.where(whole, start, np.maximum(first, start))
        last = np.where(whole, start + BLOCK - 1, np.minimum(last, start + BLOCK - 1))
        found = _distinct(core, content, keys[row], first, last, np.zeros(len(row), np.int64))
        yield _batch([*found, known])


def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes that start in open runs of a slice; one row for each distinct string, and the repeats."""
    for piece in slices(batches, 1, SORTED_BYTES):
        keys, data, ends, part = _slice(piece)
        row, first, last, _, known = _open_runs(keys, part.column(2))
        counts = last - first + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.concatenate(([0], ends))
        at = np.unique(np.repeat(begin[row] + first, counts) + within)
        if not len(at):
            yield _batch([known])
            continue
        row = np.searchsorted(ends, at, "right")
        doc, start = keys[row], at - begin[row]
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
        suffixes = np.argsort(strings.view(f"S{LENGTH}").ravel(), kind="stable")
        ordered = strings[suffixes]
        new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
        earliest = suffixes[np.flatnonzero(new)][np.cumsum(new) - 1]
        repeated = np.zeros(len(start), bool)
        repeated[suffixes] = (doc[suffixes] != doc[earliest]) | (start[suffixes] != start[earliest])
        distinct = np.sort(suffixes[new])
        words = np.zeros((len(distinct), 8 * _WORDS.shape[1]), np.uint8)
        words[:, :LENGTH] = strings[distinct]
        hashes = [_signed(_mixed((_mixed(words.view(np.uint64)) * w).sum(axis=1, dtype=np.uint64))) for w in _WORDS]
        there = start[distinct]
        yield _batch([
            (*hashes, doc[distinct], there, there, np.full(len(there), NEW)),
            _known(doc[repeated], start[repeated], start[repeated]),
            known,
        ])


def _is_repeat() -> Column:
    """Whether an earlier run has the same content; the order is that of documents, then positions."""
    same = Window.partitionBy("part", "content").orderBy("doc", "first")
    return (F.col("state") % 4 == REPEATED) | (F.first("doc").over(same) < F.col("doc")) | (
        F.first("first").over(same) < F.col("first")
    )


def _struct(columns: Sequence[str]) -> Column:
    """The columns as one; a struct needs a field, so no columns are an empty one."""
    return F.struct(*[F.col(f"`{c}`") for c in columns] or [F.lit(None).cast("boolean").alias("none")])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document of a smaller whole-number ``key``, or before it in the same
    document. Strings are judged on the input and never cross documents. Columns: ``key``, ``n_bytes``,
    ``removed`` (maximal runs as ``first`` and ``end`` byte), ``kept`` (the remaining bytes), and ``others``, a struct of
    the columns named so, which saves a join with the documents.

    A null text is empty; a null key comes before all others. Rows that share a key are documents of their own, one
    of which is the earlier. An empty table gives no rows.
    """
    if shares_keys(df, key):
        rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), _struct(others).alias("others"))
        found = remove_repeats(numbered(rows, "key"), "row", others=["key", "others"])
        return found.select(F.col("others.key").alias(key), "n_bytes", "removed", "kept", "others.others")
    least = -(1 << 63)
    texts = df.select(
        F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"),
        _struct(others).alias("others"),
    )
    run = F.struct("first", "last", "state")

    def compare(runs: DataFrame) -> DataFrame:
        """Runs that are repeated, and those whose strings may still be."""
        group = Window.partitionBy("part").orderBy("content", "doc", "first")
        whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        shared = (F.col("state") % 4 == SHARED) | (F.min("content").over(whole) < F.max("content").over(whole))
        return (
            runs.withColumn("repeated", _is_repeat())
            .withColumn("shared", shared)
            .where((F.col("state") % 4 != MARK) & (F.col("repeated") | F.col("shared")))
            .select("doc", "first", "last", F.when(F.col("repeated"), REPEATED).otherwise(F.col("state")).alias("state"))
        )

    def with_runs(runs: DataFrame) -> DataFrame:
        # All three joins take the same texts by the same key, so Spark shuffles them once.
        runs = runs.groupBy("doc").agg(F.collect_list(run).alias("runs"))
        return texts.join(runs, "doc", "left").select("doc", "data", "runs", "others")

    compared = written(compare(texts.select("doc", "data").mapInArrow(parse, RUNS)), "phrases")
    blocks = compare(with_runs(compared).mapInArrow(split_phrases, RUNS))
    strings = with_runs(blocks).mapInArrow(sort_suffixes, RUNS)
    repeats = strings.withColumn("repeated", _is_repeat()).where("repeated")
    passed = texts.schema["others"].dataType.simpleString()
    found = with_runs(repeats).mapInArrow(
        _cut, f"doc long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary, others {passed}"
    )
    kind = df.schema[key].dataType
    return found.withColumn("doc", F.nullif("doc", F.lit(least)).cast(kind)).withColumnRenamed("doc", key)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the strings that start in each document's runs."""
    removed_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for part in slices(batches, 1):
        removed, kept = [], []
        for data, runs in zip(part.column(1).to_pylist(), part.column(2), strict=True):
            if not runs.is_valid:
                removed.append([])
                kept.append(data)
                continue
            first, last = (runs.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            edges = np.zeros(len(data) + 2, np.int32)
            np.add.at(edges, first + 1, 1)
            np.add.at(edges, last + LENGTH + 1, -1)
            covered = np.cumsum(edges[:-1]) > 0  # covered[i + 1] is of byte i
            changes = np.flatnonzero(np.diff(covered, append=False))
            removed.append([{"first": a, "end": b} for a, b in changes.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(data, np.uint8)[~covered[1:]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(d) for d in part.column(1).to_pylist()], pa.int64()),
             pa.array(removed, removed_type), pa.array(kept, pa.binary()), part.column(3)],
            names=["doc", "n_bytes", "removed", "kept", "others"],
        )


def run_remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    found = remove_repeats(read_table(spark, root, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
