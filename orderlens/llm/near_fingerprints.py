"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set if more than half of a document's word shingles have it set in their hash, so
similar documents get fingerprints a few bits apart. Pairs within that radius meet in the middle: both
reach some variant by flipping half as many bits, so equal variants bring them together and nothing is
compared with everything.

1. Two 64-bit fingerprints within the radius have a half of 32 bits that differs in half as many bits. Each half
   emits all variants within half of that again, 66 in all. Fingerprints that share a variant are compared.
2. A variant shared by very many fingerprints would mean too many comparisons. Its fingerprints emit the
   variants of all their 64 bits instead. Any two that share one of these are within the radius, so each is
   linked to the variant's least fingerprint and no pairs are formed.

Equal fingerprints are one throughout, so copies cost nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.components import components
from orderlens.llm.similar_documents import connected
from orderlens.llm.texts import map_texts, read_table, written

WORDS = 4
RADIUS = 4
SEED = 42

#: Text bytes that are split into words at a time.
BLOCK_BYTES = 4 << 20
#: Fingerprints of one variant that are compared with each other; more take the variants of all bits.
COMPARED = 1000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BITS = 64


def shingle_hashes(data: bytes, words: int) -> Iterator[list[int]]:
    """Hashes of all successive ``words`` words, in blocks; of the whole sequence if there are fewer."""
    held: list[bytes] = []
    start, any_yet = 0, False
    while start < len(data):
        space = _SPACE.search(data, start + BLOCK_BYTES)
        end = space.start() if space else len(data)
        held += data[start:end].lower().split()
        start = end
        if len(held) >= words or (held and not any_yet and start == len(data)):
            joined = b" ".join(held)
            ends = list(accumulate(len(w) + 1 for w in held))
            lasts = ends[words - 1 :] or ends[-1:]
            yield [xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], lasts, strict=False)]
            held, any_yet = held[len(held) - words + 1 :], True


def fingerprint(text: str, words: int = WORDS) -> int:
    """The majority of each bit over the text's shingles, as a signed number; 0 without words."""
    counts, n = np.zeros(_BITS, np.int64), 0
    for hashes in shingle_hashes(text.encode("utf-8", "surrogatepass"), words):
        for at in range(0, len(hashes), 1 << 16):
            block = np.array(hashes[at : at + (1 << 16)], ">u8")
            counts += np.unpackbits(block.view(np.uint8)).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def flips(bits: range, most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the bits."""
    masks = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]
    return np.array(masks, np.uint64)


def _variants(batches: Iterator[pa.RecordBatch], parts: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with every variant of its parts; a part is a mask of bits and the flips of these."""
    for batch in batches:
        found = batch.column(0).to_numpy().view(np.uint64)
        for start in range(0, len(found), 4096):
            bits = found[start : start + 4096]
            for part, masks in parts:
                names = (bits & np.uint64(part))[:, None] ^ masks
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.ravel().view(np.int64)), pa.array(np.repeat(bits, len(masks)).view(np.int64))], ["variant", "bits"]
                )


def variants(fingerprints: DataFrame, parts: list[tuple[int, np.ndarray]]) -> DataFrame:
    """``variant`` and ``bits``, sorted by variant; all rows of a variant lie in one partition."""
    found = fingerprints.select("bits").mapInArrow(partial(_variants, parts=parts), "variant long, bits long")
    return found.repartition("variant").sortWithinPartitions("variant")


def _compare(batches: Iterator[pa.RecordBatch], radius: int, compared: int) -> Iterator[pa.RecordBatch]:
    """Links ``a``-``b`` between fingerprints of one variant; those of a crowded variant come as ``a`` alone."""
    variant, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
    crowded: int | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            variant = np.append(variant, batch.column(0).to_numpy())
            bits = np.append(bits, batch.column(1).to_numpy())
        if not len(variant):
            continue
        first = np.flatnonzero(np.append(True, variant[1:] != variant[:-1]))
        sizes = np.diff(np.append(first, len(variant)))
        many = sizes > compared
        if crowded is not None:
            many[0] |= variant[0] == crowded
        done = len(variant)
        if batch is not None and not many[-1]:  # more rows of the last variant may follow
            done = first[-1]
        crowded = variant[-1] if many[-1] else None
        many = np.repeat(many, sizes)[:done]
        alone = np.unique(bits[:done][many])
        at = np.flatnonzero(~many)
        a, b, shift = [alone], [], 0
        while len(at):
            shift += 1
            at = at[at + shift < done]
            at = at[variant[at] == variant[at + shift]]
            near = at[np.bitwise_count((bits[at] ^ bits[at + shift]).view(np.uint64)) <= radius]
            a.append(bits[near])
            b.append(bits[near + shift])
        links = np.concatenate(a[1:] or [bits[:0]]), np.concatenate(b or [bits[:0]])
        # Within a batch, each connected group becomes links to its least member.
        nodes, ends = np.unique(np.concatenate(links), return_inverse=True)
        least, _ = connected(ends, np.tile(np.arange(len(links[0])), 2), len(nodes), len(links[0]))
        led = np.flatnonzero(least != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(alone, nodes[led])), pa.concat_arrays([pa.nulls(len(alone), pa.int64()), pa.array(nodes[least[led]])])],
            ["a", "b"],
        )
        variant, bits = variant[done:], bits[done:]


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``-``b`` that connect all ``bits`` within ``radius``, an even number, of each other.

    ``fingerprints`` has distinct ``bits``. Not every near pair is linked itself, but each is connected by links.
    """
    low = (1 << _BITS // 2) - 1
    half = (radius // 2 + 1) // 2
    halves = [(low, flips(range(_BITS // 2), half)), (low << _BITS // 2, flips(range(_BITS // 2, _BITS), half))]
    compared = variants(fingerprints, halves).mapInArrow(partial(_compare, radius=radius, compared=COMPARED), "a long, b long")
    compared = written(compared, "near-fingerprints")

    crowded = compared.where("b is null").select(F.col("a").alias("bits")).distinct()
    everywhere = variants(crowded, [((1 << _BITS) - 1, flips(range(_BITS), radius // 2))])
    least = F.min("bits").over(Window.partitionBy("variant"))
    links = everywhere.select(F.col("bits").alias("a"), least.alias("b")).where("a != b")
    return compared.where("b is not null").unionByName(links).distinct()


def near_duplicates(
    df: DataFrame, words: int = WORDS, radius: int = RADIUS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows link when their fingerprints differ in at most ``radius`` (an even number) bits; ``component_id`` is the least
    ``key`` reachable by links. Shingles are ``words`` successive words, repeats included, without the case of A to Z;
    fewer words are one shingle. A null text or one without words has fingerprint zero, which links like any other. Rows
    that share a key are judged by their own texts; null keys are passed over, so a group of these alone has a null
    ``component_id``. No rows give no rows, and other columns are ignored.
    """
    kind = df.schema[key].dataType.simpleString()
    rows = map_texts(df, key, text, f"`{key}` {kind}, bits long", lambda keys, texts: [keys, [fingerprint(t, words) for t in texts]])
    rows = written(rows, "fingerprints")
    distinct = written(rows.groupBy("bits").agg(F.min(key).alias("first_key")), "distinct-fingerprints")
    groups = components(near_fingerprints(distinct, radius))
    grouped = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_key", F.coalesce("root", "bits").alias("root")
    )
    leaders = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    found = written(grouped.join(leaders, "root").select("bits", "component_id"), "fingerprint-groups")
    return rows.join(found, "bits").select(key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def run_link_near_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most four bits apart."""
    return near_duplicates(read_table(spark, root, "documents"))
