"""Exact similarity join of documents by the Jaccard index of their word n-grams.

The join is a product of the sparse document by n-gram matrix with its transpose, of which only the
entries above a bound are wanted. Most of it is never computed:

1. Documents with equal n-gram sets are one row of the matrix.
2. Of each set, the n-grams with the least hashes are counted over all sets. Similar sets share at least one of the
   rarest among these. The connected groups of sets that do are the blocks.
3. In each block, overlap counts are accumulated by dense products: first over n-grams folded
   into few columns, which can only overstate them and discards most pairs by the bound that their sizes
   give, then exactly for what is left.

Large groups are cut into several blocks, whose pairs go to different tasks. Rows are dealt by size first, so that
blocks of sizes too different to be similar never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.repeated_text import RollingHash, _mixed, _signed
from orderlens.llm.texts import numbered, read_table, shares_keys, slices, written

WORDS = 5
SIMILARITY = 80

#: N-grams and documents in one side of a block, and text bytes parsed at a time.
BLOCK_NGRAMS = 500_000
BLOCK_DOCUMENTS = 1500
PARSED_BYTES = 2 << 20
#: Marks n-grams among the sizes of sets.
GRAM = -1
#: N-grams that at least so many sets have count as equally frequent.
FREQUENT = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def ngram_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of the distinct word n-grams of each document, ordered by document.

    A document with fewer words has its whole sequence as one n-gram.
    """
    inside = ~_SPACE[data]
    before = np.append(False, inside[:-1])
    before[ends[:-1][ends[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    after = np.append(inside[1:], False)
    after[ends[ends > 0] - 1] = False
    hashed = RollingHash(_LOWER[data]).of(starts, np.flatnonzero(inside & ~after) + 1)
    doc = np.searchsorted(ends, starts, "right")
    counts = np.bincount(doc, minlength=len(ends))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(doc))  # words from here to the document's end
    grams = np.zeros(len(doc), np.uint64)
    for i in range(words):
        there = left > i
        grams[there] = _mixed(grams[there] + hashed[np.flatnonzero(there) + i] + np.uint64(i))
    first = np.append(True, doc[1:] != doc[:-1])
    whole = (left >= words) | first
    doc, grams = doc[whole], grams[whole]
    _, at = np.unique(_mixed(grams + _mixed(doc.astype(np.uint64))), return_index=True)
    at.sort()
    return doc[at], grams[at]


def size_classes(similarity: int, largest: int) -> np.ndarray:
    """Least sizes of classes such that similar sets lie in the same or in neighbouring classes."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // similarity + 1)
    return np.array(lows, np.int64)


def connected(owner: np.ndarray, part: np.ndarray, n_owners: int, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The least owner that each owner, and each part, is connected to; ``owner`` and ``part`` are pairs."""
    leader = np.arange(n_owners)
    while True:
        met = np.full(n_parts, n_owners)
        np.minimum.at(met, part, leader[owner])
        lower = leader.copy()
        np.minimum.at(lower, owner, met[part])
        lower = lower[lower]
        if (lower == leader).all():
            return leader, met
        leader = lower


def counted_percent(similarity: int) -> int:
    """How much of each set is counted over all sets: more than what similar sets may differ by, to choose rare ones."""
    return min(100, 5 * (100 - similarity) // 2)


def _parse(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each document's set (``node``) and its size, and the least n-grams of distinct sets with a size of ``GRAM``.

    These are ``percent`` of the set, rounded down, and one more.
    """
    for piece in slices(batches, 1, PARSED_BYTES):
        keys, texts = piece.column(0).to_numpy(), piece.column(1).to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        doc, grams = ngram_sets(np.frombuffer(b"".join(texts), np.uint8), ends, words)
        sizes = np.bincount(doc, minlength=len(keys))
        node = np.zeros(len(keys), np.uint64)
        np.add.at(node, doc, _mixed(grams ^ np.uint64(0x5DEECE66D)))
        distinct = np.zeros(len(keys), bool)
        distinct[np.unique(node, return_index=True)[1]] = True
        grams = grams[np.lexsort((grams, doc))]
        place = np.arange(len(doc)) - (np.cumsum(sizes) - sizes)[doc]
        least = distinct[doc] & (place <= sizes[doc] * percent // 100)
        columns = np.append(keys.view(np.uint64), grams[least]), np.append(node, node[doc[least]])
        size = np.append(sizes, np.full(np.count_nonzero(least), GRAM)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*(pa.array(_signed(c)) for c in columns), pa.array(size)], ["key", "node", "size"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass documents on, and those n-grams that several sets have, with the number of these as a negative ``size``.

    Rows come sorted by key and set.
    """
    keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    passed = 0  # sets with the first n-gram held that were passed on before
    for batch in chain(batches, [None]):
        if batch is not None:
            is_gram = pc.equal(batch.column(2), GRAM)
            yield batch.filter(pc.invert(is_gram))
            grams = batch.filter(is_gram)
            keys, nodes = np.append(keys, grams.column(0).to_numpy()), np.append(nodes, grams.column(1).to_numpy())
        if not len(keys):
            continue
        new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
        keys, nodes = keys[new], nodes[new]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(first, len(keys)))
        counts = lengths.copy()
        counts[0] += passed
        # More sets with the last n-gram may follow. If it is frequent already, only its last set waits for them.
        end = len(keys) if batch is None else len(keys) - 1 if counts[-1] > FREQUENT else first[-1]
        passed = counts[-1] - 1 if counts[-1] > FREQUENT else 0
        n = np.repeat(np.minimum(counts, FREQUENT), lengths)[:end]
        several = n > 1
        columns = keys[:end][several], nodes[:end][several], -n[several].astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "size"])
        keys, nodes = keys[end:], nodes[end:]


def candidate_links(grams: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``-``b`` that connect all sets which may be similar.

    ``grams`` are the counted n-grams that several sets have (``node``, ``gram``, ``n``), ``nodes`` the sets (``node``,
    ``size``). Of a set's counted n-grams, a similar set lacks at most 100 - ``similarity`` percent of its size, or has
    not counted them, and one more by rounding. So if both order theirs in the same way, one of the first few is common.
    Rare ones come first, because sets that are not similar hardly share these; first of all those that no other set has.
    """
    size = F.col("size").cast("long")
    counted = F.least(size, F.floor(size * counted_percent(similarity) / 100) + 1)
    few = F.floor(size * (100 - similarity) / 100) + 2
    alone = counted - F.count("*").over(Window.partitionBy("node"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("n", "gram"))
    first = grams.join(nodes.select("node", "size"), "node").withColumns({"rank": alone + rank, "few": few})
    first = written(first.where("rank <= few").select("node", "gram"), "rare-ngrams")
    # Least sets are aggregated before they are joined, so a frequent n-gram is no large window.
    least = first.groupBy("gram").agg(F.min("node").alias("b"))
    return first.join(least, "gram").select(F.col("node").alias("a"), "b").where("a != b").distinct()


def _block_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The n-gram set of each document, once for each block that it belongs to."""
    names = ["block", "side", "node", "copies", "grams"]
    for piece in slices(batches, 0, PARSED_BYTES):
        texts = piece.column(0).to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        doc, grams = ngram_sets(np.frombuffer(b"".join(texts), np.uint8), ends, words)
        cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
        for i, (node, copies, blocks) in enumerate(zip(*(piece.column(c).to_pylist() for c in (1, 2, 3)), strict=True)):
            found = np.sort(grams[cuts[i] : cuts[i + 1]]).tobytes()
            n = len(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["block"] for b in blocks]), pa.array([b["side"] for b in blocks], pa.int32()),
                 pa.array([node] * n), pa.array([copies] * n), pa.array([found] * n, pa.binary())], names,
            )


def similar_pairs(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a symmetric matrix with a false diagonal."""
    sizes = np.array([len(s) for s in sets])
    rows, grams = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    # overlap / (a + b - overlap) >= t, in whole numbers
    needed = -(-similarity * (sizes[:, None] + sizes[None, :]) // (100 + similarity))
    folds = 1 << int(4 * sizes.max()).bit_length()

    def product(row: np.ndarray, column: np.ndarray, n: int, columns: int) -> np.ndarray:
        overlap = np.zeros((n, n), np.float32)
        width = min(columns, max(64, (8 << 20) // n))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, columns, width):
            a, b = np.searchsorted(column, (low, low + width))
            block = np.bincount(row[a:b] * width + column[a:b] - low, minlength=n * width).astype(np.float32).reshape(n, width)
            overlap += block @ block.T
        return overlap

    bound = product(rows, (grams & np.uint64(folds - 1)).astype(np.int64), len(sets), folds) >= needed
    np.fill_diagonal(bound, False)
    left = np.flatnonzero(bound.any(axis=1))
    links = np.zeros_like(bound)
    if len(left):
        number = np.full(len(sets), -1)
        number[left] = np.arange(len(left))
        kept = number[rows] >= 0
        _, column, times = np.unique(grams[kept], return_inverse=True, return_counts=True)
        shared = times[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        overlap = product(number[rows[kept]][shared], column, len(left), int(column.max(initial=0)) + 1)
        links[np.ix_(left, left)] = overlap >= needed[np.ix_(left, left)]
        np.fill_diagonal(links, False)
    return links


def _links(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Multiply each block; for each row its number of links and the least row that it is connected to."""

    def finish(held: list[tuple]) -> pa.RecordBatch:
        _, sides, nodes, copies, grams = zip(*held, strict=True)
        links = similar_pairs([np.frombuffer(g, np.uint64) for g in grams], similarity)
        side = np.array(sides)
        if side.any():  # two blocks meet: links within each are counted elsewhere
            links &= side[:, None] != side[None, :]
        nodes, weights = np.array(nodes), np.array(copies, np.float64)
        root, lower = None, nodes.copy()
        while root is None or (root != lower).any():
            root = lower
            lower = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        n_links = (links @ weights).astype(np.int64)
        linked = n_links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked]), pa.array(root[linked]), pa.array(n_links[linked])], ["a", "b", "n_links"]
        )

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[-1][0] != row[0]:
                yield finish(held)
                held = []
            held.append(row)
    if held:
        yield finish(held)


def block_plan(nodes: DataFrame, similarity: int) -> DataFrame:
    """``node`` and its ``blocks``: names of the products it takes part in, and on which side.

    ``nodes`` has ``node``, ``root`` (of its group) and ``size``. A group that fits in one block is one product. A
    larger one is dealt by size class and hash, and every two blocks of near sizes are one product.
    """
    lows = size_classes(similarity, 1 << 40).tolist()
    kind = F.array_position(F.transform(F.array(*map(F.lit, lows)), lambda low: low > F.col("size")), True)
    group = nodes.groupBy("root").agg(F.sum("size").alias("all_size"), F.count("*").alias("all_n"))
    fits = (F.col("all_size") <= BLOCK_NGRAMS) & (F.col("all_n") <= BLOCK_DOCUMENTS)
    small = group.where(fits & (F.col("all_n") > 1)).select("root")
    one = F.array(F.struct(F.xxhash64("root").alias("block"), F.lit(0).alias("side")))
    alone = nodes.join(small, "root").select("node", one.alias("blocks"))

    large = written(nodes.join(group.where(~fits).select("root"), "root").withColumn("kind", kind), "large-groups")
    parts = F.greatest(F.ceil(F.sum("size") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    dealt = written(large.groupBy("root", "kind").agg(parts.alias("parts")), "group-parts")
    blocks = dealt.select("root", "kind", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    mine = blocks.select("root", F.col("kind").alias("kind"), F.col("part").alias("part"))
    other = blocks.select("root", F.col("kind").alias("kind2"), F.col("part").alias("part2"))
    near = mine.join(other, "root").where("abs(kind - kind2) <= 1")
    this, that = F.struct("kind", "part"), F.struct(F.col("kind2").alias("kind"), F.col("part2").alias("part"))
    name = F.xxhash64("root", F.least(this, that), F.greatest(this, that))
    side = F.when(this == that, 0).when(this < that, 1).otherwise(2)
    products = near.groupBy("root", "kind", "part").agg(
        F.collect_list(F.struct(name.alias("block"), side.alias("side"))).alias("blocks")
    )
    placed = large.join(dealt, ["root", "kind"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    return alone.unionByName(placed.join(products, ["root", "kind", "part"]).select("node", "blocks"))


def similar_documents(
    df: DataFrame, words: int = WORDS, similarity: int = SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    Rows link when their sets of ``words``-grams have a Jaccard index of at least ``similarity`` percent.
    ``component_id`` is the least ``key`` reachable by links. Words are what white space separates, without the
    case of A to Z. A null text or one without words has no n-grams and no links. Rows with equal texts link, also when
    they share their whole-number key; a null key comes before all others. No rows give no rows.
    """
    if shares_keys(df, key):
        rows = numbered(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "key")
        found = similar_documents(rows, words, similarity, "row")
        first = rows.select(F.col("row").alias("component_id"), F.col("key").alias("first_key"))
        return rows.select("row", "key").join(found, "row").join(first, "component_id").select(
            F.col("key").alias(key), "n_shingles", F.col("first_key").alias("component_id"), "n_links"
        )
    least = -(1 << 63)
    texts = df.select(
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"),
        F.coalesce(F.col(key).cast("long"), F.lit(least)).alias("doc"),
    )
    parse = partial(_parse, words=words, percent=counted_percent(similarity))
    rows = texts.select("doc", "data").mapInArrow(parse, "key long, node long, size int")
    rows = rows.repartition("key").sortWithinPartitions("key", "node")
    rows = written(rows.mapInArrow(_shared, rows.schema), "ngram-sets")
    documents = rows.where("size >= 0").select("node", F.col("key").alias("doc"), "size")
    nodes = documents.where("size > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("size").alias("size")
    )
    nodes = written(nodes, "distinct-sets")
    grams = rows.where("size < 0").select("node", F.col("key").alias("gram"), (-F.col("size")).alias("n"))
    groups = components(candidate_links(grams, nodes, similarity))
    plan = block_plan(written(nodes.join(groups, "node"), "grouped-sets"), similarity)
    wanted = nodes.join(plan, "node").select("doc", "node", "copies", "blocks")
    links = (
        texts.join(wanted, "doc")
        .select("data", "node", "copies", "blocks")
        .mapInArrow(
            partial(_block_rows, words=words), "block long, side int, node long, copies long, grams binary"
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(partial(_links, similarity=similarity), "a long, b long, n_links long")
    )
    links = written(links, "links")
    roots = components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    sets = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    leaders = written(sets.groupBy("root").agg(F.min("doc").alias("component_id")), "leaders")
    sets = sets.join(leaders, "root").join(counted, "node", "left")
    sets = written(
        sets.select("node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "sets"
    )
    kind = df.schema[key].dataType
    return (
        documents.where("size > 0").join(sets, "node")
        .unionByName(documents.where("size = 0").select("*", F.col("doc").alias("component_id"), F.lit(0).cast("long").alias("n_links")))
        .select(
            F.nullif("doc", F.lit(least)).cast(kind).alias(key),
            F.col("size").cast("long").alias("n_shingles"),
            F.nullif("component_id", F.lit(least)).cast(kind).alias("component_id"),
            "n_links",
        )
    )


def run_join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent alike."""
    return similar_documents(read_table(spark, root, "documents"), words=3, similarity=90)
