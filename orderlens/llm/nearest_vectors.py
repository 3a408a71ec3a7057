"""Approximate nearest neighbours by a forest of hash prefixes.

In each tree every vector has a long string of hash bits, the signs of its products with random
directions, and the strings are kept sorted. A query descends to the longest prefix that it
shares with any vector of the tree. Then all trees are ascended together, one bit at a time, until
the vectors below the prefixes are enough, and these are compared with the query exactly. Prefixes
thus adapt: they are long where vectors are dense and short where they are rare.

Vectors and queries are dealt into blocks, and each task searches one block of vectors for one of
queries, so nothing has to hold all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import read_table

TREES = 64
BITS = 24
NEIGHBOURS = 20

#: Vectors that the ascent gathers, as a share of the block and at least; a vector counts once for each tree.
#: Directions in space are hardly denser than others here, and the share gives a recall over 0.9 then.
SHARE = 0.45
LEAST = 4000

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1024


class PrefixForest:
    """Sorted hash strings of some vectors of at most length one."""

    def __init__(self, vectors: np.ndarray, seed: int = 20) -> None:
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS), np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One column of ``BITS``-bit numbers per tree."""
        found = np.zeros((len(vectors), TREES), np.int64)
        for start in range(0, len(vectors), 2048):
            signs = vectors[start : start + 2048].astype(np.float32) @ self.directions > 0
            found[start : start + 2048] = signs.reshape(-1, TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
        return found

    def candidates(self, queries: np.ndarray) -> list[np.ndarray]:
        """Row numbers found for each query by the ascent of all trees."""
        strings = self.strings(queries)
        wanted = max(LEAST, SHARE * len(self.order))
        low = np.zeros((TREES, len(queries)), np.int32)
        high = np.zeros_like(low)
        ascending = np.ones(len(queries), bool)
        for free in range(BITS + 1):  # trailing bits that may differ
            at = np.flatnonzero(ascending)
            for tree in range(TREES):
                prefix = strings[at, tree] >> free << free
                low[tree, at] = np.searchsorted(self.sorted[:, tree], prefix)
                high[tree, at] = np.searchsorted(self.sorted[:, tree], prefix + (1 << free))
            ascending[at] = (high[:, at] - low[:, at]).sum(axis=0) < wanted
            if not ascending.any():
                break
        found = []
        for query in range(len(queries)):
            mask = np.zeros(len(self.order), bool)
            for tree in range(TREES):
                mask[self.order[low[tree, query] : high[tree, query], tree]] = True
            found.append(np.flatnonzero(mask))
        return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, neighbours: int, longest: float, width: int) -> pd.DataFrame:
    """The nearest rows of a block (``id``, ``vector``) for each query, by inner product."""
    ids = vectors["id"].to_numpy()
    x, q = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
    # One more component makes all vectors equally long, so that the largest product has the smallest angle.
    filled = np.sqrt(np.maximum(0, 1 - np.square(x / longest).sum(axis=1)))
    forest = PrefixForest(np.column_stack((x / longest, filled)))
    rough = x.astype(np.float32)
    error = 1e-5 * longest * np.sqrt(np.square(q).sum(axis=1))
    found = []
    asked = np.column_stack((q, np.zeros(len(q))))
    for query, vector, unsure, rows in zip(queries["id"], q, error, forest.candidates(asked), strict=True):
        rows = rows[ids[rows] != query]
        if len(rows) > neighbours:  # leave out what single precision already shows to be too far
            scores = rough[rows] @ vector.astype(np.float32)
            rows = rows[scores >= np.partition(scores, -neighbours)[-neighbours] - unsure]
        # Summed row by row, so that equal vectors have equal scores.
        scores = (x[rows] * vector).sum(axis=1)
        best = np.lexsort((ids[rows], -scores))[:neighbours]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(
    df: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``neighbours`` rows of ``df`` with the largest inner product found for each row of ``queries``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores go by ``key``, and a row is never its own
    neighbour. Rows with a null key take no part, nor do vectors that are null, zero or hold a null, infinite or
    undefined component. Shorter vectors count as filled up with zeros. Repeated rows of one key are one.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))

    vectors, queries = usable(df), usable(queries)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    n, longest, width = vectors.agg(F.count("*"), F.sqrt(F.max(squares)), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    row_blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    width = max(width or 0, query_width or 0)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(rows, asked, neighbours, longest, width)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("row_block", "query_block")

    found = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).cogroup(
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    )
    found = found.applyInPandas(search, "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = read_table(spark, root, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 20 = 0"))
