"""Clustering vectors around centroids, with exact whole-number arithmetic.

Each vector is assigned to its nearest centroid by the threshold algorithm: every dimension has the centroids
sorted by their value there, and each list is walked outward from the vector's own value. A centroid met in any
list is compared exactly. The squared distances of the lists' frontiers add up to a bound that no centroid not yet
met can beat, so the walk ends once that sum exceeds the best distance found.

Components are scaled and rounded down first, so that sums are the same in any order, on any number of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import read_table, written

CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
SCALE = 1024

#: Larger components could make squared distances pass 64 bits.
LARGEST = 100_000

#: Vectors walked together in a task.
WALKED = 4096


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number wins ties."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(centroids.shape[1])
    above = np.column_stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dims])
    below = above - 1
    best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    met = np.zeros((n, k), bool)
    walking = np.arange(n)
    for _ in range(k):
        x, low, high = vectors[walking], below[walking], above[walking]
        to_low = x - values[np.maximum(low, 0), dims]
        to_high = values[np.minimum(high, k - 1), dims] - x
        down = (high == k) | ((low >= 0) & (to_low <= to_high))
        found = order[np.where(down, low, high), dims]
        below[walking] -= down
        above[walking] += ~down
        new = np.zeros((len(walking), k), bool)
        new[np.arange(len(walking))[:, None], found] = True
        new &= ~met[walking]
        met[walking] |= new
        for c in range(k):
            rows = walking[new[:, c]]
            distance = np.square(vectors[rows] - centroids[c]).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
            best[rows[closer]], number[rows[closer]] = distance[closer], c
        frontier = np.square(np.where(down, to_low, to_high)).sum(axis=1)
        walking = walking[frontier <= best[walking]]
        if not len(walking):
            break
    return number, best


def _map_vectors(df: DataFrame, schema: str, rows: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Apply ``rows`` to each batch and the matrix of its last column, ``vector``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), WALKED):
                part = batch.slice(start, WALKED)
                yield rows(part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(len(part), -1))

    return df.mapInArrow(run, schema)


def refined(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""

    def totals(_: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        number, _ = nearest(matrix, centroids)
        used, sizes = np.unique(number, return_counts=True)
        sums = np.concatenate([matrix[number == c].sum(axis=0) for c in used])
        width = matrix.shape[1]
        columns = np.repeat(used, width), np.tile(np.arange(width), len(used)), np.repeat(sizes, width), sums
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cluster", "dimension", "n", "total"])

    found = _map_vectors(vectors, "cluster long, dimension long, n long, total long", totals)
    moved = centroids.copy()
    # One row for each component of each centroid.
    for row in found.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[row.cluster, row.dimension] = row.total // row.n
    return moved


def cluster_vectors(
    df: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    seed: int = SEED,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    Components count as ``floor(1024 * x)``. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:key``. Vectors take no part if they are null, have another number of components than ``dimensions``, or hold a
    component that is null, infinite, undefined or at least 100,000 in size. Fewer vectors than ``clusters`` make fewer
    clusters. Equal vectors may start several; the first then takes all. Rows that share a key are clustered each; rows
    without a key start a cluster only when keys run out. An empty table gives no rows; other columns are ignored.
    """
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST)) & (F.size(vector) == dimensions)
    scaled = F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    vectors = written(df.where(usable).select(F.col(key), scaled.alias("vector")), "scaled-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if first else 0):
        moved = refined(vectors, centroids)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    kind = df.schema[key].dataType.simpleString()
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        number, distance = nearest(matrix, centroids)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance), pa.array(names[number])],
            [key, "cluster", "distance", "centroid_sha256"],
        )

    found = _map_vectors(vectors, f"`{key}` {kind}, cluster int, distance long, centroid_sha256 string", assign)
    found = written(found, "clustered-vectors")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertias = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(first))]).cast("array<long>")
    return found.select(
        key,
        "cluster",
        "distance",
        F.get(inertias, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def run_cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in eight clusters."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
