"""Group embeddings around centroids, with distances ruled out by Ptolemy's inequality."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table
from reelscope.llm.vectors import finite, matrix, scaled

#: Fixed points whose distances to every vector are computed once.
PIVOTS = 5
#: Relative error allowed for in bounds, far above that of their few floating-point steps.
ROUNDING = 1e-12
#: Components must stay below this for squared distances to fit a long.
LARGEST = 1 << 24


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    return ((a - b) ** 2).sum(axis=-1)


def lower_bounds(near: np.ndarray, centre_near: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Bounds below the distances of all vectors (rows) to all centroids (columns).

    By Ptolemy's inequality the distance of x and c is at least
    ``|xp * cs - xs * cp| / ps`` for pivots p and s.  ``near`` and ``centre_near`` hold
    distances to the pivots, ``between`` those of pivots to each other.
    """
    bounds = np.zeros((len(near), len(centre_near)))
    for p, s in combinations(range(len(between)), 2):
        if between[p, s] > 0:
            one, two = np.outer(near[:, p], centre_near[:, s]), np.outer(near[:, s], centre_near[:, p])
            np.maximum(bounds, (np.abs(one - two) - ROUNDING * (one + two)) / between[p, s], out=bounds)
    return bounds


def nearest(x: np.ndarray, near: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance.

    Only centroids whose bound does not exceed the best distance found are measured.
    """
    centre_near = np.sqrt(squared(centres[:, None], pivots))
    bounds = lower_bounds(near, centre_near, np.sqrt(squared(pivots[:, None], pivots)))
    cluster = bounds.argmin(axis=1)
    best = squared(x, centres[cluster])
    guess = cluster.copy()
    for c, centre in enumerate(centres):
        rows = np.flatnonzero((bounds[:, c] ** 2 * (1 - ROUNDING) <= best) & (guess != c))
        distance = squared(x[rows], centre)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], c
    return cluster, best


def _sums(centres: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
        for batch in filter(len, batches):
            x = matrix(batch.column("x"))
            cluster, _ = nearest(x, matrix(batch.column("near")), centres, pivots)
            counts += np.bincount(cluster, minlength=len(centres))
            for c in np.unique(cluster):
                totals[c] += x[cluster == c].sum(axis=0)
        clusters, dimensions = np.indices(centres.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(clusters), pa.array(dimensions), pa.array(np.repeat(counts, centres.shape[1])),
                               pa.array(totals.ravel())], ["cluster", "dimension", "n", "total"])

    return sums


def _assigned(centres: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, best = nearest(matrix(batch.column("x")), matrix(batch.column("near")), centres, pivots)
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(best)], ["id", "cluster", "distance"])

    return assigned


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, order: Column, id_col: str = "vec_id",
                    vector_col: str = "vector") -> DataFrame:
    """One row per vector: ``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``.

    ``vector_col`` holds whole numbers below 2 ** 24, all vectors of one length; the job
    fails on larger ones.  The first ``clusters`` vectors by ``order`` are the first
    centroids.  Each round assigns every vector to its nearest centroid and moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays.  Distances
    are squared and exact.  ``centroid`` is the final one of the vector's cluster.

    The distances of all vectors to a few pivots are stored once.  In every round they
    rule out most centroids.  Repeated rows are vectors like any other, fewer vectors
    than ``clusters`` make fewer clusters, other columns are ignored, and an empty table
    gives an empty result.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"id {kind}, cluster int, distance long"
    x = F.col(vector_col)
    checked = F.when(F.forall(x, lambda c: F.abs(c) < LARGEST), x).otherwise(F.raise_error(F.lit("a component is 2 ** 24 or more")))
    rows = vectors.select(F.col(id_col).alias("id"), checked.alias("x"), order.alias("order"))
    centres = np.array([r["x"] for r in rows.orderBy("order", "x").limit(clusters).collect()], np.int64)
    if not len(centres):
        assigned = vectors.sparkSession.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid array<long>")
        return assigned.withColumnRenamed("id", id_col)
    pivots = np.unique(centres, axis=0)[:PIVOTS]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            near = np.sqrt(squared(matrix(batch.column("x"))[:, None], pivots))
            lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * len(pivots), near.ravel())
            yield pa.record_batch([batch.column("id"), batch.column("x"), lists], ["id", "x", "near"])

    near = stored(rows.select("id", "x").mapInArrow(measured, f"id {kind}, x array<long>, near array<double>"), "pivot-distances")
    for _ in range(rounds):
        sums = near.select("x", "near").mapInArrow(_sums(centres, pivots), "cluster long, dimension long, n long, total long")
        centres = centres.copy()
        for r in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
            centres[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    assigned = stored(near.mapInArrow(_assigned(centres, pivots), result), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), centres[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the ``embeddings`` with 64 finite components, after three rounds.

    Components are taken as whole 64ths.  The first centroids are the vectors whose
    hashed ids come first, which is a fair and repeatable draw.
    """
    embeddings = table(spark, data_dir, "embeddings")
    kept = embeddings.where((F.size("embedding") == 64) & finite(F.col("embedding"))).select("vec_id", scaled(F.col("embedding")).alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(kept, clusters=16, rounds=3, order=order).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
