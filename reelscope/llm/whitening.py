"""Whiten embeddings: uncorrelated components of unit variance, by distributed matrices."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table
from reelscope.llm.vectors import column_sums, finite, matrix, scaled

#: Rows of a matrix block.
BLOCK_ROWS = 1024
#: Row blocks that one task multiplies for the scatter matrix.
BLOCKS_A_TASK = 16
#: Directions with less than this share of the largest variance count as having none.
FLAT = 1e-12


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``row``, a number from 0 without gaps, which a block matrix needs; stored."""
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "vectors").withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = rows.join(F.broadcast(parts), "part").withColumn("row", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1))
    return stored(numbered.drop("at", "part", "before"), "numbered-vectors")


def _blocks(rows: DataFrame, values: Column, count: int, width: int) -> BlockMatrix:
    """A block matrix of ``values``, at the places that ``row`` names; rows that are missing are zero."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("values")), "values")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(centred: BlockMatrix, count: int) -> np.ndarray:
    """The transposed matrix times itself.

    The product is a single block.  The splits of the inner dimension, which only the JVM's
    ``multiply`` takes, spread its sum over tasks of a few blocks each.
    """
    splits = math.ceil(count / BLOCK_ROWS / BLOCKS_A_TASK)
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _covariance(values: DataFrame, n: int) -> np.ndarray:
    """Covariance, with divisor ``n``, of an array column; each task adds up its own rows."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            y = np.column_stack([np.ones(len(batch)), matrix(batch.column(0))])
            yield pa.record_batch([pa.array(np.arange(y.shape[1] ** 2)), pa.array((y.T @ y).ravel())], ["place", "part"])

    sums = values.mapInArrow(moments, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")).orderBy("place")
    found = np.array([r["total"] for r in sums.collect()]) / n
    found = found.reshape(math.isqrt(len(found)), -1)
    return found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector: ``id_col``, ``x``, ``whitened``, ``explained``, ``n``, ``sums``, ``identity_error``.

    ``vector_col`` holds vectors of one length of whole numbers.  The model is fitted on
    each distinct vector once: ``n`` of them, with the exact ``sums`` by dimension.
    Rows are centred before anything is multiplied.  The scatter matrix is the product of
    the transposed block matrix and itself; its eigenvectors, found on the driver, are
    scaled to unit variance, and one more product projects all rows on them.

    ``whitened`` has an entry for each of the first ``components`` directions, largest variance
    first, ``explained`` their shares of all variance.  Directions without variance are left out, so both can be
    shorter, or empty if all vectors are equal.  ``identity_error`` is the largest difference between the
    covariance of the whitened distinct vectors and the identity.

    Repeated rows are projected like any other, further columns are ignored, and an
    empty table gives an empty result.
    """
    rows = _numbered(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")))
    fit = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    n, count = fit.count(), rows.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), "x", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("whitened", "array<double>"), ("explained", "array<double>"), ("n", "long"), ("sums", "array<long>"), ("identity_error", "double"))))
    sums = column_sums(fit, "x")
    centred = F.transform(F.arrays_zip("x", F.lit(sums).alias("s")), lambda c: (c["x"] * n - c["s"]) / F.lit(float(n)))
    matrix_of_fit = _blocks(fit, centred, count, len(sums)).persist(StorageLevel.MEMORY_AND_DISK)
    scatter = _scatter(matrix_of_fit, count) / n
    matrix_of_fit.blocks.unpersist()
    variances, directions = np.linalg.eigh((scatter + scatter.T) / 2)
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > FLAT * max(variances[-1], 0)]
    explained = (variances[order] / np.trace(scatter)).tolist()
    whitened = rows.select("row", F.array().cast("array<double>").alias("whitened"))
    error = 0.0
    if order:
        scaling = directions[:, order] / np.sqrt(variances[order])
        spark = vectors.sparkSession
        local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(len(sums), len(order), scaling.ravel(order="F")))], 1)
        product = _blocks(rows, centred, count, len(sums)).multiply(BlockMatrix(local, len(sums), len(order)))
        projected = product.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
        whitened = stored(spark.createDataFrame(projected, "row long, whitened array<double>"), "projected-vectors")
        covariance = _covariance(whitened.join(fit.select("row"), "row").select("whitened"), n)
        error = float(np.abs(covariance - np.eye(len(order))).max())
    return rows.join(whitened, "row").select(
        F.col("id").alias(id_col), "x", "whitened", F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"), F.lit(sums).cast("array<long>").alias("sums"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all finite ``embeddings``, one row per vector and component.

    Components are taken as whole 64ths, shifted by a million.  ``deviation`` is the squared
    distance of ``n`` times the vector from the sum of all ``n`` distinct ones: exact, but it
    outgrows a long, and the job fails, at some hundred million distinct vectors.
    """
    embeddings = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    found = whiten(embeddings.select("vec_id", scaled(F.col("embedding"), offset=1_000_000).alias("vector")), 16)
    off = F.zip_with("x", "sums", lambda x, s: x * F.col("n") - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    return found.select("vec_id", "n", deviation.alias("deviation"), "identity_error", "explained", F.posexplode("whitened").alias("component", "value")).select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("component")).alias("explained"), "identity_error")
