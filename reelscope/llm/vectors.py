"""Embeddings as whole numbers, and sums over many of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    good = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce(good, F.lit(False))


def scaled(vector: Column, factor: int = 64, offset: int = 0) -> Column:
    """Each component times ``factor``, rounded down, plus ``offset``, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * factor) + offset)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(vectors: DataFrame, vector_col: str) -> list[int]:
    """The exact sum of each component of whole-number vectors; each task adds up its own rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix(b.column(0)).sum(axis=0) for b in filter(len, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["dimension", "part"])

    parts = vectors.select(vector_col).mapInArrow(sums, "dimension long, part long")
    return [r["total"] for r in parts.groupBy("dimension").agg(F.sum("part").alias("total")).orderBy("dimension").collect()]
