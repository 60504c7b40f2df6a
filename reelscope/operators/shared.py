"""Vectors that several panels share: each kind is computed in one pass, for all metrics together.

A panel takes samples and a grid, picks series by metric and labels, and asks the grid
for a vector.  Given a table of stored vectors as its samples and :class:`StoredVectors`
as its grid, it picks among finished vectors instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators import series as T


def instants(samples: DataFrame, keys: list[str], grid: T.Grid, lookback_s: int = 300) -> DataFrame:
    """Instant vectors in the form that :class:`StoredVectors` reads; ``keys`` include ``metric``."""
    return _tagged(T.instant(samples, keys, grid, lookback_s), keys, F.lit("instant"), F.lit(lookback_s))


def rates(samples: DataFrame, keys: list[str], grid: T.Grid, range_s: int) -> DataFrame:
    """Rate vectors in the form that :class:`StoredVectors` reads."""
    return _tagged(T.rate(samples, keys, grid, range_s), keys, F.lit("rate"), F.lit(range_s))


def windows(samples: DataFrame, keys: list[str], grid: T.Grid, ranges: dict[str, list[int]]) -> DataFrame:
    """Means, minima and maxima over each metric's trailing windows, in the form that :class:`StoredVectors` reads."""
    kinds = F.create_map(*[x for kind in ("mean", "min", "max") for x in (F.lit(kind), F.col(kind))])
    found = T.over_windows(samples, keys, grid, ranges)
    return _tagged(found.select(*keys, "range_s", "t", F.explode(kinds).alias("kind", "value")), keys, F.col("kind"), F.col("range_s"))


def _tagged(vector: DataFrame, keys: list[str], kind: Column, range_s: Column) -> DataFrame:
    return vector.select(*keys, kind.alias("kind"), range_s.alias("range_s"), "t", "value")


class StoredVectors:
    """Answers like a grid, from a table of vectors computed beforehand.

    A vector that no pass has computed is empty.
    """

    def instant(self, vectors: DataFrame, keys: list[str], lookback_s: int = 300) -> DataFrame:
        return self._read(vectors, keys, "instant", lookback_s)

    def over_time(self, vectors: DataFrame, keys: list[str], range_s: int, agg: str = "mean") -> DataFrame:
        return self._read(vectors, keys, agg, range_s)

    def rate(self, vectors: DataFrame, keys: list[str], range_s: int) -> DataFrame:
        return self._read(vectors, keys, "rate", range_s)

    @staticmethod
    def _read(vectors: DataFrame, keys: list[str], kind: str, range_s: int) -> DataFrame:
        return vectors.filter((F.col("kind") == kind) & (F.col("range_s") == range_s)).select(*keys, "t", "value")
