"""Owners of sets, such as people and their movies: the smallest owners, and those whose sets are the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def same_sets(members: DataFrame, owner: str, items: list[str]) -> DataFrame:
    """``(owner, size, like)``: how many items each owner has, and the smallest owner with exactly the same ones.

    ``members`` holds distinct rows of an owner and its items.  Sets are compared by their
    size and two 64-bit hashes, so no set is ever gathered in one place.
    """
    hashed = members.groupBy(owner).agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64(*items)).alias("_a"),
        F.bit_xor(F.xxhash64(F.lit("second"), *items)).alias("_b"))
    same = ["size", "_a", "_b"]
    return hashed.join(hashed.groupBy(*same).agg(F.min(owner).alias("like")), same).select(owner, "size", "like")


def two_smallest(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, lowest, second)`` over the distinct values of a key; ``second`` is NULL if there is only one."""
    order = Window.partitionBy(key).orderBy(value)
    lowest = df.select(key, value).withColumn("_n", F.row_number().over(order)).filter("_n <= 2")
    return lowest.groupBy(key).agg(
        F.min(value).alias("lowest"), F.nullif(F.max(value), F.min(value)).alias("second"))
