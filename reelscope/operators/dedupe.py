"""Keep the first row per key, in file order, without sorting or moving whole rows.

Few keys occur twice.  A scan of the keys and file positions alone finds those
that do, with the place of their first row; every row is then joined with that
short list and stays unless an earlier one has its key.  Spark sends the list
to all tasks while it is small, so texts are neither sorted nor shuffled.  The
key scan keeps one position per key and task before its shuffle, so a key
holding a third of the input still costs one short row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """``(_repeated, _first)``: the keys of two or more rows, with the smallest ``order_by`` tuple of each."""
    counted = df.groupBy(F.col(key).alias("_repeated")).agg(
        F.min(F.struct(*order_by)).alias("_first"), F.count(F.lit(1)).alias("_n"))
    return counted.filter("_n > 1").drop("_n")


def dedupe_first(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_by`` tuple (which must be unique).

    Columns keep their order; ``order_by`` columns are kept too.
    """
    joined = df.join(repeated_keys(df, key, order_by), F.col(key).eqNullSafe(F.col("_repeated")), "left")
    return joined.filter(F.col("_first").isNull() | (F.col("_first") == F.struct(*order_by))).select(*df.columns)
