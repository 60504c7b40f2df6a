"""Helpers shared by the corpus operators: stored intermediates and column checks."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelscope.session import fresh_dir

#: The characters that separate words: space and the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work root, and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and gives the planner the real size of the data when it picks a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have yet."""
    return stem if stem.lower() not in {c.lower() for c in df.columns} else f"{stem}_{uuid.uuid4().hex[:8]}"


def parts_for(rows: int, per_part: int) -> int:
    """How many parts of about ``per_part`` rows hold ``rows`` rows; at least one."""
    return max(1, math.ceil(rows / per_part))
