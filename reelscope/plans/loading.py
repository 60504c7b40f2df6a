"""Catalog loads: raw inputs -> stored typed tables, quarantine and status.

``load_table`` is the unit of work a data team schedules: one raw input in,
one typed table (replaced) and one quarantine table out.  ``load_directory``
runs all five inputs, keeps going past a missing or failing one, and reports
a status row per table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelscope import schemas as S
from reelscope.operators import ingest as I
from reelscope.sources.raw import read_raw, table_path
from reelscope.sources.tables import append_new_keys, append_rows, ensure_table, path_exists, replace_table

log = logging.getLogger(__name__)
CATALOG_TABLES = ["movies_metadata", "credits", "keywords", "links", "ratings"]


@dataclass
class LoadResult:
    table: str
    status: str
    rows: int
    rejected: int


def typed_from_raw(spark: SparkSession, raw_path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The typed table of one raw input, as a lazy plan (nothing written)."""
    if table == "ratings":
        reader = spark.read.parquet if fmt == "parquet" else (
            lambda p: spark.read.option("header", True).schema(S.all_strings(S.RATINGS.fieldNames())).csv(p))
        return I.typed_ratings(reader(raw_path))
    spec = I.SPECS[table]
    return I.typed_table(read_raw(spark, raw_path, spec.raw_columns, fmt), spec)


def rejects_from_raw(spark: SparkSession, raw_path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows of one input that its typed table refuses, with the reason."""
    spec = I.SPECS[table]
    return I.rejected_rows(read_raw(spark, raw_path, spec.raw_columns, fmt), spec)


def load_table(spark: SparkSession, raw_path: str, table: str, out_dir: str, fmt: str = "parquet") -> LoadResult:
    """Load one raw input into the table ``out_dir/<table>`` and quarantine its rejects.

    A reload replaces what readers see (``sources.tables.read_table``) once it
    has succeeded.  Ratings have no key: the table is created if absent and
    every row is appended, repeats included.
    """
    target = f"{out_dir}/{table}"
    if table == "ratings":
        ensure_table(spark, target, S.RATINGS)
        return LoadResult(table, "loaded", append_rows(typed_from_raw(spark, raw_path, table, fmt), target), 0)
    spec = I.SPECS[table]
    return load_rows(read_raw(spark, raw_path, spec.raw_columns, fmt), table, out_dir)


def load_rows(raw: DataFrame, table: str, out_dir: str) -> LoadResult:
    """Replace the keyed table ``out_dir/<table>`` by raw rows (see ``sources.raw``), rejects quarantined first."""
    spec = I.SPECS[table]
    rejected = replace_table(I.rejected_rows(raw, spec), f"{out_dir}/_quarantine/{table}")
    return LoadResult(table, "loaded", replace_table(I.typed_table(raw, spec), f"{out_dir}/{table}"), rejected)


def load_directory(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load all catalog inputs of ``data_dir``; one ``(table, status, rows, rejected)`` row each."""
    results = []
    for table in CATALOG_TABLES:
        raw_path = table_path(data_dir, table) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{table}.csv"
        if not path_exists(spark, raw_path):
            results.append(LoadResult(table, "missing", 0, 0))
            continue
        try:
            results.append(load_table(spark, raw_path, table, out_dir, fmt))
        except Exception:  # one failing input must not stop the others
            log.exception("load of %s failed", table)
            results.append(LoadResult(table, "failed", 0, 0))
    schema = StructType([StructField("table", StringType()), StructField("status", StringType()),
                         StructField("rows", LongType()), StructField("rejected", LongType())])
    return spark.createDataFrame([(r.table, r.status, r.rows, r.rejected) for r in results], schema)


def append_load(spark: SparkSession, raw_path: str, table: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load a raw input onto an existing typed table, inserting only keys not stored yet."""
    spec = I.SPECS[table]
    ensure_table(spark, target, _TYPED_SCHEMAS[table])
    return append_new_keys(typed_from_raw(spark, raw_path, table, fmt), target, spec.key)


_TYPED_SCHEMAS = {"movies_metadata": S.MOVIES, "credits": S.CREDITS, "keywords": S.KEYWORDS, "links": S.LINKS,
                  "ratings": S.RATINGS}


def raw_position(raw: DataFrame) -> DataFrame:
    """Add ``_pos``, the row's 0-based place in file order across all Parquet files.

    Per-file row counts (one row per file) are turned into file offsets, then
    added to the in-file row index; no global sort or single-task window.
    """
    counts = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return raw.join(offsets, "_file").withColumn("_pos", F.col("_offset") + F.col("_row")).drop("_offset")
