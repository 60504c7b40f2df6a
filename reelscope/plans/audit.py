"""Audit of the raw catalog: what its tables would lose, and rows without a partner in another table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from reelscope.functions.literals import with_parsed_literals
from reelscope.operators.ingest import SPECS, TableSpec, typed_ratings, with_reason
from reelscope.plans.loading import typed_from_raw
from reelscope.session import fresh_dir
from reelscope.sources.raw import ORDINAL, read_raw, table_path
from reelscope.sources.tables import write_table

log = logging.getLogger(__name__)

# The column of each table that names a movie of the catalog.
MOVIE_COLUMNS = {"credits": "id", "keywords": "id", "links": "tmdbid", "ratings": "movieid"}


def _finding(df: DataFrame, table: str, column: str | Column, problem: str, row: Column,
             times: Column | None = None) -> DataFrame:
    """Affected rows as ``(table, column, problem, times, row)``; ``row`` is JSON, ``times`` how often it occurs."""
    column = F.lit(column) if isinstance(column, str) else column
    times = F.lit(1) if times is None else times
    return df.select(F.lit(table).alias("table"), column.alias("column"), F.lit(problem).alias("problem"),
                     times.cast("bigint").alias("times"), row.alias("row"))


def _converted_columns(typed: DataFrame, spec: TableSpec) -> list[str]:
    return [f.name for f in typed.schema if f.name != spec.key and not isinstance(f.dataType, (StringType, BooleanType))]


def load_findings(raw: DataFrame, spec: TableSpec) -> tuple[list[DataFrame], list[str]]:
    """Rejected, repeated and unreadable rows of one keyed table, and the columns that can be unreadable.

    ``raw`` has the file-order columns.  Accepted rows with an earlier one of their key are repeats.
    """
    record = F.to_json(F.struct(*spec.raw_columns))
    judged = with_reason(raw, spec)
    rejected = _finding(judged.filter("_reason IS NOT NULL"), spec.name, "", "rejected", record)

    accepted = judged.filter("_reason IS NULL")
    key = F.col(spec.key).cast("bigint")
    keys = accepted.groupBy(key.alias("_key")).agg(F.min(F.struct(*ORDINAL)).alias("_first"), F.count(F.lit(1)).alias("_n"))
    later = accepted.join(keys.filter("_n > 1"), key == F.col("_key")).filter(F.struct(*ORDINAL) != F.col("_first"))
    repeated = _finding(later, spec.name, spec.key, "repeated", record)

    parsed = with_parsed_literals(accepted.select(*spec.raw_columns, F.struct(*spec.raw_columns).alias("_raw")), spec.nested)
    typed = parsed.select(*spec.typed(F.col), "_raw")
    columns = _converted_columns(typed.drop("_raw"), spec)
    lost = F.array(*[F.when(F.col(c).isNull() & (F.col("_raw")[c] != ""), F.lit(c)) for c in columns])
    unread = typed.select(F.explode_outer(lost).alias("_column"), "_raw").filter("_column IS NOT NULL")
    return [rejected, repeated, _finding(unread, spec.name, F.col("_column"), "unreadable", F.to_json("_raw"))], columns


def partner_findings(movies: DataFrame, rows: DataFrame, table: str) -> list[DataFrame]:
    """Rows whose movie is not in the catalog, and movies without such a row.

    ``movies`` holds distinct ids; ``rows`` the table's movie column and ``times``.
    """
    column = MOVIE_COLUMNS[table]
    per_movie = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(F.sum("times").alias("times"))
    ids = movies.select(F.col("id").alias("_id"))
    orphans = per_movie.join(ids, F.col(column) == F.col("_id"), "left_anti")
    uncovered = ids.join(per_movie, F.col(column) == F.col("_id"), "left_anti")
    return [_finding(orphans, table, column, "orphan", F.to_json(F.struct(column)), F.col("times")),
            _finding(uncovered, table, column, "uncovered", F.to_json(F.struct(F.col("_id").alias("id"))))]


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table, column and problem, 0 included; the affected rows are written to a table first.

    Problems are ``rejected`` and ``repeated`` rows, which a load leaves out, ``unreadable`` values,
    which it turns into NULL, ``orphan`` rows of no known movie, and movies ``uncovered`` by a table.
    """
    work = fresh_dir(spark, "catalog_audit")
    findings, checked, keys = [], [], {}
    for table, spec in SPECS.items():
        raw = read_raw(spark, table_path(data_dir, table), spec.raw_columns)
        found, columns = load_findings(raw, spec)
        findings += found
        checked += [(table, "", "rejected"), (table, spec.key, "repeated"), *[(table, c, "unreadable") for c in columns]]
        keys[table] = with_reason(raw, spec).filter("_reason IS NULL").select(F.col(spec.key).cast("bigint").alias(spec.key))
    movies = write_table(keys["movies_metadata"].distinct(), f"{work}/movies")

    every = typed_ratings(spark.read.parquet(table_path(data_dir, "ratings")))
    ratings = write_table(every.groupBy(*every.columns).agg(F.count(F.lit(1)).alias("times")), f"{work}/ratings")
    findings.append(_finding(ratings.filter("times > 1"), "ratings", "", "repeated", F.to_json(F.struct(*every.columns)),
                             F.col("times") - 1))
    checked.append(("ratings", "", "repeated"))

    one = F.lit(1).alias("times")
    partners = {t: keys[t].distinct().select("id", one) for t in ("credits", "keywords")} | {"ratings": ratings}
    partners["links"] = typed_from_raw(spark, table_path(data_dir, "links"), "links").select("tmdbid", one)
    for table, column in MOVIE_COLUMNS.items():
        findings += partner_findings(movies, partners[table], table)
        checked += [(table, column, "orphan"), (table, column, "uncovered")]

    stored = write_table(reduce(DataFrame.union, findings), f"{work}/findings")
    log.info("affected rows are in %s/findings", work)
    names = ["table", "column", "problem"]
    counts = stored.groupBy(*names).agg(F.sum("times").alias("rows"))
    return spark.createDataFrame(checked, "table string, column string, problem string").join(counts, names, "left").select(
        *names, F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
