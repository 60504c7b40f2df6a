"""Report shaping: the numbers charts and workbooks derive from query results.

Whole-column statistics are computed as aggregates, never by collecting the
data: a single total becomes a scalar subquery, and per-group statistics (one
row per column or per group of a report, so tiny by construction) are
broadcast and joined back on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelscope.functions.numeric import rounded_ratio
from reelscope.sources.tables import write_counted


def share_of_total(df: DataFrame, label: str, count: str, places: int = 1) -> DataFrame:
    """Each row's ``count`` as a percent of the column total, rounded like a pie label."""
    total = df.agg(F.sum(count)).scalar()
    return df.select(label, count, rounded_ratio(F.col(count), total, places, factor=100).alias("share"))


def grouped_histogram(df: DataFrame, group: str, value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per group over that group's own range, every bin present.

    Bin k covers ``[lo+(k-1)w, lo+kw)``; the last bin also holds the maximum.
    A group whose values are all equal spans ``[v-0.5, v+0.5]``.
    """
    bounds = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
        .select(
            group,
            F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
            F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        )
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    )
    keyed = bounds.withColumnRenamed(group, "_g")
    binned = (
        df.filter(F.col(value).isNotNull())
        .join(keyed, F.col(group).eqNullSafe(F.col("_g")))
        .select(group, F.least(F.floor((F.col(value) - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1, F.lit(bins))
                .cast("int").alias("bin"))
        .groupBy(group, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    every_bin = bounds.select(group, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    counted = binned.withColumnRenamed(group, "_g").withColumnRenamed("bin", "_bin")
    same = F.col(group).eqNullSafe(F.col("_g")) & (F.col("bin") == F.col("_bin"))
    return (
        every_bin.join(counted, same, "left")
        .select(
            group, "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy(group, "bin")
    )


def _cells(df: DataFrame, row_key: str, columns: list[str]) -> DataFrame:
    """One ``(row_key, column, value)`` row per non-NULL numeric cell."""
    long = df.select(row_key, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        row_key, columns, "column", "value")
    return long.filter(F.col("value").isNotNull())


def column_scale(df: DataFrame, row_key: str, columns: list[str]) -> DataFrame:
    """Each numeric cell's place on its column's min-median-max colour scale (0 to 1)."""
    cells = _cells(df, row_key, columns)
    stats = cells.groupBy("column").agg(
        F.min("value").alias("lo"), F.percentile("value", 0.5).alias("mid"), F.max("value").alias("hi"))
    v, lo, mid, hi = F.col("value"), F.col("lo"), F.col("mid"), F.col("hi")
    lower = F.when(mid - lo == 0, F.lit(0.5)).otherwise(0.5 * (v - lo) / (mid - lo))
    upper = F.when(hi - mid == 0, F.lit(0.5)).otherwise(0.5 + 0.5 * (v - mid) / (hi - mid))
    return (
        cells.join(stats, "column")
        .select(row_key, "column", "value", "lo", "mid", "hi", F.when(v <= mid, lower).otherwise(upper).alias("position"))
    )


def column_extremes(df: DataFrame, row_key: str, columns: list[str]) -> DataFrame:
    """Flag each numeric cell equal to its column's minimum or maximum, ties included."""
    cells = _cells(df, row_key, columns)
    stats = cells.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return cells.join(stats, "column").select(
        row_key, "column", "value", (F.col("value") == F.col("_lo")).alias("is_min"),
        (F.col("value") == F.col("_hi")).alias("is_max"))


def break_even(df: DataFrame) -> DataFrame:
    """The break-even line's extent and the side of it each budget/revenue point lies on."""
    extent = df.agg(F.greatest(F.max("budget"), F.max("revenue"))).scalar()
    return df.select(
        "id", "primary_genre", "budget", "revenue", extent.alias("extent"),
        F.signum(F.col("revenue") - F.col("budget")).cast("int").alias("side"))


def timeline_frames(df: DataFrame) -> DataFrame:
    """One animation frame per (year, genre): its movie count, sorted titles and revenue."""
    return (
        df.groupBy("release_year", "genre_name")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.array_sort(F.collect_list("title")).alias("titles"),
            F.sum(F.col("revenue").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_revenue"),
        )
        .orderBy("release_year", "genre_name")
    )


def export_report(spark: SparkSession, datasets: dict[str, DataFrame], out_dir: str,
                  fmt: str = "parquet") -> DataFrame:
    """Write every named dataset in full under ``out_dir/<name>`` (a new folder) plus a
    ``(name, rows)`` manifest."""
    manifest = [(name, write_counted(df, f"{out_dir}/{name}", fmt=fmt)) for name, df in datasets.items()]
    schema = StructType([StructField("name", StringType()), StructField("rows", LongType())])
    result = spark.createDataFrame(manifest, schema)
    result.write.mode("errorifexists").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")
