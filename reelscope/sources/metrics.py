"""Metric samples and market polls: readers, the partitioned sample store, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from reelscope.functions.labels import label_value
from reelscope.schemas import COIN_POLLS, SAMPLES, TARGETS
from reelscope.sources.raw import table_path

DAY_US = 86_400 * 1_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped samples table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "samples")).select(*SAMPLES.fieldNames())


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured scrape targets of a data folder."""
    return spark.read.parquet(table_path(data_dir, "targets")).select(*TARGETS.fieldNames())


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed market polls of a data folder, cast to the fixed poll schema."""
    df = spark.read.parquet(table_path(data_dir, "coin_polls"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COIN_POLLS.fields])


def write_partitioned(df: DataFrame, path: str, ts_col: str = "ts", mode: str = "errorifexists") -> None:
    """Store samples partitioned by UTC day and metric (a new store, or ``mode="append"``).

    Rows are clustered by the partition columns first, so that a day of a metric
    lies in a few large files.  A metric with very many rows is split over tasks.
    Within a file they are sorted by who reported them, and scraped samples get a column with
    their ``instance``, so that the files' statistics tell which parts hold one host.
    """
    out = df.withColumn("day", utc_day(F.col(ts_col)))
    if "labels" in df.columns:
        out = out.withColumn("instance", label_value(F.col("labels"), "instance"))
    reporter = next((c for c in ("instance", "exporter") if c in out.columns), ts_col)
    clustered = out.hint("rebalance", F.col("day"), F.col("metric")).sortWithinPartitions("day", "metric", reporter)
    clustered.write.mode(mode).partitionBy("day", "metric").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, first_day: str | None = None,
                     last_day: str | None = None, instance: str | None = None) -> DataFrame:
    """Read a partitioned sample store: the columns of ``schema`` and ``day``.

    Day bounds prune whole folders before any file is opened.  With ``instance``, only the
    parts of files that can hold scraped samples of that host or server are read.
    """
    full = StructType([*schema.fields, StructField("day", DateType()), StructField("instance", StringType())])
    df = spark.read.schema(full).parquet(path)
    if first_day is not None:
        df = df.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.filter(F.col("day") <= F.lit(last_day).cast("date"))
    if instance is not None:
        df = df.filter(F.col("instance") == instance)
    return df.select(*schema.fieldNames(), "day")


def retain(samples: DataFrame, now: Column, days: int = 15) -> DataFrame:
    """Samples within the retention window ``(now - days, now]``."""
    start = now - F.expr(f"INTERVAL {days} DAYS")
    return samples.filter((F.col("ts") > start) & (F.col("ts") <= now))
