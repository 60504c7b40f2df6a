"""Market polls as a stream: samples appended exactly once, and the latest gauge values."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import market as M
from reelscope.schemas import COIN_POLLS
from reelscope.sources.metrics import utc_day
from reelscope.sources.tables import path_exists, stream_source
from reelscope.streaming.changelog import new_attempt

GAUGE_SERIES = ["metric", "exporter", "coin", "symbol", "endpoint"]


def poll_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed polls (Parquet files under ``source``) as a stream with the fixed poll schema."""
    reader = spark.readStream.schema(COIN_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def poll_converter(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the samples of polls not converted before.

    ``path/polls`` holds the id of every converted poll by day, ``path/samples`` the samples by
    batch.  A batch looks up the days its polls are from, so a copy adds nothing however
    late it lands, and a poll that comes late counts.  The stream itself keeps no state.  If a batch
    is run again after a failure, the ids it has left behind do not count, and readers take its last
    finished attempt.
    """

    def convert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        polls = batch.dropDuplicates(["poll_id"]).withColumn("day", utc_day(F.col("polled_at"))).persist()
        days = [r["day"] for r in polls.select("day").distinct().collect()]
        fresh = polls
        if path_exists(spark, f"{path}/polls"):
            known = spark.read.schema("poll_id long, batch long, day date").parquet(f"{path}/polls")
            earlier = known.where(F.col("day").isin(days) & (F.col("batch") < batch_id))
            fresh = polls.join(earlier.select("poll_id"), "poll_id", "left_anti")
        samples = M.samples(fresh, dedupe=False).withColumn("day", utc_day(F.col("ts")))
        samples.write.partitionBy("day", "metric").parquet(new_attempt(f"{path}/samples/batch={batch_id}"))
        fresh.select("poll_id", F.lit(batch_id).cast("long").alias("batch"), "day").write.mode("append").partitionBy("day").parquet(f"{path}/polls")
        polls.unpersist()

    return convert


def latest_gauges(polls: DataFrame) -> DataFrame:
    """Per gauge series, the value with the latest time, as a streaming aggregate.

    A poll that lacks a field emits no sample for it, so the held value stays;
    the state is one row per series.
    """
    s = M.samples(polls, dedupe=False)
    return s.groupBy(*GAUGE_SERIES).agg(F.max(F.struct("ts", "value")).alias("_l")).select(
        *GAUGE_SERIES, F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"))
