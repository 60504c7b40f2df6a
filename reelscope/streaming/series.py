"""Scraped samples as a stream: sliding statistics, counter rates and alerts.

Windows are ``(e - range, e]`` with ``e`` on the minute grid.  Spark's
``window`` is ``[start, end)``, so event time is shifted back by one
microsecond before windowing; ``window.end`` is then the grid time ``e``.

Statistics that need every sample keep a minute's samples as a set, so repeated copies
count once and late rows up to the watermark still join it.  Longer windows are merged from
their minutes, so each sample is in the state once.  Instant values keep only the newest sample.

Alert rules look at several series together.  They are a second aggregation over the
closed windows of the first, in append mode: a firing comes out once, when no row that
could change it is waited for any more.  A row without a value only moves the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.labels import label_value
from reelscope.operators.series import rate_of_points
from reelscope.plans import monitoring as Q
from reelscope.schemas import SAMPLES
from reelscope.sources.tables import stream_source

US = 1_000_000
SERIES = ["metric", "labels"]
LATE = "30 minutes"


def samples_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scraped samples (Parquet files under ``source``) as a stream; NaN values dropped."""
    reader = spark.readStream.schema(SAMPLES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source)).where(~F.isnan("value"))


def _windowed(samples: DataFrame, range_s: int, late: str, *aggregates: Column) -> DataFrame:
    """Aggregates per series and window of ``range_s`` seconds that ends on a whole minute."""
    shifted = samples.withColumn("_et", F.timestamp_micros(F.unix_micros("ts") - 1))
    window = F.window("_et", f"{range_s} seconds", "60 seconds")
    return shifted.withWatermark("_et", late).groupBy(*SERIES, window.alias("_w")).agg(*aggregates)


def _points() -> Column:
    """The distinct samples of a group; rows without a value are none."""
    return F.collect_set(F.when(F.col("value").isNotNull(), F.struct(F.unix_micros("ts").alias("_ts"), "value")))


def minute_statistics(samples: DataFrame, late: str = LATE) -> DataFrame:
    """Sum, minimum, maximum and count of every series in each minute, kept current."""
    agg = _windowed(samples, 60, late, _points().alias("_s"))
    values = F.transform("_s", lambda x: x["value"])
    return agg.select(*SERIES, F.col("_w.end").alias("t"), F.aggregate(values, F.lit(0.0), lambda a, v: a + v).alias("sum"),
                      F.array_min(values).alias("min"), F.array_max(values).alias("max"), F.size("_s").cast("bigint").alias("count"))


def merged_statistics(minutes: DataFrame, minutes_a_window: int = 5) -> DataFrame:
    """Mean, minimum, maximum and count over sliding windows of whole minutes."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(minutes_a_window - 1)),
                                 lambda k: F.timestamp_micros(F.unix_micros("t") + k * 60 * US)))
    return minutes.select(*SERIES, ends.alias("t"), "sum", "min", "max", "count").groupBy(*SERIES, "t").agg(
        (F.sum("sum") / F.sum("count")).alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("count").alias("count"))


def rate_stream(samples: DataFrame, range_s: int = 60, late: str = LATE) -> DataFrame:
    """Per-second rate of every series over ``(t - range, t]``, kept current."""
    agg = _windowed(samples, range_s, late, _points().alias("_s"))
    end = F.col("_w.end")
    return agg.select(*SERIES, end.alias("t"), rate_of_points(F.array_sort("_s"), F.unix_micros(end), range_s).alias("value"), "_w")


def instant_stream(samples: DataFrame, lookback_s: int = 300, late: str = LATE) -> DataFrame:
    """Newest value of every series in each window ``(t - lookback, t]``, kept current.

    The state is two numbers per series and window (``max_by``), whatever the
    number of samples.
    """
    newest = F.max_by("value", F.when(F.col("value").isNotNull(), F.col("ts"))).alias("value")
    return _windowed(samples, lookback_s, late, newest).select(*SERIES, F.col("_w.end").alias("t"), "value", "_w")


def within_grid(current: DataFrame, latest: int, step_s: int = 60) -> DataFrame:
    """Keep windows ending at or before the last grid time of the data seen; ``latest`` is in epoch microseconds."""
    return current.where(F.unix_micros("t") <= latest // (step_s * US) * step_s * US)


def _per_instance(vector: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates over the series of each instance and grid time, from closed windows."""
    tagged = vector.where("value is not null").withColumn("instance", label_value(F.col("labels"), "instance"))
    window = F.window(F.window_time("_w"), "60 seconds")
    return tagged.groupBy("instance", window.alias("_end")).agg(*aggregates).withColumn("t", F.col("_end.end"))


def alert_stream(samples: DataFrame) -> DataFrame:
    """Every firing of the host and database alerts, once: ``alert``, ``instance``, ``t``, ``value``.

    The rules are those of the batch alerts.  Meant for append mode; a firing shows
    when the clock is 30 minutes past its time.
    """
    idle = rate_stream(Q.idle_cpu(samples))
    cpu = _per_instance(idle, (100 - 100 * F.avg("value")).alias("value"))
    memory = instant_stream(samples.where(F.col("metric") == Q.MEM_AVAILABLE))
    connections = instant_stream(samples.where(F.col("metric").isin(Q.BACKENDS, Q.MAX_CONNECTIONS)))
    return (Q.high_cpu_alerts(cpu)
            .unionByName(Q.low_memory_alerts(memory))
            .unionByName(Q.connections_above(_per_instance(connections, *Q.connection_sums()))))
