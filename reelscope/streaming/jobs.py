"""Streaming jobs: ``(spark, data_dir)`` -> the current result after all landed input.

Each job reads a table of ``data_dir`` as a file stream, runs until every
landed file is processed (``availableNow``), and returns the result table it
keeps.  Sinks and checkpoints live in a fresh folder under the session's work
folder; ``run_*`` functions take explicit folders for long-running use, where
restarting with the same checkpoint resumes without loss or duplicates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from reelscope.plans import monitoring as Q
from reelscope.plans.monitoring_jobs import COUNTER_METRICS
from reelscope.schemas import MARKET_SAMPLES, SAMPLES
from reelscope.session import fresh_dir
from reelscope.sources.raw import table_path
from reelscope.sources.tables import append_rows, ensure_table
from reelscope.streaming import changelog as C
from reelscope.streaming import market as SM
from reelscope.streaming import series as SS

SERIES_TIME = ["metric", "labels", "t"]

logger = logging.getLogger(__name__)


class _Both:
    """Streaming queries run and awaited together."""

    def __init__(self, *queries):
        self.queries = queries

    def awaitTermination(self):
        for q in self.queries:
            q.awaitTermination()

    def exception(self):
        return next((q.exception() for q in self.queries if q.exception() is not None), None)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    for one in getattr(query, "queries", [query]):
        if late := C.late_rows(one):
            logger.warning("%d rows came too late for their window and were left out", late)


def run_market_samples(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Append the samples of newly landed polls to a table partitioned by day and metric."""
    polls = SM.poll_stream(spark, source, max_files_per_trigger)
    writer = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(SM.poll_converter(out))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_market_samples(spark: SparkSession, out: str) -> DataFrame:
    """The samples a market-sample stream has appended so far."""
    batches = [C.finished_attempt(spark, f"{out}/samples/batch={n}") for n in C.numbered(spark, f"{out}/samples", "batch")]
    full = StructType([*MARKET_SAMPLES.fields, StructField("day", DateType())])
    samples = spark.read.schema(full).option("basePath", f"{out}/samples").parquet(*[b for b in batches if b])
    return samples.select(*MARKET_SAMPLES.fieldNames())


def stream_market_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously convert landed polls into samples; each sample lands once."""
    run = fresh_dir(spark, "stream_market_samples")
    _finish(run_market_samples(spark, table_path(data_dir, "coin_polls"), f"{run}/table", f"{run}/checkpoint"))
    return read_market_samples(spark, f"{run}/table")


def run_latest_gauge(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Keep the latest value of every market gauge in a changelog."""
    gauges = SM.latest_gauges(SM.poll_stream(spark, source, max_files_per_trigger))
    return C.start_changelog(gauges, log, checkpoint, SM.GAUGE_SERIES, trigger)


def stream_latest_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every market gauge: the last value set."""
    run = fresh_dir(spark, "stream_latest_gauge")
    _finish(run_latest_gauge(spark, table_path(data_dir, "coin_polls"), f"{run}/log", f"{run}/checkpoint"))
    return C.current(spark, f"{run}/log", SM.GAUGE_SERIES).select(*MARKET_SAMPLES.fieldNames())


def run_over_time(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None):
    """Keep the statistics of every series and minute in a changelog."""
    minutes = SS.minute_statistics(SS.samples_stream(spark, source, max_files_per_trigger))
    return C.start_changelog(minutes, log, checkpoint, SERIES_TIME, trigger)


def read_over_time(spark: SparkSession, log: str) -> DataFrame:
    """Current sliding five-minute mean, minimum, maximum and count of every series."""
    return SS.merged_statistics(C.current(spark, log, SERIES_TIME))


def stream_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding five-minute mean, minimum, maximum and count of every series."""
    run = fresh_dir(spark, "stream_over_time")
    _finish(run_over_time(spark, table_path(data_dir, "samples"), f"{run}/log", f"{run}/checkpoint"))
    return read_over_time(spark, f"{run}/log")


def _counter_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    s = SS.samples_stream(spark, source, max_files_per_trigger)
    return s.filter(F.col("metric").endswith("_total") | F.col("metric").isin(COUNTER_METRICS))


def _start_clock(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None,
                 max_files_per_trigger: int | None):
    """Keep the latest sample time of any metric: the end of the evaluation grid."""
    samples = SS.samples_stream(spark, source, max_files_per_trigger)
    latest = samples.groupBy(F.lit(0).alias("_k")).agg(F.max("ts").alias("_max_ts"))
    return C.start_changelog(latest, f"{log}/clock", f"{checkpoint}/clock", ["_k"], trigger)


def run_rate(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
             max_files_per_trigger: int | None = None):
    """Keep the one-minute rate of every counter series in a changelog (and the grid clock)."""
    counters = _counter_stream(spark, source, max_files_per_trigger)
    rates = C.start_changelog(SS.rate_stream(counters).drop("_w"), f"{log}/rate", f"{checkpoint}/rate", SERIES_TIME, trigger)
    return _Both(rates, _start_clock(spark, source, log, checkpoint, trigger, max_files_per_trigger))


def read_rate(spark: SparkSession, log: str) -> DataFrame:
    """Current counter rates of a rate stream, within the grid of the data seen so far."""
    latest = C.current(spark, f"{log}/clock", ["_k"]).agg(F.max(F.unix_micros("_max_ts"))).first()[0]
    rates = C.current(spark, f"{log}/rate", SERIES_TIME)
    if latest is not None:
        rates = SS.within_grid(rates, latest)
    return rates.filter(F.col("value").isNotNull()).select(*SERIES_TIME, "value")


def stream_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute counter rate of every counter series, kept current."""
    run = fresh_dir(spark, "stream_rate")
    _finish(run_rate(spark, table_path(data_dir, "samples"), f"{run}/log", f"{run}/checkpoint"))
    return read_rate(spark, f"{run}/log")


def run_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
               max_files_per_trigger: int | None = None):
    """Append every firing of the host and database alerts to a table, once.

    A firing is appended when no row that could change it is waited for any more:
    once samples 30 minutes newer have come, or after :func:`close_alerts`.
    """
    ensure_table(spark, f"{out}/clock", SAMPLES)
    samples = SS.samples_stream(spark, source, max_files_per_trigger).unionByName(SS.samples_stream(spark, f"{out}/clock"))
    return C.start_append(SS.alert_stream(samples), f"{out}/firings", checkpoint, trigger)


def close_alerts(spark: SparkSession, source: str, out: str, checkpoint: str):
    """Append the firings up to the last whole minute of ``source`` without waiting for newer samples.

    For the end of a recording.  It sets the stream's clock on by rows without a value; samples
    that land later for minutes closed by then are left out.
    """
    latest = spark.read.schema(SAMPLES).parquet(source).agg(F.max(F.unix_micros("ts"))).first()[0]
    if latest is not None:
        minute = F.timestamp_micros(F.lit(latest // 60_000_000 * 60_000_000))
        labels = F.lit('{mode="idle"}')
        metrics = spark.createDataFrame([(m,) for m in (Q.CPU_SECONDS, Q.MEM_AVAILABLE, Q.BACKENDS, Q.MAX_CONNECTIONS)], "metric string")
        ticks = metrics.select("metric", labels.alias("labels"), (minute + F.expr(f"interval {SS.LATE}") + F.expr("interval 1 millisecond")).alias("ts"),
                               F.lit(None).cast("double").alias("value"))
        append_rows(ticks.coalesce(1), f"{out}/clock")
    return run_alerts(spark, source, out, checkpoint)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The firings that an alert stream has appended so far."""
    return spark.read.schema("alert string, instance string, t timestamp, value double").parquet(f"{out}/firings")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and database alerts evaluated as samples stream in; each firing once."""
    run, source = fresh_dir(spark, "stream_alerts"), table_path(data_dir, "samples")
    # The table is a finished recording: one run reads it all and closes it.
    _finish(close_alerts(spark, source, f"{run}/alerts", f"{run}/checkpoint"))
    return read_alerts(spark, f"{run}/alerts")
