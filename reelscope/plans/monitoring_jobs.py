"""Monitoring jobs: ``(spark, data_dir)`` -> DataFrame over the scraped samples of ``data_dir``.

The evaluation grid is every minute between the earliest and latest sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.labels import label_names, label_value
from reelscope.operators import series as T
from reelscope.plans import monitoring as Q
from reelscope.schemas import SAMPLES
from reelscope.session import fresh_dir
from reelscope.sources.metrics import read_partitioned, read_samples, read_targets, retain, write_partitioned
from reelscope.sources.raw import table_path

STEP_S = 60

# Counters: everything named *_total plus the cumulative database statistics.
COUNTER_METRICS = [
    "pg_stat_database_xact_commit", "pg_stat_database_xact_rollback", "pg_stat_database_blks_hit",
    "pg_stat_database_blks_read", "pg_stat_database_tup_inserted",
]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, T.Grid]:
    samples = read_samples(spark, data_dir)
    return samples, T.grid_over(samples, "ts", STEP_S)


def _run(query):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        samples, grid = _inputs(spark, data_dir)
        return query(samples, grid)

    job.__doc__ = query.__doc__
    job.__name__ = query.__name__
    return job


host_swap_pct = _run(Q.host_swap_pct)
host_running_procs = _run(Q.host_running_procs)
host_load1 = _run(Q.host_load1)
host_uptime_hours = _run(Q.host_uptime_hours)
host_memory_pct = _run(Q.host_memory_pct)
host_cpu_pct = _run(Q.host_cpu_pct)
host_disk_pct = _run(Q.host_disk_pct)
host_net_tx_mb = _run(Q.host_net_tx_mb)
host_net_rx_mb = _run(Q.host_net_rx_mb)
host_disk_read_mb = _run(Q.host_disk_read_mb)
host_disk_write_mb = _run(Q.host_disk_write_mb)
host_cpu_core_pct = _run(Q.host_cpu_core_pct)
db_shared_buffers_gb = _run(Q.db_shared_buffers_gb)
db_lock_series = _run(Q.db_lock_series)
db_table_count = _run(Q.db_table_count)
db_autovacuum = _run(Q.db_autovacuum)
db_tps = _run(Q.db_tps)
db_cache_hit_pct = _run(Q.db_cache_hit_pct)
db_max_connections = _run(Q.db_max_connections)
db_insert_rate = _run(Q.db_insert_rate)
db_size_gb = _run(Q.db_size_gb)
db_block_read_rate = _run(Q.db_block_read_rate)
db_connections = _run(Q.db_connections)
alert_high_cpu = _run(Q.alert_high_cpu)
alert_low_memory = _run(Q.alert_low_memory)
alert_db_connections = _run(Q.alert_db_connections)
panel_last_value = _run(Q.panel_last_value)


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour band of each host panel's displayed value."""
    samples, grid = _inputs(spark, data_dir)
    return Q.threshold_bands(Q.panel_last_value(samples, grid))


def no_value_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap panel value per configured host, 0 when the panel has nothing to show."""
    samples, grid = _inputs(spark, data_dir)
    return Q.no_value_default(Q.panel_last_value(samples, grid, ["host_swap_pct"]), read_targets(spark, data_dir))


def counters(samples: DataFrame) -> DataFrame:
    """Samples of counter metrics only."""
    return samples.filter(F.col("metric").endswith("_total") | F.col("metric").isin(COUNTER_METRICS))


def ts_rate(spark: SparkSession, data_dir: str, range_s: int = 60) -> DataFrame:
    """Per-second rate of every counter series over a trailing window."""
    samples, grid = _inputs(spark, data_dir)
    return T.rate(counters(samples), ["metric", "labels"], grid, range_s)


def samples_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of a configured target, labelled with the target's job."""
    return Q.samples_with_target(read_samples(spark, data_dir), read_targets(spark, data_dir))


def disk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each filesystem will be full at the rate of the last hour."""
    return Q.disk_forecast(read_samples(spark, data_dir))


def target_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured target is up now, with the time of its last sample."""
    return Q.target_health(read_samples(spark, data_dir), read_targets(spark, data_dir))


def samples_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples stored partitioned by UTC day and metric, read back unchanged."""
    out = fresh_dir(spark, "samples")
    write_partitioned(read_samples(spark, data_dir), out)
    return read_partitioned(spark, out, SAMPLES).select("metric", "labels", "ts", "value", "day")


def ts_retention(spark: SparkSession, data_dir: str, days: int = 15) -> DataFrame:
    """Samples within the retention window before the latest sample."""
    samples = read_samples(spark, data_dir)
    return retain(samples, samples.agg(F.max("ts")).scalar(), days)


def ts_label_values(spark: SparkSession, data_dir: str, metric: str = "node_load1",
                    label: str = "instance") -> DataFrame:
    """Distinct values of one label over one metric, as a dashboard variable lists them."""
    samples = read_samples(spark, data_dir).filter(F.col("metric") == metric)
    return samples.select(label_value(F.col("labels"), label).alias("value")).filter(
        F.col("value").isNotNull()).distinct()


def ts_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct label names used by any sample, plus ``__name__`` for the metric name."""
    names = read_samples(spark, data_dir).select(F.explode(label_names(F.col("labels"))).alias("name"))
    return names.union(spark.range(1).select(F.lit("__name__").alias("name"))).distinct()


def over_time_stats(spark: SparkSession, data_dir: str, range_s: int = 300) -> DataFrame:
    """Mean, minimum, maximum and count of every series over each five-minute window
    ``(e - 300 s, e]`` that holds a sample, ``e`` on the minute grid (batch form of the
    sliding statistics the streaming job keeps current)."""
    samples = read_samples(spark, data_dir)
    step_us = STEP_S * T.US
    bounds = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))
    start = bounds.select(F.ceil(F.col("lo") / step_us) * step_us).scalar().cast("bigint")
    end = bounds.select(F.ceil(F.col("hi") / step_us) * step_us + (range_s - STEP_S) * T.US).scalar().cast("bigint")
    grid = T.Grid(start, end, STEP_S)
    return T.over_time(samples, ["metric", "labels"], grid, range_s, ("mean", "min", "max", "count"))


def rate_extrapolation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rate of every stored counter window, to pin the rules for resets, gaps and window edges."""
    return T.window_rates(spark.read.parquet(table_path(data_dir, "counter_windows")))
