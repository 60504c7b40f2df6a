"""Host and database dashboard queries, alerts and panel reductions.

Input: scraped samples ``(metric, labels, ts, value)``; a series is
``(metric, labels)`` and ``instance`` is the value of its instance label.
Identical repeated rows count once and NaN values are ignored (both handled
inside the grid operators).  Two-metric formulas (used / total, commits +
rollbacks) are evaluated with one conditional aggregate over the metrics'
combined vectors instead of a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.labels import label_value, set_label
from reelscope.functions.numeric import ieee_divide, nan_to_null
from reelscope.operators import series as T

SERIES = ["metric", "labels"]
MIB = 1024 * 1024
GIB = 1024 * 1024 * 1024
LOW_MEMORY_BYTES = 100 * MIB


def _metrics(samples: DataFrame, *names: str) -> DataFrame:
    return samples.filter(F.col("metric").isin(list(names)))


def _with_label(df: DataFrame, *names: str) -> DataFrame:
    return df.select("*", *[label_value(F.col("labels"), n).alias(n) for n in names])


def _instant(samples: DataFrame, grid: T.Grid, *names: str) -> DataFrame:
    return _with_label(grid.instant(_metrics(samples, *names), SERIES), "instance")


def _of(metric: str, agg=F.max) -> Column:
    """Aggregate of ``value`` over the rows of one metric (NULL when it has none)."""
    return agg(F.when(F.col("metric") == metric, F.col("value")))


def _count_of(metric: str) -> Column:
    return F.count(F.when(F.col("metric") == metric, F.lit(1)))


def _single(samples: DataFrame, grid: T.Grid, metric: str, scale: float = 1.0, **labels: str) -> DataFrame:
    picked = _metrics(samples, metric)
    for name, value in labels.items():
        picked = picked.filter(label_value(F.col("labels"), name) == value)
    v = _with_label(grid.instant(picked, SERIES), "instance")
    return v.select("instance", "t", (F.col("value") / scale if scale != 1.0 else F.col("value")).alias("value"))


# ---------------------------------------------------------------- host panels

def host_swap_pct(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Swap used, in percent; a host without swap (total 0) gives NULL."""
    free, total = "node_memory_SwapFree_bytes", "node_memory_SwapTotal_bytes"
    both = _instant(samples, grid, free, total).groupBy("instance", "t").agg(
        _of(free).alias("_f"), _of(total).alias("_t"))
    value = nan_to_null(100 * (1 - ieee_divide(F.col("_f"), F.col("_t"))))
    return both.filter(F.col("_f").isNotNull() & F.col("_t").isNotNull()).select(
        "instance", "t", F.when(F.col("_t") != 0, value).alias("value"))


def host_running_procs(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Running processes per host."""
    return _single(samples, grid, "node_procs_running")


def host_load1(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """One-minute load average per host."""
    return _single(samples, grid, "node_load1")


def host_uptime_hours(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """(time - boot time) / 3600; a restart makes it drop."""
    now, boot = "node_time_seconds", "node_boot_time_seconds"
    both = _instant(samples, grid, now, boot).groupBy("instance", "t").agg(_of(now).alias("_n"), _of(boot).alias("_b"))
    return both.filter(F.col("_n").isNotNull() & F.col("_b").isNotNull()).select(
        "instance", "t", ((F.col("_n") - F.col("_b")) / 3600).alias("value"))


def host_memory_pct(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Memory used, in percent: 100 * (1 - available / total), for total > 0."""
    avail, total = "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
    both = _instant(samples, grid, avail, total).groupBy("instance", "t").agg(
        _of(avail).alias("_a"), _of(total).alias("_t"))
    return both.filter(F.col("_a").isNotNull() & (F.col("_t") > 0)).select(
        "instance", "t", (100 * (1 - F.col("_a") / F.col("_t"))).alias("value"))


def _idle_rate(samples: DataFrame, grid: T.Grid, range_s: int) -> DataFrame:
    return _with_label(grid.rate(idle_cpu(samples), SERIES, range_s), "instance", "cpu")


def host_cpu_pct(samples: DataFrame, grid: T.Grid, range_s: int = 60) -> DataFrame:
    """CPU busy percent per host: 100 - 100 * mean idle rate over its cores."""
    return cpu_busy(grid.rate(idle_cpu(samples), SERIES, range_s))


def host_cpu_core_pct(samples: DataFrame, grid: T.Grid, range_s: int = 300) -> DataFrame:
    """CPU busy percent per host and core over five minutes."""
    return _idle_rate(samples, grid, range_s).groupBy("instance", "cpu", "t").agg(
        (100 - 100 * F.avg("value")).alias("value"))


def host_disk_pct(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Filesystem space used, in percent, over all filesystems of a host."""
    size, free = "node_filesystem_size_bytes", "node_filesystem_free_bytes"
    both = _instant(samples, grid, size, free).groupBy("instance", "t").agg(
        _of(size, F.sum).alias("_s"), _of(free, F.sum).alias("_f"), _count_of(size).alias("_ns"),
        _count_of(free).alias("_nf"))
    value = F.when(F.col("_s") != 0, 100 * (F.col("_s") - F.col("_f")) / F.col("_s"))
    return both.filter((F.col("_ns") > 0) & (F.col("_nf") > 0)).select("instance", "t", value.alias("value"))


def _throughput(samples: DataFrame, grid: T.Grid, metric: str, range_s: int = 60) -> DataFrame:
    v = _with_label(grid.rate(_metrics(samples, metric), SERIES, range_s), "instance", "device")
    return v.select("instance", "device", "t", (F.col("value") / MIB).alias("value"))


def host_net_tx_mb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Network transmit throughput in MiB per second per host and device."""
    return _throughput(samples, grid, "node_network_transmit_bytes_total")


def host_net_rx_mb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Network receive throughput in MiB per second per host and device."""
    return _throughput(samples, grid, "node_network_receive_bytes_total")


def host_disk_read_mb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Disk read throughput in MiB per second per host and device."""
    return _throughput(samples, grid, "node_disk_read_bytes_total")


def host_disk_write_mb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Disk write throughput in MiB per second per host and device."""
    return _throughput(samples, grid, "node_disk_written_bytes_total")


# ---------------------------------------------------------------- database panels

def db_shared_buffers_gb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Configured shared buffer size in GiB per database server."""
    return _single(samples, grid, "pg_settings_shared_buffers_bytes", scale=float(GIB))


def _series_count(samples: DataFrame, grid: T.Grid, metric: str, **labels: str) -> DataFrame:
    picked = _metrics(samples, metric)
    for name, value in labels.items():
        picked = picked.filter(label_value(F.col("labels"), name) == value)
    v = _with_label(grid.instant(picked, SERIES), "instance")
    return v.groupBy("instance", "t").agg(F.count(F.lit(1)).alias("value"))


def db_lock_series(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Number of lock-count series per server (series are counted, locks are not summed)."""
    return _series_count(samples, grid, "pg_locks_count")


def db_table_count(samples: DataFrame, grid: T.Grid, datname: str = "Data") -> DataFrame:
    """Number of user-table series of one database per server."""
    return _series_count(samples, grid, "pg_stat_user_tables_n_live_tup", datname=datname)


def db_autovacuum(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Autovacuum setting (1 on, 0 off) per database server."""
    return _single(samples, grid, "pg_settings_autovacuum")


def _db_rates(samples: DataFrame, grid: T.Grid, range_s: int, a: str, b: str, datname: str | None = None) -> DataFrame:
    picked = _metrics(samples, a, b)
    if datname is not None:
        picked = picked.filter(label_value(F.col("labels"), "datname") == datname)
    r = _with_label(grid.rate(picked, SERIES, range_s), "instance", "datname")
    return r.groupBy("instance", "datname", "t").agg(_of(a).alias("_a"), _of(b).alias("_b")).filter(
        F.col("_a").isNotNull() & F.col("_b").isNotNull())


def db_tps(samples: DataFrame, grid: T.Grid, range_s: int = 300) -> DataFrame:
    """Commits plus rollbacks per second, per database."""
    r = _db_rates(samples, grid, range_s, "pg_stat_database_xact_commit", "pg_stat_database_xact_rollback")
    return r.select("instance", "datname", "t", (F.col("_a") + F.col("_b")).alias("value"))


def db_cache_hit_pct(samples: DataFrame, grid: T.Grid, datname: str = "Data", range_s: int = 300) -> DataFrame:
    """Buffer cache hit ratio in percent; an idle database gives NULL."""
    r = _db_rates(samples, grid, range_s, "pg_stat_database_blks_hit", "pg_stat_database_blks_read", datname)
    total = F.col("_a") + F.col("_b")
    return r.select("instance", "t", F.when(total != 0, 100 * F.col("_a") / total).alias("value"))


def _summed(samples: DataFrame, grid: T.Grid, metric: str, scale: float = 1.0) -> DataFrame:
    v = _instant(samples, grid, metric)
    return v.groupBy("instance", "t").agg((F.sum("value") / scale).alias("value"))


def db_max_connections(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Configured connection limit per database server (sum over its series)."""
    return _summed(samples, grid, "pg_settings_max_connections")


def db_size_gb(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Total size of all databases in GiB per server."""
    return _summed(samples, grid, "pg_database_size_bytes", float(GIB))


def _db_rate(samples: DataFrame, grid: T.Grid, metric: str, datname: str, range_s: int) -> DataFrame:
    picked = _metrics(samples, metric).filter(label_value(F.col("labels"), "datname") == datname)
    return _with_label(grid.rate(picked, SERIES, range_s), "instance").select("instance", "t", "value")


def db_insert_rate(samples: DataFrame, grid: T.Grid, datname: str = "Data", range_s: int = 300) -> DataFrame:
    """Rows inserted per second in one database per server."""
    return _db_rate(samples, grid, "pg_stat_database_tup_inserted", datname, range_s)


def db_block_read_rate(samples: DataFrame, grid: T.Grid, datname: str = "Data", range_s: int = 300) -> DataFrame:
    """Disk blocks read per second in one database per server."""
    return _db_rate(samples, grid, "pg_stat_database_blks_read", datname, range_s)


def db_connections(samples: DataFrame, grid: T.Grid, datname: str = "Data") -> DataFrame:
    """Open connections to one database per server."""
    return _single(samples, grid, "pg_stat_database_numbackends", datname=datname)


# ---------------------------------------------------------------- alerts
#
# The rules take vectors (instant values or rates per series and grid time),
# so the batch jobs and the streams evaluate them with the same code.

CPU_SECONDS, MEM_AVAILABLE = "node_cpu_seconds_total", "node_memory_MemAvailable_bytes"
BACKENDS, MAX_CONNECTIONS = "pg_stat_database_numbackends", "pg_settings_max_connections"


def cpu_busy(idle_rates: DataFrame) -> DataFrame:
    """Per host and time: 100 - 100 * mean idle rate over the host's idle-CPU series."""
    return _with_label(idle_rates, "instance").groupBy("instance", "t").agg(
        (100 - 100 * F.avg("value")).alias("value"))


def high_cpu_alerts(cpu: DataFrame, above: float = 80.0) -> DataFrame:
    """Firings where a host's CPU busy percentage exceeds ``above``."""
    return cpu.filter(F.col("value") > above).select(F.lit("high_cpu").alias("alert"), "instance", "t", "value")


def low_memory_alerts(instants: DataFrame, below: float = LOW_MEMORY_BYTES) -> DataFrame:
    """Instant values of available memory below ``below`` bytes."""
    avail = _with_label(instants.filter(F.col("metric") == MEM_AVAILABLE), "instance")
    return avail.filter(F.col("value") < below).select(F.lit("low_memory").alias("alert"), "instance", "t", "value")


def connection_sums() -> list[Column]:
    """Sums and numbers of an instance's open-connection and connection-limit series."""
    return [_of(BACKENDS, F.sum).alias("_b"), _of(MAX_CONNECTIONS, F.sum).alias("_m"), _count_of(BACKENDS).alias("_nb"),
            _count_of(MAX_CONNECTIONS).alias("_nm")]


def connections_above(sums: DataFrame, share: float = 0.9) -> DataFrame:
    """Firings where open connections exceed ``share`` of the limit, given :func:`connection_sums`."""
    fired = sums.filter((F.col("_nb") > 0) & (F.col("_nm") > 0) & (F.col("_b") > share * F.col("_m")))
    return fired.select(F.lit("db_connections").alias("alert"), "instance", "t", F.col("_b").alias("value"))


def db_connection_alerts(instants: DataFrame, share: float = 0.9) -> DataFrame:
    """Open connections (all databases) above ``share`` of the server's connection limit."""
    both = _with_label(instants.filter(F.col("metric").isin(BACKENDS, MAX_CONNECTIONS)), "instance")
    return connections_above(both.groupBy("instance", "t").agg(*connection_sums()), share)


def idle_cpu(samples: DataFrame) -> DataFrame:
    """Samples of the idle-mode CPU counters."""
    return _metrics(samples, CPU_SECONDS).filter(label_value(F.col("labels"), "mode") == "idle")


def alert_high_cpu(samples: DataFrame, grid: T.Grid, above: float = 80.0) -> DataFrame:
    """Alert on every host and minute where CPU use exceeds ``above`` percent."""
    return high_cpu_alerts(host_cpu_pct(samples, grid), above)


def alert_low_memory(samples: DataFrame, grid: T.Grid, below: float = LOW_MEMORY_BYTES) -> DataFrame:
    """Alert on every host and minute where available memory is below ``below`` bytes."""
    return low_memory_alerts(grid.instant(_metrics(samples, MEM_AVAILABLE), SERIES), below)


def alert_db_connections(samples: DataFrame, grid: T.Grid, share: float = 0.9) -> DataFrame:
    """Alert when a server's open connections exceed ``share`` of its connection limit."""
    return db_connection_alerts(grid.instant(_metrics(samples, BACKENDS, MAX_CONNECTIONS), SERIES), share)


def disk_forecast(samples: DataFrame, over_s: int = 3600) -> DataFrame:
    """When each filesystem will be full, by the straight line through its last hour of free space.

    ``bytes_per_hour`` is the line's slope, NULL with one sample.  ``hours_left`` is the time until the
    line meets 0; it is NULL unless the free space shrinks.
    """
    now = samples.agg(F.max(F.unix_micros("ts"))).scalar()
    free = _metrics(samples, "node_filesystem_free_bytes").where(~F.isnan("value"))
    hours = (F.unix_micros("ts") - now) / (3600.0 * T.US)
    recent = free.where(F.unix_micros("ts") > now - over_s * T.US).select("labels", "ts", "value", hours.alias("hours")).distinct()
    slope = F.when(F.count("*") > 1, F.when(F.min("value") == F.max("value"), 0.0).otherwise(F.regr_slope("value", "hours")))
    lines = recent.groupBy("labels").agg(F.max_by("value", "ts").alias("free_bytes"), slope.alias("bytes_per_hour"),
                                         F.regr_intercept("value", "hours").alias("_now"))
    left = F.when(F.col("bytes_per_hour") < 0, F.greatest(F.lit(0.0), -F.col("_now") / F.col("bytes_per_hour")))
    return _with_label(lines, "instance").select("labels", "instance", "free_bytes", "bytes_per_hour", left.alias("hours_left"))


# ---------------------------------------------------------------- targets and panels

def samples_with_target(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Every sample whose instance is a configured target, labelled with that target's job.

    Targets are configuration, so Catalyst's size check normally broadcasts
    them and samples are never shuffled; past the broadcast threshold it falls
    back to a sort-merge join, where AQE splits a hot instance's partition.
    """
    tagged = samples.withColumn("_instance", label_value(F.col("labels"), "instance"))
    joined = tagged.join(targets.select(F.col("instance").alias("_instance"), "job"), "_instance")
    return joined.select("metric", set_label(F.col("labels"), "job", F.col("job")).alias("labels"), "ts", "value")


def target_health(samples: DataFrame, targets: DataFrame, lookback_s: int = 300) -> DataFrame:
    """Per configured target: time of its last sample and whether its ``up`` series is 1 now."""
    now = samples.agg(F.max("ts")).scalar()
    tagged = samples.withColumn("instance", label_value(F.col("labels"), "instance"))
    last = tagged.filter((F.col("metric") != "up") & ~F.isnan("value")).groupBy("instance").agg(F.max("ts").alias("last_sample"))
    window_start = now - F.expr(f"INTERVAL {lookback_s} SECONDS")
    up = (
        tagged.filter((F.col("metric") == "up") & ~F.isnan("value") & (F.col("ts") > window_start)
                      & (F.col("ts") <= now))
        .groupBy("instance").agg(F.max(F.struct("ts", "value")).alias("_u"))
    )
    return (
        targets.join(last, "instance", "left").join(up, "instance", "left")
        .select("job", "instance", "last_sample", F.coalesce(F.col("_u.value") == 1, F.lit(False)).alias("is_up"))
    )


HOST_PANELS = {
    "host_swap_pct": host_swap_pct,
    "host_running_procs": host_running_procs,
    "host_load1": host_load1,
    "host_uptime_hours": host_uptime_hours,
    "host_memory_pct": host_memory_pct,
    "host_cpu_pct": host_cpu_pct,
    "host_disk_pct": host_disk_pct,
}

# Colour thresholds of the host panels: a value at or above the n-th
# threshold is in band n.
PANEL_THRESHOLDS = {
    "host_swap_pct": [10.0, 50.0],
    "host_disk_pct": [50.0, 85.0],
    "host_running_procs": [1.0],
    "host_load1": [80.0],
    "host_uptime_hours": [80.0],
    "host_memory_pct": [80.0],
    "host_cpu_pct": [80.0],
}


_PANEL_GAUGES = [
    "node_memory_SwapFree_bytes", "node_memory_SwapTotal_bytes", "node_procs_running", "node_load1",
    "node_time_seconds", "node_boot_time_seconds", "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes",
    "node_filesystem_size_bytes", "node_filesystem_free_bytes",
]


def host_panel_values(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Every host panel's value per host and time, as ``(panel, instance, t, value)``.

    The gauge panels come from one instant-vector pass over their ten metrics
    and one conditional aggregate per host and time; the CPU panel from one
    rate pass.  A value is NULL where its panel has nothing to show.
    """
    inst = _with_label(grid.instant(_metrics(samples, *_PANEL_GAUGES), SERIES), "instance")
    w = inst.groupBy("instance", "t").agg(
        _of("node_memory_SwapFree_bytes").alias("sf"), _of("node_memory_SwapTotal_bytes").alias("st"),
        _of("node_procs_running").alias("procs"), _of("node_load1").alias("load"),
        _of("node_time_seconds").alias("now"), _of("node_boot_time_seconds").alias("boot"),
        _of("node_memory_MemAvailable_bytes").alias("ma"), _of("node_memory_MemTotal_bytes").alias("mt"),
        _of("node_filesystem_size_bytes", F.sum).alias("fs"), _of("node_filesystem_free_bytes", F.sum).alias("ff"),
        _count_of("node_filesystem_size_bytes").alias("nfs"), _count_of("node_filesystem_free_bytes").alias("nff"),
    )
    c = F.col
    gauges = F.array(
        F.struct(F.lit("host_swap_pct").alias("panel"),
                 F.when(c("sf").isNotNull() & (c("st") != 0), 100 * (1 - c("sf") / c("st"))).alias("value")),
        F.struct(F.lit("host_running_procs").alias("panel"), c("procs").alias("value")),
        F.struct(F.lit("host_load1").alias("panel"), c("load").alias("value")),
        F.struct(F.lit("host_uptime_hours").alias("panel"), ((c("now") - c("boot")) / 3600).alias("value")),
        F.struct(F.lit("host_memory_pct").alias("panel"),
                 F.when(c("mt") > 0, 100 * (1 - c("ma") / c("mt"))).alias("value")),
        F.struct(F.lit("host_disk_pct").alias("panel"),
                 F.when((c("nfs") > 0) & (c("nff") > 0) & (c("fs") != 0), 100 * (c("fs") - c("ff")) / c("fs"))
                 .alias("value")),
    )
    gauge_rows = w.select("instance", "t", F.explode(gauges).alias("_p")).select(
        F.col("_p.panel").alias("panel"), "instance", "t", F.col("_p.value").alias("value"))
    cpu = host_cpu_pct(samples, grid).select(F.lit("host_cpu_pct").alias("panel"), "instance", "t", "value")
    return gauge_rows.unionByName(cpu)


def panel_last_value(samples: DataFrame, grid: T.Grid, panels: list[str] | None = None) -> DataFrame:
    """What each single-stat host panel shows: the last non-NULL value over the range."""
    values = host_panel_values(samples, grid)
    if panels:
        values = values.filter(F.col("panel").isin(panels))
    shown = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    last = shown.groupBy("panel", "instance").agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value"))
    return last.select("panel", "instance", "t", "value")


def threshold_bands(panel_values: DataFrame, thresholds: dict[str, list[float]] = PANEL_THRESHOLDS) -> DataFrame:
    """Colour band of each displayed value: how many of its panel's thresholds it reaches."""
    table = F.create_map(*[x for p, ts in thresholds.items() for x in (F.lit(p), F.array(*[F.lit(v) for v in ts]))])
    steps = F.coalesce(F.element_at(table, F.col("panel")), F.array().cast("array<double>"))
    band = F.size(F.filter(steps, lambda s: s <= F.col("value")))
    return panel_values.select("panel", "instance", "value", band.cast("int").alias("band"))


def no_value_default(panel_values: DataFrame, targets: DataFrame, panel: str = "host_swap_pct",
                     job: str = "node_exporter", default: float = 0.0) -> DataFrame:
    """The panel's value per configured host, or ``default`` when the panel has nothing to show."""
    shown = panel_values.filter(F.col("panel") == panel).select("instance", "value")
    hosts = targets.filter(F.col("job") == job).select("instance")
    return hosts.join(shown, "instance", "left").select(
        "instance", F.coalesce(F.col("value"), F.lit(default)).alias("value"))
