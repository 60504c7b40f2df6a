"""Questions that join the scraped samples and the market feed: incidents, data collection, chosen dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.labels import label_value
from reelscope.operators import market as M
from reelscope.operators import series as T
from reelscope.operators import shared
from reelscope.operators.runs import with_runs
from reelscope.operators.vectors import select_series
from reelscope.plans import market, market_jobs, monitoring, monitoring_jobs
from reelscope.schemas import MARKET_SAMPLES, SAMPLES
from reelscope.session import fresh_dir
from reelscope.sources.metrics import read_partitioned, read_polls, read_samples, read_targets, write_partitioned

STEP_S = 60
SUBJECT = ["alert", "instance", "coin", "symbol"]


def incidents(firings: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Firings ``(alert, instance, coin, symbol, t, value)`` as unbroken runs, one row each.

    ``worst`` is the smallest value for low memory, the one furthest from zero
    for price moves (the positive one of two equally far) and else the largest.
    """
    value = F.col("value")
    badness = F.when(F.col("alert") == "low_memory", -value).when(F.col("alert") == "price_move", F.abs(value)).otherwise(value)
    return (
        with_runs(firings, SUBJECT, "t", step_s)
        .groupBy(*SUBJECT, F.col("run_start").alias("started_at"))
        .agg(F.max("t").alias("ended_at"), F.count(F.lit(1)).alias("firings"),
             F.max(F.struct(badness.alias("badness"), value.alias("value"))).alias("_w"))
        .select(*SUBJECT, "started_at", "ended_at", "firings", F.col("_w.value").alias("worst"))
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, length and worst value of every incident of the four alerts."""
    none = F.lit("")
    fired = market_jobs.alert_price_move(spark, data_dir).select(
        "alert", F.col("exporter").alias("instance"), "coin", "symbol", "t", "value")
    for alert in (monitoring_jobs.alert_high_cpu, monitoring_jobs.alert_low_memory, monitoring_jobs.alert_db_connections):
        fired = fired.unionByName(alert(spark, data_dir).select(
            "alert", "instance", none.alias("coin"), none.alias("symbol"), "t", "value"))
    return incidents(fired)


def changes_during(found: DataFrame, values: DataFrame, before_s: int = 3600, step_s: int = STEP_S) -> DataFrame:
    """How each measurement of an instance differed during its incidents from the hour before.

    ``values`` holds ``(instance, metric, labels, ts, value)``.  An incident begins one step before
    its first firing.  ``correlation`` is that of the value with 0 before and 1 during, so
    measurements with the sharpest change have the largest, by size; it is NULL if nothing changed.
    """
    subject = ["alert", "instance", "started_at"]
    begins = F.unix_micros("started_at") - step_s * T.US
    spans = found.select(*subject, (begins - before_s * T.US).alias("_from"), begins.alias("_begins"), F.unix_micros("ended_at").alias("_ends"))
    at = F.unix_micros("ts")
    near = spans.join(values, "instance").where((at > F.col("_from")) & (at <= F.col("_ends")))
    during = F.unix_micros("ts") > F.col("_begins")
    n, n_during = F.count("*"), F.count_if("_during")
    # The correlation with a value of two kinds, from their means and shares.
    spread = F.when(F.min("value") != F.max("value"), F.stddev_pop("value"))
    return (near.select(*subject, "metric", "labels", "value", during.alias("_during")).groupBy(*subject, "metric", "labels")
            .agg(F.avg(F.when(~F.col("_during"), F.col("value"))).alias("mean_before"), F.avg(F.when(F.col("_during"), F.col("value"))).alias("mean_during"),
                 F.try_divide(F.sqrt(n_during * (n - n_during)) / n, spread).alias("_scale"))
            .where("mean_before is not null and mean_during is not null")
            .select(*subject, "metric", "labels", "mean_before", "mean_during", ((F.col("mean_during") - F.col("mean_before")) * F.col("_scale")).alias("correlation")))


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What else changed on a host or database server during each of its incidents."""
    fired = [alert(spark, data_dir) for alert in (monitoring_jobs.alert_high_cpu, monitoring_jobs.alert_low_memory, monitoring_jobs.alert_db_connections)]
    none = F.lit("")
    found = incidents(fired[0].unionByName(fired[1]).unionByName(fired[2]).select(
        "alert", "instance", none.alias("coin"), none.alias("symbol"), "t", "value"))
    samples = read_samples(spark, data_dir)
    is_counter = F.col("metric").endswith("_total") | F.col("metric").isin(monitoring_jobs.COUNTER_METRICS)
    gauges = samples.where(~is_counter & ~F.isnan("value") & ~F.col("metric").isin("up", "node_time_seconds")).distinct()
    rates = monitoring_jobs.ts_rate(spark, data_dir).withColumnRenamed("t", "ts")
    values = gauges.unionByName(rates).withColumn("instance", label_value(F.col("labels"), "instance"))
    return changes_during(found, values)


def data_stretches(times: DataFrame, targets: DataFrame, max_gap_s: int = 300, enough_s: int = 3600) -> DataFrame:
    """Per target: first and last data time, longest gap and longest continuous stretch in seconds.

    ``times`` holds ``(instance, ts)``, repeats allowed.  A stretch goes on while
    data comes at most ``max_gap_s`` apart.  A target without data has NULL times.
    """
    known = times.join(targets.select("instance"), "instance", "left_semi").distinct()
    micros = F.unix_micros
    runs = with_runs(known, ["instance"], "ts", max_gap_s).groupBy("instance", "run_start").agg(
        F.max("ts").alias("_end"), F.max(micros("ts") - micros("previous")).alias("_gap"))
    found = runs.groupBy("instance").agg(
        F.min("run_start").alias("first_at"), F.max("_end").alias("last_at"),
        (F.max("_gap") / T.US).alias("longest_gap_seconds"),
        (F.max(micros("_end") - micros("run_start")) / T.US).alias("_longest"))
    longest = F.coalesce("_longest", F.lit(0.0))
    return targets.join(found, "instance", "left").select(
        "instance", "job", "first_at", "last_at", "longest_gap_seconds", longest.alias("continuous_seconds"),
        (longest >= enough_s).alias("enough"))


def collection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured target has delivered an hour of continuous data, and its longest gap.

    Scraped samples count except ``up``, which is written when a target is down
    too; of the market feed, the times at which an exporter had coin values.
    """
    scraped = read_samples(spark, data_dir).filter(F.col("metric") != "up").select(
        label_value(F.col("labels"), "instance").alias("instance"), "ts")
    coins = M.samples(read_polls(spark, data_dir), dedupe=False).filter(F.col("metric").startswith(M.COIN_PREFIX))
    times = scraped.unionByName(coins.select(F.col("exporter").alias("instance"), "ts"))
    return data_stretches(times, read_targets(spark, data_dir))


# Panels of each dashboard, as (query, drawn over time or shown as one number).
HOST_DASHBOARD = {
    "host_swap_pct": (monitoring.host_swap_pct, False), "host_running_procs": (monitoring.host_running_procs, False),
    "host_load1": (monitoring.host_load1, False), "host_uptime_hours": (monitoring.host_uptime_hours, False),
    "host_memory_pct": (monitoring.host_memory_pct, False), "host_cpu_pct": (monitoring.host_cpu_pct, False),
    "host_disk_pct": (monitoring.host_disk_pct, False), "host_net_tx_mb": (monitoring.host_net_tx_mb, True),
    "host_net_rx_mb": (monitoring.host_net_rx_mb, True), "host_disk_read_mb": (monitoring.host_disk_read_mb, True),
    "host_disk_write_mb": (monitoring.host_disk_write_mb, True),
    "host_cpu_core_pct": (monitoring.host_cpu_core_pct, True),
}
DB_DASHBOARD = {
    "db_shared_buffers_gb": (monitoring.db_shared_buffers_gb, False), "db_lock_series": (monitoring.db_lock_series, False),
    "db_table_count": (monitoring.db_table_count, False), "db_autovacuum": (monitoring.db_autovacuum, False),
    "db_tps": (monitoring.db_tps, True), "db_cache_hit_pct": (monitoring.db_cache_hit_pct, True),
    "db_max_connections": (monitoring.db_max_connections, False), "db_insert_rate": (monitoring.db_insert_rate, True),
    "db_size_gb": (monitoring.db_size_gb, False), "db_block_read_rate": (monitoring.db_block_read_rate, True),
    "db_connections": (monitoring.db_connections, False),
}
COIN_DASHBOARD = {
    "coin_change_24h": (market.coin_change_24h, False), "coin_volume_to_cap": (market.coin_volume_to_cap, False),
    "coin_ath_change": (market.coin_ath_change, False), "coin_ath_price": (market.coin_ath_price, False),
    "coin_rank": (market.coin_rank, False), "coin_supply": (market.coin_supply, False),
    "coin_volume_rate": (market.coin_volume_rate, True), "coin_change_7d": (market.coin_change_7d, True),
    "coin_min_price_1h": (market.coin_min_price_1h, False), "coin_market_cap_sum": (market.coin_market_cap_sum, True),
    "coin_max_price_1h": (market.coin_max_price_1h, False), "coin_avg_price_5m": (market.coin_avg_price_5m, True),
    "coin_price": (market.coin_price, True),
}
PANEL_KEYS = ["exporter", "coin", "datname", "device", "cpu"]
LONGEST_WINDOW_S = 3600


def host_vectors(samples: DataFrame, grid: T.Grid) -> list[DataFrame]:
    """What the host dashboard's panels draw from: gauges now, and counter rates over one and five minutes."""
    is_counter = F.col("metric").endswith("_total")
    others = samples.filter(is_counter & (F.col("metric") != monitoring.CPU_SECONDS))
    idle = monitoring.idle_cpu(samples)
    return [shared.instants(samples.filter(~is_counter), monitoring.SERIES, grid),
            shared.rates(others.unionByName(idle), monitoring.SERIES, grid, 60), shared.rates(idle, monitoring.SERIES, grid, 300)]


def db_vectors(samples: DataFrame, grid: T.Grid) -> list[DataFrame]:
    """What the database dashboard's panels draw from: gauges now, and counter rates over five minutes."""
    is_counter = F.col("metric").isin(monitoring_jobs.COUNTER_METRICS)
    return [shared.instants(samples.filter(~is_counter), monitoring.SERIES, grid),
            shared.rates(samples.filter(is_counter), monitoring.SERIES, grid, 300)]


#: Trailing windows of the coin dashboard's panels, in seconds.
COIN_WINDOWS = {"price_usd": [300, 3600], "price_change_24h_percent": [300], "volume_to_market_cap_ratio": [600],
                "ath_change_percent": [900]}


def coin_vectors(samples: DataFrame, grid: T.Grid) -> list[DataFrame]:
    """What the coin dashboard's panels draw from: gauges now and over their windows, and the rate of traded volume."""
    keys = ["metric", *market.SERIES]
    return [shared.instants(samples, keys, grid),
            shared.windows(samples, keys, grid, {M.COIN_PREFIX + name: lengths for name, lengths in COIN_WINDOWS.items()}),
            shared.rates(market.coin_metric(samples, "total_volume_usd"), keys, grid, 300)]


def panels(vectors: DataFrame, dashboard: dict) -> DataFrame:
    """Everything a dashboard shows for one chosen host, server or coin: ``(panel, keys, t, value)``.

    ``vectors`` holds the stored vectors of the chosen series.  Panels drawn over time
    give every row; the others their latest non-NULL value per series.  A key column
    that a panel lacks is ''.
    """
    drawn = {True: [], False: []}
    for name, (query, over_time) in dashboard.items():
        rows = query(vectors, shared.StoredVectors())
        keys = [F.coalesce(F.col(k), F.lit("")).alias(k) if k in rows.columns else F.lit("").alias(k) for k in PANEL_KEYS]
        drawn[over_time].append(rows.select(F.lit(name).alias("panel"), *keys, "t", F.col("value").cast("double").alias("value")))
    numbers = reduce(DataFrame.unionByName, drawn[False]).filter(F.col("value").isNotNull())
    latest = numbers.groupBy("panel", *PANEL_KEYS).agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value"))
    return reduce(DataFrame.unionByName, drawn[True], latest)


def _covered(df: DataFrame, ts_col: str, start_us: int | None = None, end_us: int | None = None,
             last_s: int | None = None) -> T.Grid:
    """Minute grid of a dashboard's time range (fixed, or the last ``last_s`` seconds), within the data's own range."""
    low, high = df.agg(F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))).first()
    if low is None:
        return T.grid_between(1, 0, STEP_S)
    if last_s is not None:
        start_us, end_us = high - last_s * T.US, high
    return T.grid_between(max(low, start_us), min(high, end_us), STEP_S)


def _within(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Samples that some window of a dashboard's panels can hold."""
    first, last = grid.span_us
    return samples.filter((F.col("ts") > F.timestamp_micros(F.lit(first - LONGEST_WINDOW_S * T.US)))
                          & (F.col("ts") <= F.timestamp_micros(F.lit(last))))


def dashboard_refresh(spark: SparkSession, data_dir: str, host: str = "node-00-00:9100", server: str = "pg-00-00:9187",
                      symbol: str = "aur", host_from_us: int = 1_793_579_400 * T.US,
                      host_to_us: int = 1_793_622_600 * T.US, server_hours: int = 6, coin_hours: int = 24) -> DataFrame:
    """All panels of the host, database and coin dashboards for one host, server and coin.

    The host dashboard covers a fixed time range, the others the hours up to the
    latest data.  The chosen series of each range are stored once.  At most three
    passes over them compute the vectors of all panels of a dashboard together.
    """
    samples, polls = read_samples(spark, data_dir), read_polls(spark, data_dir)
    out = fresh_dir(spark, "dashboard_refresh")
    host_grid = _covered(samples, "ts", host_from_us, host_to_us)
    db_grid = _covered(samples, "ts", last_s=server_hours * 3600)
    coin_grid = _covered(polls, "polled_at", last_s=coin_hours * 3600)
    coins = M.samples(polls.withColumnRenamed("polled_at", "ts").transform(_within, coin_grid).withColumnRenamed(
        "ts", "polled_at"), dedupe=False).filter(F.col("symbol") == symbol)
    parts = [
        ("host", select_series(_within(samples, host_grid), equal={"instance": host}), SAMPLES, host_grid, host_vectors, HOST_DASHBOARD),
        ("db", select_series(_within(samples, db_grid), equal={"instance": server}), SAMPLES, db_grid, db_vectors, DB_DASHBOARD),
        ("coin", coins, MARKET_SAMPLES, coin_grid, coin_vectors, COIN_DASHBOARD),
    ]
    shown = []
    for name, chosen, schema, grid, passes, dashboard in parts:
        write_partitioned(chosen, f"{out}/{name}")
        vectors = reduce(DataFrame.unionByName, passes(read_partitioned(spark, f"{out}/{name}", schema), grid))
        vectors.write.parquet(f"{out}/{name}-vectors")
        shown.append(panels(spark.read.schema(vectors.schema).parquet(f"{out}/{name}-vectors"), dashboard))
    return reduce(DataFrame.unionByName, shown)
