"""Plan shape: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest

from reelscope.plans import catalog_jobs, market_jobs, monitoring_jobs

JOBS = [
    (catalog_jobs, "top_user_rated"), (catalog_jobs, "genre_ratings"), (catalog_jobs, "top_actors"),
    (catalog_jobs, "budget_vs_revenue"), (catalog_jobs, "genre_timeline"), (catalog_jobs, "grouped_histogram"),
    (market_jobs, "coin_price"), (market_jobs, "coin_volume_rate"), (market_jobs, "alert_price_move"),
    (market_jobs, "gauge_resample"), (monitoring_jobs, "host_cpu_pct"), (monitoring_jobs, "db_tps"),
    (monitoring_jobs, "host_disk_pct"), (monitoring_jobs, "samples_with_target"), (monitoring_jobs, "ts_rate"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_stays_in_the_jvm(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, f"{name}: {bad}"


def test_metric_filter_reaches_the_scan(spark, data_root):
    plan = _plan(monitoring_jobs.host_load1(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,node_load1)" in plan or "In(metric" in plan


def test_projection_is_pruned(spark, data_root):
    plan = _plan(catalog_jobs.most_active_users(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<userid:bigint,rating:double>" in plan


def test_dashboards_on_the_partitioned_store_prune_metrics(spark, data_root, tmp_path):
    from compare import diff, rows_of
    from reelscope.operators import series as T
    from reelscope.plans import monitoring
    from reelscope.schemas import SAMPLES
    from reelscope.sources.metrics import read_partitioned, read_samples, write_partitioned

    data_dir = f"{data_root}/sf0.001"
    write_partitioned(read_samples(spark, data_dir), str(tmp_path / "store"))
    stored = read_partitioned(spark, str(tmp_path / "store"), SAMPLES).drop("day")
    got = monitoring.host_load1(stored, T.grid_over(stored, "ts", 60))
    plan = _plan(got)
    assert "PartitionFilters: [isnotnull(metric" in plan and "(metric" in plan
    want = monitoring_jobs.host_load1(spark, data_dir)
    assert diff(rows_of(got.toPandas()), rows_of(want.toPandas())) is None


def test_sample_store_round_trip_is_exact(spark, data_root):
    from compare import diff, rows_of
    from pyspark.sql import functions as F
    from reelscope.sources.metrics import read_samples, utc_day

    data_dir = f"{data_root}/odd"
    got = monitoring_jobs.samples_roundtrip(spark, data_dir)
    want = read_samples(spark, data_dir).withColumn("day", utc_day(F.col("ts")))
    assert got.count() == want.count()
    assert diff(rows_of(got.toPandas()), rows_of(want.toPandas())) is None
    assert got.filter(F.isnan("value")).count() == want.filter(F.isnan("value")).count() > 0


def test_report_manifest_counts_every_dataset(spark, data_root):
    from reelscope.plans import catalog_jobs

    data_dir = f"{data_root}/sf0.1"
    manifest = {r.name: r.rows for r in catalog_jobs.catalog_report(spark, data_dir).collect()}
    c = catalog_jobs.catalog(spark, data_dir)
    expected = {name: build(c.movies, c.credits).count() for name, build in catalog_jobs.REPORT_DATASETS}
    assert manifest == expected


@pytest.mark.parametrize("name", [
    "genre_ratings", "company_revenue", "top_keywords", "collection_stats", "high_budget_genres", "company_ratings",
    "top_actors", "runtime_by_genre", "budget_vs_revenue", "genre_timeline", "timeline_frames", "grouped_histogram"])
def test_nested_text_is_parsed_once(spark, data_root, name):
    plan = getattr(catalog_jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in f or "regexp_extract_all" in f or "__j_" in f for f in filters)
