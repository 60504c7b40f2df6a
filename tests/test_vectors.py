"""The composable vector operators rebuild dashboard panels exactly."""

from pyspark.sql import functions as F

from compare import diff, rows_of
from reelscope.functions.labels import label_value
from reelscope.operators import series as T
from reelscope.operators import vectors as V
from reelscope.plans import monitoring_jobs
from reelscope.sources.metrics import read_samples


def _setup(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    samples = read_samples(spark, data_dir)
    return data_dir, samples, T.grid_over(samples, "ts", 60)


def test_memory_panel_from_vector_operators(spark, data_root):
    data_dir, samples, grid = _setup(spark, data_root)
    avail = T.instant(V.select_series(samples, "node_memory_MemAvailable_bytes"), ["metric", "labels"], grid)
    total = T.instant(V.select_series(samples, "node_memory_MemTotal_bytes"), ["metric", "labels"], grid)
    used = V.scalar_op(V.binary_op(avail, V.filter_value(total, ">", 0), "/"), lambda v: 100 * (1 - v))
    got = used.select(label_value(F.col("labels"), "instance").alias("instance"), "t", "value")
    want = monitoring_jobs.host_memory_pct(spark, data_dir)
    assert diff(rows_of(got.toPandas()), rows_of(want.toPandas())) is None


def test_connection_limit_panel_from_aggregate(spark, data_root):
    data_dir, samples, grid = _setup(spark, data_root)
    limits = T.instant(V.select_series(samples, "pg_settings_max_connections"), ["metric", "labels"], grid)
    got = V.aggregate(limits, "sum", ["instance"])
    want = monitoring_jobs.db_max_connections(spark, data_dir)
    assert diff(rows_of(got.select("instance", "t", "value").toPandas()), rows_of(want.toPandas())) is None


def test_regex_matcher_is_anchored(spark, data_root):
    _, samples, _ = _setup(spark, data_root)
    partial = V.select_series(samples, "node_cpu_seconds_total", matching={"mode": "idl"}).count()
    whole = V.select_series(samples, "node_cpu_seconds_total", matching={"mode": "idle|user"}).count()
    idle = V.select_series(samples, "node_cpu_seconds_total", equal={"mode": "idle"}).count()
    assert partial == 0 and whole > idle > 0


def test_last_not_null_skips_nulls_and_nan(spark):
    rows = [("a", 1, 1.0), ("a", 2, None), ("a", 3, float("nan")), ("b", 5, 2.0)]
    df = spark.createDataFrame(rows, "labels string, t int, value double")
    got = {r.labels: (r.t, r.value) for r in V.last_not_null(df, ["labels"]).collect()}
    assert got == {"a": (1, 1.0), "b": (5, 2.0)}


def test_catalog_sql_views_answer_like_the_dataframe_query(spark, data_root):
    from reelscope.plans import catalog_jobs
    from reelscope.plans.catalog_sql import genre_ratings_sql

    data_dir = f"{data_root}/sf0.1"
    got = rows_of(genre_ratings_sql(spark, data_dir).toPandas())
    want = rows_of(catalog_jobs.genre_ratings(spark, data_dir).toPandas())
    assert len(want) > 0 and diff(got, want) is None


def test_partitioned_sample_store_prunes_days(spark, data_root, tmp_path):
    from reelscope.schemas import SAMPLES
    from reelscope.sources.metrics import read_partitioned, write_partitioned

    samples = read_samples(spark, f"{data_root}/sf0.001")
    write_partitioned(samples, str(tmp_path / "store"))
    back = read_partitioned(spark, str(tmp_path / "store"), SAMPLES, first_day="2026-11-02", last_day="2026-11-02")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert back.count() == samples.count()
    assert read_partitioned(spark, str(tmp_path / "store"), SAMPLES, first_day="2026-11-03").count() == 0


def test_partitioned_sample_store_reads_one_host(spark, tmp_path):
    from reelscope.schemas import SAMPLES
    from reelscope.sources.metrics import read_partitioned, write_partitioned

    samples = spark.range(200_000).selectExpr(
        "'m' metric", """concat('{instance="h', id % 10, '"}') labels""", "timestamp'2026-11-02 00:00:00' + make_dt_interval(0, 0, 0, id / 10) ts", "1.0D * id value")
    write_partitioned(samples, str(tmp_path / "store"))
    one = read_partitioned(spark, str(tmp_path / "store"), SAMPLES, instance="h3")
    assert len(one.collect()) == 20_000
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000
