"""Streams equal their batch definitions, across file splits, copies in later files and a restart."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import diff, rows_of
from reelscope.operators import market as M
from reelscope.operators import series as T
from reelscope.plans import market_jobs, monitoring_jobs
from reelscope.sources.metrics import read_polls, read_samples
from reelscope.streaming import jobs as S
from reelscope.streaming.changelog import changelog_writer, current, late_rows
from reelscope.streaming.market import poll_converter


def _land(df, folder, parts):
    """Write ``df`` as several files, landed one after another (file names keep the order)."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    bounds = [n * k // parts for k in range(parts + 1)]
    for k in range(parts):
        piece = ordered.filter((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1])).drop("_i")
        piece.coalesce(1).write.parquet(f"{folder}/part{k}")


def _run_in_two_starts(spark, tmp_path, table_df, run, parts=3):
    """Land the first two parts, run; land the rest, run again from the same checkpoint."""
    staged = tmp_path / f"staged-{uuid.uuid4().hex[:8]}"
    _land(table_df, str(staged), parts)
    inbox = tmp_path / f"inbox-{uuid.uuid4().hex[:8]}"
    inbox.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for first, last in [(0, 2), (2, parts)]:
        for k in range(first, last):
            for f in (staged / f"part{k}").glob("*.parquet"):
                f.rename(inbox / f"{k:03d}-{f.name}")
        query = run(spark, str(inbox), out, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    return out


def test_stream_market_samples_equals_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    polls = read_polls(spark, data_dir)
    # Re-land a few polls again at the end: copies arrive in a later file than their originals.
    copies = polls.orderBy("poll_id").limit(5)
    out = _run_in_two_starts(spark, tmp_path, polls.unionByName(copies), S.run_market_samples)
    got = rows_of(S.read_market_samples(spark, out).toPandas())
    want = rows_of(market_jobs.market_samples(spark, data_dir).toPandas())
    assert diff(got, want) is None


def test_stream_latest_gauge_keeps_last_value(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = _run_in_two_starts(spark, tmp_path, read_polls(spark, data_dir), S.run_latest_gauge)
    got = current(spark, out, ["metric", "exporter", "coin", "symbol", "endpoint"]).select(
        "metric", "exporter", "coin", "symbol", "endpoint", "ts", "value")
    samples = M.samples(read_polls(spark, data_dir))
    keys = ["metric", "exporter", "coin", "symbol", "endpoint"]
    want = samples.groupBy(*keys).agg(F.max(F.struct("ts", "value")).alias("l")).select(
        *keys, "l.ts", "l.value")
    assert diff(rows_of(got.toPandas()), rows_of(want.toPandas())) is None


def test_stream_rate_equals_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    out = _run_in_two_starts(spark, tmp_path, read_samples(spark, data_dir), S.run_rate)
    got = rows_of(S.read_rate(spark, out).toPandas())
    want = rows_of(monitoring_jobs.ts_rate(spark, data_dir).toPandas())
    assert diff(got, want) is None


def test_stream_alerts_equal_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    out = _run_in_two_starts(spark, tmp_path, read_samples(spark, data_dir), S.run_alerts)
    running = S.read_alerts(spark, out).count()
    (inbox,) = tmp_path.glob("inbox-*")
    for _ in range(2):  # closing again adds nothing
        query = S.close_alerts(spark, str(inbox), out, str(tmp_path / "ckpt"))
        query.awaitTermination()
        assert query.exception() is None
    got = rows_of(S.read_alerts(spark, out).toPandas())
    assert running > 0  # appended while samples came in
    want_df = monitoring_jobs.alert_high_cpu(spark, data_dir).unionByName(
        monitoring_jobs.alert_low_memory(spark, data_dir)).unionByName(
        monitoring_jobs.alert_db_connections(spark, data_dir))
    want = rows_of(want_df.toPandas())
    assert len(want) > 0
    assert diff(got, want) is None


def test_closing_appends_the_last_firings(spark, tmp_path):
    """Samples made up for the test: a host is short of memory until the recording ends."""
    rows = spark.range(8).selectExpr(
        "'node_memory_MemAvailable_bytes' metric", """'{instance="a"}' labels""",
        "timestamp'2026-11-02 12:00:10' + make_dt_interval(0, 0, id) ts", "1.0D * id value")
    source, out, checkpoint = (str(tmp_path / name) for name in ("samples", "out", "ckpt"))
    rows.coalesce(1).write.parquet(source)
    S.run_alerts(spark, source, out, checkpoint).awaitTermination()
    assert S.read_alerts(spark, out).count() == 0  # a late row could still change each firing
    S.close_alerts(spark, source, out, checkpoint).awaitTermination()
    got = sorted((r["t"].minute, r["value"]) for r in S.read_alerts(spark, out).collect())
    assert got == [(minute, minute - 1.0) for minute in range(1, 8)]


def test_stream_over_time_equals_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    samples = read_samples(spark, data_dir)
    out = _run_in_two_starts(spark, tmp_path, samples, S.run_over_time)
    got = S.read_over_time(spark, out)
    lo, hi = samples.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    step = 60_000_000
    grid = T.fixed_grid(-(-lo // step) * step, -(-hi // step) * step + 4 * step, 60)
    want = T.over_time(samples, ["metric", "labels"], grid, 300, ("mean", "min", "max", "count"))
    assert diff(rows_of(got.toPandas()), rows_of(want.toPandas())) is None


def test_rows_behind_the_watermark_are_counted(spark, tmp_path):
    """Samples made up for the test: the third file is hours older than the first two."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for k, hour in enumerate([12, 13, 3]):
        one = spark.sql(f"select 'm' metric, '{{}}' labels, timestamp'2026-11-02 {hour:02d}:00:10' ts, {k}.0D value")
        one.coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        for f in (tmp_path / f"part{k}").glob("*.parquet"):
            f.rename(inbox / f"{k}.parquet")
    query = S.run_over_time(spark, str(inbox), str(tmp_path / "log"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None and late_rows(query) == 1
    assert S.read_over_time(spark, str(tmp_path / "log")).count() == 10


def test_copies_of_polls_add_nothing_however_late(spark, tmp_path):
    """Polls made up for the test: the third file holds a copy a week old and a late new poll."""
    convert = poll_converter(str(tmp_path / "out"))
    schema = "poll_id long, exporter string, polled_at timestamp, endpoint string, status int, duration_seconds double, body string"
    polls = [(k, "x", dt.datetime(2026, 11, day, 12, tzinfo=dt.timezone.utc), "/coins", 200, 0.5, "[]") for k, day in [(1, 2), (2, 2), (3, 9), (4, 2)]]
    batches = [[polls[0], polls[1], polls[0]], [polls[2]], [polls[0], polls[3]]]
    for number, rows in enumerate(batches):
        for _ in range(2):  # each batch is run again, as after a failure
            convert(spark.createDataFrame(rows, schema), number)
    up = S.read_market_samples(spark, str(tmp_path / "out")).where("metric = 'custom_exporter_up'")
    assert sorted(r["ts"].day for r in up.collect()) == [2, 2, 2, 9]


def test_changelog_reads_snapshots_and_the_batches_after(spark, tmp_path):
    log = tmp_path / "log"
    write = changelog_writer(str(log), ["k"], segment=2)
    want = {}
    for number in range(7):
        rows = [("a", float(number)), (f"k{number}", 1.0)]
        want.update(rows)
        for _ in range(1 + number % 2):  # some batches are run again after a failure
            write(spark.createDataFrame(rows, "k string, v double"), number)
        assert {r.k: r.v for r in current(spark, str(log), ["k"]).collect()} == want
    # A snapshot that was not finished is passed over, and one that is finished stands for older batches.
    next((log / "snapshots" / "segment=3").glob("*/_SUCCESS")).unlink()
    (log / "segments" / "segment=0").rename(tmp_path / "moved")
    assert {r.k: r.v for r in current(spark, str(log), ["k"]).collect()} == want
