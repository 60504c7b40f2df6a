"""Stored candles and measurements around incidents, on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.plans import candles, monitoring, oncall

START = dt.datetime(2026, 11, 2, 12, tzinfo=dt.timezone.utc)
PRICES = "exporter string, coin string, symbol string, ts timestamp, value double"


def _prices(spark, *minutes_and_values):
    return spark.createDataFrame([("x", "c", "s", START + dt.timedelta(minutes=m), v) for m, v in minutes_and_values], PRICES)


def test_candles_outlast_their_samples(spark, tmp_path):
    table = str(tmp_path / "candles")
    candles.keep_candles(_prices(spark, (0, 5.0), (1, 9.0), (4, 7.0), (6, 3.0), (7, 4.0)), table)
    # The first seven minutes have expired; the last price has come twice, and one is new.
    candles.keep_candles(_prices(spark, (7, 4.0), (7, 4.0), (61, 8.0)), table)
    got = {(r["seconds"], r["starts_at"].hour, r["starts_at"].minute): (r["open"], r["high"], r["low"], r["close"], r["prices"])
           for r in candles.read_candles(spark, table).withColumn("starts_at", F.to_utc_timestamp("starts_at", F.current_timezone())).collect()}
    assert got[300, 12, 0] == (5.0, 9.0, 5.0, 7.0, 3) and got[300, 12, 5] == (3.0, 4.0, 3.0, 4.0, 2)
    assert got[3600, 12, 0] == (5.0, 9.0, 3.0, 4.0, 5) and got[3600, 13, 0] == (8.0, 8.0, 8.0, 8.0, 1)
    assert got[86_400, 0, 0] == (5.0, 9.0, 3.0, 8.0, 6) and len(got) == 6


def test_changes_during_an_incident(spark):
    rng = np.random.default_rng(2)
    at = lambda minute: START + dt.timedelta(minutes=float(minute))
    found = spark.createDataFrame([("high_cpu", "a", at(90), at(95))], "alert string, instance string, started_at timestamp, ended_at timestamp")
    minutes = np.arange(0, 120) + 0.5
    series = {"load": rng.normal(size=120) + 5 * (minutes > 89), "flat": np.ones(120), "late": rng.normal(size=120)}
    rows = [("a", m, "{}", at(t), float(v)) for m, values in series.items() for t, v in zip(minutes, values, strict=True) if m != "late" or t > 89]
    rows += [("b", "load", "{}", at(t), 1.0) for t in minutes]
    got = {r["metric"]: r for r in oncall.changes_during(found, spark.createDataFrame(rows, "instance string, metric string, labels string, ts timestamp, value double")).collect()}
    near, during = (minutes > 29) & (minutes <= 95), minutes > 89
    assert set(got) == {"load", "flat"} and got["flat"]["correlation"] is None
    assert got["load"]["mean_before"] == pytest.approx(series["load"][near & ~during].mean())
    assert got["load"]["mean_during"] == pytest.approx(series["load"][near & during].mean())
    assert got["load"]["correlation"] == pytest.approx(np.corrcoef(series["load"][near], during[near])[0, 1])


def test_disk_forecast(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    lines = {"shrinks": [(0, 60.0), (30, 30.0)], "grows": [(0, 1.0), (30, 2.0)], "same": [(0, 5.0), (30, 5.0)], "once": [(10, 7.0)],
             "full": [(0, 9.0), (1, 0.0), (2, 0.0), (30, 0.0)], "old": [(-31, 5.0)]}
    rows = [("node_filesystem_free_bytes", f'{{instance="{name}"}}', at(m), v) for name, line in lines.items() for m, v in line * 2]
    frame = spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")
    got = {r["instance"]: (r["free_bytes"], r["bytes_per_hour"], r["hours_left"]) for r in monitoring.disk_forecast(frame).collect()}
    assert got["shrinks"] == pytest.approx((30.0, -60.0, 0.5)) and got["grows"] == pytest.approx((2.0, 2.0, None))
    assert got["same"] == (5.0, 0.0, None) and got["once"] == (7.0, None, None) and "old" not in got
    assert got["full"][0] == 0.0 and got["full"][2] == 0.0
