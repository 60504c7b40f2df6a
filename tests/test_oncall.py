"""Incidents, data collection and chosen dashboards against direct models of their definitions."""

from datetime import datetime, timedelta, timezone
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import diff, rows_of
from reelscope.operators import series as T
from reelscope.operators.shared import StoredVectors
from reelscope.plans import oncall
from reelscope.sources.metrics import read_samples

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_stored_vectors_equal_those_computed_for_one_panel(spark, data_root):
    samples = read_samples(spark, f"{data_root}/sf0.001")
    low, high = samples.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    grid = T.grid_between(low, high, 60)
    boards = [(oncall.host_vectors, oncall.HOST_DASHBOARD, ("host_disk_pct", "host_cpu_core_pct")),
              (oncall.db_vectors, oncall.DB_DASHBOARD, ("db_size_gb", "db_tps"))]
    for passes, board, names in boards:
        vectors = reduce(DataFrame.unionByName, passes(samples, grid))
        for name in names:
            query = board[name][0]
            alone, stored = query(samples, grid).toPandas(), query(vectors, StoredVectors()).toPandas()
            assert len(alone) and diff(rows_of(stored), rows_of(alone)) is None


def test_windows_of_several_lengths_equal_one_by_one(spark):
    t0 = 1_793_577_600
    rows = [(m, i % 3, (t0 + 17 * i), float(i * 7 % 11)) for m in ("a", "b", "other") for i in range(400)]
    samples = spark.createDataFrame(rows + rows[:50], "metric string, host int, s long, value double").withColumn("ts", F.timestamp_seconds("s"))
    grid, keys = T.fixed_grid(t0 * T.US, (t0 + 7200) * T.US, 60), ["metric", "host"]
    got = T.over_windows(samples, keys, grid, {"a": [60, 1800], "b": [300]}).toPandas()
    want = [T.over_time(samples.where(F.col("metric") == metric), keys, grid, length, ("mean", "min", "max")).toPandas().assign(range_s=length)
            for metric, length in (("a", 60), ("a", 1800), ("b", 300))]
    assert diff(rows_of(got), rows_of(pd.concat(want)[got.columns])) is None
