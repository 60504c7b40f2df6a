"""Gauge resampling against a direct carry-forward over every series."""

import bisect

import pandas as pd
from pyspark.sql import functions as F

from compare import diff, rows_of
from reelscope.operators import market as M
from reelscope.operators.resample import carry_forward
from reelscope.plans import market_jobs
from reelscope.sources.metrics import read_polls

STEP_US = 15_000_000


def carried(samples: pd.DataFrame, end_us: dict) -> pd.DataFrame:
    out = []
    samples = samples.assign(us=samples.ts.astype("int64") // 1000)
    for key, g in samples.groupby(["metric", "exporter", "coin", "symbol"], dropna=False):
        g = g.sort_values("us")
        times, values = list(g.us), list(g.value)
        t = -(-times[0] // STEP_US) * STEP_US
        while t <= end_us[key[1]] // STEP_US * STEP_US:
            out.append((*key, t, values[bisect.bisect_right(times, t) - 1]))
            t += STEP_US
    df = pd.DataFrame(out, columns=["metric", "exporter", "coin", "symbol", "ts", "value"])
    df["ts"] = pd.to_datetime(df.ts, unit="us", utc=True)
    return df.replace({float("nan"): None})


def test_gauge_resample_carries_every_gauge_forward(spark, data_root):
    data_dir = f"{data_root}/odd"
    polls = read_polls(spark, data_dir)
    ends = polls.groupBy("exporter").agg(F.max(F.unix_micros("polled_at")).alias("end")).collect()
    want = carried(M.samples(polls).toPandas(), {r.exporter: r.end for r in ends})
    got = market_jobs.gauge_resample(spark, data_dir).toPandas()
    assert diff(rows_of(got), rows_of(want)) is None


def test_long_held_value_has_every_scrape_once(spark):
    """A gauge made up for the test: set twice, ten hours apart, and read until the next day."""
    held = spark.sql("""select * from values ('a', timestamp'2026-11-02 00:00:07', 1.0D), ('a', timestamp'2026-11-02 10:00:00', 2.0D)
        as t(host, ts, value)""")
    ends = spark.sql("select 'a' host, timestamp'2026-11-03 00:00:00' _end")
    got = carry_forward(held, ["host"], ends, "host", 15).groupBy("value").agg(
        F.count("ts").alias("n"), F.count_distinct("ts").alias("times"), F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"))
    rows = {r.value: (r.n, r.times, (r["last"] - r["first"]) // STEP_US) for r in got.collect()}
    assert rows == {1.0: (2399, 2399, 2398), 2.0: (3361, 3361, 3360)}
