"""Grid operators against a direct Python model of the window definitions."""

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from reelscope.operators import series as T

SCHEMA = StructType([StructField("metric", StringType()), StructField("labels", StringType()),
                     StructField("ts", TimestampType()), StructField("value", DoubleType())])
T0 = 1_793_577_600  # a minute boundary, in epoch seconds


def _ts(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def make_rows(seed: int = 7):
    """Counters scraped every 15 s with jitter, a reset, repeated rows, NaN and a lone sample."""
    rng = random.Random(seed)
    rows = []
    for series in range(3):
        value = rng.uniform(0, 1000)
        for k in range(120):
            t = round(T0 + 3 + k * 15 + rng.uniform(-0.5, 0.5) + series, 3)
            value += rng.uniform(0, 50)
            if k == 57 and series == 1:
                value = rng.uniform(0, 5)  # counter reset
            rows.append(("c_total", f'{{instance="h{series}"}}', t, value))
            if k % 17 == 0:
                rows.append(("c_total", f'{{instance="h{series}"}}', t, value))  # delivered twice
    rows.append(("c_total", '{instance="h0"}', T0 + 400.25, float("nan")))
    rows.append(("c_total", '{instance="lone"}', T0 + 130.5, 5.0))
    return rows


def model(rows, start, end, step, rng_s, kind):
    """The definitions in plain Python; times are whole microseconds, as floats would lose digits."""
    clean = {(m, l, round(t * 1_000_000), v) for m, l, t, v in rows if not math.isnan(v)}
    by_series = {}
    for m, l, t, v in clean:
        by_series.setdefault((m, l), []).append((t, v))
    out = {}
    for key, pts in by_series.items():
        pts.sort()
        for t in range(start, end + 1, step):
            w = [(ts, v) for ts, v in pts if (t - rng_s) * 1_000_000 < ts <= t * 1_000_000]
            if not w:
                continue
            if kind == "instant":
                out[key + (t,)] = w[-1][1]
            elif kind == "mean":
                out[key + (t,)] = sum(v for _, v in w) / len(w)
            elif kind == "max":
                out[key + (t,)] = max(v for _, v in w)
            elif kind == "rate" and len(w) >= 2:
                delta = w[-1][1] - w[0][1] + sum(a[1] for a, b in zip(w, w[1:]) if b[1] < a[1])
                span = (w[-1][0] - w[0][0]) / 1e6
                gap = span / (len(w) - 1)
                head = (w[0][0] - (t - rng_s) * 1_000_000) / 1e6
                head = gap / 2 if head >= 1.1 * gap else head
                if delta > 0 and w[0][1] >= 0:
                    head = min(head, span * w[0][1] / delta)
                tail = (t * 1_000_000 - w[-1][0]) / 1e6
                tail = gap / 2 if tail >= 1.1 * gap else tail
                out[key + (t,)] = delta * (span + head + tail) / span / rng_s
    return out


@pytest.mark.parametrize("kind,rng_s", [("instant", 300), ("mean", 300), ("max", 3600), ("mean", 3600), ("mean", 1140),
                                         ("rate", 60), ("rate", 300)])
def test_grid_operator_matches_model(spark, kind, rng_s):
    rows = make_rows()
    df = spark.createDataFrame([(m, l, _ts(t), v) for m, l, t, v in rows], SCHEMA).repartition(5)
    start, end, step = T0 + 60, T0 + 1800, 60
    grid = T.fixed_grid(start * 1_000_000, end * 1_000_000, step)
    keys = ["metric", "labels"]
    if kind == "instant":
        result = T.instant(df, keys, grid, rng_s)
    elif kind == "rate":
        result = T.rate(df, keys, grid, rng_s)
    else:
        result = T.over_time(df, keys, grid, rng_s, (kind,))
    got = {(r.metric, r.labels, int(r.t.timestamp())): r.value for r in result.collect()}
    want = model(rows, start, end, step, rng_s, kind)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k


def test_hand_computed_rate(spark):
    # Samples at 5, 20, 35, 50 s after a minute boundary, with a reset between 20 and 35 s.
    rows = [("c_total", '{instance="a"}', _ts(T0 + s), v) for s, v in [(5, 10.0), (20, 20.0), (35, 5.0), (50, 15.0)]]
    df = spark.createDataFrame(rows, SCHEMA)
    grid = T.fixed_grid((T0 + 60) * 1_000_000, (T0 + 60) * 1_000_000, 60)
    (row,) = T.rate(df, ["metric", "labels"], grid, 60).collect()
    # delta = 15 - 10 + 20 = 25 over a 45 s span, extended by 5 s before and 10 s after.
    assert row.value == pytest.approx(25 * (45 + 5 + 10) / 45 / 60)


def test_window_bounds_are_left_open(spark):
    rows = [("g", '{instance="a"}', _ts(T0 + 60), 1.0), ("g", '{instance="a"}', _ts(T0 + 120), 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    grid = T.fixed_grid((T0 + 60) * 1_000_000, (T0 + 180) * 1_000_000, 60)
    got = {int(r.t.timestamp()) - T0: r.value for r in T.over_time(df, ["metric", "labels"], grid, 60, ("max",)).collect()}
    assert got == {60: 1.0, 120: 2.0}


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SAMPLE = st.tuples(
    st.sampled_from(['{instance="a"}', '{instance="b"}']),
    st.one_of(st.integers(0, 1800).map(lambda s: s * 1000),  # on whole seconds, grid boundaries included
              st.integers(0, 1_800_000)),                    # anywhere, to the millisecond
    st.one_of(st.floats(0, 1000, allow_nan=False), st.just(float("nan"))),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SAMPLE, min_size=1, max_size=40))
def test_grid_operators_on_random_samples(spark, samples):
    # One value per series and time (rows equal there are copies), then some copies.
    first = {}
    for labels, ms, value in samples:
        first.setdefault((labels, ms), ("m_total", labels, T0 + ms / 1000, value))
    rows = list(first.values())
    rows += rows[:3]
    df = spark.createDataFrame([(m, l, _ts(t), v) for m, l, t, v in rows], SCHEMA)
    start, end, step = T0, T0 + 1860, 60
    grid = T.fixed_grid(start * 1_000_000, end * 1_000_000, step)
    keys = ["metric", "labels"]
    cases = [("instant", 300, T.instant(df, keys, grid, 300)),
             ("mean", 300, T.over_time(df, keys, grid, 300, ("mean",))),
             ("max", 1200, T.over_time(df, keys, grid, 1200, ("max",))),
             ("rate", 60, T.rate(df, keys, grid, 60)),
             ("rate", 300, T.rate(df, keys, grid, 300))]
    for kind, rng_s, result in cases:
        got = {(r.metric, r.labels, int(r.t.timestamp())): r.value for r in result.collect()}
        want = model(rows, start, end, step, rng_s, kind)
        assert set(got) == set(want), (kind, rng_s)
        for k, v in want.items():
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), (kind, rng_s, k)
