"""Time-series operators evaluated on a time grid, without a per-series sort.

Model: a sample is ``(metric, <series columns>, ts, value)``; a series is a
set of key columns; results are ``(<keys>, t, value)`` rows, one per series
and grid time ``t`` (a multiple of ``step`` seconds since the epoch).  A window
ending at ``t`` covers the left-open interval ``(t - range, t]``.

Execution plan (``range`` a multiple of ``step``, as on every dashboard):

1. every sample falls in one bucket ``(b - step, b]`` with ``b`` on the grid;
   aggregate per ``(series, bucket)``.  The aggregate has a map-side partial
   step, so repeated copies of a sample and a series holding a third of all
   rows both collapse before the shuffle;
2. fan each bucket summary out to the ``range / step`` grid times whose window
   contains it, and merge per ``(series, t)``.  A group there holds at most
   ``range / step`` summaries, whatever the size of the data.

Nothing is partitioned by series alone and nothing is ordered across a
whole series, so a hot series never lands in one task.  The counter rate
needs the samples in time order only *inside* one window; it sorts the few
bucket summaries of that window with array functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US = 1_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ..., end`` in epoch microseconds.

    ``start`` and ``end`` are columns (usually scalar subqueries over the
    input's time range) or literals.  ``span_us`` holds literal bounds, which
    the operators turn into a time filter on the scan.
    """

    start_us: Column
    end_us: Column
    step_s: int
    span_us: tuple[int, int] | None = None

    def instant(self, samples: DataFrame, keys: list[str], lookback_s: int = 300) -> DataFrame:
        return instant(samples, keys, self, lookback_s)

    def over_time(self, samples: DataFrame, keys: list[str], range_s: int, agg: str = "mean") -> DataFrame:
        return over_time(samples, keys, self, range_s, (agg,))

    def rate(self, samples: DataFrame, keys: list[str], range_s: int) -> DataFrame:
        return rate(samples, keys, self, range_s)


def grid_over(df: DataFrame, ts_col: str, step_s: int) -> Grid:
    """Grid of every multiple of ``step_s`` between the earliest and latest ``ts_col`` of ``df``.

    The bounds are one aggregate over the time column, used as scalar
    subqueries: they cost a scan of one column and no join.
    """
    step_us = step_s * US
    bounds = df.agg(F.min(F.unix_micros(F.col(ts_col))).alias("lo"), F.max(F.unix_micros(F.col(ts_col))).alias("hi"))
    start = bounds.select(F.ceil(F.col("lo") / step_us) * step_us).scalar()
    end = bounds.select(F.floor(F.col("hi") / step_us) * step_us).scalar()
    return Grid(start.cast("bigint"), end.cast("bigint"), step_s)


def fixed_grid(start_us: int, end_us: int, step_s: int) -> Grid:
    """Grid with literal bounds (already aligned to the step)."""
    return Grid(F.lit(start_us).cast("bigint"), F.lit(end_us).cast("bigint"), step_s, (start_us, end_us))


def grid_between(start_us: int, end_us: int, step_s: int) -> Grid:
    """Grid of every multiple of the step within two literal times, ends included."""
    step_us = step_s * US
    return fixed_grid(-(-start_us // step_us) * step_us, end_us // step_us * step_us, step_s)


def prepare(samples: DataFrame, keys: list[str], grid: Grid, range_s: int) -> DataFrame:
    """Keep the key columns, epoch micros ``_ts`` and ``value``; drop NaN and NULL values.

    With literal grid bounds, only samples that some window can hold are read.
    """
    if grid.span_us is not None:
        first, last = grid.span_us
        samples = samples.filter((F.col("ts") > F.timestamp_micros(F.lit(first - range_s * US)))
                                 & (F.col("ts") <= F.timestamp_micros(F.lit(last))))
    return samples.select(*keys, F.unix_micros(F.col("ts")).alias("_ts"), F.col("value").cast("double").alias("value")) \
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _bucket(step_s: int) -> Column:
    step_us = step_s * US
    return (F.ceil(F.col("_ts") / F.lit(step_us)) * F.lit(step_us)).cast("bigint")


def _fan_out(df: DataFrame, range_s: int | Column, grid: Grid) -> DataFrame:
    """Each bucket row -> one row per grid time whose window contains the bucket."""
    step_us = grid.step_s * US
    hops = (range_s / grid.step_s).cast("int") if isinstance(range_s, Column) else range_s // grid.step_s
    t = F.col("_b") + F.col("_k").cast("bigint") * F.lit(step_us).cast("bigint")
    if isinstance(hops, int) and hops == 1:
        fanned = df.withColumn("_t", F.col("_b"))
    else:
        fanned = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(hops) - 1))).withColumn("_t", t).drop("_k")
    return fanned.filter((F.col("_t") >= grid.start_us) & (F.col("_t") <= grid.end_us)).drop("_b")


def _check(range_s: int, grid: Grid) -> None:
    if range_s <= 0 or range_s % grid.step_s:
        raise ValueError("the window range must be a positive multiple of the grid step")


def _finish(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    return df.select(*keys, F.timestamp_micros(F.col("_t")).alias("t"), value.alias("value"))


_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}
BLOCKS_FROM_HOPS = 16


def _steps(start: Column, stop: Column) -> Column:
    """``start..stop`` as an array, empty when ``stop < start`` (``sequence`` would count down)."""
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<bigint>"))


def _merge_windows(per_bucket: DataFrame, keys: list[str], range_s: int, grid: Grid,
                   stats: dict[str, str]) -> DataFrame:
    """Combine per-bucket statistics into per-window ones (sum, min or max of each column).

    Short windows fan every bucket out to the ``range / step`` grid times that
    contain it.  Long windows first combine buckets into blocks of about
    sqrt(range / step) buckets: a block fans out to the grid times whose window
    holds it whole, and a bucket only to the few edge times where its block is
    cut, which divides the fan-out by about four for one-hour windows on a
    one-minute grid.
    """
    hops = range_s // grid.step_s
    merge = [_MERGE[how](c).alias(c) for c, how in stats.items()]
    if hops < BLOCKS_FROM_HOPS:
        return _fan_out(per_bucket, range_s, grid).groupBy(*keys, "_t").agg(*merge)
    step_us = grid.step_s * US
    size = int(round(math.sqrt(hops)))
    indexed = per_bucket.withColumn("_i", (F.col("_b") / F.lit(step_us)).cast("bigint")).withColumn(
        "_k", F.ceil(F.col("_i") / F.lit(size)).cast("bigint"))
    i, k = F.col("_i"), F.col("_k")
    blocks = indexed.groupBy(*keys, "_k").agg(*merge).select(
        *keys, F.explode(_steps(k * size, (k - 1) * size + hops)).alias("_slot"), *stats)
    edges = indexed.select(
        *keys, F.explode(F.concat(_steps(i, k * size - 1), _steps((k - 1) * size + hops + 1, i + hops - 1)))
        .alias("_slot"), *stats)
    contributions = blocks.unionByName(edges).withColumn("_t", F.col("_slot") * F.lit(step_us))
    within = contributions.filter((F.col("_t") >= grid.start_us) & (F.col("_t") <= grid.end_us))
    return within.groupBy(*keys, "_t").agg(*merge)


def instant(samples: DataFrame, keys: list[str], grid: Grid, lookback_s: int = 300) -> DataFrame:
    """Newest sample value of each series within ``(t - lookback, t]`` at every grid time."""
    _check(lookback_s, grid)
    s = prepare(samples, keys, grid, lookback_s)
    # max_by keeps fixed-width buffers, so both steps run as hash aggregates.
    newest = s.groupBy(*keys, _bucket(grid.step_s).alias("_b")).agg(
        F.max("_ts").alias("_nt"), F.max_by("value", "_ts").alias("_nv"))
    fanned = _fan_out(newest, lookback_s, grid)
    merged = fanned.groupBy(*keys, "_t").agg(F.max_by("_nv", "_nt").alias("_nv"))
    return _finish(merged, keys, F.col("_nv"))


def _distinct_bucket_samples(s: DataFrame, keys: list[str], step_s: int) -> DataFrame:
    """Per (series, bucket): the distinct ``(ts, value)`` samples, sorted by time."""
    return s.groupBy(*keys, _bucket(step_s).alias("_b")).agg(
        F.array_sort(F.collect_set(F.struct("_ts", "value"))).alias("_s"))


def _bucket_statistics(s: DataFrame, keys: list[str], step_s: int) -> DataFrame:
    """Per (series, bucket): sum, number, minimum and maximum of the distinct samples."""
    return _distinct_bucket_samples(s, keys, step_s).select(
        *keys, "_b",
        F.aggregate("_s", F.lit(0.0), lambda acc, x: acc + x["value"]).alias("_sum"),
        F.size("_s").cast("bigint").alias("_n"),
        F.array_min(F.transform("_s", lambda x: x["value"])).alias("_min"),
        F.array_max(F.transform("_s", lambda x: x["value"])).alias("_max"),
    )


def over_time(samples: DataFrame, keys: list[str], grid: Grid, range_s: int,
              aggs: tuple[str, ...] = ("mean",)) -> DataFrame:
    """Trailing-window statistics of each series: any of mean, min, max, count, sum.

    Repeated copies of a sample (same series and time) count once.  Returns
    one column per requested statistic (``value`` when only one is asked for).
    """
    _check(range_s, grid)
    s = prepare(samples, keys, grid, range_s)
    if set(aggs) <= {"min", "max"}:
        # Repeated copies cannot change an extreme: plain hash aggregates suffice.
        per_bucket = s.groupBy(*keys, _bucket(grid.step_s).alias("_b")).agg(
            F.min("value").alias("_min"), F.max("value").alias("_max"))
        merged = _merge_windows(per_bucket, keys, range_s, grid, {"_min": "min", "_max": "max"})
        stats = {"min": F.col("_min"), "max": F.col("_max")}
        return merged.select(*keys, F.timestamp_micros(F.col("_t")).alias("t"),
                             *[stats[a].alias("value" if len(aggs) == 1 else a) for a in aggs])
    merged = _merge_windows(_bucket_statistics(s, keys, grid.step_s), keys, range_s, grid,
                            {"_sum": "sum", "_n": "sum", "_min": "min", "_max": "max"})
    stats = {
        "mean": F.col("_sum") / F.col("_n"),
        "sum": F.col("_sum"),
        "count": F.col("_n"),
        "min": F.col("_min"),
        "max": F.col("_max"),
    }
    if len(aggs) == 1:
        return _finish(merged, keys, stats[aggs[0]])
    return merged.select(*keys, F.timestamp_micros(F.col("_t")).alias("t"), *[stats[a].alias(a) for a in aggs])


def over_windows(samples: DataFrame, keys: list[str], grid: Grid, ranges: dict[str, list[int]]) -> DataFrame:
    """Mean, minimum and maximum over several trailing windows at once, which differ by metric.

    ``ranges`` lists the window lengths in seconds of each metric; ``keys`` include
    ``metric``.  The samples are read and put in buckets once for all windows.
    Returns ``(<keys>, range_s, t, mean, min, max)``.
    """
    lengths = sorted({length for listed in ranges.values() for length in listed})
    for length in lengths:
        _check(length, grid)
    s = prepare(samples.filter(F.col("metric").isin(list(ranges))), keys, grid, lengths[-1])
    by_metric = F.create_map(*[F.lit(x) for item in ranges.items() for x in item])
    buckets = _bucket_statistics(s, keys, grid.step_s).withColumn("range_s", F.explode(by_metric[F.col("metric")]))
    merged = _fan_out(buckets, F.col("range_s"), grid).groupBy(*keys, "range_s", "_t").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.min("_min").alias("min"), F.max("_max").alias("max"))
    return merged.select(*keys, "range_s", F.timestamp_micros("_t").alias("t"), (F.col("_sum") / F.col("_n")).alias("mean"), "min", "max")


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _resets(sorted_points: Column, prev_value, next_value) -> Column:
    """Sum of the earlier value at every decrease between neighbours of a sorted array."""
    n = F.size(sorted_points)
    pairs = F.zip_with(F.slice(sorted_points, 1, F.greatest(n - 1, F.lit(0))),
                       F.slice(sorted_points, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.when(next_value(b) < prev_value(a), prev_value(a)).otherwise(F.lit(0.0)))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x)


def rate(samples: DataFrame, keys: list[str], grid: Grid, range_s: int) -> DataFrame:
    """Per-second counter rate over ``(t - range, t]`` with reset correction and edge extrapolation.

    Needs two or more samples in the window.  ``delta`` is last minus first plus
    the value before every decrease; the covered span is extended toward the
    window edges by up to half an average sample gap (not past the point where
    the counter would have been zero) and the increase is scaled to the whole
    range.
    """
    _check(range_s, grid)
    s = prepare(samples, keys, grid, range_s)
    buckets = _distinct_bucket_samples(s, keys, grid.step_s).select(
        *keys, "_b",
        F.struct(
            _first(F.col("_s"))["_ts"].alias("t0"), _first(F.col("_s"))["value"].alias("v0"),
            _last(F.col("_s"))["_ts"].alias("t1"), _last(F.col("_s"))["value"].alias("v1"),
            F.size("_s").alias("n"),
            _resets(F.col("_s"), lambda a: a["value"], lambda b: b["value"]).alias("r"),
        ).alias("_p"),
    )
    fanned = _fan_out(buckets, range_s, grid)
    if range_s == grid.step_s:
        merged = fanned.select(*keys, "_t", F.col("_p.t0").alias("t0"), F.col("_p.v0").alias("v0"),
                               F.col("_p.t1").alias("t1"), F.col("_p.v1").alias("v1"),
                               F.col("_p.n").cast("bigint").alias("n"), F.col("_p.r").alias("r"))
    else:
        grouped = fanned.groupBy(*keys, "_t").agg(F.array_sort(F.collect_list("_p")).alias("_ps"))
        ps = F.col("_ps")
        inner = F.aggregate(ps, F.lit(0.0), lambda acc, p: acc + p["r"])
        between = _resets(ps, lambda a: a["v1"], lambda b: b["v0"])
        merged = grouped.select(
            *keys, "_t",
            _first(ps)["t0"].alias("t0"), _first(ps)["v0"].alias("v0"),
            _last(ps)["t1"].alias("t1"), _last(ps)["v1"].alias("v1"),
            F.aggregate(ps, F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"]).alias("n"),
            (inner + between).alias("r"),
        )
    return _finish(merged.filter(F.col("n") >= 2), keys, extrapolated_rate(range_s))


def extrapolated_rate(range_s: int) -> Column:
    """The rate expression over columns t0, v0, t1, v1 (micros / values), n, r and ``_t``."""
    return rate_expression(F.col("_t"), F.col("t0"), F.col("v0"), F.col("t1"), F.col("v1"), F.col("n"), F.col("r"),
                           range_s)


def rate_expression(t_us: Column, t0_us: Column, v0: Column, t1_us: Column, v1: Column, n: Column, resets: Column,
                    range_s: int | Column) -> Column:
    """Extrapolated per-second rate of a window ending at ``t_us`` from its first and
    last samples, sample count and reset correction (NULL when it cannot be computed).

    Times are subtracted as whole microseconds, so a window's rate does not
    depend on its date.
    """
    micros = F.lit(float(US))
    length = (range_s if isinstance(range_s, Column) else F.lit(range_s)).cast("double")
    delta = v1 - v0 + resets
    span = (t1_us - t0_us) / micros
    gap = span / F.nullif(n - 1, F.lit(0))
    head = length - (t_us - t0_us) / micros
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    head = F.when((delta > 0) & (v0 >= 0), F.least(head, span * v0 / delta)).otherwise(head)
    tail = (t_us - t1_us) / micros
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    return F.when((n >= 2) & (span > 0), delta * (span + head + tail) / (span * length))


def rate_of_points(points: Column, t_us: Column, range_s: int | Column) -> Column:
    """Rate of a window from its samples as a time-sorted array of ``(_ts, value)`` structs."""
    first, last = _first(points), _last(points)
    return rate_expression(t_us, first["_ts"], first["value"], last["_ts"], last["value"],
                           F.size(points), _resets(points, lambda a: a["value"], lambda b: b["value"]), range_s)


def window_rates(windows: DataFrame) -> DataFrame:
    """Rate of every row of ``(window_id, ends_at, range_seconds, samples)``, each one window of a counter.

    ``samples`` is a list of ``(ts, value)`` in any order.  Elements outside
    ``(ends_at - range, ends_at]``, without a time or without a number are
    ignored, and copies with one time count once.  Fewer than two samples, or
    no list, give a NULL rate.
    """
    end, length = F.unix_micros("ends_at"), F.col("range_seconds") * US
    points = F.transform("samples", lambda x: F.struct(F.unix_micros(x["ts"]).alias("_ts"), x["value"].alias("value")))
    inside = F.filter(points, lambda x: (x["_ts"] > end - length) & (x["_ts"] <= end) & x["value"].isNotNull()
                      & ~F.isnan(x["value"]))
    ordered = windows.select("window_id", end.alias("_end"), "range_seconds", F.array_sort(inside).alias("_all"))
    once = ordered.withColumn("_points", F.filter(
        "_all", lambda x, i: (i == 0) | (F.get("_all", i - 1)["_ts"] != x["_ts"])))
    rate_value = rate_of_points(F.col("_points"), F.col("_end"), F.col("range_seconds"))
    return once.select("window_id", F.when(F.size("_points") >= 2, rate_value).alias("rate"))
