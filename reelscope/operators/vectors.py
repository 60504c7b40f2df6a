"""Composable operators on sample tables and grid vectors.

A *vector* is the result of a grid operator: ``(metric, labels, t, value)``
rows, one per series and grid time (see ``reelscope.operators.series``).
These functions are the building blocks the dashboard queries are made of,
for users who write their own:

* ``select_series``   -- metric name plus equality and anchored-regex label matchers
* ``filter_value``    -- keep elements passing a comparison (NaN never passes)
* ``aggregate``       -- sum / avg / min / max / count across series, by labels
* ``binary_op``       -- element-wise arithmetic between two vectors matched on
                         all labels and time (unmatched elements drop)
* ``scalar_op``       -- arithmetic with a scalar, IEEE division included
* ``last_not_null``   -- the last non-NULL, non-NaN value per series
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.labels import label_value
from reelscope.functions.numeric import ieee_divide

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": lambda c: F.count(c),
}


def select_series(samples: DataFrame, metric: str | None = None, equal: dict[str, str] | None = None,
                  matching: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels equal ``equal`` and fully match the ``matching`` regexes.

    A label a series lacks compares as the empty string, so ``{"x": ""}``
    selects series without ``x``.
    """
    out = samples if metric is None else samples.filter(F.col("metric") == metric)
    for name, value in (equal or {}).items():
        out = out.filter(F.coalesce(label_value(F.col("labels"), name), F.lit("")) == value)
    for name, pattern in (matching or {}).items():
        out = out.filter(F.coalesce(label_value(F.col("labels"), name), F.lit("")).rlike(f"^(?:{pattern})$"))
    return out


def filter_value(vector: DataFrame, op: str, x: float) -> DataFrame:
    """Elements whose value compares true against ``x``; the value is unchanged."""
    v = F.col("value")
    tests = {">": v > x, ">=": v >= x, "<": v < x, "<=": v <= x, "==": v == x, "!=": v != x}
    return vector.filter(~F.isnan(v) & tests[op])


def aggregate(vector: DataFrame, how: str, by: list[str] | None = None) -> DataFrame:
    """Aggregate across series at each time, keeping only the ``by`` labels (as columns)."""
    by = by or []
    keyed = vector.select("t", "value", *[label_value(F.col("labels"), name).alias(name) for name in by])
    return keyed.groupBy(*by, "t").agg(AGGREGATES[how](F.col("value")).alias("value"))


def binary_op(left: DataFrame, right: DataFrame, op: str, ignoring_metric: bool = True) -> DataFrame:
    """``left op right`` for elements with equal labels and time; others drop.

    Division follows IEEE rules (x/0 is +-Inf, 0/0 is NaN).  The result keeps
    the labels and drops the metric name, as series arithmetic does.
    """
    keys = ["labels", "t"] if ignoring_metric else ["metric", "labels", "t"]
    a = left.select(*keys, F.col("value").alias("_a"))
    b = right.select(*keys, F.col("value").alias("_b"))
    ops = {
        "+": F.col("_a") + F.col("_b"), "-": F.col("_a") - F.col("_b"), "*": F.col("_a") * F.col("_b"),
        "/": ieee_divide(F.col("_a"), F.col("_b")),
    }
    return a.join(b, keys, "inner").select(*keys, ops[op].alias("value"))


def scalar_op(vector: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every value (``lambda v: 100 * (1 - v)``, ``lambda v: v / 3600``...)."""
    return vector.withColumn("value", fn(F.col("value")))


def last_not_null(vector: DataFrame, keys: list[str]) -> DataFrame:
    """The last non-NULL, non-NaN value per ``keys`` and its time (a single-stat panel)."""
    shown = vector.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return shown.groupBy(*keys).agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value"))
