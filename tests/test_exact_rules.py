"""Cases worked out by hand for rules where a small error changes a result."""

import datetime as dt
import math
import random
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelscope.functions.literals import parse_python_literal
from reelscope.functions.numeric import rounded_ratio
from reelscope.operators.market import _num
from reelscope.operators.reports import grouped_histogram
from reelscope.plans import catalog, monitoring
from reelscope.schemas import COIN_POLLS
from reelscope.streaming import jobs

NAMED = ArrayType(StructType([StructField("id", LongType()), StructField("name", StringType())]))


def test_close_ratios_rank_apart(spark):
    movies = spark.createDataFrame([(1, "a", 10_000_000, 20_000_001), (2, "b", 10_000_000, 20_000_004)], "id long, title string, budget long, revenue long")
    assert [row["id"] for row in catalog.top_roi(movies, k=1).collect()] == [2]


def test_rounding_looks_at_the_whole_ratio(spark):
    rng = random.Random(4)
    pairs = [(308_637_501, 250_000_001), (1, 8), (-1, 8), (3, 0), (None, 2), (2**62, 3), (0, 7)]
    for _ in range(300):  # ratios at and right beside a tie
        d = rng.randint(1, 10**9) * 40_000
        pairs.append(((2 * rng.randint(0, 99_999) + 1) * d // 20_000 + rng.randint(-1, 1), d))
    frame = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = {r["i"]: r["v"] for r in frame.select("i", rounded_ratio(F.col("n"), F.col("d"), 2, factor=100).alias("v")).collect()}
    assert got[0] == 123.45
    for i, (n, d) in enumerate(pairs):
        exact = None if n is None or not d else Fraction(10_000 * abs(n), d)
        want = exact if exact is None else math.floor(exact + Fraction(1, 2)) / 100
        assert got[i] == (want if want is None or n >= 0 else -want)


def test_value_on_an_edge_falls_in_the_upper_bin(spark):
    rows = spark.createDataFrame([("g", 60.0), ("g", 93.0), ("g", 104.0)], "g string, v double")
    assert [r["bin"] for r in grouped_histogram(rows, "g", "v").where("count > 0").collect()] == [1, 16, 20]


def test_literal_with_text_behind_it_is_unreadable(spark):
    texts = ["[{'id': 1, 'name': 'A'}] x", "[{'id': 1, 'name': 'A'},]", "[{'id': 1, 'name': 'a,]'}]\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_python_literal(F.col("t"), NAMED).alias("v")).collect()
    assert [r["v"] and r["v"][0]["name"] for r in rows] == [None, "A", "a,]"]


def test_nan_text_is_no_number(spark):
    rows = spark.createDataFrame([("NaN",), ("Infinity",), ("-1.5",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(_num(F.col("t"))).collect()] == [None, None, -1.5, None, None]


def test_nan_sample_is_not_a_last_sample(spark):
    at = dt.datetime(2026, 11, 2)
    samples = spark.createDataFrame([("m", '{instance="a"}', at, 1.0), ("m", '{instance="a"}', at + dt.timedelta(minutes=1), float("nan"))],
                                    "metric string, labels string, ts timestamp, value double")
    targets = spark.createDataFrame([("a", "j")], "instance string, job string")
    assert monitoring.target_health(samples, targets).first()["last_sample"] == at


def test_a_very_late_poll_is_still_converted(spark, tmp_path):
    """Made-up polls in three files; the last one landed eight days late, with a copy of the first."""
    body = '[{"id": "aurelion", "symbol": "aur", "current_price": 2.5}]'
    at = dt.datetime(2026, 11, 20)
    landed = [[(1, at)], [(2, at + dt.timedelta(seconds=20))], [(3, at - dt.timedelta(days=8)), (1, at)]]
    for i, polls in enumerate(landed):
        rows = [(poll, "e", when, "/coins", 200, 0.1, body) for poll, when in polls]
        spark.createDataFrame(rows, COIN_POLLS).coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        jobs.run_market_samples(spark, str(tmp_path / "polls"), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    prices = jobs.read_market_samples(spark, str(tmp_path / "out")).where(F.col("metric").contains("price_usd"))
    assert sorted(r["ts"] for r in prices.select("ts").distinct().collect()) == [at - dt.timedelta(days=8), at, at + dt.timedelta(seconds=20)]
    assert prices.count() == 3
