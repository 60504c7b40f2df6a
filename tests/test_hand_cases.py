"""Small cases whose answers are worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelscope.functions.cleaning import clean_boolean, clean_date
from reelscope.functions.numeric import month_name_padded, round_half_away
from reelscope.operators import market as M
from reelscope.operators import reports as R
from reelscope.operators import series as T
from reelscope.plans import catalog as Q
from reelscope.plans import market as MQ
from reelscope.schemas import COIN_POLLS, SAMPLES
from reelscope.streaming.market import latest_gauges

T0 = 1_793_577_600
UTC = datetime.timezone.utc


def _samples(spark, points, metric="c_total"):
    rows = [(metric, '{instance="a"}', datetime.datetime.fromtimestamp(T0 + s, UTC), v) for s, v in points]
    return spark.createDataFrame(rows, SAMPLES)


@pytest.mark.parametrize("points,expected", [
    ([(15, 10.0), (30, 20.0), (45, 30.0), (60, 40.0)], 2 / 3),       # steady
    ([(15, 100.0), (30, 110.0), (45, 5.0), (60, 15.0)], 5 / 9),      # reset
    ([(15, 1.0), (30, 11.0), (45, 21.0), (60, 31.0)], 31 / 60),      # extrapolation stops at zero
    ([(45, 100.0), (60, 130.0)], 3 / 4),                             # series starts late
    ([(0, 10.0), (60, 40.0)], None),                                 # left edge excluded
])
def test_rate_cases(spark, points, expected):
    grid = T.fixed_grid((T0 + 60) * 1_000_000, (T0 + 60) * 1_000_000, 60)
    rows = T.rate(_samples(spark, points), ["metric", "labels"], grid, 60).collect()
    if expected is None:
        assert rows == []
    else:
        assert rows[0].value == pytest.approx(expected)


def test_instant_lookback_is_left_open(spark):
    grid = T.fixed_grid((T0 + 300) * 1_000_000, (T0 + 300) * 1_000_000, 60)
    assert T.instant(_samples(spark, [(0, 1.0)], "g"), ["metric", "labels"], grid).collect() == []


def test_cleaning_cases(spark):
    df = spark.createDataFrame([("True", "1995-10-30"), ("TRUE", "1"), ("yes", "1995-13-40"), (None, None)],
                               "flag string, day string")
    got = [(r.b, r.d) for r in df.select(clean_boolean(F.col("flag")).alias("b"),
                                         clean_date(F.col("day")).alias("d")).collect()]
    assert got == [(True, datetime.date(1995, 10, 30)), (True, None), (False, None), (False, None)]


def test_rounding_and_month_names(spark):
    row = spark.range(1).select(round_half_away(F.lit(1.005), 2).alias("a"), round_half_away(F.lit(2.5), 0).alias("b"),
                                month_name_padded(F.lit(5)).alias("m")).first()
    assert (row.a, row.b, row.m) == (1.01, 3.0, "May      ")


def test_rating_shares_count_null_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 5.0, 0), (2, 1, 5.0, 0), (3, 1, 4.0, 0), (4, 1, None, 0)],
                                    "userid bigint, movieid bigint, rating double, timestamp bigint")
    got = {r.rating: r.percentage for r in Q.rating_distribution(ratings).collect()}
    assert got == {5.0: 50.0, 4.0: 25.0}


def test_histogram_bins_for_one_group(spark):
    df = spark.createDataFrame([("g", 60.0), ("g", 150.0), ("g", 240.0)], "genre_name string, runtime double")
    got = {r.bin for r in R.grouped_histogram(df, "genre_name", "runtime").collect() if r["count"] > 0}
    assert got == {1, 11, 20}


# Market responses below are made up for the test.
def _polls(spark, bodies):
    ts = datetime.datetime(2026, 11, 2, tzinfo=UTC)
    rows = [(i, "e", ts + datetime.timedelta(seconds=20 * i), "markets", status, 0.1, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, COIN_POLLS)


def test_market_mapping_cases(spark):
    polls = _polls(spark, [
        (200, '[{"id": "aurelion", "symbol": "aur", "current_price": 10, "market_cap": 0, '
              '"price_change_percentage_7d_in_currency": 0}]'),
        (200, "[]"),
    ])
    got = {(r.metric, r.ts.second if r.ts else None): r.value for r in M.samples(polls).collect()}
    metrics = {m for m, _ in got}
    assert "external_coin_price_change_7d_percent" not in metrics     # 0 falls through to an absent key
    assert "external_coin_price_to_market_cap_ratio" not in metrics   # no ratio on a zero cap
    assert [v for (m, _), v in got.items() if m == "external_coin_market_cap_usd"] == [0.0]
    assert sorted(v for (m, _), v in got.items() if m == "custom_exporter_up") == [1.0, 1.0]
    assert sorted(v for (m, _), v in got.items() if m == "custom_exporter_coins_scraped_total") == [0.0, 1.0]


def test_held_gauge_survives_a_missing_field(spark):
    polls = _polls(spark, [(200, '[{"id": "aurelion", "symbol": "aur", "current_price": 10}]'),
                           (200, '[{"id": "aurelion", "symbol": "aur", "current_price": null}]')])
    held = latest_gauges(polls).filter(F.col("metric") == "external_coin_price_usd").collect()
    assert [r.value for r in held] == [10.0]


def test_tied_caps_share_a_rank(spark):
    ts = datetime.datetime.fromtimestamp(T0 + 30, UTC)
    rows = [("external_coin_market_cap_usd", "e", c, s, None, ts, v)
            for c, s, v in [("a", "aur", 9.0), ("b", "bor", 9.0), ("c", "emb", 5.0)]]
    samples = spark.createDataFrame(rows, "metric string, exporter string, coin string, symbol string, "
                                          "endpoint string, ts timestamp, value double")
    grid = T.fixed_grid((T0 + 60) * 1_000_000, (T0 + 60) * 1_000_000, 60)
    got = {r.coin: r.value for r in MQ.coins_cap_rank(samples, grid).collect()}
    assert got == {"a": 1.0, "b": 1.0, "c": 3.0}
