"""Report shaping: bins, scales, extremes, shares and the break-even side."""

import pytest

from reelscope.operators import reports as R


def test_grouped_histogram_bins(spark):
    rows = [("a", 0.0), ("a", 10.0), ("a", 20.0), ("a", 19.999), ("b", 7.0), ("b", 7.0), ("c", None),
            (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "genre_name string, runtime double")
    got = {(r.genre_name, r.bin): r for r in R.grouped_histogram(df, "genre_name", "runtime").collect()}
    assert len(got) == 60  # every bin of every group with values, empty ones included
    assert got[(None, 1)]["count"] == 1 and got[(None, 20)]["count"] == 1  # a NULL group is a group
    assert got[("a", 1)]["count"] == 1 and got[("a", 11)]["count"] == 1
    assert got[("a", 20)]["count"] == 2  # the maximum lands in the last bin
    assert got[("a", 2)].bin_low == pytest.approx(1.0) and got[("a", 2)].bin_high == pytest.approx(2.0)
    assert got[("b", 1)].bin_low == pytest.approx(6.5) and got[("b", 20)].bin_high == pytest.approx(7.5)
    assert sum(r["count"] for k, r in got.items() if k[0] == "b") == 2


def test_column_scale_and_extremes(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 3.0, 5.0), (3, 3.0, 5.0), (4, 9.0, 5.0)],
                               "release_year int, x double, y double")
    scale = {(r.release_year, r.column): r for r in R.column_scale(df, "release_year", ["x", "y"]).collect()}
    assert scale[(1, "x")].mid == 3.0 and scale[(1, "x")].position == 0.0
    assert scale[(4, "x")].position == 1.0 and scale[(2, "x")].position == 0.5
    assert (1, "y") not in scale and scale[(2, "y")].position == 0.5
    ext = {(r.release_year, r.column): (r.is_min, r.is_max) for r in
           R.column_extremes(df, "release_year", ["x", "y"]).collect()}
    assert ext[(2, "x")] == (False, False) and ext[(4, "x")] == (False, True)
    assert ext[(2, "y")] == ext[(3, "y")] == (True, True)  # a constant column flags both


def test_column_scale_even_count_median(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0)], "release_year int, x double")
    (mid,) = {r.mid for r in R.column_scale(df, "release_year", ["x"]).collect()}
    assert mid == 3.0


def test_share_of_total_and_break_even(spark):
    shares = {r.genre_name: r.share for r in R.share_of_total(
        spark.createDataFrame([("a", 1), ("b", 2)], "genre_name string, movie_count bigint"),
        "genre_name", "movie_count").collect()}
    assert shares == {"a": 33.3, "b": 66.7}
    df = spark.createDataFrame([(1, "x", 10, 20), (2, "y", 30, 30), (3, "z", 50, 40)],
                               "id bigint, primary_genre string, budget bigint, revenue bigint")
    got = {r.id: (r.extent, r.side) for r in R.break_even(df).collect()}
    assert got == {1: (50, 1), 2: (50, 0), 3: (50, -1)}
