"""Market dashboard queries over coin samples.

Input: coin samples ``(metric, exporter, coin, symbol, endpoint, ts, value)``
as ``reelscope.operators.market.samples`` produces them.  A series is
``(metric, exporter, coin, symbol)``.  Every query is a grid operator from
``reelscope.operators.series`` followed by at most one aggregate across
series.  Symbol patterns are regular expressions anchored at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelscope.operators import series as T
from reelscope.operators.market import COIN_PREFIX, EXPORTER_PREFIX

SERIES = ["exporter", "coin", "symbol"]
DEFAULT_PATTERN = "aur|bor|emb"


def full_match(col: Column, pattern: str) -> Column:
    """Whole-value regular-expression match (a label matcher is anchored at both ends)."""
    return col.rlike(f"^(?:{pattern})$")


def coin_metric(samples: DataFrame, name: str) -> DataFrame:
    """Samples of one coin gauge (name without the common prefix)."""
    return samples.filter(F.col("metric") == COIN_PREFIX + name)


def _current(samples: DataFrame, name: str, grid: T.Grid) -> DataFrame:
    return grid.instant(coin_metric(samples, name), SERIES)


def coin_price(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Current USD price of each coin series at every grid time."""
    return _current(samples, "price_usd", grid)


def coin_avg_price_5m(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Five-minute trailing mean of each coin series' USD price."""
    return grid.over_time(coin_metric(samples, "price_usd"), SERIES, 300)


def coin_min_price_1h(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """One-hour trailing minimum of each coin series' USD price."""
    return grid.over_time(coin_metric(samples, "price_usd"), SERIES, 3600, "min")


def coin_max_price_1h(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """One-hour trailing maximum of each coin series' USD price."""
    return grid.over_time(coin_metric(samples, "price_usd"), SERIES, 3600, "max")


def coin_change_24h(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Five-minute trailing mean of each coin series' reported 24-hour price change."""
    return grid.over_time(coin_metric(samples, "price_change_24h_percent"), SERIES, 300)


def coin_volume_to_cap(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Ten-minute trailing mean of each coin series' volume-to-market-cap ratio."""
    return grid.over_time(coin_metric(samples, "volume_to_market_cap_ratio"), SERIES, 600)


def coin_ath_change(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Fifteen-minute trailing mean of each coin series' distance from its all-time high, in percent."""
    return grid.over_time(coin_metric(samples, "ath_change_percent"), SERIES, 900)


def _by_symbol(vector: DataFrame, agg) -> DataFrame:
    return vector.groupBy("symbol", "t").agg(agg(F.col("value")).alias("value"))


def coin_ath_price(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Mean all-time-high price per symbol over the series with an instant value."""
    return _by_symbol(_current(samples, "ath_usd", grid), F.avg)


def coin_rank(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Best (lowest) market-cap rank per symbol."""
    return _by_symbol(_current(samples, "market_cap_rank", grid), F.min)


def coin_supply(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Mean circulating supply per symbol."""
    return _by_symbol(_current(samples, "circulating_supply", grid), F.avg)


def coin_change_7d(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Mean seven-day price change per symbol."""
    return _by_symbol(_current(samples, "price_change_7d_percent", grid), F.avg)


def coin_market_cap_sum(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Total market capitalisation of each symbol's series."""
    return _by_symbol(_current(samples, "market_cap_usd", grid), F.sum)


def coin_volume_rate(samples: DataFrame, grid: T.Grid) -> DataFrame:
    """Five-minute rate of the traded-volume gauge; any dip is taken as a counter reset."""
    return grid.rate(coin_metric(samples, "total_volume_usd"), SERIES, 300)


def coins_price(samples: DataFrame, grid: T.Grid, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Current price of every coin series whose symbol fully matches ``pattern``."""
    return grid.instant(coin_metric(samples, "price_usd").filter(full_match(F.col("symbol"), pattern)), SERIES)


def coins_avg_price(samples: DataFrame, grid: T.Grid, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Five-minute mean price per matching symbol (mean of the series means)."""
    matching = coin_metric(samples, "price_usd").filter(full_match(F.col("symbol"), pattern))
    return _by_symbol(grid.over_time(matching, SERIES, 300), F.avg)


def coins_cap_rank(samples: DataFrame, grid: T.Grid, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Market-cap rank of matching coin series among all coin series at each time.

    Rank is 1 + the number of series with a strictly larger cap; the ranking
    window holds the series alive at one grid time, so its size is the number
    of coin series, not the length of the history.
    """
    caps = _current(samples, "market_cap_usd", grid)
    ranked = caps.withColumn("_rank", F.rank().over(Window.partitionBy("t").orderBy(F.col("value").desc())))
    return ranked.filter(full_match(F.col("symbol"), pattern)).select(
        *SERIES, "t", F.col("_rank").cast("double").alias("value"))


def coins_cap_sum(samples: DataFrame, grid: T.Grid, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Total market cap of the matching coin series at every grid time."""
    matching = coin_metric(samples, "market_cap_usd").filter(full_match(F.col("symbol"), pattern))
    return grid.instant(matching, SERIES).groupBy("t").agg(F.sum("value").alias("value"))


def coins_gainers(samples: DataFrame, grid: T.Grid, pattern: str = DEFAULT_PATTERN, above: float = 5.0) -> DataFrame:
    """Number of matching coin series up more than ``above`` percent in 24 h (no row for none)."""
    matching = coin_metric(samples, "price_change_24h_percent").filter(full_match(F.col("symbol"), pattern))
    up = grid.instant(matching, SERIES).filter(F.col("value") > above)
    return up.groupBy("t").agg(F.count(F.lit(1)).alias("value"))


def alert_price_move(samples: DataFrame, grid: T.Grid, lag_s: int = 3600, threshold: float = 0.1) -> DataFrame:
    """Fire when a coin's price differs by more than ``threshold`` (either way) from ``lag_s`` earlier.

    The instant vector is joined to itself shifted by the lag, on series and
    time: an equi-join of one row per series and grid time on both sides.
    """
    now = _current(samples, "price_usd", grid).alias("now")
    earlier = now.select(*[F.col(c).alias(f"_{c}") for c in SERIES],
                         (F.col("t") + F.expr(f"INTERVAL {lag_s} SECONDS")).alias("_t"), F.col("value").alias("_q"))
    # A coin without an id still forms a series: match keys null-safely.
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SERIES] + [F.col("t") == F.col("_t")]
    joined = now.join(earlier, same, "inner")
    moved = joined.filter((F.col("_q") > 0) & (F.abs(F.col("value") - F.col("_q")) > threshold * F.col("_q")))
    return moved.select(F.lit("price_move").alias("alert"), *SERIES, "t",
                        (100 * (F.col("value") - F.col("_q")) / F.col("_q")).alias("value"))


def feed_availability(samples: DataFrame, grid: T.Grid, range_s: int = 300) -> DataFrame:
    """Share of each exporter's polls in ``(t - range, t]`` that succeeded (mean of its up gauge)."""
    up = samples.filter(F.col("metric") == EXPORTER_PREFIX + "up")
    return grid.over_time(up, ["exporter"], range_s)
