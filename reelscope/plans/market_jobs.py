"""Market jobs: ``(spark, data_dir)`` -> DataFrame over the landed polls of ``data_dir``.

Coin samples are derived from the polls in the same plan; the evaluation grid
is every minute between the first and the last poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import market as M
from reelscope.operators import series as T
from reelscope.operators.resample import carry_forward
from reelscope.plans import market as Q
from reelscope.schemas import MARKET_SAMPLES
from reelscope.session import fresh_dir
from reelscope.sources.metrics import read_partitioned, read_polls, write_partitioned

STEP_S = 60


def market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successful poll and tracked coin, in the order the API served them."""
    return M.snapshots(read_polls(spark, data_dir))


def market_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll as metric samples, stored partitioned by day and metric and read back."""
    out = fresh_dir(spark, "market_samples")
    write_partitioned(M.samples(read_polls(spark, data_dir)), out)
    return read_partitioned(spark, out, MARKET_SAMPLES).select(*MARKET_SAMPLES.fieldNames())


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exporter's own health samples per poll: availability (1/0), request
    duration in seconds (any HTTP answer) and the number of coins served."""
    samples = M.samples(read_polls(spark, data_dir))
    return samples.filter(F.col("metric").startswith(M.EXPORTER_PREFIX)).select(
        "metric", "exporter", "endpoint", "ts", "value")


def _run(query, *gauges: str):
    """The job of one dashboard query, which builds only the coin gauges it reads (all samples if none is named)."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        polls = read_polls(spark, data_dir)
        samples = M.samples(polls, dedupe=False, gauges=list(gauges) or None)
        return query(samples, T.grid_over(polls, "polled_at", STEP_S))

    job.__doc__ = query.__doc__
    job.__name__ = query.__name__
    return job


coin_price = _run(Q.coin_price, "price_usd")
coin_avg_price_5m = _run(Q.coin_avg_price_5m, "price_usd")
coin_min_price_1h = _run(Q.coin_min_price_1h, "price_usd")
coin_max_price_1h = _run(Q.coin_max_price_1h, "price_usd")
coin_change_24h = _run(Q.coin_change_24h, "price_change_24h_percent")
coin_volume_to_cap = _run(Q.coin_volume_to_cap, "volume_to_market_cap_ratio")
coin_ath_change = _run(Q.coin_ath_change, "ath_change_percent")
coin_ath_price = _run(Q.coin_ath_price, "ath_usd")
coin_rank = _run(Q.coin_rank, "market_cap_rank")
coin_supply = _run(Q.coin_supply, "circulating_supply")
coin_change_7d = _run(Q.coin_change_7d, "price_change_7d_percent")
coin_market_cap_sum = _run(Q.coin_market_cap_sum, "market_cap_usd")
coin_volume_rate = _run(Q.coin_volume_rate, "total_volume_usd")
coins_price = _run(Q.coins_price, "price_usd")
coins_avg_price = _run(Q.coins_avg_price, "price_usd")
coins_cap_rank = _run(Q.coins_cap_rank, "market_cap_usd")
coins_cap_sum = _run(Q.coins_cap_sum, "market_cap_usd")
coins_gainers = _run(Q.coins_gainers, "price_change_24h_percent")
alert_price_move = _run(Q.alert_price_move, "price_usd")
feed_availability = _run(Q.feed_availability)


def gauge_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held market gauge on the 15-second scrape grid, each last value carried forward."""
    polls = read_polls(spark, data_dir)
    ends = polls.groupBy("exporter").agg(F.max("polled_at").alias("_end"))
    return carry_forward(M.samples(polls), ["metric", "exporter", "coin", "symbol"], ends, "exporter", 15)
