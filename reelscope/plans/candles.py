"""Open, high, low and close prices of every coin, kept for longer than the samples they come from.

The stored table holds five-minute candles.  Hours and days are added up from them when
they are read, so they stay complete after their first samples have expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import market as M
from reelscope.session import fresh_dir
from reelscope.sources.metrics import read_polls
from reelscope.sources.tables import path_exists, read_table, replace_table

SERIES = ["exporter", "coin", "symbol"]
FIVE_MINUTES, LENGTHS = 300, (300, 3600, 86_400)


def _start(ts: str, seconds: int):
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long") * micros)


def five_minute_candles(prices: DataFrame) -> DataFrame:
    """Candles of price samples: ``SERIES``, ``starts_at``, ``open``, ``high``, ``low``, ``close``, ``prices`` (distinct times).

    Of several prices at one time, the lowest opens or closes a candle.
    """
    at_once = prices.groupBy(*SERIES, "ts").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    return at_once.groupBy(*SERIES, _start("ts", FIVE_MINUTES).alias("starts_at")).agg(
        F.min_by("least", "ts").alias("open"), F.max("most").alias("high"), F.min("least").alias("low"),
        F.max_by("least", "ts").alias("close"), F.count("*").alias("prices"))


def keep_candles(prices: DataFrame, table: str) -> int:
    """Bring the five-minute candles in ``table`` up to date with the samples at hand; returns their number.

    A candle whose samples have expired, all or in part, stays as it was stored: of two
    versions the one with more prices counts, and the new one if they have the same number.
    """
    spark, found = prices.sparkSession, five_minute_candles(prices).withColumn("new", F.lit(1))
    if path_exists(spark, f"{table}/current"):
        found = found.unionByName(read_table(spark, table).withColumn("new", F.lit(0)))
    values = ["open", "high", "low", "close", "prices"]
    best = found.groupBy(*SERIES, "starts_at").agg(F.max_by(F.struct(*values), F.col("prices") * 2 + F.col("new")).alias("best"))
    return replace_table(best.select(*SERIES, "starts_at", "best.*"), table)


def read_candles(spark: SparkSession, table: str) -> DataFrame:
    """The stored candles of five minutes, and those of hours and days made from them; ``seconds`` is their length."""
    stored = read_table(spark, table)
    lengths = F.explode(F.array(*map(F.lit, LENGTHS))).alias("seconds")
    start = F.timestamp_seconds(F.unix_seconds("at") - F.pmod(F.unix_seconds("at"), F.col("seconds")))
    return stored.withColumnRenamed("starts_at", "at").select("*", lengths).groupBy(*SERIES, "seconds", start.alias("starts_at")).agg(
        F.min_by("open", "at").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "at").alias("close"), F.sum("prices").alias("prices"))


def coin_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price candles of every coin per five minutes, hour and day, stored and read back."""
    table = fresh_dir(spark, "coin_candles")
    prices = M.samples(read_polls(spark, data_dir), dedupe=False, gauges=["price_usd"]).where(F.col("metric") == M.COIN_PREFIX + "price_usd")
    keep_candles(prices, table)
    return read_candles(spark, table)
