"""Landed market-API polls -> coin rows and metric samples.

A poll row holds one HTTP exchange with the market API.  Bodies are parsed
once with ``from_json`` against a schema whose fields are all text, so a
number, a quoted number or junk in any field is handled by one ``try_cast``;
a truncated or non-array body parses to NULL and simply yields no coins.
Re-landed copies of a poll (same ``poll_id``) are dropped after parsing, with
an aggregate that has a map-side partial step: copies collapse before the
shuffle, which carries the parsed values in use and no response bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reelscope.functions.timefmt import iso8601_to_epoch_seconds
from reelscope.schemas import COIN

# The coins every exporter is asked for, in the order the feed requests them.
TRACKED_COINS = ["aurelion", "borealis", "cinderbit", "duskcoin", "emberlite"]

COIN_PREFIX = "external_coin_"
EXPORTER_PREFIX = "custom_exporter_"


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id`` (re-landed copies are identical)."""
    return polls.dropDuplicates(["poll_id"])


def parsed_coins(body: Column) -> Column:
    """The coin array of a response body, or NULL unless the body is a whole JSON array.

    An array holding something other than coin objects still counts as an
    answer: such elements are read one by one and simply carry no fields.
    """
    text = F.trim(body)
    is_array = text.startswith("[") & text.endswith("]") & F.json_array_length(body).isNotNull()
    whole = F.from_json(body, ArrayType(COIN), {"mode": "PERMISSIVE"})
    one_by_one = F.transform(F.from_json(body, ArrayType(StringType())), lambda e: F.from_json(e, COIN))
    return F.when(is_array, F.coalesce(whole, one_by_one))


def with_coins(polls: DataFrame) -> DataFrame:
    """Polls with ``_coins`` (the parsed array, NULL for failed polls) and ``_up``."""
    coins = F.when(F.col("status") == 200, parsed_coins(F.col("body")))
    return polls.withColumn("_coins", coins).withColumn("_up", F.col("_coins").isNotNull())


def _num(field: Column) -> Column:
    """A coin field as a finite number; absent, non-numeric, NaN or infinite gives NULL."""
    number = field.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def snapshots(polls: DataFrame, coins: list[str] = TRACKED_COINS) -> DataFrame:
    """One row per successful poll and chosen coin, with its 1-based place in the response."""
    parsed = distinct_polls(with_coins(polls).select("poll_id", "exporter", "polled_at", "_coins"))
    rows = parsed.select("poll_id", "exporter", "polled_at", F.posexplode_outer("_coins").alias("_pos", "_c"))
    return rows.filter(F.col("_c.id").isin(coins)).select(
        "poll_id", "exporter", "polled_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.id").alias("id"), F.col("_c.symbol").alias("symbol"),
        _num(F.col("_c.current_price")).alias("current_price"),
        _num(F.col("_c.market_cap")).alias("market_cap"),
        _num(F.col("_c.market_cap_rank")).alias("market_cap_rank"),
        _num(F.col("_c.total_volume")).alias("total_volume"),
        F.col("_c.last_updated").alias("last_updated"),
    )


def coin_gauges(c: Column) -> list[tuple[str, Column]]:
    """(metric suffix, value) for the fifteen per-coin gauges of one coin struct."""
    price = _num(c["current_price"])
    cap = _num(c["market_cap"])
    volume = _num(c["total_volume"])
    change_7d = _num(c["price_change_percentage_7d_in_currency"])
    cap_ok = cap.isNotNull() & (cap != 0)
    return [
        ("price_usd", price),
        ("price_change_24h_percent", _num(c["price_change_percentage_24h"])),
        ("price_change_7d_percent",
         F.when(change_7d.isNull() | (change_7d == 0), _num(c["price_change_percentage_7d"])).otherwise(change_7d)),
        ("market_cap_usd", cap),
        ("total_volume_usd", volume),
        ("circulating_supply", _num(c["circulating_supply"])),
        ("total_supply", _num(c["total_supply"])),
        ("market_cap_rank", _num(c["market_cap_rank"])),
        ("high_24h_usd", _num(c["high_24h"])),
        ("low_24h_usd", _num(c["low_24h"])),
        ("ath_usd", _num(c["ath"])),
        ("ath_change_percent", _num(c["ath_change_percentage"])),
        ("price_to_market_cap_ratio", F.when(cap_ok, price / cap)),
        ("volume_to_market_cap_ratio", F.when(cap_ok, volume / cap)),
        ("last_updated_timestamp", iso8601_to_epoch_seconds(c["last_updated"]).cast("double")),
    ]


def samples(polls: DataFrame, dedupe: bool = True, gauges: list[str] | None = None) -> DataFrame:
    """Metric samples of every poll: exporter health plus fifteen gauges per coin.

    Columns ``metric, exporter, coin, symbol, endpoint, ts, value``; label
    columns a metric does not use are NULL.  A NULL or unusable input value
    emits no sample.  Health and coin gauges are unpivoted with one
    ``explode`` of an array of ``(metric, labels, value)`` structs, so every
    poll is read and de-duplicated once.  ``dedupe=False`` skips the copy
    removal for callers that de-duplicate themselves, or that count equal
    samples of a series once anyway, as the grid operators do.  With ``gauges``
    (names without the prefix) only those coin gauges are built.
    """
    p = with_coins(polls)
    null = F.lit(None).cast("string")
    health = F.array(
        F.struct(F.lit(EXPORTER_PREFIX + "up").alias("metric"), null.alias("coin"), null.alias("symbol"),
                 null.alias("endpoint"), F.when(F.col("_up"), 1.0).otherwise(0.0).alias("value")),
        F.struct(F.lit(EXPORTER_PREFIX + "request_duration_seconds").alias("metric"), null.alias("coin"),
                 null.alias("symbol"), F.col("endpoint").alias("endpoint"),
                 F.when(F.col("status").isNotNull(), F.col("duration_seconds")).alias("value")),
        F.struct(F.lit(EXPORTER_PREFIX + "coins_scraped_total").alias("metric"), null.alias("coin"),
                 null.alias("symbol"), null.alias("endpoint"),
                 F.when(F.col("_up"), F.size("_coins")).otherwise(0).cast("double").alias("value")),
    )

    def per_coin(c: Column) -> Column:
        return F.array(*[
            F.struct(F.lit(COIN_PREFIX + name).alias("metric"), c["id"].alias("coin"),
                     F.coalesce(c["symbol"], F.lit("")).alias("symbol"), null.alias("endpoint"), value.alias("value"))
            for name, value in coin_gauges(c) if gauges is None or name in gauges
        ])

    coin_rows = F.flatten(F.transform("_coins", per_coin))
    if gauges is None:
        coin_rows = F.concat(health, F.coalesce(coin_rows, F.slice(health, 1, 0)))
    read = p.select("poll_id", "exporter", F.col("polled_at").alias("ts"), coin_rows.alias("_all"))
    rows = (distinct_polls(read) if dedupe else read).select("exporter", "ts", F.explode_outer("_all").alias("_s"))
    return rows.filter(F.col("_s.value").isNotNull()).select(
        F.col("_s.metric").alias("metric"), "exporter", F.col("_s.coin").alias("coin"),
        F.col("_s.symbol").alias("symbol"), F.col("_s.endpoint").alias("endpoint"), "ts",
        F.col("_s.value").alias("value"),
    )
