"""Carry held gauge values forward onto a fixed scrape grid.

A scrape at time ``t`` reads the last value set at or before ``t``.  Carrying
a value forward needs "the next sample of this series", which a window over a
whole series would find by sorting the series in one task.  Here time is cut
into blocks (an hour by default): the next sample inside a block comes from a
window over ``(series, block)``, and the next sample after a block from a
window over the per-block summaries (one row per series and hour), so no task
ever sorts a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

US = 1_000_000


def carry_forward(samples: DataFrame, keys: list[str], ends: DataFrame, end_key: str, step_s: int,
                  block_s: int = 3600) -> DataFrame:
    """One row per series and scrape time, from the series' first sample to its end.

    ``samples`` has ``keys``, ``ts`` and ``value``; ``ends`` gives the last
    time (``_end``) per ``end_key`` value (one row per exporter or host, which
    Catalyst's size check broadcasts).
    """
    step_us = step_s * US
    s = samples.select(*keys, F.unix_micros("ts").alias("_ts"), "value").filter(F.col("value").isNotNull())
    buckets = (
        s.groupBy(*keys, (F.ceil(F.col("_ts") / step_us) * step_us).cast("bigint").alias("_b"))
        .agg(F.max_by("value", "_ts").alias("_v"))
        .withColumn("_blk", F.floor(F.col("_b") / (block_s * US)))
    )
    blocks = buckets.groupBy(*keys, "_blk").agg(F.min("_b").alias("_first"))
    by_series = Window.partitionBy(*keys).orderBy("_blk")
    next_block = blocks.select(*keys, "_blk", F.lead("_first").over(by_series).alias("_next_blk"))
    in_block = Window.partitionBy(*keys, "_blk").orderBy("_b")
    stops = ends.select(end_key, (F.floor(F.unix_micros("_end") / step_us) * step_us).alias("_stop"))
    here = buckets.withColumn("_next", F.lead("_b").over(in_block)).alias("here")
    after = next_block.alias("after")
    # Series keys may be NULL (a gauge without that label): match them null-safely.
    same = [F.col(f"here.{k}").eqNullSafe(F.col(f"after.{k}")) for k in [*keys, "_blk"]]
    joined = here.join(after, same).select("here.*", "after._next_blk")
    spans = (
        joined.join(stops, end_key)
        .filter(F.col("_b") <= F.col("_stop"))
        .select(*keys, "_b", F.col("_v").alias("value"),
                F.least(F.coalesce(F.col("_next"), F.col("_next_blk"), F.col("_stop") + step_us) - step_us,
                        F.col("_stop")).alias("_last"))
    )
    # Block by block, so that a value held for a year makes no array of all its scrapes.
    chunk_us = max(1, block_s // step_s) * step_us
    chunks = spans.select(*keys, F.explode(F.sequence("_b", "_last", F.lit(chunk_us))).alias("_from"), "_last", "value")
    times = F.sequence("_from", F.least(F.col("_from") + chunk_us - step_us, F.col("_last")), F.lit(step_us))
    return chunks.select(*keys, F.explode(times).alias("_t"), "value").select(
        *keys, F.timestamp_micros("_t").alias("ts"), "value")
