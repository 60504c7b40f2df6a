"""Exactly-once result tables for streaming aggregates.

Plain Parquet has no upsert, and append mode holds a window back until the
watermark passes it.  Aggregates that should always be current therefore run in
update mode, and every micro-batch writes its changed rows into a folder of its own.
The current result is the newest version of each key.

A batch that is run again after a failure writes a second attempt beside the first.
Readers take the newest finished attempt of each batch, so restarts add nothing twice
and nothing is ever overwritten.

Batches are kept in segments of ``SEGMENT``.  When a segment is full, the current result is
written once as a snapshot.  Readers start from the newest finished snapshot and add
the batches after it, so reading does not slow down as a stream grows old.  If a stream
stops while it writes a snapshot, the earlier one and all batches are still there.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.sources.tables import names_in, path_exists

#: Batches between two snapshots.
SEGMENT = 50


def new_attempt(folder: str) -> str:
    """A new folder for one attempt; names sort by time."""
    return f"{folder}/attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest attempt in ``folder`` whose write has ended, if any."""
    attempts = sorted(names_in(spark, folder), reverse=True)
    return next((f"{folder}/{a}" for a in attempts if path_exists(spark, f"{folder}/{a}/_SUCCESS")), None)


def numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n`` of all sub-folders ``name=n``, in order."""
    return sorted(int(found.split("=")[1]) for found in names_in(spark, folder) if found.startswith(f"{name}="))


def changelog_writer(path: str, keys: list[str], segment: int = SEGMENT) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch, and a snapshot when a segment begins."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id // segment
        if number and not batch_id % segment and not finished_attempt(spark, f"{path}/snapshots/segment={number}"):
            current(spark, path, keys, before=number).write.parquet(new_attempt(f"{path}/snapshots/segment={number}"))
        batch.write.parquet(new_attempt(f"{path}/segments/segment={number}/batch={batch_id}"))

    return write


def start_changelog(df: DataFrame, path: str, checkpoint: str, keys: list[str], trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate into a changelog at ``path``, checkpointed at ``checkpoint``."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(path, keys))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest version of every key in a changelog, one row per key.

    With ``before``, only segments with a smaller number count.  A key has at most one
    row per batch and one in the snapshot, so groups stay within a segment or two.
    """
    snapshots = [n for n in numbered(spark, f"{path}/snapshots", "segment") if before is None or n < before]
    start, base = next(((n, found) for n in reversed(snapshots) if (found := finished_attempt(spark, f"{path}/snapshots/segment={n}"))), (0, None))
    batches = []
    for number in numbered(spark, f"{path}/segments", "segment"):
        if start <= number and (before is None or number < before):
            folder = f"{path}/segments/segment={number}"
            batches += [finished_attempt(spark, f"{folder}/batch={b}") for b in numbered(spark, folder, "batch")]
    log = None
    if found := [b for b in batches if b]:
        log = spark.read.option("basePath", f"{path}/segments").parquet(*found).drop("segment", "attempt")
    if base:
        older = spark.read.parquet(base).withColumn("batch", F.lit(-1))
        log = older if log is None else log.unionByName(older)
    if log is None:
        raise ValueError(f"no finished batch in {path}")
    others = [c for c in log.columns if c not in (*keys, "batch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch")).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in others])


def late_rows(query: StreamingQuery) -> int:
    """How many rows came behind the watermark and were left out, over the query's recent batches.

    Spark counts them after its partial aggregation, so late rows of one group and
    task count once.  ``spark.sql.streaming.numRecentProgressUpdates`` sets how many
    batches are kept.
    """
    return sum(state.numRowsDroppedByWatermark for batch in query.recentProgress for state in batch.stateOperators)


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly-once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
