"""Cut a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import parts_for, stored, table

#: Groups that one task puts in order.
GROUPS = 200_000
#: Group ends that the search for the capacity looks at in one pass, at least.
ENDS = 1 << 17

def _cuts(capacity: int, total: int, shards: int, last_end: Callable[[int], int]) -> list[int]:
    """Where shards end that are filled in order, each up to ``capacity``; short of ``total`` if it is too small."""
    ends = [0]
    while len(ends) <= shards and ends[-1] < total:
        ends.append(last_end(min(total, ends[-1] + capacity)))
        if ends[-1] <= ends[-2]:
            break
    return ends[1:]


def _least(low: int, high: int, fits: Callable[[int], bool]) -> int:
    """The smallest number in ``low`` to ``high`` that fits; ``high`` if none below does."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


def smallest_capacity(ends: DataFrame, total: int, largest: int, shards: int, ends_at_once: int = ENDS) -> tuple[int, list[int]]:
    """The smallest capacity with which ``shards`` shards take all groups in order, and where they end.

    ``ends`` has a row per group with ``end``, the size of all groups up to and with it;
    ``largest`` is the size of the largest group.  The capacity is found by binary search.
    Filling the shards greedily shows whether one is enough.

    If there are more ends than the driver may hold, it gets the first and last of each of many
    cells.  A search that takes the known ends only, and one that also takes any
    number inside a cell for an end, enclose the answer.  The next pass looks into the
    parts where shards can still end.  The driver holds some 8 * ``shards`` ** 2 ends, so
    this is meant for up to a few hundred shards.
    """
    at_once = max(ends_at_once, 8 * shards * shards)
    low = max(largest, -(-total // shards))
    high = -(-total // shards) + largest
    zones, left = [(0, total)], ends.count()
    while True:
        length = sum(end - start for start, end in zones)
        width = 1 if left <= at_once else -(-length // at_once)
        cell, inside = F.lit(None).cast("long"), F.lit(False)
        for start, end in zones:
            here = (F.col("end") > start) & (F.col("end") <= end)
            cell, inside = F.when(here, F.floor(F.col("end") / width)).otherwise(cell), inside | here
        cells = ends.where(inside).groupBy(cell.alias("cell")).agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count("*").alias("n"))
        known = cells.toPandas().sort_values("first")
        first, last, n = (known[c].to_numpy(np.int64) for c in ("first", "last", "n"))

        def end_before(at: int, may_hide: bool) -> int:
            i = int(np.searchsorted(last, at, side="right"))
            if i < len(first) and first[i] <= at:
                return at if may_hide and n[i] > 2 else int(first[i])
            return int(last[i - 1]) if i else 0

        def filled(capacity: int, may_hide: bool) -> list[int]:
            return _cuts(capacity, total, shards, lambda at: end_before(at, may_hide))

        def fits(capacity: int, may_hide: bool) -> bool:
            found = filled(capacity, may_hide)
            return len(found) <= shards and found[-1] >= total

        low = _least(low, high, lambda c: fits(c, True))
        high = _least(low, high, lambda c: fits(c, False))
        if low == high and fits(high, False):
            return high, filled(high, False)
        starts, stops = filled(low, False), filled(high, True)
        starts += [starts[-1]] * (shards - len(starts))
        stops += [total] * (shards - len(stops))
        zones = _merged([(a - 1, max(a, b)) for a, b in zip(starts, stops, strict=True)])
        left = sum(int(n[(last > a) & (first <= b)].sum()) for a, b in zones)


def _merged(zones: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same numbers as sorted intervals that do not overlap."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(zones):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _group(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _size(text: Column) -> Column:
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def _running(groups: DataFrame, count: int) -> DataFrame:
    """Adds ``end`` to groups, in the order of their keys."""
    bits = max(1, math.ceil(math.log2(parts_for(count, GROUPS))))
    dealt = groups.withColumn("range", F.shiftright("key", 64 - bits))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("size").alias("range_size")).select(
        "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("key")
    return dealt.join(ranges, "range").select("key", (F.col("before") + F.sum("size").over(within)).alias("end"))


def shard_of(documents: DataFrame, shards: int, text_col: str = "text") -> Column:
    """The shard of each row of ``documents``, an expression of its text.

    Rows with equal texts form a group that stays whole; a null text is an empty one.
    A text's size is its UTF-8 bytes and one more.  A group that fills an even share alone gets a
    shard of its own.  The others, in the order of their texts' hashes, are cut into
    contiguous shards whose largest is as small as possible (:func:`smallest_capacity`).
    As the order is by hash, each shard is a fair sample of the corpus, and no row has to be
    joined with its group.  A table with few groups can leave shards empty.
    """
    text = F.col(text_col)
    groups = stored(documents.groupBy(_group(text).alias("key")).agg(F.sum(_size(text)).alias("size")), "text-groups")
    largest = groups.orderBy(F.desc("size"), "key").limit(shards + 1).collect()
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    alone: list[int] = []
    while len(alone) < min(shards - 1, len(largest)) and largest[len(alone)]["size"] * (shards - len(alone)) >= total:
        total -= largest[len(alone)]["size"]
        alone.append(largest[len(alone)]["key"])
    if total == 0 or len(alone) == len(largest):
        cuts = []
    else:
        ends = stored(_running(groups.where(~F.col("key").isin(alone)) if alone else groups, count), "text-ends")
        _, found = smallest_capacity(ends, total, largest[len(alone)]["size"], shards - len(alone))
        cuts = [r["key"] for r in ends.where(F.col("end").isin(found[:-1])).collect()]
    place = reduce(add, [(_group(text) > cut).cast("int") for cut in cuts], F.lit(len(alone)))
    return reduce(lambda other, i: F.when(_group(text) == alone[i], i).otherwise(other), range(len(alone)), place)


def shard_rows(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``shard`` is that of :func:`shard_of`; ``slot`` counts the rows of a shard from 0,
    without gaps, in table order.  Repeated ids and null ids are rows like any other, other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.col(text_col)
    rows = stored(documents.select(
        F.col(id_col).alias("id"), _size(text).alias("size"), F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")).alias("text_crc32"),
        shard_of(documents, shards, text_col).alias("shard"), F.monotonically_increasing_id().alias("row")), "sharded-rows")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "part").orderBy("row")
    return rows.join(parts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot"))


def write_shards(documents: DataFrame, shards: int, path: str, text_col: str = "text", shard_col: str = "shard") -> None:
    """Writes the rows of ``documents`` to a new folder ``path`` with one sub-folder per shard.

    Texts are not shuffled: each task writes its rows of every shard.
    """
    if shard_col.lower() in {c.lower() for c in documents.columns}:
        raise ValueError(f"documents have a column {shard_col} already; name another one as shard_col")
    documents.withColumn(shard_col, shard_of(documents, shards, text_col)).write.partitionBy(shard_col).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes, with equal texts in one shard.

    ``law`` names the rule that the shards keep: ``bytes``, for equal sizes.  ``grown_shard``, where
    a document would go with one more shard, is null, as this rule does not fix it.
    """
    placed = shard_rows(table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
