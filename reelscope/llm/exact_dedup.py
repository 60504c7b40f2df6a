"""Exact duplicates of whole texts, screened by static filters over earlier snapshots."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import parts_for, stored, table

#: Digests that one filter covers, about.
SHARD = 100_000
MASK = (1 << 64) - 1


def normalised(text: str | None) -> bytes:
    """The bytes that are compared: UTF-8 with A-Z, and no other letters, in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of every key under a seed."""
    x = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & MASK)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots of every key, in consecutive segments."""
    first = (mixed >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    within = np.uint64(segment - 1)
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((mixed >> np.uint64(18 * i % 46)) & within)
                     for i in range(3)]).astype(np.int64)


def _prints(mixed: np.ndarray) -> np.ndarray:
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary-fuse filter of distinct 64-bit keys: its seed, segment length and one byte per slot.

    Each key has three slots in consecutive segments, whose bytes XOR to the key's
    print.  Keys that are alone in a slot are peeled off until none is left, then
    their slots are filled in reverse.  A seed that leaves a rest is replaced.
    """
    n = max(2, len(keys))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    spread = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    segments = max(1, math.ceil(n * spread / segment) - 2)
    for seed in range(1, 1000):
        mixed = _mix(keys, seed)
        slots, left, order = _slots(mixed, segment, segments), np.arange(len(keys)), []
        size = (segments + 2) * segment
        while len(left):
            alone = np.bincount(slots[:, left].ravel(), minlength=size) == 1
            single = alone[slots[:, left]]
            peeled = single.any(axis=0)
            if not peeled.any():
                break
            order.append((left[peeled], single[:, peeled].argmax(axis=0)))
            left = left[~peeled]
        if len(left):
            continue
        octets, prints = np.zeros(size, np.uint8), _prints(mixed)
        for who, which in reversed(order):
            own = slots[:, who]
            target = own[which, np.arange(len(who))]
            octets[target] = 0
            octets[target] = prints[who] ^ octets[own[0]] ^ octets[own[1]] ^ octets[own[2]]
        return seed, segment, octets.tobytes()
    raise ValueError("keys of a filter must be distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, octets: bytes) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, for 1 in 256 of the others."""
    slots = np.frombuffer(octets, np.uint8)
    mixed = _mix(keys, seed)
    own = _slots(mixed, segment, len(slots) // segment - 2)
    return _prints(mixed) == slots[own[0]] ^ slots[own[1]] ^ slots[own[2]]


def digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``digest`` (SHA-256 of the normalised text, 32 bytes) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], [id_col, "digest"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, digest binary")


def _keyed(groups: DataFrame, shards: int) -> DataFrame:
    """Adds ``key`` (the digest's first 64 bits) and ``shard``."""
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    return groups.withColumn("key", key).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))


def snapshot_filters(groups: DataFrame, shards: int) -> DataFrame:
    """The static filters of a snapshot's distinct digests: ``shard``, ``seed``, ``segment``, ``slots``."""

    def build(of: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, octets = build_filter(np.unique(rows["key"].to_numpy(np.int64)).view(np.uint64))
        return pd.DataFrame({"shard": [of[0]], "seed": [seed], "segment": [segment], "slots": [octets]})

    return _keyed(groups, shards).select("shard", "key").groupBy("shard").applyInPandas(
        build, "shard long, seed long, segment long, slots binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The incoming digests that a snapshot may hold; the others are certainly new."""

    def test(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or found.empty:
            return rows.iloc[:0][["digest"]]
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        one = found.iloc[0]
        return rows.loc[may_contain(keys, int(one["seed"]), int(one["segment"]), one["slots"]), ["digest"]]

    incoming = _keyed(groups.select("digest"), shards)
    return incoming.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(test, "digest binary")


def deduplicate(documents: DataFrame, snapshots: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z; a null is an empty
    text.  Of equal texts the largest id stays; if rows repeat that id, each is kept, as
    is each row of a group whose ids are all null.

    The table is taken in as ``snapshots`` batches, dealt by a hash of the id.  A
    batch's own duplicates are grouped first.  Its distinct digests then pass the
    filters of every earlier snapshot: only those that may be there join that
    snapshot's digests.  At last the texts of all groups of two or more are compared
    byte by byte, and the job fails if two of a group differ.  Copies are counted
    before the shuffle, so a large group costs one row for each task.
    """
    marked = stored(
        digests(documents, id_col, text_col).withColumn("batch", F.pmod(F.xxhash64(id_col), F.lit(snapshots))), "digests")
    batches = stored(marked.groupBy("batch", "digest").agg(
        F.max(id_col).alias("keep"), F.count(F.lit(1)).alias("n")), "digest-groups")
    shards = parts_for(batches.count(), SHARD)
    rows = [batches.where(F.col("batch") == i).select("digest", "keep", "n") for i in range(snapshots)]
    met = [group.where("n > 1") for group in rows]
    filters = [stored(snapshot_filters(group, shards), "digest-filters") for group in rows[:-1]]
    for i in range(1, snapshots):
        for earlier in range(i):
            seen = screen(rows[i], filters[earlier], shards)
            both = rows[earlier].join(seen, "digest", "left_semi").select("digest")
            met += [rows[k].join(both, "digest", "left_semi") for k in (earlier, i)]
    candidates = met[0]
    for group in met[1:]:
        candidates = candidates.unionByName(group)
    repeated = stored(candidates.distinct().groupBy("digest").agg(
        F.max("keep").alias("keep_id"), F.sum("n").alias("group_size")), "repeated-digests")
    groups = _same_bytes(documents, marked, repeated, id_col, text_col)
    return marked.join(groups, "digest", "left").select(
        id_col, F.coalesce("keep_id", id_col).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col(id_col))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _same_bytes(documents: DataFrame, marked: DataFrame, repeated: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``repeated``, after comparing the normalised texts within each group."""
    members = stored(marked.join(repeated, "digest", "left_semi").select(id_col).distinct(), "repeated-ids")
    schema = "digest binary, body binary"

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(t.as_py()) for t in batch.column(0)]
            found = [hashlib.sha256(t).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(texts, pa.binary())], ["digest", "body"])

    members = members.withColumnRenamed(id_col, "member")
    texts = documents.join(members, documents[id_col].eqNullSafe(members["member"]), "left_semi").select(text_col).mapInArrow(bodies, schema)
    differing = texts.distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
    checked = differing.select("digest", F.when(F.col("texts") == 1, True).otherwise(
        F.raise_error(F.lit("two texts share a digest"))).alias("same"))
    return repeated.join(checked, "digest").where("same").drop("same")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of all ``documents``."""
    return deduplicate(table(spark, data_dir, "documents"))
