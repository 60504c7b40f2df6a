"""Near-duplicates by SimHash: fingerprints within a small Hamming distance are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table
from reelscope.llm.components import components

SEED = 42
#: Hashes whose bits are counted at once, so that a very long text needs little memory.
BLOCK = 1 << 15
#: How many values a segment of 32 bits, half a fingerprint, can have.
SEGMENT = 1 << 32
#: Fingerprints with the same value of a segment that are compared one by one.
BUCKET = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's ``shingle``-word shingles, repeats included.

    A bit is set if more than half of the shingles' hashes have it.  Only A-Z is
    lower-cased.  A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        octets = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``simhash`` (the fingerprint's 64 bits as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], [id_col, "simhash"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, simhash long")


def _ball(bits: int, radius: int) -> Column:
    """All numbers of ``bits`` bits with at most ``radius`` of them set, as an array of longs."""
    masks = (sum(1 << bit for bit in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n))
    signed = (mask - (1 << 64) if mask >> 63 else mask for mask in masks)
    return F.split(F.lit(",".join(map(str, signed))), ",").cast("array<long>")


def _met_midway(crowded: DataFrame, distance: int) -> DataFrame:
    """Links that join the fingerprints ``a`` at up to ``distance`` bits, without comparing pairs.

    Each is entered at every value within half the distance, and, for an odd distance,
    at those one bit further.  Two that link have a value midway, where both are found.
    All found at a value link to the smallest of the nearer ones.
    """
    near = distance // 2
    flips = F.explode(_ball(64, distance - near)).alias("flip")
    entries = crowded.select("a", flips).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("midway"),
                                                (F.bit_count("flip") <= near).alias("nearer"))
    first = F.min(F.when(F.col("nearer"), F.col("a"))).over(Window.partitionBy("midway"))
    return entries.select("a", first.alias("b")).where("a <> b")


def links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at ``distance`` or fewer differing bits.

    ``distinct`` holds each fingerprint once, as ``simhash``.  Each 32-bit segment has a
    table of the fingerprints by its value.  Of two that link, one segment differs in at
    most half the bits, so each fingerprint looks up the small Hamming ball around its
    own value there, and the complete distance decides about what it finds.

    Thousands of variants of one text can share a segment.  Where a value has more than
    ``BUCKET`` fingerprints, those that look it up are linked by whole values instead.
    """
    if distance < 1:
        return distinct.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    simhash = F.col("simhash")
    # The tables share one column of addresses: the second segment's values follow the first's.
    values = [simhash.bitwiseAND(F.lit(SEGMENT - 1)), F.shiftrightunsigned(simhash, 32) + F.lit(SEGMENT)]
    radii = [distance // 2, (distance - 1) // 2]
    balls = [F.transform(_ball(32, radius), value.bitwiseXOR) for value, radius in zip(values, radii, strict=True)]
    tables = distinct.select(simhash.alias("b"), F.explode(F.array(*values)).alias("address"))
    lookups = distinct.select(simhash.alias("a"), F.explode(F.concat(*balls)).alias("address"))
    full = stored(tables.groupBy("address").count().where(F.col("count") > BUCKET).select("address"), "simhash-full")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = lookups.join(tables.join(full, "address", "left_anti"), "address").where("a > b").select("a", "b")
    crowded = stored(lookups.join(full, "address", "left_semi").select("a").distinct(), "simhash-crowded")
    return found.unionByName(_met_midway(crowded, distance)).where(apart <= distance).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id among the documents that can be reached over
    links of at most ``distance`` bits; a document without links has its own.  Rows with equal
    fingerprints are always linked, so texts without words form one component.
    Rows with a repeated id are all returned.  An empty table gives an empty result.
    """
    marked = stored(fingerprints(documents, shingle, id_col, text_col), "simhash")
    distinct = stored(marked.groupBy("simhash").agg(F.min(id_col).alias("first")), "simhash-distinct")
    found = components(links(distinct.select("simhash"), distance))
    grouped = stored(
        found.join(distinct, found["node"] == distinct["simhash"]).select("simhash", "component", "first"), "simhash-groups")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("linked"))
    linked = grouped.join(smallest, "component").select("simhash", "linked")
    groups = stored(distinct.join(linked, "simhash", "left")
                    .select("simhash", F.coalesce("linked", "first").alias("component_id")), "simhash-components")
    return marked.join(groups, "simhash").select(
        id_col, F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most two bits."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=2)
