"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import exact_dedup, mixing, packing, quality, simhash
from reelscope.llm.common import stored, table, unused


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels").where(~quality.held_out("doc_id"))
    model = quality.train(docs, labels)
    return docs.where(quality.score_column(spark, model, F.col("text")) >= 0.3)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a column with a number of its own for each row, even if rows repeat an id, and tells its name.

    Stored, because numbers drawn anew on each read could name other rows.
    """
    key = unused(docs, "row_key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of all rows with the same text."""
    rows, key = with_row_key(docs)
    copies = exact_dedup.deduplicate(rows, id_col=key).where("not kept").select(key)
    return rows.join(stored(copies, "copies"), key, "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group."""
    rows, key = with_row_key(docs)
    copies = simhash.near_duplicates(rows, shingle=3, distance=2, id_col=key).where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(stored(copies, "near-copies"), key, "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources have their target shares."""
    return mixing.resample(docs, weights=[5.0, 2.0, 1.0])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each is written and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
