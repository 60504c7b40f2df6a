"""Raw catalog inputs: landed Parquet or CSV text, every column a string.

Each raw row carries its place in file order, ``(_file, _row)``, captured on
the scan itself, so "first row in file order wins" stays well defined after
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDINAL = ["_file", "_row"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_parquet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Raw text rows from Parquet with their file-order position.

    ``_metadata.row_index`` is the row's position inside its file, exact and
    independent of how the file is split into tasks.
    """
    df = spark.read.parquet(path)
    cols = [F.col(c).cast("string").alias(c) for c in columns]
    return df.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: ``_file``, ``_row`` (0 for the header) and ``record``.

    A line break between quotes belongs to its record, so where a record starts depends on
    all quotes before it.  Files are still read in blocks by many tasks: each block counts
    its quotes, and the lines that start a record if it begins outside quotes and if it
    begins inside.  Sums over the blocks in order then tell which case holds and how many records
    came before.  A quote that is never closed makes one record of the rest of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), "value", F.regexp_count("value", F.lit('"')).alias("_quotes"))
    within = Window.partitionBy("_file", "_block").orderBy("_line")
    inside = F.coalesce(F.sum("_quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumn("_inside", inside).withColumn("_odd", F.sum("_inside").over(within)).withColumn(
        "_even", F.sum(1 - F.col("_inside")).over(within))

    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_file", "_block").agg(F.sum("_quotes").alias("_q"), F.max("_odd").alias("_o"), F.max("_even").alias("_e"))
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2)
    starts = F.when(F.col("_open") == 1, F.col("_o")).otherwise(F.col("_e"))
    blocks = blocks.select("_file", "_block", "_open", F.coalesce(F.sum(starts).over(before), F.lit(0)).alias("_before"))

    row = F.col("_before") + F.when(F.col("_open") == 1, F.col("_odd")).otherwise(F.col("_even")) - 1
    parts = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))
    return (lines.join(blocks, ["_file", "_block"]).groupBy("_file", row.alias("_row"))
            .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record")))


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Raw text rows from CSV files with a header, quoted fields and embedded line breaks.

    Fields are taken as they stand, with their white space; an empty one is NULL, quoted or
    not.  ``_row`` is the record's place in its file, from 1.  Empty lines are no records,
    and lines may end with a carriage return too.
    """
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    record = F.regexp_replace("record", r"\r\z", "")
    fields = F.from_csv(record, ", ".join(f"`{c}` string" for c in columns), options)
    rows = csv_records(spark, path).where("_row > 0").where(record != "").withColumn("_fields", fields)
    return rows.select(*[F.nullif(F.col("_fields")[c], F.lit("")).alias(c) for c in columns], "_file", "_row")


def read_raw(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Raw rows of one catalog input in ``fmt`` ('parquet' or 'csv')."""
    if fmt == "parquet":
        return read_raw_parquet(spark, path, columns)
    if fmt == "csv":
        return read_raw_csv(spark, path, columns)
    raise ValueError(f"unsupported raw format: {fmt}")
