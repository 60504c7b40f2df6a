"""Typed table storage: write, ensure, append, append-new-keys and read back.

Tables are Parquet folders.  Writes never delete: a new table goes to a new
folder (the write fails on an existing one), appends add files, and a table
is created only where none exists.

A *replaceable* table is a folder with one sub-folder per load under
``versions`` and one empty file per finished load under ``current``.  Readers
open the version that the newest of these files names, so a load shows all at
once when it has succeeded, and a failed one never does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system."""
    return _exists(spark, path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are; a single landed file
    through a glob that matches only that file (stream sources list folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the stored table.

    Nothing is ever replaced: the write fails if ``path`` already holds data.
    A reload goes to a new folder, so readers of the old table are never cut
    off and no data is deleted.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> int:
    """Write ``df`` to ``path`` (a new table unless ``mode`` is ``append``) and
    return how many rows were written.

    The count is observed while the write runs, so it costs no second job.
    """
    observation = Observation()
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.mode(mode).format(fmt).option("header", True).save(path)
    return int(observation.get["rows"])


def _published(spark: SparkSession, table: str) -> list[str]:
    """Names ``<number>-<version>`` of the finished loads of a replaceable table, oldest first."""
    return sorted(names_in(spark, f"{table}/current"))


def replace_table(df: DataFrame, table: str) -> int:
    """Make ``df`` the content that readers of the replaceable ``table`` see; return its row count.

    The rows go to a new version folder first.  Only after that write has
    succeeded does one new file make it current; its name carries the version,
    so nobody can read half of it.  Assumes one load of a table at a time.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    rows = write_counted(df, f"{table}/versions/{version}")
    done = _published(spark, table)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/current/{number:010d}-{version}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return rows


def current_folder(spark: SparkSession, table: str) -> str:
    """Folder of a replaceable table's current version; any other table's own path."""
    done = _published(spark, table)
    return f"{table}/versions/{done[-1].split('-')[1]}" if done else table


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current content of a replaceable table, or the plain Parquet table at that path.

    The result stays readable when a later load replaces the table.
    """
    return spark.read.parquet(current_folder(spark, table))


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, created empty with ``schema`` if it does not exist yet."""
    if not _exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(current_folder(spark, path))


def append_rows(df: DataFrame, path: str) -> int:
    """Append every row of ``df`` to the table at ``path``; return how many were appended."""
    return write_counted(df, path, mode="append")


def append_new_keys(new: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows of ``new`` whose ``key`` is not stored yet; return the table.

    ``new`` must hold one row per key.  The anti join reads only the stored key
    column.  Re-running the same append adds nothing, and a run stopped
    half-way is completed by running it again, because keys already written
    are skipped.  Assumes a single writer (plain Parquet has no transactions).
    """
    spark = new.sparkSession
    path = current_folder(spark, path)
    stored_keys = spark.read.parquet(path).select(key)
    fresh = new.join(stored_keys, key, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)
