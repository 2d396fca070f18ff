"""Typed readers for the tables the jobs consume.

A table lives as Parquet in a folder: ``<folder>/<name>.parquet`` may be a
single file or a directory of part files. Reads always pass the declared
schema, so no job depends on inference, and Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commentstream.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared (or the given) schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of one table: every new file is a new batch of rows.

    A table stored as one file in a shared folder is picked out with a file
    name filter; a table stored as a directory is streamed whole.
    """
    schema = schema or TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Asks the path's Hadoop file system (local, HDFS, object stores)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return os.path.isdir(path)
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(conf)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   header: bool = False) -> DataFrame:
    """Headerless (or headed) CSV with declared types; values are not trimmed."""
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, folder or glob) as one row per line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def stream_lines(spark: SparkSession, path: str | None = None, host: str | None = None,
                 port: int | None = None) -> DataFrame:
    """A stream of text lines (column ``line``): new files under ``path``, or
    a socket at ``host:port`` (a test source without replay, so it cannot
    restart from a checkpoint)."""
    if host is not None:
        return (spark.readStream.format("socket").option("host", host).option("port", str(port))
                .load().withColumnRenamed("value", "line"))
    return spark.readStream.text(path).withColumnRenamed("value", "line")


SMALL_SCAN = 8  # splits; with Spark's default split size such a scan holds at most 1 GB


def balance(frame: DataFrame) -> DataFrame:
    """Spreads a small batch scan over the session's cores, so that per-row
    work (JSON parsing, regular expressions) does not run in one or two tasks.
    Scans of ``SMALL_SCAN`` splits or more are never shuffled, however many
    cores the cluster has."""
    if frame.isStreaming:
        return frame
    cores = min(SMALL_SCAN, frame.sparkSession.sparkContext.defaultParallelism)
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores)
    return frame
