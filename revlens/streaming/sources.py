"""Streaming reads of Parquet tables that grow by added files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table with its batch schema (no inference per file).

    `path` may be a table folder or a single Parquet file; a file is streamed from
    its folder with a name filter, since streaming sources watch folders. Files are
    taken oldest first, so arrival order is kept. `max_files_per_trigger` bounds a
    micro-batch; without it, one takes all files that have arrived.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Ask the path's Hadoop filesystem (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()
