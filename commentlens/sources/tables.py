"""Readers for the engine's input tables, batch and streaming, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from commentlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of newly landed Parquet files.

    The file source tracks which files it has processed in the query checkpoint,
    so a restarted query continues where it stopped.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(reader.format("parquet"), table_path(data_dir, name))


def stream_files(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream the files of a table, which may be a folder or a single file."""
    if os.path.isfile(path):
        # A table kept as a single file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_dictionary")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_cells")


def tagged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store that the tagger writes from the message log."""
    return read_table(spark, data_dir, "tagged_cells")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_comments")


def forums(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watched_forums")


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")
