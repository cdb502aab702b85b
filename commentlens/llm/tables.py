"""Readers and small helpers that the operators of this package share."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.sources.tables import table_path

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``data_dir``, for jobs whose Python workers import this package."""
    # Workers that share the driver's folders find the package where the driver found it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: Column) -> Column:
    """The training fold of a key: crc32 of its decimal text, modulo 3."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(3))


def pieces(rows: int, per_piece: int) -> int:
    """How many pieces of at most ``per_piece`` rows hold ``rows`` rows."""
    return max(1, math.ceil(rows / per_piece))
