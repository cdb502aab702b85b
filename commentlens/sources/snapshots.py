"""Groups of tables that are replaced together.

Each version's tables go to a folder of their own. A version counts from the
moment its one-row commit file appears, which file systems and object stores do
in a single step; a job that stops before leaves the version before it in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "version long, folder string"


def current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the last committed version below ``path``, if there is one."""
    try:
        rows = spark.read.schema(COMMIT).parquet(f"{path}/commits")
        return rows.agg(F.max(F.struct("version", "folder"))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write every table and make them the current version of ``path`` in one step."""
    last = current(spark, path)
    version, folder = (last[0] if last else 0) + 1, uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{path}/versions/{folder}/{name}")
    (spark.createDataFrame([(version, folder)], COMMIT).coalesce(1)
     .write.mode("append").parquet(f"{path}/commits"))


def read(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Table ``name`` of the current version; None before the first commit."""
    last = current(spark, path)
    return spark.read.parquet(f"{path}/versions/{last[1]}/{name}") if last else None
