"""Delimited exports and serving tables.

Exports are ';'-separated text without a header, written in parallel and read
back by field position with a declared schema. The options below make the round
trip exact: empty strings are written quoted and nulls unquoted-empty, no white
space is trimmed, quotes are doubled, and records may span lines.

Serving tables are replaced on every load while keeping their definition. They
are Spark SQL tables by default, or a JDBC table when a connection URL is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEP = ";"
CSV_OPTIONS = {
    "sep": SEP,
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",  # else carriage returns inside fields would be read as line ends
    "encoding": "UTF-8",
}
# An empty string is written quoted ("") and a null as an unquoted empty field.
# On reading, an unquoted empty field yields the parser's null marker (a NUL
# character that text fields do not hold) and is read as null, while a quoted
# empty field yields ''.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_delimited(df: DataFrame, path: str) -> None:
    """Replace the export at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back, typing its fields by position with ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST").csv(path)


def _ddl(schema: T.StructType, text_length: int | None) -> str:
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) and text_length:
            cols.append(f"`{f.name}` VARCHAR({text_length})")
        else:
            cols.append(f"`{f.name}` {f.dataType.simpleString().upper()}")
    return ", ".join(cols)


def refresh_serving_table(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType,
                          location: str | None = None, text_length: int = 255,
                          jdbc_url: str | None = None, jdbc_options: dict | None = None) -> DataFrame:
    """Create ``table`` if absent with fixed column types, replace all its rows with
    ``df`` (cast by position to ``schema``) and return the table as read back.

    With ``jdbc_url`` the table lives in that database: it is truncated, keeping
    its definition, and loaded with batched parallel inserts. Otherwise it is a
    Spark SQL table stored at ``location``, overwritten in one commit.
    """
    typed = df.toDF(*schema.names)
    typed = typed.select(*[typed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if jdbc_url:
        opts = {"url": jdbc_url, "dbtable": table, **(jdbc_options or {})}
        (typed.write.format("jdbc").options(**opts).mode("overwrite")
         .option("truncate", "true").option("batchsize", "10000")
         .option("createTableColumnTypes", _ddl(schema, text_length)).save())
        return spark.read.format("jdbc").options(**opts).load()
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema, text_length)}) USING parquet{where}")
    typed.write.insertInto(table, overwrite=True)
    return spark.table(table)
