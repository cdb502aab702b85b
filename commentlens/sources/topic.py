"""The keyed message topic: encoding comments as JSON messages and reading them back.

The topic is Kafka in production (``format("kafka")``); any file format holding
the same (key, value) columns stands in for it where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import schemas
from commentlens.sources.tables import stream_files


def encode_value() -> Column:
    """JSON object of the ten comment fields of the current row, nulls written as null."""
    return F.to_json(F.struct(*schemas.COMMENT_FIELDS), {"ignoreNullFields": "false"})


def encode(comments: DataFrame) -> DataFrame:
    """Keyed messages: key = comment id, value = JSON of the ten fields."""
    return comments.select(F.col("id").alias("key"), encode_value().alias("value"))


def decode(messages: DataFrame) -> DataFrame:
    """Key and the ten typed fields of each message, decoded with the fixed schema
    and no case change."""
    return messages.select("key", F.from_json("value", schemas.COMMENT).alias("c")).select("key", "c.*")


def write(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
          options: dict | None = None) -> None:
    """Write keyed messages to Kafka (every replica acknowledging) or to a folder."""
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").option("kafka.acks", "all")
    else:
        writer = messages.write.mode("overwrite").format(fmt)
        if path:
            writer = writer.option("path", path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read(spark, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read keyed messages back with a declared (key, value) schema."""
    reader = spark.read.format(fmt)
    if fmt != "kafka":
        reader = reader.schema("key string, value string")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"))


def subscribe(spark: SparkSession, name: str, fmt: str = "kafka", path: str | None = None,
              options: dict | None = None) -> DataFrame:
    """The records of topic ``name`` from its start as a stream: key and value as
    text, topic, partition, offset and ``published_at``, ready for tagging.

    With ``fmt="kafka"``, ``options`` name the brokers. Another format reads a
    folder (or file) of records with these columns.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", name)
                  .option("startingOffsets", "earliest").options(**(options or {})))
        records = reader.load().withColumnRenamed("timestamp", "published_at")
    else:
        reader = spark.readStream.schema(schemas.TABLES["messages"]).options(**(options or {}))
        records = stream_files(reader.format(fmt), path).where(F.col("topic") == name)
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition",
                          "offset", "published_at")
