"""Streaming over landed feed files: the typed comment feed and the publisher that
turns new comments of watched forums into keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentlens.operators import feed as FD
from commentlens.sources import topic
from commentlens.streaming.tagging import _run, _trigger


def start_feed(feed: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
               wait: bool = True) -> StreamingQuery:
    """Land every fetched comment, flattened, in ``out_dir`` (a Parquet file sink,
    exactly once across restarts through its commit log)."""
    writer = (FD.comment_feed(feed).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, trigger).start(), wait)


def publishable(feed: DataFrame, forums: DataFrame, since: float = FD.COLLECTION_START) -> DataFrame:
    """New comments of watched forums with an author, as keyed messages plus their
    ten published fields. Works on a batch or a streaming feed."""
    kept = FD.watched(feed, forums).where(
        (F.col("created_utc") >= since) & F.col("author").isNotNull())
    comments = FD.comment_project(kept)
    return comments.select(F.col("id").alias("message_key"), topic.encode_value().alias("value"),
                           *comments.columns)


def start_publisher(feed: DataFrame, forums: DataFrame, out_dir: str, checkpoint: str,
                    since: float = FD.COLLECTION_START, fmt: str = "parquet",
                    options: dict | None = None, trigger: dict | None = None,
                    wait: bool = True) -> StreamingQuery:
    """Publish each newly landed feed row of a watched forum as one keyed message.

    ``fmt`` is the topic sink: ``kafka`` with ``kafka.bootstrap.servers`` and
    ``topic`` options (written with ``kafka.acks=all``), or a file format for a
    folder of the same (key, value) columns.
    """
    msgs = publishable(feed, forums, since)
    if fmt == "kafka":
        out = msgs.select(F.col("message_key").alias("key"), "value")
        writer = out.writeStream.format("kafka").option("kafka.acks", "all")
    else:
        writer = msgs.writeStream.format(fmt).option("path", out_dir)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer = writer.option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, trigger).start(), wait)
