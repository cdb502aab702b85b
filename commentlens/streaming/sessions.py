"""Author sessions kept live on the feed stream.

A feed row counts if it was fetched within the lateness limit after its comment
was written. Rows arrive in the order they were fetched, so once one fetched at
time f has come, none that counts can be older than f minus the limit. Sessions
that no such row can reach are final; the others, and the comments that may be
fetched again, are the stream's state. Each batch writes its state into a folder of
its own and begins from that of the batch before, so a replayed batch replaces
its own output and a restart counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentlens.functions.timefmt import epoch_seconds
from commentlens.operators import sessions as S
from commentlens.streaming.tagging import _run, _trigger

SESSIONS = "author string, session_start double, session_end double, comment_count long"
COMMENTS = "id string, author string, created_utc double"
LATEST = "latest double"


def merge_sessions(parts: DataFrame, gap: float) -> DataFrame:
    """Joins parts of sessions that are at most ``gap`` seconds apart."""
    by_author = Window.partitionBy("author").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_author.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("session_start") - before > gap, F.lit(True)).cast("int")
    numbered = parts.withColumn("_new", fresh).withColumn("_s", F.sum("_new").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("author", "_s").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                                 F.sum("comment_count").alias("comment_count")).drop("_s"))


def start_sessions(feed: DataFrame, out_dir: str, checkpoint: str, gap: float = 1800.0, lateness: float = 86400.0,
                   trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the sessions of ``feed``, a stream in the order of ``fetched_at``, below ``out_dir``.

    A session ends when its author is quiet for more than ``gap`` seconds. Each comment counts once,
    however often it is fetched; comments without an author count nowhere.
    """
    fetched = epoch_seconds(F.col("fetched_at"))
    counted = feed.where(F.col("author.name").isNotNull() & (fetched - F.col("created_utc")).between(0, lateness)).select(
        "id", F.col("author.name").alias("author"), "created_utc", fetched.alias("fetched"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = lambda name: f"{out_dir}/{name}/batch={batch_id}"

        def last(name: str, schema: str) -> DataFrame:
            if not batch_id:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{out_dir}/{name}/batch={batch_id - 1}")

        batch.write.mode("overwrite").parquet(own("counted"))
        batch = spark.read.schema(batch.schema).parquet(own("counted"))
        (batch.select(F.col("fetched").alias("latest")).unionByName(last("latest", LATEST)).agg(F.max("latest").alias("latest"))
         .coalesce(1).write.mode("overwrite").parquet(own("latest")))
        latest = spark.read.schema(LATEST).parquet(own("latest")).first()[0]
        limit = F.lit(latest).cast("double") - lateness  # nothing older can still come
        comments, known = batch.select("id", "author", "created_utc").distinct(), last("comments", COMMENTS)
        same = [comments["id"].eqNullSafe(known["id"]), comments["author"] == known["author"], comments["created_utc"] == known["created_utc"]]
        new = comments.join(known, same, "left_anti")
        known.unionByName(new).where(F.col("created_utc") >= limit).write.mode("overwrite").parquet(own("comments"))
        merged = merge_sessions(S.sessions(new, gap=gap).unionByName(last("open", SESSIONS)), gap)
        merged.write.mode("overwrite").parquet(own("merged"))
        merged = spark.read.schema(SESSIONS).parquet(own("merged"))
        done = F.coalesce(F.col("session_end") + gap < limit, F.lit(False))
        merged.where(done).write.mode("overwrite").parquet(own("final"))
        merged.where(~done).write.mode("overwrite").parquet(own("open"))

    writer = counted.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, trigger).start(), wait)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far: the final ones, and those still open after the last batch."""
    final = spark.read.schema(f"{SESSIONS}, batch long").parquet(f"{out_dir}/final")
    open_ = spark.read.schema(f"{SESSIONS}, batch long").parquet(f"{out_dir}/open")
    # Every batch writes the small table of its latest fetch, even when it has no session.
    last = spark.read.schema(f"{LATEST}, batch long").parquet(f"{out_dir}/latest").agg(F.max("batch")).first()[0]
    return final.unionByName(open_.where(F.col("batch") == last)).drop("batch")
