"""How far consumer groups are behind the topic, hour by hour.

Messages and commits are first reduced to one row per partition and hour; running
values over those small tables give every hour's state. The time since which a
group's next message has been waiting is the earliest publication at or after the
committed offset. It is found within blocks of offsets and then over whole blocks,
so that no task orders a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.timefmt import hour_of_timestamp
from commentlens.operators.sequence import BLOCK_SIZE


def waiting_since(messages: DataFrame, points: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For each (``partition``, ``committed_offset``) of ``points``: ``first_waiting``, the earliest
    ``published_at`` of the partition's messages from that offset on, or null."""
    events = (messages.select("partition", "offset", "published_at", F.lit(False).alias("point"))
              .unionByName(points.select("partition", F.col("committed_offset").alias("offset"),
                                         F.lit(None).cast("timestamp").alias("published_at"), F.lit(True).alias("point")).distinct())
              .withColumn("block", F.floor(F.col("offset") / block_size)))
    # Later offsets come first, and a point after the message at its own offset.
    later = Window.partitionBy("partition", "block").orderBy(F.desc("offset"), "point").rowsBetween(Window.unboundedPreceding, 0)
    inside = events.withColumn("inside", F.min("published_at").over(later)).where("point")
    after = Window.partitionBy("partition").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = (events.groupBy("partition", "block").agg(F.min("published_at").alias("first"))
              .select("partition", "block", F.min("first").over(after).alias("beyond")))
    return inside.join(beyond, ["partition", "block"]).select(
        "partition", F.col("offset").alias("committed_offset"), F.least("inside", "beyond").alias("first_waiting"))


def consumer_lag(messages: DataFrame, commits: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per consumer group, topic partition and UTC hour from the first to the last publication.

    Values are those at the hour's end. The latest commit holds even if it moved backwards (of two at the
    same time, the larger offset); a group without a commit stands at 0.
    """
    step = F.expr("INTERVAL 1 HOUR")
    ends = (messages.groupBy("partition", hour_of_timestamp(F.col("published_at")).alias("hour"))
            .agg((F.max("offset") + 1).alias("end_offset")))
    span = ends.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    # Groups, partitions and hours are few; the table of their combinations is the result's size.
    grid = (commits.select("group_id").distinct().crossJoin(ends.select("partition").distinct()).crossJoin(span)
            .select("group_id", "partition", F.explode(F.sequence("first", "last", step)).alias("hour")))
    latest = (commits.groupBy("group_id", "partition", hour_of_timestamp(F.col("committed_at")).alias("hour"))
              .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset")))
    so_far = Window.partitionBy("group_id", "partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    # Commits from before the first hour count too, so hours outside the grid are dropped last.
    state = (grid.withColumn("wanted", F.lit(True)).join(latest, ["group_id", "partition", "hour"], "full")
             .join(ends, ["partition", "hour"], "left")
             .withColumn("end_offset", F.coalesce(F.max("end_offset").over(so_far), F.lit(0)))
             .withColumn("committed_offset", F.coalesce(F.last("committed_offset", ignorenulls=True).over(so_far), F.lit(0)))
             .where("wanted").drop("wanted"))
    since = waiting_since(messages, state.select("partition", "committed_offset"), block_size)
    return (state.join(since, ["partition", "committed_offset"], "left")
            .select("group_id", "partition", "hour", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
                    F.when(F.col("first_waiting") < F.col("hour") + step, F.col("first_waiting")).alias("waiting_since")))
