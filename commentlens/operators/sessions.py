"""Activity sessions per author.

Comments are first grouped by author and time slots as wide as the allowed gap.
Comments in one slot always share a session, so this is a plain aggregation that
combines before the shuffle, however prolific an author is. A window over the
slots then joins neighbouring ones; an author has at most one row per slot there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(comments: DataFrame, author: str = "author", time: str = "created_utc",
             gap: float = 1800.0) -> DataFrame:
    """One row per session: author, session_start, session_end, comment_count.

    A session starts when the time since the author's previous comment exceeds
    ``gap``. Input rows are (author, time) pairs; none may be null.
    """
    slots = (comments.select(F.col(author).alias("author"), F.col(time).alias("t"))
             .groupBy("author", F.floor(F.col("t") / gap).alias("_slot"))
             .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n")))
    by_author = Window.partitionBy("author").orderBy("_slot")
    first = F.coalesce((F.col("start") - F.lag("end").over(by_author)) > gap, F.lit(True))
    numbered = slots.withColumn("_new", first.cast("int")).withColumn(
        "_s", F.sum("_new").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("author", "_s")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("n").alias("comment_count"))
            .drop("_s"))
